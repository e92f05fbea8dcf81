"""Permutation test for whether a series' late-season episodes are rated higher than early ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.measures import snap_to_zero, mean_from_tenths, to_tenths
from showlens.operators.facts import SEASON_KEYS, SERIES_KEYS
from showlens.operators.seasons import midpoint_split_label, with_season_profile

NUM_PERMUTATIONS = 2000
_HALVES = ("early", "late")


def late_lift_significance(
    rated_facts: DataFrame, num_permutations: int = NUM_PERMUTATIONS
) -> DataFrame:
    """Return each series' ``gap`` (late minus early mean rating) and its one-sided ``p_value``.

    ``p_value`` is the fraction of within-season rating permutations with a gap at least as large.
    The gap is monotonic in the sum of the late ratings, which can be sampled from each season's
    rating histogram (at most 91 bins), so the UDF never needs individual episodes. Sampling is
    seeded by series ID.
    """
    is_late = midpoint_split_label() == "late"
    histograms = (
        with_season_profile(rated_facts, "last_ep")
        .groupBy(*SEASON_KEYS, F.round(to_tenths()).cast("long").alias("tenths"))
        .agg(F.count_if(~is_late).alias("early"), F.count_if(is_late).alias("late"))
    )
    rating_bin = F.struct("tenths", "early", "late")
    season_stats = histograms.groupBy(*SEASON_KEYS).agg(
        F.sort_array(F.collect_list(rating_bin)).alias("bars"),
        *(F.sum(half).alias(half) for half in _HALVES),
        *(
            F.sum(F.col(half) * F.col("tenths")).alias(f"{half}_sum")
            for half in _HALVES
        ),
    )
    early_mean, late_mean = (
        mean_from_tenths(F.sum(f"{half}_sum"), F.sum(half)) for half in _HALVES
    )
    permutable_histogram = F.when(F.least(*_HALVES) > 0, F.col("bars"))
    series_stats = season_stats.groupBy(*SERIES_KEYS).agg(
        F.sum("early").alias("early_count"),
        F.sum("late").alias("late_count"),
        snap_to_zero(late_mean - early_mean).alias("gap"),
        F.sort_array(F.collect_list(permutable_histogram)).alias("mixed_seasons"),
    )
    eligible_series = series_stats.filter(F.least("early_count", "late_count") > 0)
    p_value = _permutation_p_value(
        F.crc32("series_id"), F.col("mixed_seasons"), num_permutations
    )
    return eligible_series.withColumn("p_value", p_value).drop("mixed_seasons")


def _permutation_p_value(
    seed: Column, season_histograms: Column, num_permutations: int
) -> Column:
    def estimate_p_value(series_seed: int, histograms: list[list[dict]]) -> float:
        rng = np.random.default_rng(series_seed)
        late_sum_diffs = np.zeros(num_permutations, np.int64)
        for histogram in histograms:
            tenths, early_counts, late_counts = np.array(
                [list(rating_bin.values()) for rating_bin in histogram]
            ).T
            sampled_counts = rng.multivariate_hypergeometric(
                early_counts + late_counts, late_counts.sum(), num_permutations
            )
            late_sum_diffs += (sampled_counts - late_counts) @ tenths
        return float((late_sum_diffs >= 0).mean())

    def estimate_batch(seeds: pa.Array, series_histograms: pa.Array) -> pa.Array:
        return pa.array(
            map(estimate_p_value, seeds.to_pylist(), series_histograms.to_pylist()),
            pa.float64(),
        )

    return F.arrow_udf(estimate_batch, "double")(seed, season_histograms)
