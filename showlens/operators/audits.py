"""Non-blocking audits that report inconsistencies in the dumps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.functions.lists import distinct_items
from showlens.operators.facts import (
    EPISODE_COLUMNS,
    SEASON_KEYS,
    SERIES_KEYS,
    distinct_episodes,
    build_rating_coverage,
    add_series_id,
    deduplicate_titles,
)
from showlens.operators.groups import null_safe_join, salted_join, union_by_name
from showlens.operators.ordered import RunningSum, GroupSum, with_window_measures, lag
from showlens.sources.scratch import materialize


def find_unresolved_credits(
    credits: DataFrame, title_episode: DataFrame, people: DataFrame
) -> DataFrame:
    """Return credited person IDs with no name record, with affected episode and series counts."""
    known_ids = people.select("nconst").toDF("person_id")
    return (
        add_series_id(
            salted_join(credits, known_ids, ["person_id"], "left_anti"), title_episode
        )
        .groupBy("person_id")
        .agg(
            F.count_distinct("episode_id").alias("episode_count"),
            F.count_distinct("series_id").alias("series_count"),
        )
    )


def dangling_ids(
    title_basics: DataFrame,
    title_episode: DataFrame,
    title_ratings: DataFrame,
    title_crew: DataFrame,
    name_basics: DataFrame,
) -> DataFrame:
    """Return title IDs referenced by other dumps but missing from the title dump, by link type."""

    def select_references(
        link: str, df: DataFrame, row_key: str, foreign_key: Column
    ) -> DataFrame:
        return df.select(
            F.lit(link).alias("link"),
            F.col(row_key).alias("referrer"),
            foreign_key.alias("missing_id"),
        )

    known_for = F.explode(distinct_items("knownfortitles"))
    references = union_by_name(
        [
            select_references("episode", title_episode, "tconst", F.col("tconst")),
            select_references("parent", title_episode, "tconst", F.col("parenttconst")),
            select_references("rating", title_ratings, "tconst", F.col("tconst")),
            select_references("crew", title_crew, "tconst", F.col("tconst")),
            select_references("known_for", name_basics, "nconst", known_for),
        ]
    )
    titles = title_basics.select("tconst").toDF("missing_id")
    return (
        salted_join(references, titles, ["missing_id"], "left_anti")
        .groupBy("link", "missing_id")
        .agg(F.count_distinct("referrer").alias("referrers"))
    )


def numbering_audit(title_episode: DataFrame) -> DataFrame:
    """Report null, skipped and duplicate episode numbers per season."""
    number = F.col("episode")
    episode_count = F.col("holders")
    counts = _slots(distinct_episodes(title_episode))
    counts = with_window_measures(counts, SEASON_KEYS, [number], lower=lag(number))
    gap = F.coalesce(number - F.col("lower") - 1, F.lit(0))
    return counts.groupBy(*SEASON_KEYS).agg(
        F.sum(episode_count).alias("episode_count"),
        F.sum(F.when(number.isNull(), episode_count).otherwise(0)).alias("unnumbered"),
        F.min(number).alias("first_ep"),
        F.max(number).alias("last_ep"),
        F.sum(gap).alias("missing_numbers"),
        F.max(gap).alias("longest_gap"),
        F.count_if(number.isNotNull() & (episode_count > 1)).alias("shared_numbers"),
    )


def suspect_late_entries(
    title_episode: DataFrame, title_ratings: DataFrame, factor: int = 10
) -> DataFrame:
    """Return episodes with fewer votes than their series median divided by ``factor``.

    An entry added long after the broadcast tends to have the series' newest ID (``highest_id``)
    and to duplicate the original's season and episode number (``shares_slot``).
    """
    coverage = build_rating_coverage(
        deduplicate_titles(title_episode), deduplicate_titles(title_ratings), "left"
    )
    episodes = materialize(coverage.drop("rating"), "episodes")
    facts = episodes.filter(F.col("coverage") == "both")
    # IDs get longer as they increment, so compare by length first, then lexicographically.
    max_episode_id = F.max(F.struct(F.length("episode_id"), "episode_id"))["episode_id"]
    series_stats = exact_median(facts, SERIES_KEYS, "votes").join(
        facts.groupBy(*SERIES_KEYS).agg(max_episode_id.alias("newest_id")), "series_id"
    )
    scaled_votes = F.col("votes").cast("double") * factor
    candidates = salted_join(facts, series_stats, SERIES_KEYS).filter(
        scaled_votes < F.col("median")
    )
    duplicate_numbers = _slots(episodes).dropna().filter(F.col("holders") > 1)
    return null_safe_join(
        candidates, duplicate_numbers, [*SEASON_KEYS, "episode"], "left"
    ).select(
        *EPISODE_COLUMNS,
        "votes",
        F.col("median").alias("median_votes"),
        (F.col("episode_id") == F.col("newest_id")).alias("highest_id"),
        F.isnotnull("holders").alias("shares_slot"),
    )


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    Uses a cumulative count over the group's histogram, because the built-in ``median`` collects
    all of a group's values in one task's memory.
    """
    histogram = (
        df.dropna(subset=column).groupBy(*keys, column).agg(F.count("*").alias("ties"))
    )
    frequency = F.col("ties")
    running_count = F.col("through")
    total_count = F.col("size")
    cumulative = with_window_measures(
        histogram,
        keys,
        [column],
        through=RunningSum(frequency),
        size=GroupSum(frequency),
    )
    # The midpoint falls within one bin, or exactly on the boundary between two.
    median_bins = cumulative.filter(
        total_count.between(2 * (running_count - frequency), 2 * running_count)
    )
    return median_bins.groupBy(*keys).agg(F.avg(column).alias("median"))


def _slots(episodes: DataFrame) -> DataFrame:
    """Count episodes by series, season and episode number."""
    return episodes.groupBy(*SEASON_KEYS, "episode").agg(F.count("*").alias("holders"))
