"""Window and trend metrics over each series' episodes in watch order, across seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.functions.measures import (
    EPSILON,
    snap_to_zero,
    mean_from_tenths,
    pearson,
    to_tenths,
)
from showlens.operators.facts import SERIES_KEYS, watch_order
from showlens.operators.groups import with_group_aggregates
from showlens.operators.ordered import (
    Measure,
    RunningSum,
    GroupSum,
    lead,
    group_size,
    with_window_measures,
    moving_aggregate,
    row_number,
    lag,
)

# Window size of the rolling mean, in episodes.
ROLLING_SPAN = 5


def with_watch_order(facts: DataFrame, **measures: Measure) -> DataFrame:
    """Add ``watch_order``, the 1-based row number within each series, and any extra window measures."""
    return with_window_measures(
        facts, SERIES_KEYS, watch_order(), watch_order=row_number(), **measures
    )


def compute_rolling_average(facts: DataFrame, span: int = ROLLING_SPAN) -> DataFrame:
    """Build the rolling table: each fact row with the mean rating of the ``span`` rows ending at it."""
    rolling = with_watch_order(
        facts.drop("votes"),
        rolling_avg=moving_aggregate(F.avg(to_tenths()), 1 - span, 0),
    )
    return rolling.withColumn("rolling_avg", F.col("rolling_avg") / 10)


def rolling_curve(rolling: DataFrame) -> DataFrame:
    """Select the data points for each series' rating chart from the rolling table."""
    return rolling.select(
        *SERIES_KEYS, "watch_order", "season", "episode", "rolling_avg"
    )


def neighbor_ratings(facts: DataFrame) -> DataFrame:
    """Return each episode's rating with the ratings of the previous and next episodes."""
    neighbors = {"prev_rating": lag("rating"), "next_rating": lead("rating")}
    ordered = with_watch_order(facts.drop("votes"), **neighbors)
    return ordered.select(
        *SERIES_KEYS, "watch_order", "episode_id", "rating", *neighbors
    )


def running_votes(facts: DataFrame) -> DataFrame:
    """Compute the running total of votes per series in watch order."""
    ordered = with_watch_order(
        facts.drop("rating"), running_votes=RunningSum(F.col("votes"))
    )
    return ordered.select(
        *SERIES_KEYS, "watch_order", "episode_id", "votes", "running_votes"
    )


def compute_rating_correlation(facts: DataFrame, column: str) -> DataFrame:
    """Compute the Pearson correlation of ``column`` and rating per series, with the non-null pair count."""
    return facts.groupBy(*SERIES_KEYS).agg(
        F.regr_count("rating", column).alias("pair_count"),
        pearson(column, "rating").alias("correlation"),
    )


def votes_rating_correlation(facts: DataFrame) -> DataFrame:
    """Compute the correlation between vote count and rating per series."""
    return compute_rating_correlation(facts, "votes")


def overall_trend(facts: DataFrame) -> DataFrame:
    """Correlate rating with watch order per series; a positive value means ratings improved."""
    return compute_rating_correlation(
        with_watch_order(facts.drop("votes")), "watch_order"
    )


def rating_trend_fit(rated_facts: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Fit a linear regression of rating on watch order per series and project the next rating."""
    fits = (
        with_watch_order(rated_facts.drop("votes"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("episode_count"),
            F.regr_slope("rating", "watch_order").alias("slope"),
            F.regr_intercept("rating", "watch_order").alias("intercept"),
            pearson("watch_order", "rating").alias("r"),
        )
    )
    count = F.col("episode_count")
    slope = F.col("slope")
    intercept = F.col("intercept")
    return fits.filter(count >= min_episodes).select(
        *SERIES_KEYS,
        count,
        snap_to_zero(intercept + slope).alias("fitted_first"),
        snap_to_zero(intercept + slope * (count + 1)).alias("projected_next"),
        snap_to_zero(slope * (count - 1)).alias("total_change"),
        snap_to_zero(F.col("r") ** 2).alias("r_squared"),
    )


def rating_arcs(
    rated_facts: DataFrame, min_length: int = 5, span: int = ROLLING_SPAN
) -> DataFrame:
    """Find runs of consecutive episodes whose rolling mean stays above or below the series mean.

    Only the last row of each run is kept. The run's start is derived from the previous run's last
    row, and its mean from the difference between their running sums of ratings.
    """
    ordered = with_watch_order(
        rated_facts.drop("votes"),
        size=group_size(),
        total=GroupSum(to_tenths()),
        so_far=RunningSum(to_tenths()),
        rolling=moving_aggregate(F.avg(to_tenths()), 1 - span, 0),
        next_rolling=moving_aggregate(F.avg(to_tenths()), 2 - span, 1),
    )
    # Each mean is a single division of two integers, so equal means compare equal as floats.
    series_mean = F.col("total") / F.col("size")
    sign, next_sign = (
        F.signum(F.col(name) - series_mean) for name in ("rolling", "next_rolling")
    )
    run_ends = ordered.filter(
        (sign != next_sign) | (F.col("watch_order") == F.col("size"))
    ).select(
        *SERIES_KEYS,
        F.col("watch_order").alias("last_order"),
        "so_far",
        sign.alias("side"),
    )
    runs = with_window_measures(
        run_ends,
        SERIES_KEYS,
        ["last_order"],
        start=lag("last_order"),
        before=lag("so_far"),
    ).fillna(0, ["start", "before"])
    run_length = F.col("last_order") - F.col("start")
    return runs.filter((F.col("side") != 0) & (run_length >= min_length)).select(
        *SERIES_KEYS,
        (F.col("start") + 1).alias("first_order"),
        "last_order",
        F.when(F.col("side") > 0, "high").otherwise("low").alias("direction"),
        mean_from_tenths(F.col("so_far") - F.col("before"), run_length).alias(
            "avg_rating"
        ),
    )


def rating_turning_point(
    rated_facts: DataFrame, min_segment_size: int = 5
) -> DataFrame:
    """Find the episode that marks the change point in each series' mean rating.

    Selects the split that explains the most variance, with at least ``min_segment_size`` episodes
    on each side. Ties resolve to the earliest split.
    """
    ordered = with_watch_order(
        rated_facts.drop("votes"),
        size=group_size(),
        total=GroupSum(to_tenths()),
        so_far=RunningSum(to_tenths()),
    )
    count_before = F.col("watch_order") - 1
    tenths_before = F.col("so_far") - to_tenths()
    count_after = F.col("size") - count_before
    avg_before = mean_from_tenths(tenths_before, count_before)
    avg_after = mean_from_tenths(F.col("total") - tenths_before, count_after)
    split = F.struct(
        count_before.alias("episodes_before"),
        count_after.alias("episodes_after"),
        avg_before.alias("avg_before"),
        avg_after.alias("avg_after"),
        "episode_id",
    )
    score = count_before / F.col("size") * count_after * (avg_before - avg_after) ** 2
    splits = ordered.filter(
        F.least(count_before, count_after) >= min_segment_size
    ).select(*SERIES_KEYS, split.alias("split"), score.alias("score"))
    scored = with_group_aggregates(splits, SERIES_KEYS, top_score=F.max("score"))
    best = scored.filter(F.col("score") >= F.col("top_score") - EPSILON)
    earliest = (
        best.groupBy(*SERIES_KEYS)
        .agg(F.min("split").alias("split"))
        .select(*SERIES_KEYS, "split.*")
    )
    return earliest.select(
        *SERIES_KEYS,
        "episode_id",
        "episodes_before",
        "episodes_after",
        "avg_before",
        "avg_after",
    )
