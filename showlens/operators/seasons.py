"""Season-level statistics. A null season is treated as a separate group.

Window functions in this module run on data already aggregated by season or rating value, never on
episode-level rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showlens.functions.measures import (
    snap_to_zero,
    mean_from_tenths,
    mean_rating,
    sample_stddev,
    sort_key,
    to_tenths,
)
from showlens.operators.facts import SEASON_KEYS, SERIES_KEYS
from showlens.operators.groups import (
    salted_join,
    top_n_per_group,
    with_group_aggregates,
)
from showlens.operators.skew import materialize_if_joined

# Highest episode number that the fixed split labels as early.
EARLY_CUTOFF = 15


def season_aggregates(*names: str) -> dict[str, Column]:
    """Return the named season aggregate expressions, or all of them if no names are given."""
    aggregates = {
        "episode_count": F.count("*"),
        "rated_count": F.count("rating"),
        "avg_rating": mean_rating(),
        "rating_stddev": sample_stddev("rating"),
        "min_rating": F.min("rating"),
        "max_rating": F.max("rating"),
        "avg_votes": F.avg("votes"),
        "total_votes": F.sum("votes"),
        "min_votes": F.min("votes"),
        "max_votes": F.max("votes"),
        "first_ep": F.min("episode"),
        "last_ep": F.max("episode"),
    }
    return {name: aggregates[name] for name in names or aggregates}


def compute_season_profile(facts: DataFrame, *statistics: str) -> DataFrame:
    """Aggregate facts to one row per season with the named statistics (all by default)."""
    agg_exprs = [
        expr.alias(name) for name, expr in season_aggregates(*statistics).items()
    ]
    return facts.groupBy(*SEASON_KEYS).agg(*agg_exprs)


def with_season_profile(facts: DataFrame, *statistics: str) -> DataFrame:
    """Add the named season statistics to each fact row, unless all are already present."""
    if set(season_aggregates(*statistics)) <= set(facts.columns):
        return facts
    return with_group_aggregates(facts, SEASON_KEYS, **season_aggregates(*statistics))


def with_lift(facts: DataFrame) -> DataFrame:
    """Add a ``lift`` column: the episode's rating minus its season's mean rating."""
    lift = F.col("rating") - F.col("avg_rating")
    return with_season_profile(facts, "avg_rating").select(
        *facts.columns, lift.alias("lift")
    )


def season_averages(facts: DataFrame) -> DataFrame:
    """Compute the mean rating per season, not weighted by votes."""
    return compute_season_profile(facts, "avg_rating", "episode_count")


def votes_per_season(facts: DataFrame) -> DataFrame:
    """Compute the mean vote count per season, which measures engagement rather than quality."""
    return compute_season_profile(facts, "avg_votes", "episode_count")


def season_volatility(facts: DataFrame) -> DataFrame:
    """Rank each series' seasons by rating standard deviation; ``place`` 1 is the most volatile."""
    volatility_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        sort_key("rating_stddev").desc_nulls_last(), F.asc_nulls_last("season")
    )
    season_stats = compute_season_profile(facts, "rating_stddev", "episode_count")
    return season_stats.withColumn(
        "place", F.row_number().over(volatility_window).cast("long")
    )


def seasons_above(facts: DataFrame, threshold: float = 8.5) -> DataFrame:
    """Return the seasons whose mean rating is strictly above the threshold."""
    means = compute_season_profile(facts, "avg_rating").withColumnRenamed(
        "avg_rating", "season_avg"
    )
    return means.filter(F.col("season_avg") > threshold)


def compute_rating_progress(episodes_with_ratings: DataFrame) -> DataFrame:
    """Compute rating coverage per season from episodes left-joined to their ratings."""
    statistics = ("episode_count", "rated_count", "avg_rating", "total_votes")
    return compute_season_profile(episodes_with_ratings, *statistics).fillna(
        {"total_votes": 0}
    )


def compute_audience_retention(rated_facts: DataFrame) -> DataFrame:
    """Compare each numbered season with the first (votes and rating) and the previous one (votes)."""
    voted_facts = rated_facts.filter(F.col("season").isNotNull() & (F.col("votes") > 0))
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("season")
    votes = F.col("avg_votes")
    rating = F.col("avg_rating")
    return compute_season_profile(voted_facts, "avg_votes", "avg_rating").withColumns(
        {
            "votes_vs_first": votes / F.first(votes).over(series_window),
            "votes_vs_previous": votes / F.lag(votes).over(series_window),
            "rating_vs_first": snap_to_zero(
                rating - F.first(rating).over(series_window)
            ),
        }
    )


def fixed_split_label(cutoff: int | Column = EARLY_CUTOFF) -> Column:
    """Label episodes after the cutoff ``late`` and the rest, including unnumbered ones, ``early``."""
    return F.when(F.col("episode") > cutoff, "late").otherwise("early")


def midpoint_split_label() -> Column:
    """Label episodes past half the season's highest episode number ``late``, the rest ``early``."""
    return fixed_split_label(F.col("last_ep") / 2)


def premiere_finale_label() -> Column:
    """Label episodes ``premiere``, ``finale`` or null. ``premiere`` takes precedence if both apply."""
    is_first, is_last = (
        F.col("episode") == F.col(bound) for bound in ("first_ep", "last_ep")
    )
    return F.when(is_first, "premiere").when(is_last, "finale")


def compute_split_averages(facts: DataFrame, **splits: Column) -> DataFrame:
    """Compute the mean rating and count per series, ``split`` and ``label`` in a single pass."""
    with_splits = _with_season_bounds(facts).withColumns(splits)
    unpivoted = with_splits.unpivot(
        [*SERIES_KEYS, "rating"], list(splits), "split", "label"
    )
    return _average_by_label(unpivoted.dropna(subset="label"), "split", "label")


def early_late_fixed(facts: DataFrame, cutoff: int = EARLY_CUTOFF) -> DataFrame:
    """Compute each series' mean rating up to and after a fixed episode number.

    Short seasons never reach the cutoff, which biases the comparison; see ``early_late_midpoint``.
    """
    return _average_by_label(facts, fixed_split_label(cutoff).alias("part_of_season"))


def early_late_midpoint(facts: DataFrame) -> DataFrame:
    """Compute each series' mean rating for the first and second halves of its seasons."""
    return _average_by_label(
        _with_season_bounds(facts), midpoint_split_label().alias("part_of_season")
    )


def early_late_comparison(facts: DataFrame, cutoff: int = EARLY_CUTOFF) -> DataFrame:
    """Compare the fixed and midpoint splits; ``gap`` is the late mean minus the early mean."""
    return (
        compute_split_averages(
            facts, fixed=fixed_split_label(cutoff), midpoint=midpoint_split_label()
        )
        .groupBy(*SERIES_KEYS, F.col("split").alias("method"))
        .pivot("label", ["early", "late"])
        .max("avg_rating")
        .withColumn("gap", snap_to_zero(F.col("late") - F.col("early")))
    )


def premiere_vs_finale(facts: DataFrame) -> DataFrame:
    """Compute each series' mean rating for season premieres and season finales."""
    labelled = _with_season_bounds(facts).withColumn(
        "episode_type", premiere_finale_label()
    )
    return _average_by_label(labelled.dropna(subset="episode_type"), "episode_type")


def season_zscores(facts: DataFrame) -> DataFrame:
    """Add the season's episode bounds, its mean rating and the rating z-score to each fact row.

    ``z_score`` is null when the season's ratings have no variance.
    """
    with_stats = with_season_profile(
        facts, "first_ep", "last_ep", "avg_rating", "rating_stddev"
    )
    z_score = F.try_divide(F.col("rating") - F.col("avg_rating"), "rating_stddev")
    return with_stats.select(
        *facts.drop(*season_aggregates()).columns,
        "first_ep",
        "last_ep",
        F.col("avg_rating").alias("season_avg"),
        snap_to_zero(z_score).alias("z_score"),
    )


def season_rating_outliers(facts: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` episodes per series by absolute within-season z-score."""
    order_by = [sort_key(F.abs("z_score")).desc_nulls_last(), "episode_id"]
    outliers = top_n_per_group(season_zscores(facts), SERIES_KEYS, order_by, count)
    return outliers.select(
        *SERIES_KEYS, "place", "episode_id", "season", "episode", "rating", "z_score"
    )


def rank_in_season(facts: DataFrame) -> DataFrame:
    """Add each episode's rank and dense rank by rating within its season, plus the season mean.

    Tied ratings share a rank, so ranks are computed on each season's rating histogram.
    """
    facts = materialize_if_joined(facts)
    histogram = facts.groupBy(*SEASON_KEYS, "rating").agg(F.count("*").alias("ties"))
    rank_window = Window.partitionBy(*SEASON_KEYS).orderBy(F.desc_nulls_last("rating"))
    season_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_count = F.col("ties")
    season_avg = mean_from_tenths(
        F.sum(to_tenths() * tie_count).over(season_window),
        F.sum(F.when(F.isnotnull("rating"), tie_count)).over(season_window),
    )
    ranks = histogram.select(
        *SEASON_KEYS,
        "rating",
        (F.sum(tie_count).over(rank_window) - tie_count + 1).alias("rank_in_season"),
        F.row_number().over(rank_window).cast("long").alias("dense_rank_in_season"),
        season_avg.alias("season_avg"),
    )
    return salted_join(facts, ranks, [*SEASON_KEYS, "rating"])


def _with_season_bounds(facts: DataFrame) -> DataFrame:
    return with_season_profile(facts.drop("episode_id", "votes"), "first_ep", "last_ep")


def _average_by_label(facts: DataFrame, *labels: Column | str) -> DataFrame:
    """Compute the mean rating and episode count per series and label, across all seasons."""
    return facts.groupBy(*SERIES_KEYS, *labels).agg(
        mean_rating().alias("avg_rating"), F.count("*").alias("episode_count")
    )
