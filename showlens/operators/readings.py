"""The rating feed: timestamped readings of a title's rating and votes, possibly late or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showlens.functions.measures import mean_from_tenths, to_tenths
from showlens.functions.periods import month_start
from showlens.functions.rules import (
    is_rating_out_of_range,
    has_invalid_votes,
    violated_rule_names,
)
from showlens.operators.facts import SEASON_KEYS, distinct_episodes
from showlens.operators.groups import latest_per_key, union_by_name
from showlens.operators.ordered import (
    lead,
    group_size,
    with_window_measures,
    row_number,
    lag,
)

# A title's readings are ordered by event time, with the update ID as a tiebreaker.
READING_ORDER = ("observed_at", "update_id")


def is_invalid() -> Column:
    return is_rating_out_of_range("averagerating") | has_invalid_votes("numvotes")


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that pass all hard validation checks. Duplicates are retained."""
    return readings.filter(~is_invalid())


def get_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct readings that fail a hard validation check, with the ``reasons``."""
    reasons = violated_rule_names(
        ",",
        rating_range=is_rating_out_of_range("averagerating"),
        positive_votes=has_invalid_votes("numvotes"),
    )
    return readings.filter(is_invalid()).distinct().withColumn("reasons", reasons)


def get_distinct_ratings(readings: DataFrame) -> DataFrame:
    """Return the distinct valid readings that have a rating: tconst, observed_at, update_id, rating."""
    valid_readings = get_valid_readings(readings).withColumnRenamed(
        "averagerating", "rating"
    )
    return (
        valid_readings.select("tconst", *READING_ORDER, "rating")
        .dropna(subset="rating")
        .distinct()
    )


def get_latest_readings(readings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each title's latest reading, overall or for each value of the ``per`` columns."""
    projected = readings.select(
        "tconst", *per, "averagerating", "numvotes", *READING_ORDER
    )
    return latest_per_key(projected, ["tconst", *per], READING_ORDER)


def with_null_reading_order(rows: DataFrame) -> DataFrame:
    """Add a null event time and update ID to dump rows so that they sort before every reading."""
    null_value = F.lit(None)
    return rows.withColumns(
        {
            "observed_at": null_value.cast("timestamp"),
            "update_id": null_value.cast("long"),
        }
    )


def rating_history(readings: DataFrame) -> DataFrame:
    """Build each title's SCD Type 2 rating history, with validity periods and reading counts."""
    ordered = with_window_measures(
        get_distinct_ratings(readings),
        ["tconst"],
        READING_ORDER,
        nth=row_number(),
        size=group_size(),
        prev_rating=lag("rating"),
    )
    changes = ordered.filter(~F.col("rating").eqNullSafe(F.col("prev_rating")))
    versions = with_window_measures(
        changes.drop("update_id", "prev_rating"),
        ["tconst"],
        ["nth"],
        version=row_number(),
        valid_to=lead("observed_at"),
        next_change=lead("nth"),
    )
    return versions.select(
        "tconst",
        "version",
        "rating",
        F.col("observed_at").alias("valid_from"),
        "valid_to",
        (F.coalesce("next_change", F.col("size") + 1) - F.col("nth")).alias("readings"),
    )


def is_swing(prev_rating: str, min_change: float) -> Column:
    """Check whether ``rating`` differs from ``prev_rating`` by at least ``min_change``, in exact tenths."""
    return F.abs(to_tenths() - to_tenths(prev_rating)) >= min_change * 10


def compute_season_averages_as_of(
    title_episode: DataFrame, title_ratings: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute each season's mean rating as of the end of every month that has readings.

    Readings are first deduplicated to the latest per title and month, which bounds the window size.
    The dump's value has a null month and applies until the title's first reading. Episodes with
    the same validity period are aggregated before the period is exploded into months.
    """
    monthly_readings = get_valid_readings(readings).withColumn(
        "since", month_start("observed_at")
    )
    months = monthly_readings.agg(F.collect_set("since")).scalar()
    latest_per_month = get_latest_readings(
        union_by_name([monthly_readings, title_ratings]), per=["since"]
    )
    title_window = Window.partitionBy("tconst").orderBy(F.asc_nulls_first("since"))
    validity_periods = latest_per_month.select(
        F.col("tconst").alias("episode_id"),
        F.col("averagerating").alias("rating"),
        "since",
        F.lead("since").over(title_window).alias("until"),
    )

    def is_in_period(month: Column) -> Column:
        since, until = F.col("since"), F.col("until")
        return (since.isNull() | (month >= since)) & (until.isNull() | (month < until))

    return (
        validity_periods.join(distinct_episodes(title_episode), "episode_id")
        .groupBy(*SEASON_KEYS, "since", "until")
        .agg(
            F.count("*").alias("episodes"),
            F.count("rating").alias("rated"),
            F.sum(to_tenths()).alias("tenths"),
        )
        .withColumn("months", months)
        .withColumn("month_start", F.explode(F.filter("months", is_in_period)))
        .groupBy("month_start", *SEASON_KEYS)
        .agg(
            mean_from_tenths(F.sum("tenths"), F.sum("rated")).alias("avg_rating"),
            F.sum("episodes").alias("episode_count"),
        )
    )
