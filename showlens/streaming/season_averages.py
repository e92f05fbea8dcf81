"""Incrementally update each season's mean rating and total votes from the latest readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from showlens.functions.measures import mean_from_tenths, to_tenths
from showlens.operators.facts import SEASON_KEYS, distinct_episodes, deduplicate_titles
from showlens.operators.readings import (
    READING_ORDER,
    get_latest_readings,
    with_null_reading_order,
    get_valid_readings,
)
from showlens.sources.keyed import KeyedTable
from showlens.sources.scratch import materialize
from showlens.sources.warehouse import Warehouse
from showlens.streaming.job import StreamJob

TABLE = "season_totals"
EPISODE_VALUES_TABLE = "episode_values"


class SeasonAverages(StreamJob):
    """Maintains running totals per season by applying the delta from each reading.

    A second table stores each episode's current (``now``) and previous (``was``) values. In both
    tables, the initial dump is part 0 and batch n is part n + 1. A micro-batch reads only the
    buckets of its own episodes and seasons, and upserts only those that change. The totals are
    integers, so they do not accumulate floating-point error.
    """

    def __init__(
        self,
        readings: DataFrame,
        title_episode: DataFrame,
        title_ratings: DataFrame,
        warehouse: Warehouse,
    ):
        super().__init__(warehouse)
        self._readings = get_valid_readings(readings)
        self._title_episode = title_episode
        self._title_ratings = title_ratings
        self._seasons = KeyedTable(warehouse, TABLE, SEASON_KEYS)
        self._episodes = KeyedTable(warehouse, EPISODE_VALUES_TABLE, ["episode_id"])

    def result(self) -> DataFrame:
        columns = ("episode_count", "updated_count", "avg_rating", "total_votes")
        return self._seasons.read().select(*SEASON_KEYS, *columns)

    def _writers(self) -> list[DataStreamWriter]:
        """Return the stream writer, bootstrapping the tables from the dump on the first run."""
        self._seasons.ensure(
            lambda: _aggregate_season_totals(
                _compute_deltas(self._episodes.write(self._dump(), 0))
            )
        )
        return [self._to_batches(self._readings, TABLE, self._apply_batch)]

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        part_number = batch_id + 1
        latest = materialize(
            _select_episode_values(get_latest_readings(batch_df), "reading"), "newest"
        )
        matched = self._episodes.look_up(latest, before=part_number).join(
            latest, "episode_id"
        )
        updates = matched.filter(F.isnull("now") | (F.col("reading") > F.col("now")))
        previous = F.col("now").alias("was")
        current = F.col("reading").alias("now")
        changes = self._episodes.write(
            updates.select("episode_id", *SEASON_KEYS, previous, current), part_number
        )
        deltas = _compute_deltas(changes)
        totals = self._seasons.look_up(changes, before=part_number).select(
            *deltas.columns
        )
        self._seasons.write(
            _aggregate_season_totals(totals.unionByName(deltas)), part_number
        )

    def _dump(self) -> DataFrame:
        """Build each episode's initial log entry; ``now`` is null if it has no rating row."""
        values = _select_episode_values(
            with_null_reading_order(deduplicate_titles(self._title_ratings)), "now"
        )
        snapshot = distinct_episodes(self._title_episode).join(
            values, "episode_id", "left"
        )
        null_struct = F.lit(None).cast(snapshot.schema["now"].dataType)
        return snapshot.select(
            "episode_id", *SEASON_KEYS, null_struct.alias("was"), "now"
        )


def _select_episode_values(readings: DataFrame, struct_col: str) -> DataFrame:
    values = F.struct(*READING_ORDER, "averagerating", "numvotes")
    return readings.select(
        F.col("tconst").alias("episode_id"), values.alias(struct_col)
    )


def _season_contributions(struct_col: str) -> dict[str, Column]:
    """Return an episode's contribution to each season total, given its values in ``struct_col``."""
    return {
        "episode_count": F.isnotnull(struct_col).cast("long"),
        "updated_count": F.isnotnull(f"{struct_col}.update_id").cast("long"),
        "rated": F.isnotnull(f"{struct_col}.averagerating").cast("long"),
        "tenths": F.coalesce(to_tenths(f"{struct_col}.averagerating"), F.lit(0)),
        "voted": F.isnotnull(f"{struct_col}.numvotes").cast("long"),
        "votes": F.coalesce(f"{struct_col}.numvotes", F.lit(0)),
    }


def _compute_deltas(changes: DataFrame) -> DataFrame:
    previous = _season_contributions("was")
    current = _season_contributions("now")
    return changes.select(
        *SEASON_KEYS,
        *((current[name] - previous[name]).alias(name) for name in current),
    )


def _aggregate_season_totals(contributions: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in contributions.columns
        if name not in SEASON_KEYS
    ]
    derived_columns = {
        "avg_rating": mean_from_tenths(F.col("tenths"), F.col("rated")),
        "total_votes": F.when(F.col("voted") > 0, F.col("votes")),
    }
    totals = contributions.groupBy(*SEASON_KEYS).agg(*sums)
    return totals.filter(F.col("episode_count") > 0).withColumns(derived_columns)
