"""Incrementally update stored tables from batches of the rating feed."""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.operators.facts import (
    EPISODE_COLUMNS,
    SERIES_KEYS,
    distinct_episodes,
    build_distinct_facts,
    deduplicate_titles,
)
from showlens.operators.groups import salted_join
from showlens.operators.readings import (
    READING_ORDER,
    get_invalid_readings,
    get_latest_readings,
    with_null_reading_order,
    get_valid_readings,
)
from showlens.operators.timeline import compute_rolling_average
from showlens.sources.keyed import KeyedTable
from showlens.sources.scratch import materialize, scratch_scope
from showlens.sources.warehouse import PART_COLUMN, StoredLog, Warehouse

_STATE_COLUMNS = (*READING_ORDER, "rating", "votes")
_COLUMN_RENAMES = {"averagerating": "rating", "numvotes": "votes"}


def build_initial_ratings(title_ratings: DataFrame) -> DataFrame:
    """Build the initial state of the table maintained by ``merge_readings`` from the ratings dump."""
    ratings = with_null_reading_order(
        deduplicate_titles(title_ratings)
    ).withColumnsRenamed(_COLUMN_RENAMES)
    return ratings.select("tconst", *_STATE_COLUMNS, F.lit("dump").alias("origin"))


def merge_readings(batch: DataFrame, table: KeyedTable, quarantine: StoredLog) -> None:
    """Upsert each title's latest valid reading if it is newer than the stored one.

    The result is independent of batch boundaries and batch order, and replaying a batch is a
    no-op. Only changed titles are written. ``origin`` records whether the title first appeared in
    the dump (``dump``, then ``updated``) or in the feed (``inserted``).
    """

    def upsert() -> None:
        latest = get_latest_readings(get_valid_readings(batch)).withColumnsRenamed(
            _COLUMN_RENAMES
        )
        latest = materialize(latest, "newest")
        order_key = F.struct(*READING_ORDER)
        stored = table.look_up(latest).select(
            "tconst", order_key.alias("applied"), "origin"
        )
        origin = F.when(F.col("origin") != "inserted", "updated").otherwise("inserted")
        updates = latest.join(stored, "tconst", "left").filter(
            F.isnull("applied") | (order_key > F.col("applied"))
        )
        changes = materialize(
            updates.select("tconst", *_STATE_COLUMNS, origin.alias("origin")), "changes"
        )
        if not changes.isEmpty():
            table.write(changes)

    with scratch_scope():
        quarantine_invalid = partial(
            quarantine.append_unseen, get_invalid_readings(batch), "update_id"
        )
        run_concurrently(batch.sparkSession, upsert, quarantine_invalid)


def split_by_arrival_time(readings: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of readings into ``num_batches`` equal arrival-time intervals, earliest first."""
    arrival_micros = F.unix_micros("received_at")
    min_micros, max_micros = readings.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return []
    interval = (max_micros - min_micros) // num_batches + 1
    bounds = [
        F.timestamp_micros(F.lit(min_micros + interval * i))
        for i in range(num_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        readings.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]


class RollingTable:
    """Rolling average table, refreshed incrementally by series.

    A refresh recomputes and writes only the series with a new rating. Their rows are appended as a
    new part, which supersedes those series' rows in all earlier parts. Each row records the reading
    that its rating came from, so late-arriving and replayed readings are handled safely.
    """

    def __init__(self, warehouse: Warehouse, title_episode: DataFrame):
        self._log = warehouse.log("current_rolling", fold=_get_current_rows)
        self._title_episode = title_episode

    def load(self, title_ratings: DataFrame) -> None:
        """Run the initial load of all series from the dump, unless the table already exists."""
        if not self._log.exists():
            facts = build_distinct_facts(self._title_episode, title_ratings)
            self._log.append(with_null_reading_order(compute_rolling_average(facts)))

    def refresh(self, readings: DataFrame) -> None:
        updates = materialize(self._rerated_episodes(readings), "rerated")
        if updates.isEmpty():
            return
        changed_series = updates.select(*SERIES_KEYS).distinct()
        stored = self._log.read()
        latest_parts = changed_series.join(
            _get_refreshed_parts(stored), "series_id", "left"
        )
        affected = salted_join(stored, latest_parts, SERIES_KEYS).filter(_is_current())
        unchanged = affected.join(updates, "episode_id", "left_anti")
        self._log.append(
            compute_rolling_average(
                updates.unionByName(unchanged.select(*updates.columns))
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows; ``refreshed`` flags series updated since the initial load."""
        current_rows = _get_current_rows(self._log.read())
        return current_rows.withColumn("refreshed", F.col(PART_COLUMN) > 0).drop(
            PART_COLUMN, *READING_ORDER
        )

    def _rerated_episodes(self, readings: DataFrame) -> DataFrame:
        """Return the episodes with a valid reading newer than the last one applied to them."""
        order_key = F.struct(*READING_ORDER)
        feed_rows = self._log.read().filter(F.col("update_id").isNotNull())
        last_applied = feed_rows.groupBy("episode_id").agg(
            F.max(order_key).alias("applied")
        )
        return (
            get_latest_readings(get_valid_readings(readings))
            .withColumnsRenamed({"tconst": "episode_id", **_COLUMN_RENAMES})
            .join(last_applied, "episode_id", "left")
            .filter(F.isnull("applied") | (order_key > F.col("applied")))
            .join(distinct_episodes(self._title_episode), "episode_id")
            .select(*EPISODE_COLUMNS, "rating", *READING_ORDER)
        )


def _get_current_rows(stored: DataFrame) -> DataFrame:
    with_latest_part = salted_join(
        stored, _get_refreshed_parts(stored), SERIES_KEYS, "left"
    )
    return with_latest_part.filter(_is_current()).drop("newest")


def _get_refreshed_parts(stored: DataFrame) -> DataFrame:
    """Return each refreshed series' latest part number as ``newest``. All other series are in part 0."""
    return (
        stored.filter(F.col(PART_COLUMN) > 0)
        .groupBy(*SERIES_KEYS)
        .agg(F.max(PART_COLUMN).alias("newest"))
    )


def _is_current() -> Column:
    return F.col(PART_COLUMN) == F.zeroifnull("newest")
