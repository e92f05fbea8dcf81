"""Alerts for episodes whose rating changes sharply between consecutive readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from showlens.concurrency import run_concurrently
from showlens.operators.facts import distinct_episodes
from showlens.operators.groups import salted_join, latest_per_key, union_by_name
from showlens.operators.ordered import with_window_measures, lag
from showlens.operators.readings import get_distinct_ratings, is_swing
from showlens.sources.keyed import KeyedTable
from showlens.sources.scratch import materialize
from showlens.sources.warehouse import Warehouse
from showlens.streaming.job import StreamJob

TABLE = "swing_alerts"
HISTORY_TABLE = "swing_readings"
LATEST_TABLE = "swing_latest_readings"

# Sort key for readings. Event time is stored as an integer so that Parquet can skip row groups.
_ORDER_COLUMNS = ("micros", "update_id")
_READING_COLUMNS = ("tconst", "series_id", *_ORDER_COLUMNS, "rating")


class RatingSwings(StreamJob):
    """Incrementally maintains an alerts table that always matches a full recomputation.

    An in-order reading is compared with its episode's latest reading, without scanning history.
    A late reading falls between two others, and may add, update or retract an alert. To handle
    this, the history table stores each reading with the previous rating, and is scanned from the
    late reading onwards. Each micro-batch upserts only the readings and alerts that it changes.

    The episodes are stored as part 0 when the job first starts; batch n is part n + 1.
    """

    def __init__(
        self,
        readings: DataFrame,
        title_episode: DataFrame,
        warehouse: Warehouse,
        min_change: float = 0.5,
    ):
        super().__init__(warehouse)
        self._readings = readings
        self._title_episode = title_episode
        self._min_change = min_change
        self._alerts = KeyedTable(warehouse, TABLE, ["tconst", *_ORDER_COLUMNS])
        self._history = KeyedTable(
            warehouse, HISTORY_TABLE, ["tconst", *_ORDER_COLUMNS]
        )
        self._latest = KeyedTable(warehouse, LATEST_TABLE, ["tconst"])

    def result(self) -> DataFrame:
        if self._alerts.exists():
            alerts = self._alerts.read().filter("raised")
        else:
            alerts = (
                self._unread_episodes()
                .limit(0)
                .withColumn("prev_rating", F.col("rating"))
            )
        return alerts.select(
            "update_id",
            "series_id",
            F.col("tconst").alias("episode_id"),
            F.timestamp_micros("micros").alias("observed_at"),
            "prev_rating",
            "rating",
        )

    def _writers(self) -> list[DataStreamWriter]:
        self._latest.ensure(self._unread_episodes)
        return [self._to_batches(self._readings, TABLE, self._apply_batch)]

    def _unread_episodes(self) -> DataFrame:
        episodes = distinct_episodes(self._title_episode).withColumnRenamed(
            "episode_id", "tconst"
        )
        return union_by_name(
            [episodes, _extract_ratings(self._no_rows(self._readings))]
        ).select(*_READING_COLUMNS)

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        part_number = batch_id + 1
        incoming = materialize(_extract_ratings(batch_df), "arrived")
        latest = materialize(
            self._latest.look_up(incoming, before=part_number), "latest"
        )
        enriched = salted_join(
            incoming, latest.select("tconst", "series_id"), ["tconst"]
        )
        stored = self._known_readings(incoming, latest, part_number).withColumn(
            "known", F.lit(True)
        )
        readings = (
            union_by_name([enriched, stored])
            .groupBy(*_READING_COLUMNS)
            .agg(
                F.max("known").alias("known"), F.max("prev_rating").alias("prev_before")
            )
        )
        lagged = with_window_measures(
            readings, ["tconst"], _ORDER_COLUMNS, prev_rating=lag("rating")
        )
        # If an episode's first row here is already stored, it only supplies the next row's lag.
        prev_changed = F.isnotnull("prev_rating") & ~F.col("prev_rating").eqNullSafe(
            F.col("prev_before")
        )
        changed = materialize(
            lagged.filter(F.isnull("known") | prev_changed), "changed"
        )

        is_alert, was_alert = (
            is_swing(name, self._min_change) for name in ("prev_rating", "prev_before")
        )
        alerts = changed.filter(is_alert | was_alert).select(
            *_READING_COLUMNS, "prev_rating", is_alert.alias("raised")
        )
        updated_latest = latest_per_key(
            latest.unionByName(enriched), ["tconst"], _ORDER_COLUMNS
        )
        run_concurrently(
            self._warehouse.spark,
            lambda: self._history.write(
                changed.select(*_READING_COLUMNS, "prev_rating"), part_number
            ),
            lambda: self._latest.write(updated_latest, part_number),
            lambda: self._alerts.write(alerts, part_number),
        )

    def _known_readings(
        self, incoming: DataFrame, latest: DataFrame, part_number: int
    ) -> DataFrame:
        """Return each episode's stored readings, starting just before its earliest incoming one."""
        sort_key = F.struct(*_ORDER_COLUMNS)
        earliest_incoming = incoming.groupBy("tconst").agg(
            F.min(sort_key).alias("reopened")
        )
        latest_readings = latest.dropna(subset="update_id").join(
            earliest_incoming, "tconst"
        )
        null_prev_rating = F.lit(None).cast("double").alias("prev_rating")
        in_order = latest_readings.filter(sort_key < F.col("reopened")).select(
            *_READING_COLUMNS, null_prev_rating
        )
        late = latest_readings.filter(sort_key >= F.col("reopened")).select(
            "tconst", "reopened"
        )
        min_micros = late.agg(F.min("reopened.micros")).first()[0]
        if min_micros is None:
            return in_order

        history = self._history.look_up(
            late, before=part_number, where=F.col("micros") >= min_micros
        )
        history = materialize(history, "recent")
        affected = salted_join(history, late, ["tconst"]).filter(
            sort_key >= F.col("reopened")
        )
        # The reading preceding the affected rows has only a rating. Its null timestamp sorts first.
        predecessors = affected.groupBy("tconst").agg(
            F.min_by("prev_rating", sort_key).alias("rating")
        )
        return union_by_name([in_order, affected.drop("reopened"), predecessors])


def _extract_ratings(readings: DataFrame) -> DataFrame:
    ratings = get_distinct_ratings(readings).withColumn(
        "micros", F.unix_micros("observed_at")
    )
    return ratings.drop("observed_at")
