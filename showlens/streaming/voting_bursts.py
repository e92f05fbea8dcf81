"""Sessionize each title's readings into bursts of voting activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from showlens.functions.periods import MINUTE, gap_exceeds, period_number
from showlens.operators.groups import latest_per_key
from showlens.operators.readings import get_valid_readings
from showlens.sources.warehouse import Warehouse
from showlens.streaming.job import StreamJob
from showlens.streaming.redeliveries import deduplicate_by_key

TABLE = "voting_slots"


class VotingBursts(StreamJob):
    """Groups readings into bursts that end after more than ``gap`` seconds of inactivity.

    The stream aggregates readings per title and slot (a tumbling window of ``gap`` seconds, too
    short to span two bursts) and logs the slots that each micro-batch updates. ``result`` merges
    adjacent slots, so a late reading can still connect two bursts. A session window without a
    watermark would instead rewrite every historical burst in each batch.
    """

    def __init__(
        self, readings: DataFrame, warehouse: Warehouse, gap: int = 30 * MINUTE
    ):
        super().__init__(warehouse)
        self._log = warehouse.log(TABLE, fold=_current)
        self._gap = gap
        self._slots = (
            deduplicate_by_key(get_valid_readings(readings), "update_id")
            .groupBy("tconst", period_number("observed_at", gap).alias("slot"))
            .agg(
                F.min("observed_at").alias("first_at"),
                F.max("observed_at").alias("last_at"),
                F.count("*").alias("readings"),
                F.min("numvotes").alias("min_votes"),
                F.max("numvotes").alias("max_votes"),
                F.min("averagerating").alias("min_rating"),
                F.max("averagerating").alias("max_rating"),
            )
        )

    def result(self) -> DataFrame:
        """Return one row per title and burst.

        Each window partition has at most one row per slot, so the time range bounds its size.
        """
        slots = (
            _current(self._log.read())
            if self._log.exists()
            else self._no_rows(self._slots)
        )
        title_window = Window.partitionBy("tconst").orderBy("slot")
        is_new_burst = gap_exceeds(
            F.lag("last_at").over(title_window), "first_at", self._gap
        )
        return (
            slots.withColumn("after_silence", is_new_burst)
            .withColumn("burst", F.count_if("after_silence").over(title_window))
            .groupBy("tconst", "burst")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("readings").alias("readings"),
                (F.max("max_votes") - F.min("min_votes")).alias("vote_range"),
                F.min("min_rating").alias("min_rating"),
                F.max("max_rating").alias("max_rating"),
            )
            .drop("burst")
        )

    def _writers(self) -> list[DataStreamWriter]:
        return [self._to_batches(self._slots, TABLE, self._store).outputMode("update")]

    def _store(self, changed_slots: DataFrame, batch_id: int) -> None:
        # Write replayed batches too: Spark only commits a batch's state as its rows are consumed.
        self._log.append(changed_slots)


def _current(logged_slots: DataFrame) -> DataFrame:
    """Return the latest entry per title and slot. Reading counts only grow, so use the highest."""
    return latest_per_key(logged_slots, ["tconst", "slot"], ["readings"])
