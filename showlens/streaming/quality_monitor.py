"""Hourly monitoring of the rating feed for invalid values, redeliveries and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from showlens.functions.periods import HOUR, gap_exceeds, period_number, period_start
from showlens.functions.rules import (
    is_rating_out_of_range,
    has_invalid_votes,
    has_low_votes,
)
from showlens.operators.groups import union_by_name
from showlens.sources.warehouse import Warehouse
from showlens.streaming.job import StreamJob
from showlens.streaming.redeliveries import deduplicate_by_key

TABLE = "feed_quality"


class QualityMonitor(StreamJob):
    """Maintains quality metrics per UTC event-time hour, in a table small enough to overwrite."""

    def __init__(
        self, readings: DataFrame, warehouse: Warehouse, late_after: int = HOUR
    ):
        super().__init__(warehouse)
        self._hours = compute_hourly_quality(readings, late_after)
        self._table = warehouse.table(TABLE)

    def result(self) -> DataFrame:
        return (
            self._table.read() if self._table.exists() else self._no_rows(self._hours)
        )

    def _writers(self) -> list[DataStreamWriter]:
        return [
            self._to_batches(self._hours, TABLE, self._store).outputMode("complete")
        ]

    def _store(self, hourly_metrics: DataFrame, batch_id: int) -> None:
        # Write replayed batches too: Spark only commits a batch's state as its rows are consumed.
        self._table.replace(hourly_metrics)


def compute_hourly_quality(readings: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Compute hourly data quality counts for a streaming or batch DataFrame.

    All counts except ``redeliveries`` are based on deduplicated readings.
    """
    checks = {
        "bad_ratings": is_rating_out_of_range("averagerating"),
        "bad_votes": has_invalid_votes("numvotes"),
        "low_votes": has_low_votes("numvotes"),
        "late_readings": gap_exceeds("observed_at", "received_at", late_after),
    }
    hour = period_start(period_number("observed_at", HOUR), HOUR).alias("hour_start")
    flagged = readings.withColumns(checks).select(hour, "update_id", *checks)
    # Each delivery adds a row with a null ID, and each distinct reading adds one with its ID.
    events = union_by_name(
        [deduplicate_by_key(flagged, "update_id"), readings.select(hour)]
    )
    return events.groupBy("hour_start").agg(
        F.count("update_id").alias("readings"),
        (F.count_if(F.isnull("update_id")) - F.count("update_id")).alias(
            "redeliveries"
        ),
        *(F.count_if(name).alias(name) for name in checks),
    )
