"""Rank series by the change in their episodes' vote counts over sliding seven-day windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from showlens.functions.periods import DAY, period_number, period_start
from showlens.operators.facts import add_series_id
from showlens.operators.groups import semi_join, top_n_per_group
from showlens.operators.readings import get_valid_readings
from showlens.sources.warehouse import Warehouse
from showlens.streaming.job import StreamJob

TABLE = "trending_series"
DAILY_LOG_TABLE = "daily_vote_ranges"
DAYS_PER_WEEK = 7


class TrendingSeries(StreamJob):
    """Maintains the top series for each seven-day window starting at midnight UTC.

    Each micro-batch is aggregated to the minimum and maximum vote count per episode and day, which
    redeliveries cannot change. Only the windows that contain the batch's days are re-ranked.
    """

    def __init__(
        self,
        readings: DataFrame,
        title_episode: DataFrame,
        warehouse: Warehouse,
        count: int = 10,
    ):
        super().__init__(warehouse)
        self._readings = readings
        self._title_episode = title_episode
        self._count = count
        self._ranking = warehouse.table(TABLE)
        self._days = warehouse.log(
            DAILY_LOG_TABLE, fold=lambda df: df.orderBy("day", "episode_id")
        )

    def result(self) -> DataFrame:
        if self._ranking.exists():
            return self._ranking.read()
        return self._rank(self._daily_ranges(self._no_rows(self._readings)), [])

    def _writers(self) -> list[DataStreamWriter]:
        return [self._to_batches(self._readings, TABLE, self._apply_batch)]

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_ranges = self._days.append(self._daily_ranges(batch_df), batch_id)
        self._ranking.ensure(lambda: self._revised(new_ranges), batch_id)

    def _daily_ranges(self, readings: DataFrame) -> DataFrame:
        ranges = (
            get_valid_readings(readings)
            .dropna(subset="numvotes")
            .withColumn("day", period_number("observed_at", DAY))
            .groupBy(F.col("tconst").alias("episode_id"), "day")
            .agg(F.min("numvotes").alias("least"), F.max("numvotes").alias("greatest"))
        )
        return add_series_id(
            ranges, semi_join(self._title_episode, "tconst", readings, "tconst")
        )

    def _revised(self, new_ranges: DataFrame) -> DataFrame:
        # Collects only one value per calendar day. Literals allow predicate pushdown on the log.
        days = [row.day for row in new_ranges.select("day").distinct().collect()]
        weeks = sorted(
            {day - offset for day in days for offset in range(DAYS_PER_WEEK)}
        )
        covered_days = sorted(
            {week + offset for week in weeks for offset in range(DAYS_PER_WEEK)}
        )
        ranked = self._rank(
            self._days.read().filter(F.col("day").isin(covered_days)), weeks
        )
        if not self._ranking.exists():
            return ranked
        unchanged = self._ranking.read().filter(
            ~period_number("week_start", DAY).isin(weeks)
        )
        return unchanged.unionByName(ranked)

    def _rank(self, daily_ranges: DataFrame, weeks: list[int]) -> DataFrame:
        """Return the top series for each window whose start day is in ``weeks``."""
        day = F.col("day")
        vote_movement = (
            daily_ranges.withColumn(
                "week", F.explode(F.sequence(day - (DAYS_PER_WEEK - 1), day))
            )
            .filter(F.col("week").isin(weeks))
            .groupBy("week", "series_id", "episode_id")
            .agg((F.max("greatest") - F.min("least")).alias("movement"))
            .groupBy("week", "series_id")
            .agg(
                F.sum("movement").alias("vote_movement"),
                F.count("*").alias("episode_count"),
            )
        )
        top_series = top_n_per_group(
            vote_movement, ["week"], [F.desc("vote_movement"), "series_id"], self._count
        )
        week_start = period_start(F.col("week"), DAY).alias("week_start")
        return top_series.select(
            week_start, "place", "series_id", "vote_movement", "episode_count"
        )
