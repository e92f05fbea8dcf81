"""Join episodes to their ratings and crew, shuffling each of the three dumps only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showlens.operators.credits import ROLE_COLUMNS, explode_roles
from showlens.operators.facts import FACT_COLUMNS, SERIES_KEYS, as_episodes, as_ratings
from showlens.operators.groups import union_by_name
from showlens.operators.people import rating_sums
from showlens.operators.skew import HotKeys
from showlens.sources.scratch import COMPACT_WRITE_OPTIONS, materialize


@dataclass(frozen=True)
class EpisodeDetails:
    """A materialized join from which several tables are derived by filtering instead of rejoining.

    Each episode row is joined to all its rating rows, and only the first such pair per episode and
    series is joined to the crew rows. ``first_episode``, ``first_rating`` and ``first_crew`` flag
    a title's first row in each dump, and are null if it has none. This preserves input duplicates.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls, title_episode: DataFrame, title_ratings: DataFrame, title_crew: DataFrame
    ) -> EpisodeDetails | None:
        """Build the join, or return ``None`` if a hot title key needs separate joins to split it."""
        crew = title_crew.withColumnRenamed("tconst", "episode_id")
        dumps = as_episodes(title_episode), as_ratings(title_ratings), crew
        if HotKeys.estimated(union_by_name(dumps), ["episode_id"]).pieces:
            return None
        episodes, ratings, crew = map(
            _flag_first_row, dumps, ("episode", "rating", "crew")
        )
        window = Window.partitionBy("episode_id", *SERIES_KEYS).orderBy(
            F.desc("first_episode")
        )
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            name: total.over(unbounded_window)
            for name, total in rating_sums("first_rating").items()
        }
        episode_ratings = episodes.join(ratings, "episode_id", "left").withColumns(
            {**sums, "leads": F.row_number().over(window) == 1}
        )
        join_condition = (F.col("episode_id") == F.col("tconst")) & F.col("leads")
        joined = episode_ratings.join(
            crew.withColumnRenamed("episode_id", "tconst"), join_condition, "left"
        )
        return cls(
            materialize(
                joined.drop("tconst", "leads"), "details", **COMPACT_WRITE_OPTIONS
            )
        )

    def facts(self) -> DataFrame:
        return self._rated().select(*FACT_COLUMNS)

    def ratings(self) -> DataFrame:
        """Return the episodes' rows from the rating dump, with ``series_id`` added."""
        df = (
            self._rated()
            .filter("first_episode")
            .select("episode_id", "rating", "votes", *SERIES_KEYS)
        )
        return df.toDF("tconst", "averagerating", "numvotes", *SERIES_KEYS)

    def crew(self) -> DataFrame:
        """Return the episodes' rows from the crew dump, with ``series_id`` added."""
        df = self.rows.filter(F.col("first_episode") & F.isnotnull("first_crew"))
        return df.select(
            F.col("episode_id").alias("tconst"), *ROLE_COLUMNS.values(), *SERIES_KEYS
        )

    def rated_credits(self) -> DataFrame:
        """Return each listed credit that has fact rows in a series, with their ``rating_sums``."""
        df = self.rows.filter(F.col("credits") > 0)
        return explode_roles(
            df.select(*SERIES_KEYS, *rating_sums(), *ROLE_COLUMNS.values())
        )

    def _rated(self) -> DataFrame:
        return self.rows.filter(
            F.isnotnull("first_rating") & F.ifnull("first_crew", F.lit(True))
        )


def _flag_first_row(dump: DataFrame, name: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("episode_id").orderBy("episode_id")
    )
    return dump.dropna(subset="episode_id").withColumn(f"first_{name}", row_number == 1)
