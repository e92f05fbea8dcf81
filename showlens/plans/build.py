"""Build the eight warehouse tables from the dumps, skipping those that are already built.

title_basics -> series -> episodes -> ratings -> facts -> rolling
                             '-> directors, writers -> people
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.concurrency import run_concurrently
from showlens.operators import selection
from showlens.operators.credits import listed_credits
from showlens.operators.details import EpisodeDetails
from showlens.operators.facts import (
    SERIES_KEYS,
    as_ratings,
    episode_facts,
    laid_out,
    add_series_id,
)
from showlens.operators.groups import union_by_name
from showlens.operators.ordered import assign_slices_from_files
from showlens.operators.timeline import compute_rolling_average
from showlens.sources.catalog import Source
from showlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLES = (
    "series",
    "episodes",
    "ratings",
    "directors",
    "writers",
    "people",
    "facts",
    "rolling",
)
# Tables derived from a single shared join when none of them has been built yet.
JOINED_TABLES = ("ratings", "directors", "writers", "facts")


class WarehouseBuild:
    """A single warehouse build run. Tables and their dependencies are built and written on demand.

    A completed table is reused without reading its dump, even if the dumps or requests have since
    changed; ``rebuild`` starts a new version of every table instead. An interrupted build or
    rebuild is resumed by the next run. Without ``requests``, the whole catalog is built.
    """

    def __init__(
        self,
        dumps: Source,
        warehouse: Warehouse,
        requests: DataFrame | None = None,
        rebuild: bool = False,
    ):
        self._dumps = dumps
        self._warehouse = warehouse
        self._requests = requests
        latest_version = max(warehouse.table(name).version for name in TABLES)
        self._version = latest_version + 1 if rebuild else max(latest_version, 0)
        self._tables: dict[str, DataFrame] = {}
        self._details: EpisodeDetails | None = None
        # Outcome of each table processed so far in this run: "kept" or "built".
        self.outcomes: dict[str, str] = {}

    def series(self) -> DataFrame:
        def build_series() -> DataFrame:
            titles = self._dumps.title_basics
            if self._requests is None:
                return selection.get_series_with_episodes(titles, self.episodes())
            return selection.get_requested_series(titles, self._requests)

        return self._table("series", build_series)

    def episodes(self) -> DataFrame:
        def build_episodes() -> DataFrame:
            episodes = self._dumps.title_episode
            if self._requests is None:
                return episodes
            return selection.get_requested_episodes(
                episodes, self.series(), self._requests
            )

        return self._table("episodes", build_episodes)

    def ratings(self) -> DataFrame:
        def build_ratings() -> DataFrame:
            if self._details:
                return self._details.ratings().drop(*SERIES_KEYS)
            return selection.filter_to_episodes(
                self._dumps.title_ratings, self.episodes()
            )

        return self._table("ratings", build_ratings)

    def crew(self) -> DataFrame:
        """Return the episodes' crew rows. Both roles share one scan of the dump, even across restarts."""
        if self._details:
            return self._details.crew().drop(*SERIES_KEYS)
        return self._warehouse.table("episode_crew").ensure(
            lambda: selection.filter_to_episodes(
                self._dumps.title_crew, self.episodes()
            ),
            self._version,
        )

    def directors(self) -> DataFrame:
        return self._table(
            "directors", lambda: listed_credits(self.crew(), ["director"])
        )

    def writers(self) -> DataFrame:
        return self._table("writers", lambda: listed_credits(self.crew(), ["writer"]))

    def credits(self) -> DataFrame:
        """Return the union of the directors and writers tables."""
        return self.directors().unionByName(self.writers())

    def people(self) -> DataFrame:
        return self._table(
            "people",
            lambda: selection.get_credited_people(
                self._dumps.name_basics, self.credits()
            ),
        )

    def facts(self) -> DataFrame:
        def build_facts() -> DataFrame:
            if self._details:
                return self._details.facts()
            return episode_facts(self.episodes(), self.ratings())

        return self._table("facts", lambda: laid_out(build_facts()))

    def rolling(self) -> DataFrame:
        def build_rolling() -> DataFrame:
            facts = self.facts()
            # The sort order is only known for files written by this run.
            is_ordered = self.outcomes["facts"] == "built"
            return compute_rolling_average(
                assign_slices_from_files(facts) if is_ordered else facts
            )

        return self._table("rolling", build_rolling)

    def series_of_ratings(self) -> DataFrame:
        """Return the ``series_id`` of each row in the ratings table."""
        if self._details:
            return self._details.ratings().select(*SERIES_KEYS)
        return add_series_id(as_ratings(self.ratings()), self.episodes()).select(
            *SERIES_KEYS
        )

    def series_credits(self) -> DataFrame:
        """Return the credits with their ``series_id``."""
        if self._details:
            return listed_credits(self._details.crew())
        return add_series_id(self.credits(), self.episodes())

    def credits_to_rate(self) -> DataFrame:
        """Return the credits for ``compute_person_ratings``, with precomputed fact sums if available."""
        return self._details.rated_credits() if self._details else self.credits()

    def all_tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, building the branches downstream of episodes concurrently."""
        episodes, dumps = self.episodes(), self._dumps
        if not any(map(self._is_finished, JOINED_TABLES)):
            self._details = EpisodeDetails.of(
                episodes, dumps.title_ratings, dumps.title_crew
            )
        run_concurrently(
            self._warehouse.spark,
            self.series,
            lambda: (self.ratings(), self.facts(), self.rolling()),
            lambda: (self.credits(), self.people()),
        )
        return {name: self._tables[name] for name in TABLES}

    def report(self) -> DataFrame:
        """Complete the build and return each table's ``outcome`` and stored ``row_count``."""
        return union_by_name(
            [
                df.agg(
                    F.lit(name).alias("table_name"),
                    F.lit(self.outcomes[name]).alias("outcome"),
                    F.count("*").alias("row_count"),
                )
                for name, df in self.all_tables().items()
            ]
        )

    def _is_finished(self, name: str) -> bool:
        return self._warehouse.table(name).version >= self._version

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._tables:
            outcome = "kept" if self._is_finished(name) else "built"
            self._tables[name] = self._warehouse.table(name).ensure(
                build, self._version
            )
            self.outcomes[name] = outcome
            log.info("%s table %s", outcome, name)
        return self._tables[name]
