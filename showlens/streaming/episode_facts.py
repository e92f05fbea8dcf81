"""Build the fact table with a stream-stream join of episodes and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from showlens.operators.facts import episode_facts
from showlens.sources.warehouse import Warehouse
from showlens.streaming.job import StreamJob
from showlens.streaming.redeliveries import deduplicate_by_key

TABLE = "streamed_facts"


class EpisodeFacts(StreamJob):
    """Appends a fact row once an episode and its rating have arrived, regardless of order or delay.

    Both streams are deduplicated before the join, so join state holds one row per title per side.
    """

    def __init__(
        self, title_episode: DataFrame, title_ratings: DataFrame, warehouse: Warehouse
    ):
        super().__init__(warehouse)
        self._facts = episode_facts(
            deduplicate_by_key(title_episode, "tconst"),
            deduplicate_by_key(title_ratings, "tconst"),
        )

    def result(self) -> DataFrame:
        return self._read_files(self._facts, TABLE)

    def _writers(self) -> list[DataStreamWriter]:
        return [self._to_files(self._facts, TABLE)]
