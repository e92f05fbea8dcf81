"""Shared checkpointing, sink and startup logic for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from showlens.sources.scratch import scratch_scope
from showlens.sources.warehouse import Warehouse

# State is never evicted, so keep it off the JVM heap. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs whose streaming queries store tables and checkpoints in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    @abstractmethod
    def _writers(self) -> list[DataStreamWriter]:
        """Return the stream writers to start, fully configured except for the trigger."""

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Run in the background, with a trigger such as ``processingTime="1 minute"``."""
        queries = []
        with _use_state_store_defaults(
            self._warehouse.spark
        ), ExitStack() as on_failure:
            for writer in self._writers():
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _to_files(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends Parquet through Spark's exactly-once file sink."""
        path = (self._warehouse.folder / name).path
        return (
            self._checkpointed(stream_df, name).format("parquet").option("path", path)
        )

    def _read_files(self, stream_df: DataFrame, name: str) -> DataFrame:
        """Read the rows that the ``_to_files`` sink has committed for this stream."""
        path = (self._warehouse.folder / name).path
        return self._warehouse.spark.read.schema(stream_df.schema).parquet(path)

    def _to_batches(
        self,
        stream_df: DataFrame,
        name: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Return a ``foreachBatch`` writer. A restart may replay the last micro-batch."""
        return self._checkpointed(stream_df, name).foreachBatch(
            scratch_scope()(batch_fn)
        )

    def _no_rows(self, stream_df: DataFrame) -> DataFrame:
        """Return an empty DataFrame with the stream's schema, for use before the first batch."""
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream_df.schema
        ]
        return self._warehouse.spark.range(0).select(*columns)

    def _checkpointed(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_dir = self._warehouse.folder / "checkpoints" / name
        return stream_df.writeStream.option("checkpointLocation", checkpoint_dir.path)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults that the session does not override.

    A query copies the session config when it starts, so they can safely be unset afterwards.
    """
    with _SETTINGS_LOCK, ExitStack() as restore:
        for key, value in STATE_STORE_DEFAULTS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                restore.callback(spark.conf.unset, key)
        yield
