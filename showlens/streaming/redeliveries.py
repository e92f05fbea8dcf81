"""Deduplicate redelivered rows, even when the stream is heavily skewed toward one key."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a streaming or batch DataFrame by key. Rows sharing a key must be identical."""
    return deduplicate_within_batches(df, key).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by key, without a shuffle or streaming state.

    On a stream, Spark drops duplicates only after the shuffle, so without this step all duplicates
    of a row would go to the single task that holds the state for its key.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
