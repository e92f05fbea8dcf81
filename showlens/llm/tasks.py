"""Helpers for running vectorised Python on the executors with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 1024 * 1024
MAX_CHUNK_ROWS = 4096


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string or binary array into row slices of roughly ``chunk_bytes`` bytes each."""
    row_sizes = np.maximum(
        pc.binary_length(values).fill_null(0).to_numpy(), chunk_bytes // MAX_CHUNK_ROWS
    )
    chunk_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def map_chunks(
    column: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to a string or binary column in chunks. Other columns stay in the JVM."""

    def apply_kernel(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[chunk]) for chunk in iter_chunks(batch, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(column)


class WorkerSingleton:
    """An object built lazily once per Python worker and reused, with its caches, across tasks.

    ``source`` is broadcast, so its size must not grow with the data (e.g. a vocabulary).
    """

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]
