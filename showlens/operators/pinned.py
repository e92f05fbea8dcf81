"""Caching for the static side of an iterative join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from showlens.operators.skew import SALT_COLUMN, HotKeys, get_shuffle_partitions

MIN_ROWS_PER_PARTITION = 50_000


class PinnedTable:
    """A context manager that salts, partitions, sorts and caches a table by its join key once.

    Each iteration then shuffles only the other side of the join. ``rows`` should be materialized:
    it is read more than once, and again to recompute cached partitions if an executor is lost.
    """

    def __init__(self, rows: DataFrame, key: str):
        num_partitions = min(
            get_shuffle_partitions(rows), 1 + rows.count() // MIN_ROWS_PER_PARTITION
        )
        self._partitions = num_partitions
        self._hot = HotKeys.estimated(rows, [key])
        self._rows = (
            self._hot.scatter(rows)
            .repartition(num_partitions, *self._hot.join_keys)
            .sortWithinPartitions(*self._hot.join_keys)
            .persist()
        )

    def __enter__(self) -> PinnedTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._rows.unpersist()

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join the cached table with ``other`` on their shared key."""
        other = self._hot.replicate(other)
        join_keys = self._hot.join_keys
        if self._partitions < get_shuffle_partitions(other):
            # Otherwise Spark would reshuffle the cached side, since it has fewer partitions.
            other = other.repartition(self._partitions, *join_keys)
        return self._rows.join(other, join_keys).drop(SALT_COLUMN)
