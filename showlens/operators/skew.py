"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.sources.scratch import materialize

SALT_COLUMN = "_salt"
# The target salt bucket size is a quarter of a partition's rows, but at least MIN_PIECE_ROWS.
SALT_BUCKETS_PER_PARTITION = 4
MIN_PIECE_ROWS = 20_000
# Expected number of sampled rows for a salt bucket of the minimum size.
SAMPLES_PER_SALT_BUCKET = 40


def materialize_if_joined(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame if its plan has multiple sources, to avoid recomputing joins."""
    source_count = df._jdf.queryExecution().analyzed().collectLeaves().size()
    return df if source_count == 1 else materialize(df, "joined")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. ``pieces`` maps each key hash to its salt bucket count.

    There are at most ``SALT_BUCKETS_PER_PARTITION`` hot keys per shuffle partition. They only
    affect partitioning, so an inaccurate estimate cannot change a result.
    """

    keys: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def estimated(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate hot keys from a sample, at the cost of one scan of the key columns."""
        sample = df.select(*keys).sample(
            SAMPLES_PER_SALT_BUCKET / MIN_PIECE_ROWS, seed=0
        )
        num_buckets = get_shuffle_partitions(df) * SALT_BUCKETS_PER_PARTITION
        # The rollup's grand total sorts first. At most ``num_buckets`` keys can exceed the bucket size.
        counts = (
            sample.rollup(_hash_keys(keys).alias("key"))
            .count()
            .orderBy(F.desc("count"), "key")
        )
        top_counts = dict(counts.take(num_buckets + 1))
        bucket_size = max(
            top_counts.pop(None, 0) / num_buckets, SAMPLES_PER_SALT_BUCKET
        )
        buckets_by_key = {
            key: ceil(n / bucket_size)
            for key, n in top_counts.items()
            if n > bucket_size
        }
        return cls(keys, buckets_by_key)

    def named(self, *keys: str) -> HotKeys:
        """Return the same estimate for a table with different key column names."""
        return HotKeys(keys, self.pieces)

    @property
    def join_keys(self) -> list[str]:
        """Join keys for the salted and replicated sides. Includes the salt only if there are hot keys."""
        return [*self.keys, SALT_COLUMN] if self.pieces else list(self.keys)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values, deterministically across task retries."""
        hash_columns = [name for name in df.columns if name not in self.keys][:1]
        row_hash = F.xxhash64(F.spark_partition_id(), *hash_columns)
        return self._salted(df, F.pmod(row_hash, _salt_bucket_count()))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._salted(
            df, F.explode(F.sequence(F.lit(0), _salt_bucket_count() - 1))
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self.pieces:
            return df
        entries = F.arrays_zip(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        hot_keys_df = (
            df.sparkSession.range(0, 1, 1, 1)
            .select(F.inline(entries))
            .toDF("_hot", "_pieces")
        )
        # Safe to broadcast: at most SALT_BUCKETS_PER_PARTITION rows per shuffle partition.
        joined = df.join(
            F.broadcast(hot_keys_df), _hash_keys(self.keys) == F.col("_hot"), "left"
        )
        return joined.withColumn(SALT_COLUMN, salt).drop("_hot", "_pieces")


def _salt_bucket_count() -> Column:
    return F.coalesce("_pieces", F.lit(1)).cast("long")


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys as strings so both sides of a join agree, even if one is int and the other bigint."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
