"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only built-in functions.

A bucket holds the documents whose hashes share a prefix. Only oversized buckets split, on the next
hash bit, so shard assignments are stable as a corpus grows unless a document's own bucket splits.

A bucket's ID is a leading 1 bit followed by its prefix: the root is 1, and b splits into 2b and
2b + 1. The directory maps every prefix of a fixed length to its bucket. Buckets that must split
beyond that length get an additional directory, which avoids repeatedly doubling the first.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showlens.llm.tables import pack_row, unpack_row
from showlens.operators.groups import null_safe_join, salted_join
from showlens.operators.ordered import with_window_measures, row_number
from showlens.operators.skew import HotKeys
from showlens.sources.scratch import materialize

MAX_SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 62
# Extra prefix bits per directory, beyond what evenly sized buckets would need.
SPARE_BITS = 3


def assign_shards(
    documents: DataFrame, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Add a ``shard`` column such that no shard exceeds ``max_shard_bytes`` of UTF-8 text.

    Also adds n_bytes, bucket, the bucket's depth, and page. Documents are hashed by doc_id, or by
    text if doc_id is null. Rows with the same ID cannot be split by hash; if together they exceed
    the limit, their bucket overflows into multiple pages, each a separate shard. A shard can exceed
    the limit only if it holds a single oversized document.

    Null text counts as 0 bytes. All rows are preserved, and an empty input returns an empty result.
    """
    if max_shard_bytes < 1:
        raise ValueError("max_shard_bytes must be positive")
    doc_hash = F.xxhash64(
        F.col("doc_id").cast("long"), F.when(F.isnull("doc_id"), F.col("text"))
    )
    df = documents.select(
        F.shiftrightunsigned(doc_hash, 64 - HASH_BITS)
        .bitwiseOR(1 << HASH_BITS)
        .alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        pack_row(),
    )
    pending = materialize(df.select("hash", "n_bytes"), "sizes")
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0

    df = df.withColumn("home", F.lit(None))
    has_overflow = False
    resolved_depth = 0
    depth = math.ceil(total_bytes / max_shard_bytes).bit_length()
    while resolved_depth == 0 or not pending.isEmpty():
        depth = min(depth + SPARE_BITS, HASH_BITS)
        prefix = F.shiftright("hash", HASH_BITS - depth)
        pending = pending.withColumn("prefix", prefix)
        directory = _build_bucket_directory(
            pending, range(resolved_depth, depth + 1), max_shard_bytes
        )
        hot_keys = HotKeys.estimated(pending, ["prefix"])
        # The directory is materialized, so Spark knows its size and broadcasts it only if small.
        df = null_safe_join(
            df.withColumn("prefix", prefix), directory, hot_keys, "left"
        )
        df = df.withColumn("home", F.coalesce("home", "entry")).drop("entry")
        has_overflow |= not directory.filter(
            F.col("entry.rows_per_page").isNotNull()
        ).isEmpty()
        pending = materialize(
            null_safe_join(pending, directory, hot_keys, "left_anti"), "sizes"
        )
        resolved_depth = depth

    paged = (
        _assign_overflow_pages(df)
        if has_overflow
        else df.withColumn("page", F.lit(0).cast("long"))
    )
    return unpack_row(
        paged,
        n_bytes=F.col("n_bytes"),
        bucket=F.col("home.bucket"),
        depth=F.col("home.depth"),
        page=F.col("page"),
        shard=F.concat_ws("-", "home.bucket", "page"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as one Parquet file per shard."""
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)


def _build_bucket_directory(
    sizes_df: DataFrame, depths: range, max_bytes: int
) -> DataFrame:
    """Map each prefix to an ``entry``: its shallowest ancestor bucket that fits or cannot split."""
    prefix_stats = sizes_df.groupBy("prefix").agg(
        *_bucket_aggregates("n_bytes", "n_bytes", "hash", "hash", F.lit(1))
    )
    ancestors = (
        materialize(prefix_stats, "cells")
        .withColumn("depth", F.explode(F.lit(list(depths))))
        .withColumn("bucket", F.expr(f"shiftright(prefix, {depths[-1]} - depth)"))
    )
    bucket_stats = ancestors.groupBy("bucket").agg(
        *_bucket_aggregates("bytes", "largest", "low", "high", "rows")
    )
    is_oversized = F.col("bytes") > max_bytes
    rows_per_page = F.greatest(
        F.floor(F.try_divide(F.lit(max_bytes), "largest")), F.lit(1)
    )
    terminal_buckets = bucket_stats.filter(
        ~is_oversized | (F.col("low") == F.col("high"))
    ).select(
        "bucket",
        F.when(is_oversized & (F.col("rows") > 1), rows_per_page).alias(
            "rows_per_page"
        ),
    )
    candidates = salted_join(
        ancestors.select("prefix", "depth", "bucket"), terminal_buckets, ["bucket"]
    )
    shallowest = F.min(F.struct("depth", "bucket", "rows_per_page")).alias("entry")
    return materialize(candidates.groupBy("prefix").agg(shallowest), "directory")


def _bucket_aggregates(
    size: str, max_size: str, min_hash: str, max_hash: str, row_count: Column | str
) -> list[Column]:
    return [
        F.sum(size).alias("bytes"),
        F.max(max_size).alias("largest"),
        F.min(min_hash).alias("low"),
        F.max(max_hash).alias("high"),
        F.sum(row_count).alias("rows"),
    ]


def _assign_overflow_pages(df: DataFrame) -> DataFrame:
    """Assign pages to rows in overflowing buckets without sending a whole bucket to one task."""
    is_overflow = F.col("home.rows_per_page").isNotNull()
    numbered = with_window_measures(
        df.filter(is_overflow), ["hash"], ["n_bytes"], place=row_number()
    )
    paged = numbered.withColumn(
        "page", F.expr("(place - 1) div home.rows_per_page")
    ).drop("place")
    return df.filter(~is_overflow).withColumn("page", F.lit(0)).unionByName(paged)
