from collections import Counter

from pyspark.sql import functions as F

from showlens.llm.queries import document_shards, read_table
from showlens.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_columns_preserved,
    make_edge_case_rows,
    collect_records,
    table,
    with_conflicting_columns,
)


def assign_buckets_recursively(documents, max_bytes, bucket=1):
    """Map each document ID to its bucket, given (ID, size in bytes, hash) tuples."""
    if sum(size for _, size, _ in documents) <= max_bytes or len(documents) == 1:
        return {doc_id: bucket for doc_id, _, _ in documents}
    buckets = {}
    for bit in (0, 1):
        child_rows = [
            row for row in documents if row[2] >> (64 - bucket.bit_length()) & 1 == bit
        ]
        buckets |= assign_buckets_recursively(child_rows, max_bytes, 2 * bucket + bit)
    return buckets


def test_splits_only_oversized_buckets(spark, as_if_large):
    documents_df = table(
        spark, [(i, "é" * (400 if i % 9 == 0 else i % 20)) for i in range(400)]
    )
    hashed_rows = documents_df.select(
        "doc_id", F.octet_length("text"), F.xxhash64("doc_id")
    ).collect()
    sharded_df = assign_shards(documents_df, 1000)
    assert dict(
        sharded_df.select("doc_id", "bucket").collect()
    ) == assign_buckets_recursively(hashed_rows, 1000)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows_and_skewed_key_respect_shard_size_limit(spark):
    rows = [*make_edge_case_rows(), *[(500, "flood " * 50)] * 200]
    results = collect_records(
        assign_shards(with_conflicting_columns(table(spark, rows)), 25_000)
    )
    assert_columns_preserved(results)
    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(rows)
    for shard in {row["shard"] for row in results}:
        sizes = [
            len((row["text"] or "").encode())
            for row in results
            if row["shard"] == shard
        ]
        assert sum(sizes) <= 25_000 or len(sizes) == 1


def test_writes_one_file_per_shard(spark, small_catalog, tmp_path):
    sharded_df = assign_shards(read_table(spark, small_catalog, "documents"), 100_000)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        len(written_df.inputFiles())
        == written_df.select("shard").distinct().count()
        > 3
    )
    assert written_df.count() == document_shards(spark, small_catalog).count()


def test_empty_table(spark):
    assert collect_records(assign_shards(table(spark, []))) == []
