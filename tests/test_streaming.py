"""Tests that streaming jobs match batch results in any arrival order and recover from failures."""

import random

import pytest
from pyspark.sql import functions as F

from showlens.queries import streams
from showlens.queries.index import all_queries, get_query_sql
from showlens.sources.catalog import ParquetSource
from showlens.sources.keyed import KeyedTable
from showlens.sources.warehouse import StoredTable
from showlens.streaming.dump_ingest import DumpIngest
from showlens.streaming.job import STATE_STORE_DEFAULTS
from showlens.streaming.redeliveries import (
    deduplicate_by_key,
    deduplicate_within_batches,
)
from showlens.streaming.voting_bursts import VotingBursts
from tests.catalogs import (
    make_edge_case_tables,
    append_parquet_file,
    make_reading,
    make_simple_series,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows_equal

STREAMED_TABLES = {
    "stream_dump_ingest": ["dump_lines"],
    "stream_episode_facts": ["title_episode", "title_ratings"],
    "stream_season_averages": ["rating_updates"],
    "stream_quality_monitor": ["rating_updates"],
    "stream_rating_swings": ["rating_updates"],
    "stream_voting_bursts": ["rating_updates"],
    "stream_trending_series": ["rating_updates"],
}


@pytest.fixture(autouse=True)
def compact_after_every_batch(monkeypatch):
    monkeypatch.setattr("showlens.sources.warehouse.PARTS_PER_COMPACTION", 1)


class StreamingHarness:
    """Run a streaming job on a catalog whose streamed rows arrive out of order in three parts."""

    def __init__(self, spark, base_dir, name):
        self._spark = spark
        self._query = all_queries()[name]
        self.data = base_dir / "data"
        self.store = base_dir / "store"
        tables = make_edge_case_tables()
        self._waiting = {table: tables.pop(table) for table in STREAMED_TABLES[name]}
        for rows in self._waiting.values():
            random.Random(1).shuffle(rows)
        write_tables(self.data, **tables)

    def land_part(self, part_no):
        for table, rows in self._waiting.items():
            append_parquet_file(self.data, table, rows[part_no::3])

    def run_and_compare(self):
        result_df = self._query(self._spark, str(self.data), str(self.store))
        assert_matches_sql(result_df, get_query_sql(self._query), self.data)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(spark, tmp_path, name):
    harness = StreamingHarness(spark, tmp_path, name)
    for part_no in range(2):
        harness.land_part(part_no)
        harness.run_and_compare()
    commits = list(harness.store.glob("checkpoints/*/commits/*1*"))
    assert commits
    for commit in commits:
        commit.unlink()
    harness.land_part(2)
    harness.run_and_compare()


@pytest.mark.parametrize(
    "name", ["stream_season_averages", "stream_rating_swings", "stream_trending_series"]
)
def test_failure_between_log_and_table_writes_loses_no_data(
    spark, tmp_path, monkeypatch, name
):
    def fail_write(*_):
        raise OSError("storage went away")

    allowed_writes = iter([KeyedTable.write])

    def fail_after_first_write(*args):
        return next(allowed_writes, fail_write)(*args)

    harness = StreamingHarness(spark, tmp_path, name)
    harness.land_part(0)
    harness.run_and_compare()
    harness.land_part(1)
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="storage went away"
    ):
        patched.setattr(StoredTable, "_write", fail_write)
        patched.setattr(KeyedTable, "write", fail_after_first_write)
        harness.run_and_compare()
    harness.land_part(2)
    harness.run_and_compare()


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("showlens.sources.catalog.BATCH_BYTES_PER_PARTITION", 1)
    harness = StreamingHarness(spark, tmp_path, "stream_rating_swings")
    for part_no in range(3):
        harness.land_part(part_no)
    harness.run_and_compare()
    assert len(list(harness.store.glob("checkpoints/*/commits/[0-9]"))) == 4


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_job_returns_result_before_any_file_arrives(
    spark, tmp_path, empty_catalog, name
):
    for table in {"title_episode", "title_ratings"} - set(STREAMED_TABLES[name]):
        append_parquet_file(tmp_path, table, [])
    result_df = all_queries()[name](spark, str(tmp_path))
    assert_matches_sql(result_df, get_query_sql(all_queries()[name]), empty_catalog)


def test_late_update_retracts_alert(spark, tmp_path):
    updates = [
        make_reading(1, "tt101", 7.8, 5, minute=0),
        make_reading(2, "tt101", 8.3, 5, minute=20),
    ]
    data_dir = write_tables(
        tmp_path / "data", **make_simple_series(), rating_updates=updates
    )
    store_dir = str(tmp_path / "store")
    alerts_df = streams.stream_rating_swings(spark, data_dir, store_dir)
    assert_rows_equal(
        alerts_df.select("update_id", "prev_rating", "rating"), [(2, 7.8, 8.3)]
    )

    append_parquet_file(
        data_dir,
        "rating_updates",
        [make_reading(3, "tt101", 8.0, 5, minute=10, delay=5000)],
    )
    assert streams.stream_rating_swings(spark, data_dir, store_dir).isEmpty()


@pytest.mark.parametrize("name", ["stream_season_averages", "stream_rating_swings"])
def test_single_update_reads_and_writes_only_affected_buckets(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("showlens.sources.warehouse.PARTS_PER_COMPACTION", 32)
    harness = StreamingHarness(spark, tmp_path, name)
    harness.land_part(0)
    harness.run_and_compare()

    keys = ("tconst", "parenttconst")
    episodes = ParquetSource(spark, harness.data).title_episode
    episode_id, *buckets = episodes.select(
        "tconst", *(F.pmod(F.xxhash64(key), 8) for key in keys)
    ).first()
    snapshot = {
        file: file.read_bytes() for file in harness.store.rglob("bucket=*/*.parquet")
    }
    unaffected_files = [
        file
        for file in snapshot
        if int(file.parent.name.partition("=")[2]) not in buckets
    ]
    assert unaffected_files
    for file in unaffected_files:
        file.write_bytes(b"spoilt for the test, so that reading it fails")
    append_parquet_file(
        harness.data,
        "rating_updates",
        [make_reading(10**6, episode_id, 1.0, 5, minute=10**6)],
    )
    all_queries()[name](spark, str(harness.data), str(harness.store))

    new_files = set(harness.store.rglob("bucket=*/*.parquet")) - snapshot.keys()
    assert 0 < spark.read.parquet(*map(str, new_files)).count() == len(new_files) <= 3
    for file in unaffected_files:
        file.write_bytes(snapshot[file])
    harness.run_and_compare()


def test_ingest_reads_each_line_once(spark, awkward_catalog, warehouse):
    catalog = ParquetSource(spark, awkward_catalog)
    (query,) = DumpIngest(catalog.stream("dump_lines"), warehouse).start(
        availableNow=True
    )
    query.awaitTermination()
    num_input_rows = sum(progress.numInputRows for progress in query.recentProgress)
    assert 0 < num_input_rows <= catalog.dump_lines.count()


def test_late_update_merges_two_bursts_in_running_job(spark, tmp_path, warehouse):
    append_parquet_file(
        tmp_path,
        "rating_updates",
        [make_reading(1, "a", 7.0, 5, 0), make_reading(2, "a", 8.0, 9, 60)],
    )
    job = VotingBursts(
        ParquetSource(spark, tmp_path).stream("rating_updates"), warehouse
    )
    (query,) = job.start()
    try:
        query.processAllAvailable()
        assert_rows_equal(
            job.result().select("readings", "vote_range"), [(1, 0), (1, 0)]
        )
        append_parquet_file(
            tmp_path,
            "rating_updates",
            [make_reading(3, "a", None, None, 30, delay=5000)],
        )
        query.processAllAvailable()
        assert_rows_equal(job.result().select("readings", "vote_range"), [(3, 4)])
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    key_expr = "if(id % 3 = 0, -1, nullif(id % 500, 7))"
    df = spark.range(90_000, numPartitions=4).selectExpr(
        f"{key_expr} AS key", f"-({key_expr}) AS value"
    )
    assert deduplicate_within_batches(df, "key").filter("key = -1").count() < 20
    assert_rows_equal(deduplicate_by_key(df, "key"), df.distinct().collect())
