"""Tests for join correctness and task balance when one hot key holds half of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from showlens.operators.groups import null_safe_join, salted_join, with_group_aggregates
from showlens.operators.pinned import PinnedTable
from showlens.operators.skew import HotKeys
from tests.comparison import assert_rows_equal, rows_of

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def without_adaptive_help(as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})


def make_skewed_df(spark, hot_key="1"):
    key_expr = f"if(id % 2 = 0, {hot_key}, nullif(id % 1000, 7)) AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(key_expr, "id")


def make_lookup_df(spark):
    """Build a lookup table covering some join keys, including null, with a narrower key type."""
    return spark.range(900).selectExpr("int(nullif(id, 3)) AS key", "-id AS value")


def assert_rows_per_task_below(df, limit=NUM_ROWS / 8):
    # Aggregate every column so that none is pruned from the shuffle being measured.
    column_aggs = [F.max(name) for name in df.columns]
    per_task_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), *column_aggs
    )
    assert max(task.rows for task in per_task_df.collect()) < limit


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["1", "NULL", "999"])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = make_lookup_df(spark)
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_rows_equal(salted_join(df, lookup_df, ["key"], how), rows_of(expected_df))


def test_only_hot_keys_are_salted(spark):
    assert len(HotKeys.estimated(make_skewed_df(spark), ["key"]).pieces) == 1
    assert not HotKeys.estimated(make_skewed_df(spark), ["id"]).pieces


def test_salted_join_avoids_skew(spark):
    assert_rows_per_task_below(
        salted_join(make_skewed_df(spark), make_lookup_df(spark), ["key"])
    )


def test_group_aggregates_match_window_and_avoid_skew(spark):
    df = make_skewed_df(spark, "NULL")
    result_df = with_group_aggregates(df, ["key"], last=F.max("id"))
    expected_df = df.withColumn("last", F.max("id").over(Window.partitionBy("key")))
    assert_rows_equal(result_df, rows_of(expected_df))
    assert_rows_per_task_below(result_df)


def test_pinned_table_join_matches_regular_join_and_avoids_skew(spark):
    df = make_skewed_df(spark)
    lookup_df = make_lookup_df(spark)
    with PinnedTable(df, "key") as pinned:
        assert_rows_equal(pinned.join(lookup_df), rows_of(df.join(lookup_df, "key")))
        assert_rows_per_task_below(pinned.join(lookup_df))


def test_aqe_splits_skewed_partition_in_unsalted_join_with_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    facts = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id div 20) AS series_id",
        "NULL::long AS season",
        "id AS episode",
    )
    keys = ["series_id", "season"]
    joined_df = null_safe_join(
        facts, facts.groupBy(*keys).agg(F.max("episode").alias("last_ep")), keys
    )
    assert_rows_per_task_below(joined_df, limit=9_000)
