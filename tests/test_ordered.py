"""Test sliced window functions against a plain Python loop over each sorted group."""

from itertools import groupby

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from showlens.operators.ordered import (
    RunningSum,
    GroupSum,
    lead,
    with_window_measures,
    moving_aggregate,
    row_number,
    lag,
)
from tests.comparison import assert_rows_equal

NULLABLE_INTS = st.none() | st.integers(-3, 3)
ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b", None]), st.integers(0, 20), NULLABLE_INTS)
)


def sum_non_null(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def compute_expected_rows(rows):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group_rows)
        values = [value for _, _, value in group]
        padded = [None, *values, None]
        for i, row in enumerate(group):
            moving_sum = sum_non_null(values[max(i - 3, 0) : i + 2])
            sums = sum_non_null(values[: i + 1]), sum_non_null(values), moving_sum
            yield (*row, i + 1, *sums, padded[i], padded[i + 2])


@given(ROWS_STRATEGY)
@example([("a", i, i % 5 or None) for i in range(200)])
@example([("a", 1, 2)] * 40 + [("a", 0, None), ("a", 2, 7)])
@example([(None, i, None if i < 4 else i) for i in range(9)])
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_sliced_windows_match_a_single_window(spark, as_if_large, rows):
    result = with_window_measures(
        spark.createDataFrame(rows, "key string, step long, value long"),
        ["key"],
        ["step", "value"],
        nth=row_number(),
        so_far=RunningSum(F.col("value")),
        overall=GroupSum(F.col("value")),
        frame=moving_aggregate(F.sum("value"), -3, 1),
        before=lag("value"),
        after=lead("value"),
    )
    assert_rows_equal(result, compute_expected_rows(rows))


@pytest.mark.parametrize(
    "step", ["id", "0"], ids=["one-long-group", "nothing-but-copies"]
)
def test_skewed_group_is_split_across_partitions(spark, as_if_large, configure, step):
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(32_000, numPartitions=32).selectExpr(
        "'hot' AS key", f"{step} AS step"
    )
    numbered_df = with_window_measures(df, ["key"], ["step"], nth=row_number())
    partitions = (
        numbered_df.groupBy(F.spark_partition_id()).agg(F.collect_list("nth")).collect()
    )
    assert sorted(n for _, row_numbers in partitions for n in row_numbers) == list(
        range(1, 32_001)
    )
    assert max(len(row_numbers) for _, row_numbers in partitions) < 32_000 / 5
