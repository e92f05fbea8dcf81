"""Skew-resistant joins and per-group row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showlens.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    materialize_if_joined,
    get_shuffle_partitions,
)

ROWS_PER_BLOCK = 128


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str] | HotKeys, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    If ``keys`` is a ``HotKeys``, the hot keys are salted. The null-safe condition also prevents the
    join from sharing a shuffle with an upstream or downstream aggregation, so adaptive query
    execution (AQE) can split unexpectedly skewed partitions, such as those with many duplicates.
    """
    if isinstance(keys, HotKeys):
        return null_safe_join(
            keys.scatter(rows), keys.replicate(other), keys.join_keys, how
        ).drop(SALT_COLUMN)
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted ``null_safe_join`` on typically skewed keys. ``rows`` should be cheap to read twice."""
    return null_safe_join(rows, other, HotKeys.estimated(rows, keys), how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window but without one task per group."""
    rows = materialize_if_joined(rows)
    aggregated = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(rows, aggregated, keys)


def join_in_blocks(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], block_column: str
) -> DataFrame:
    """Perform a many-to-many inner join, balancing partitions by output size rather than input size.

    For each key, ``other`` is hashed into blocks on ``block_column`` and ``rows`` is replicated to
    every block. Both inputs are read several times.
    """
    block_counts = other.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("_blocks")
    )
    block_counts = block_counts.filter(F.col("_blocks") > 1)
    hot_keys = HotKeys.estimated(other, keys)
    num_blocks = F.coalesce("_blocks", F.lit(1))
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    block_id = F.pmod(F.hash(block_column), num_blocks)
    left = (
        null_safe_join(rows, block_counts, hot_keys, "left")
        .withColumn("_block", all_block_ids)
        .drop("_blocks")
    )
    right = (
        null_safe_join(other, block_counts, hot_keys, "left")
        .withColumn("_block", block_id)
        .drop("_blocks")
    )
    # An explicit partition count prevents AQE from coalescing the small input partitions.
    repartitioned = left.repartition(get_shuffle_partitions(rows), *keys, "_block")
    return repartitioned.join(right, [*keys, "_block"]).drop("_block")


def semi_join(
    rows: DataFrame, key: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Return the rows whose ``key`` appears at least once in the ``lookup_key`` column of ``lookup``."""
    distinct_keys = lookup.select(F.col(lookup_key).alias(key)).dropna().distinct()
    return null_safe_join(rows, distinct_keys, [key], "left_semi")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = rows.withColumn("place", row_num).filter(F.col("place") <= n)
    return top_rows.withColumn("place", F.col("place").cast("long"))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using map-side aggregation."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
