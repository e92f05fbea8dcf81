"""Skew-resistant ordered window functions.

``Window.partitionBy("series_id")`` processes a whole series in one task, and a daily show can be a
third of the catalog. ``with_window_measures`` computes the same columns across many tasks:

1. Rows are range-partitioned into evenly sized slices, which may split a group, and materialized.
2. The window functions run within each slice.
3. Two tables with a few rows per slice correct for slice boundaries: the sums carried over from
   a group's other slices, and the recomputed values of rows whose frame crosses a boundary.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from showlens.operators.groups import null_safe_join
from showlens.sources.scratch import materialize

_SLICE, _ROW = "_slice", "_row"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a value from the group's first row to the current row."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(_START, 0))

    def carried(self, slice_sum: str, slice_window: WindowSpec) -> Column:
        return F.sum(slice_sum).over(slice_window.rowsBetween(_START, -1))

    def mended(self, local_sum: Column, carried_sum: Column) -> Column:
        return F.coalesce(local_sum + carried_sum, local_sum, carried_sum)


@dataclass(frozen=True)
class GroupSum:
    """The sum of a value over the whole group."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(_START, _END))

    def carried(self, slice_sum: str, slice_window: WindowSpec) -> Column:
        return F.sum(slice_sum).over(slice_window.rowsBetween(_START, _END))

    def mended(self, local_sum: Column, carried_sum: Column) -> Column:
        return F.coalesce(carried_sum, local_sum)


@dataclass(frozen=True)
class BoundedWindow:
    """A window expression whose frame extends at most ``reach`` rows from the current row."""

    over: Callable[[WindowSpec], Column]
    reach: int


Measure = RunningSum | GroupSum | BoundedWindow


def row_number() -> RunningSum:
    """Return a measure for the 1-based row number within a group."""
    return RunningSum(F.lit(1))


def group_size() -> GroupSum:
    return GroupSum(F.lit(1))


def lag(column: Column | str) -> BoundedWindow:
    return BoundedWindow(F.lag(column).over, reach=1)


def lead(column: Column | str) -> BoundedWindow:
    return BoundedWindow(F.lead(column).over, reach=1)


def moving_aggregate(aggregate: Column, start: int, end: int) -> BoundedWindow:
    """Aggregate over the frame from offset ``start`` to offset ``end``; the current row is 0."""
    max_offset = max(abs(start), abs(end))
    return BoundedWindow(
        lambda window: aggregate.over(window.rowsBetween(start, end)), max_offset
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``keys`` and sorted by ``order_by``.

    Rows that tie on ``order_by`` must be interchangeable, such as exact duplicates. Eagerly runs a
    job to materialize the slices, unless the rows come from ``assign_slices_from_files``.
    """
    sliced = (
        rows if _SLICE in rows.columns else _materialize_slices(rows, keys, order_by)
    )
    result = _apply_window(
        sliced, Window.partitionBy(_SLICE, *keys).orderBy(_ROW), measures
    )
    frames = {name: m for name, m in measures.items() if isinstance(m, BoundedWindow)}
    sums = {name: m for name, m in measures.items() if name not in frames}
    if sums:
        result = _correct_sums_across_slices(result, sliced, keys, sums)
    if frames:
        result = _correct_boundary_frames(result, sliced, keys, frames)
    return result.select(*rows.columns, *measures).drop(_SLICE, _ROW)


def assign_slices_from_files(sorted_table: DataFrame) -> DataFrame:
    """Assign one slice per input file so that ``with_window_measures`` can skip its sort.

    ``sorted_table`` must be a scan of a table stored in window order by a single write.
    """
    file_names = sorted(path.rsplit("/", 1)[-1] for path in sorted_table.inputFiles())
    indexed_names = F.posexplode(F.split(F.lit("/".join(file_names)), "/")).alias(
        _SLICE, "_file"
    )
    file_slices = sorted_table.sparkSession.range(0, 1, 1, 1).select(indexed_names)
    with_metadata = sorted_table.select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    # The broadcast table has one row per file.
    sliced = with_metadata.toDF(*sorted_table.columns, "_file", _ROW).join(
        F.broadcast(file_slices), "_file"
    )
    row_id = F.shiftleft(F.col(_SLICE).cast("long"), 33) + F.col(_ROW)
    return sliced.select(*sorted_table.columns, _SLICE, row_id.alias(_ROW))


def _apply_window(
    rows: DataFrame, window: WindowSpec, measures: dict[str, Measure]
) -> DataFrame:
    return rows.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _materialize_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize the rows with a slice number and a row ID that both increase in sort order.

    Range bounds are sampled, so materializing is required to keep slices consistent across readers
    and retries. The source partition ID breaks ties, spreading heavy duplicates across slices.
    """
    partitioned = (
        rows.withColumn(_SLICE, F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, _SLICE)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
    )
    return materialize(partitioned, "slices")


def _correct_sums_across_slices(
    result: DataFrame,
    sliced: DataFrame,
    keys: Sequence[str],
    sums: dict[str, RunningSum | GroupSum],
) -> DataFrame:
    partial_sums = sliced.groupBy(_SLICE, *keys).agg(
        *(F.sum(measure.value).alias(name) for name, measure in sums.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carried_sums = F.struct(
        *(m.carried(name, slice_window).alias(name) for name, m in sums.items())
    )
    split_groups = partial_sums.select(
        _SLICE,
        *keys,
        carried_sums.alias("_carried"),
        group_size().over(slice_window).alias("_pieces"),
    ).filter(F.col("_pieces") > 1)
    # Only a slice's first and last group can be split: at most two rows per shuffle partition.
    joined = null_safe_join(result, F.broadcast(split_groups), [_SLICE, *keys], "left")
    return joined.withColumns(
        {
            name: m.mended(F.col(name), F.col("_carried")[name])
            for name, m in sums.items()
        }
    )


def _correct_boundary_frames(
    result: DataFrame,
    sliced: DataFrame,
    keys: Sequence[str],
    frames: dict[str, BoundedWindow],
) -> DataFrame:
    max_offset = max(frame.reach for frame in frames.values())
    slice_bounds = sliced.groupBy(_SLICE).agg(
        F.min(_ROW).alias("_first"), F.max(_ROW).alias("_last")
    )
    boundary_distance = F.least(
        F.col(_ROW) - F.col("_first"), F.col("_last") - F.col(_ROW)
    )
    # A row within max_offset of a boundary has its whole frame within 2 * max_offset of it.
    # Both broadcasts are bounded: one row, and 2 * max_offset rows, per shuffle partition.
    boundary_rows = sliced.join(F.broadcast(slice_bounds), _SLICE).filter(
        boundary_distance < 2 * max_offset
    )
    corrections = (
        _apply_window(boundary_rows, Window.partitionBy(*keys).orderBy(_ROW), frames)
        .filter(boundary_distance < max_offset)
        .select(_ROW, F.struct(*frames).alias("_seam"))
    )
    corrected_values = F.coalesce("_seam", F.struct(*frames))
    joined = result.join(F.broadcast(corrections), _ROW, "left")
    return joined.withColumns({name: corrected_values[name] for name in frames})
