"""Row numbers and window functions over groups too large for a single task.

A regular window processes each group, or the whole table, in one task. This module instead
range-partitions the rows into sorted slices. Each slice is processed independently, then combined
with a summary (one row per slice) that supplies the contribution of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillhouse.operators.joins import lookup, semi_join, anti_join
from tillhouse.operators.skew import (
    find_large_groups,
    is_estimated_tiny,
    materialize_unless_tiny,
)
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

# Groups of up to about this many rows use a regular window.
LARGE_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per slice and combined across slices.

    `over` evaluates it over an ordered window, `of_slice` reduces a slice to a partial aggregate,
    and `combine` merges the result within a slice with the result over those partial aggregates.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowFunction:
    """Sum `value` over the preceding rows; 0 for the first row."""
    return WindowFunction(
        value,
        _sum_preceding,
        F.sum,
        lambda in_slice, cross_slice: in_slice + cross_slice,
    )


def last_before(value: Column) -> WindowFunction:
    """Get the last non-null `value` among the preceding rows."""
    return WindowFunction(value, _last_preceding, _last_of_slice, F.coalesce)


def next_value(value: Column) -> WindowFunction:
    """Get `value` from the next row, or null for the last row. `value` must never be null."""
    return WindowFunction(value, _next_value, _first_of_slice, F.coalesce)


def group_total(value: Column) -> WindowFunction:
    """Sum `value` over the whole group."""
    return WindowFunction(
        value, _group_total, F.sum, lambda in_slice, cross_slice: cross_slice
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort `df`. By default, Spark picks the partition count from its size.

    The input partition ID breaks ties, so runs of equal rows are also split across partitions, and
    deterministically when a task is retried.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            *([num_partitions] if num_partitions else []), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    if is_estimated_tiny(df):
        row_number = F.row_number().over(
            Window.partitionBy("_slice").orderBy(*order_by)
        )
        single_slice = df.coalesce(1).withColumn("_slice", F.spark_partition_id())
        return single_slice.select(
            row_number.cast("bigint").alias(output_col), *df.columns
        )
    slices = _sorted_slices(df, order_by)
    slice_sizes = slices.groupBy("_slice").agg(
        F.count("*").alias("size"), F.min("_position").alias("first")
    )
    rows_before = _sum_preceding(F.col("size"), Window.orderBy("_slice"))
    # One row per shuffle partition, regardless of data size.
    offsets = slice_sizes.select(
        "_slice", (rows_before - F.col("first") + 1).alias("_shift")
    )
    row_number = F.col("_position") + F.col("_shift")
    return slices.join(F.broadcast(offsets), "_slice").select(
        row_number.alias(output_col), *df.columns
    )


def with_window_columns(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: dict[str, WindowFunction],
    *,
    within: Sequence[str] = (),
    large_group: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add window function columns, computed over the whole table or partitioned by `within`.

    With `within`, `df` is scanned more than once to find the groups that need slicing.
    """
    if not within:
        return _compute_with_slices(df, order_by, columns, within)
    large_group_keys = find_large_groups(df, within, large_group)
    if large_group_keys.isEmpty():
        return _compute_with_window(df, order_by, columns, within)
    small_groups_df = anti_join(df, large_group_keys, within, null_safe=True)
    large_groups_df = semi_join(df, large_group_keys, within, null_safe=True)
    return _compute_with_window(small_groups_df, order_by, columns, within).unionByName(
        _compute_with_slices(large_groups_df, order_by, columns, within)
    )


def _compute_with_window(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: dict[str, WindowFunction],
    within: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*order_by)
    return df.withColumns(
        {name: func.over(func.value, window) for name, func in columns.items()}
    )


def _compute_with_slices(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: dict[str, WindowFunction],
    within: Sequence[str],
) -> DataFrame:
    # Duplicate rows compress so well that Spark would otherwise put a large group in one slice.
    num_partitions = shuffle_partitions(df.sparkSession) if within else None
    slices = _sorted_slices(df, [*within, *order_by], num_partitions)
    slice_keys = [*within, "_slice"]
    num_slices = _slice_count(slices)
    if num_slices == 1:
        single_slice = _compute_with_window(
            slices.coalesce(1), ["_position"], columns, slice_keys
        )
        return single_slice.select(*df.columns, *columns)
    summary_window = Window.partitionBy(*within).orderBy("_slice")
    summary = (
        slices.groupBy(*slice_keys)
        .agg(*(func.of_slice(func.value).alias(name) for name, func in columns.items()))
        .withColumns(
            {
                name: func.over(F.col(name), summary_window)
                for name, func in columns.items()
            }
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("_position")
    output_exprs = [
        func.combine(func.over(func.value, slice_window), F.col(name)).alias(name)
        for name, func in columns.items()
    ]
    joined = lookup(
        slices, materialize_unless_tiny(summary), slice_keys, null_safe=True
    )
    return joined.repartitionById(num_slices, "_slice").select(
        *df.columns, *output_exprs
    )


def _sorted_slices(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Add `_slice` and `_position`, both monotonically increasing in the sort order.

    Spark resamples the range boundaries on each action, so the result is materialized to keep
    repeated reads consistent.
    """
    return materialize(
        range_partition_and_sort(df, order_by, num_partitions).select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )


def _slice_count(slices: DataFrame) -> int:
    """Count the slices, one per file. A small table has a single slice and needs no summary."""
    return len(slices.inputFiles())


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(_preceding_rows_frame(window)), F.lit(0))


def _last_preceding(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(_preceding_rows_frame(window))


def _last_of_slice(value: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), F.col("_position")))


def _next_value(value: Column, window: WindowSpec) -> Column:
    return F.lead(value).over(window)


def _first_of_slice(value: Column) -> Column:
    return F.min_by(value, "_position")


def _group_total(value: Column, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)
