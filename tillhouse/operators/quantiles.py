"""Exact quantiles and ranks, computed from value counts instead of sorting every row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import group_total, sum_before, with_window_columns
from tillhouse.sources.scratch import materialize


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return rank statistics for each distinct non-null value in each group.

    `count` is the value's frequency, `below` is the number of rows with a smaller value, and
    `group_rows` is the group's total number of non-null values.
    """
    counts = materialize(
        df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    )
    window_cols = {
        "below": sum_before(F.col("count")),
        "group_rows": group_total(F.col("count")),
    }
    return with_window_columns(counts, [value_col], window_cols, within=group_cols)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, one column per entry in `percentiles`.

    Each result is the smallest value with at least that percentage of rows at or below it.
    """
    scaled_rank = (F.col("below") + F.col("count")) * 100
    quantiles = [
        F.min(
            F.when(scaled_rank >= F.col("group_rows") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return value_ranks(df, group_cols, value_col).groupBy(*group_cols).agg(*quantiles)
