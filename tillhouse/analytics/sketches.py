"""Single-pass approximate aggregations that shuffle only mergeable sketches.

Each task builds one sketch per group. A large table produces too many sketches for a single task
to merge, so they are merged in two stages: first per 1,000 tasks, then across the partial results.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.dates import month_start, utc_date
from tillhouse.sales import BATCH, ID

_TASKS_PER_MERGE = 1000

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of at most about 0.1%.
_KLL_SIZE = 4096


def estimate_distinct_transactions(changes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct IDs per UTC ingestion date, per month and overall."""
    daily = _group_for_partial_merge(changes, utc_date(BATCH).alias("day")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg(ID, _HLL_LG_CONFIG_K).alias("ids")
    )
    level = first_matching_label(
        {"day": F.isnotnull("day"), "month": F.isnotnull("month")}, "all"
    )
    periods = (
        daily.withColumn("month", month_start("day"))
        .rollup("month", "day")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_ids"),
        )
        .withColumns({"level": level, "period_start": F.coalesce("day", "month")})
    )
    grand_total_placeholder = changes.sparkSession.sql("SELECT 'all' AS level")
    return (
        periods.join(grand_total_placeholder, "level", "full")
        .select("level", "period_start", "row_count", "distinct_ids")
        .fillna(0)
    )


def amount_quantiles(sales: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Count the non-null sale amounts and estimate their named `quantiles` per category."""
    merged_sketch = F.kll_merge_agg_bigint("amounts", _KLL_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit(list(quantiles.values()))
    )
    return (
        _group_for_partial_merge(
            sales.filter(F.isnotnull("total_amount")), "product_category"
        )
        .agg(
            F.count("*").alias("sale_count"),
            F.kll_sketch_agg_bigint("total_amount", _KLL_SIZE).alias("amounts"),
        )
        .groupBy("product_category")
        .agg(
            *sum_columns("sale_count"), estimates.cast("array<int>").alias("estimates")
        )
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find the non-null values with a relative frequency of at least `share` in each of `columns`.

    False positives with a frequency as low as `share / 2` are possible. The sketch is sized to keep
    the error below `share / 10`, and the threshold is midway between `share / 2` and `share`.
    """
    k = F.lit(math.ceil(2 / share))
    capacity = F.lit(math.ceil(40 / share))
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(name).cast("string"), capacity
        ).alias(name)
        for name in columns
    ]
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", capacity)
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, k)
    is_frequent = F.col("estimated_rows") >= F.col("_rows") * (0.75 * share)
    return (
        _group_for_partial_merge(df)
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(*sum_columns("_rows"), top_k.alias("top"))
        .select(
            "_rows", "column_name", F.inline("top").alias("key_value", "estimated_rows")
        )
        .filter(F.isnotnull("key_value") & is_frequent)
        .drop("_rows")
    )


def _group_for_partial_merge(df: DataFrame, *keys: Column | str) -> GroupedData:
    merge_bucket = F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    return df.withColumn("_lot", merge_bucket).groupBy("_lot", *keys)
