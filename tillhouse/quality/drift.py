"""Measure distribution drift between each batch and the baseline of existing sales.

Both sides are first aggregated to value counts. Each batch is then joined to the baseline only on
the values it contains, which avoids replicating the baseline for every batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_of, sum_if
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import sum_before, with_window_columns
from tillhouse.plans.silver import valid_sales
from tillhouse.sales import BATCH, MEASURE_COLUMNS, SALE_FIELDS
from tillhouse.sources.scratch import materialize

CATEGORICAL_FIELDS = ("gender", "age_group", "product_category")
NUMERIC_FIELDS = ("age", *MEASURE_COLUMNS)

_VALUE_KEYS = ["field_name", "label", "number"]


def distribution_drift(baseline_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the `distance` (0 to 1) from the baseline per batch and field, using valid rows only.

    Categorical fields use total variation distance, with null as a category, and numeric fields
    use the Kolmogorov-Smirnov statistic. The distance is null if either side has no valid rows.
    """
    input_dfs = baseline_df.select(*SALE_FIELDS), changes_df.select(*SALE_FIELDS, BATCH)
    counts_df = materialize(
        _value_counts(valid_sales(input_dfs[0].unionByName(input_dfs[1], True)))
    )
    single_field_df = counts_df.filter(F.col("field_name") == NUMERIC_FIELDS[0])
    is_baseline = F.isnull(BATCH)
    baseline_rows = single_field_df.agg(sum_if(is_baseline, "count")).first()[0]
    sizes_df = (
        single_field_df.filter(~is_baseline)
        .groupBy(BATCH)
        .agg(sum_of("count").alias("batch_rows"))
    )
    batches_df = materialize(
        changes_df.select(BATCH).distinct().join(sizes_df, BATCH, "left").fillna(0)
    )

    all_values_df = counts_df.groupBy(*_VALUE_KEYS).agg(
        sum_if(is_baseline, "count").alias("count")
    )
    baseline_freq_df = _relative_frequencies(
        all_values_df, [], F.lit(baseline_rows)
    ).toDF(*_VALUE_KEYS, "usual", "usually_below")
    batch_freq_df = _relative_frequencies(
        lookup(counts_df, batches_df, [BATCH], "inner"), [BATCH], F.col("batch_rows")
    )
    # A batch's empirical CDF is flat between its values, so the gap peaks at or just below one.
    cdf_diff = F.expr("below - usually_below")
    freq_diff = F.expr("share - usual")
    ks_statistic = F.max(F.greatest(F.abs(cdf_diff), F.abs(cdf_diff + freq_diff)))
    total_variation = F.sum(F.when(freq_diff < 0, 0.0).otherwise(freq_diff))
    distance = F.when(
        F.col("field_name").isin(*NUMERIC_FIELDS), ks_statistic
    ).otherwise(total_variation)
    distances_df = (
        lookup(
            batch_freq_df, materialize(baseline_freq_df), _VALUE_KEYS, null_safe=True
        )
        .groupBy(BATCH, "field_name")
        .agg(F.round(distance, 12).alias("distance"))
    )
    return (
        batches_df.withColumn(
            "field_name", F.explode(F.lit([*CATEGORICAL_FIELDS, *NUMERIC_FIELDS]))
        )
        .withColumn("baseline_rows", F.lit(baseline_rows).cast("bigint"))
        .join(distances_df, [BATCH, "field_name"], "left")
    )


def _value_counts(sales_df: DataFrame) -> DataFrame:
    stack_rows = [f"'{name}', {name}, NULL" for name in CATEGORICAL_FIELDS]
    stack_rows += [f"'{name}', NULL, {name}" for name in NUMERIC_FIELDS]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(_VALUE_KEYS)})"
    return sales_df.selectExpr(BATCH, stack_expr).groupBy(BATCH, *_VALUE_KEYS).count()


def _relative_frequencies(
    counts_df: DataFrame, group_keys: Sequence[str], total_rows: Column
) -> DataFrame:
    """Return, per group, the fraction of rows equal to (`share`) and `below` each value."""
    running_totals = {"before": sum_before(F.col("count"))}
    cumulative_df = with_window_columns(
        counts_df,
        ["number", "label"],
        running_totals,
        within=[*group_keys, "field_name"],
    )
    share, share_below = (
        F.try_divide(name, total_rows) for name in ("count", "before")
    )
    return cumulative_df.select(
        *group_keys, *_VALUE_KEYS, share.alias("share"), share_below.alias("below")
    )
