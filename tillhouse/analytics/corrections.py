"""Point-in-time, change log and restatement reports built on the SCD Type 2 sales history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_if
from tillhouse.functions.conditions import changed_fields
from tillhouse.functions.dates import month_start
from tillhouse.operators.ordering import last_before, sum_before, with_window_columns
from tillhouse.operators.periods import (
    fill_missing_dates,
    join_as_of,
    valid_on,
    version_events,
)
from tillhouse.sales import BATCH, ID, TRACKED_COLUMNS


def get_versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions valid on `as_of_date`, based on validity dates rather than flags."""
    return history.filter(valid_on(F.lit(as_of_date)))


def changes_after_deadline(
    sales: DataFrame, history: DataFrame, days: int
) -> DataFrame:
    """Compare each sale's current amount with its amount as of `days` days after the sale date."""
    deadlines = sales.select(
        ID, F.date_add("sale_date", days).alias("check_date"), "total_amount"
    )
    return (
        join_as_of(deadlines, history, [ID], "check_date", F.col("total_amount"))
        .withColumnRenamed("version_value", "recorded_amount")
        .withColumn(
            "later_change",
            F.col("total_amount").cast("bigint") - F.col("recorded_amount"),
        )
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return the changed columns, deltas and elapsed days for each update to a transaction."""
    sort_cols = ["start_date", "end_date", BATCH, *TRACKED_COLUMNS]
    new = F.struct("start_date", *TRACKED_COLUMNS)
    old = F.col("previous")
    versions = with_window_columns(
        history.filter(F.isnotnull(ID)).select(ID, *sort_cols),
        [F.asc_nulls_last(name) for name in sort_cols],
        {"earlier": sum_before(F.lit(1)), "previous": last_before(new)},
        within=[ID],
    )

    def diff_from_previous(name: str) -> Column:
        return F.col(name).cast("bigint") - old[name]

    return versions.filter("earlier > 0").select(
        ID,
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "start_date",
        F.datediff("start_date", old["start_date"]).alias("days_since_previous"),
        changed_fields(old, new, TRACKED_COLUMNS).alias("changed_columns"),
        diff_from_previous("quantity").alias("quantity_change"),
        diff_from_previous("total_amount").alias("amount_change"),
    )


def daily_totals(history: DataFrame) -> DataFrame:
    """Return opened, closed and valid version counts and recorded revenue per calendar day."""
    daily = (
        version_events(history)
        .groupBy(F.col("day").alias("run_date"))
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
            F.sum("step").alias("more_versions"),
            F.sum(F.col("total_amount").cast("bigint") * F.col("step")).alias(
                "more_revenue"
            ),
        )
    )
    cumulative_window = Window.orderBy("run_date")
    return fill_missing_dates(daily, "run_date").select(
        "run_date",
        "opened",
        "closed",
        F.sum("more_versions").over(cumulative_window).alias("valid_versions"),
        F.sum("more_revenue").over(cumulative_window).alias("revenue_on_record"),
    )


def restatements(history: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Return monthly revenue as of each report date and its change since the previous report."""
    cohorts = history.groupBy(
        month_start("sale_date").alias("sale_month"), "start_date", "end_date"
    ).agg(F.count("*").alias("sale_count"), F.sum("total_amount").alias("revenue"))
    dates = F.lit(sorted(set(report_dates)))
    is_valid = valid_on(F.col("report_date"))
    prev_revenue = F.lag("revenue").over(
        Window.partitionBy("sale_month").orderBy("report_date")
    )
    return (
        cohorts.filter(F.exists(dates, valid_on))
        .withColumn("report_date", F.explode(dates))
        .groupBy("sale_month", "report_date")
        .agg(
            *(sum_if(is_valid, name).alias(name) for name in ("sale_count", "revenue"))
        )
        .withColumn("restated_by", F.col("revenue") - prev_revenue)
    )
