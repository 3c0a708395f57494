"""Forecast the number of sales per category and day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_of
from tillhouse.functions.conditions import all_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.periods import fill_missing_dates
from tillhouse.sources.scratch import materialize


def forecast_sales(
    sales: DataFrame,
    start_date: date,
    days: int,
    half_life_days: float = 21,
    min_sales: int = 30,
) -> DataFrame:
    """Return forecast and actual sales for `days` days, trained on sales before `start_date`.

    Individual categories are too noisy to show weekly seasonality, so the forecast is top-down: the
    median total across categories for that weekday, times the category's mean daily share. Both are
    robust to a one-day spike, and weight days by exponential decay with `half_life_days`.
    Categories with fewer than `min_sales` historical sales are excluded.
    """
    category = "product_category"
    day = F.col("sale_date")
    valid_sales = sales.filter(all_not_null([category, "sale_date"]))
    counts = materialize(valid_sales.groupBy(category, day).count())
    # In both windows, a partition holds at most one row per calendar day.
    category_total = F.sum("count").over(Window.partitionBy(category))
    age_days = F.datediff(F.max(day).over(Window.partitionBy()), day)
    history = counts.filter(day < start_date).withColumn("seen", category_total)
    train_df = history.filter(F.col("seen") >= min_sales)
    daily_totals = fill_missing_dates(
        train_df.groupBy(day).agg(sum_of("count").alias("total")), "sale_date"
    )
    calendar = materialize(
        daily_totals.withColumn("weight", F.pow(0.5, age_days / half_life_days))
    )

    by_weekday = Window.partitionBy("weekday")
    weighted_cdf = F.sum("weight").over(by_weekday.orderBy("total")) / F.sum(
        "weight"
    ).over(by_weekday)
    weekday_medians = (
        calendar.withColumn("weekday", F.weekday(day))
        .withColumn("share_below", weighted_cdf)
        .filter("share_below >= 0.5")
        .groupBy("weekday")
        .agg(F.min("total").alias("usual_total"))
    )
    trading_day_weight = (
        calendar.filter("total > 0").agg(F.sum("weight")).first()[0] or 1.0
    )
    shares = (
        lookup(train_df, calendar, ["sale_date"])
        .groupBy(category)
        .agg(
            (F.sum(F.expr("weight * count / total")) / trading_day_weight).alias(
                "share"
            )
        )
    )
    horizon = F.sequence(F.lit(start_date), F.lit(start_date + timedelta(days - 1)))
    grid = shares.withColumn("sale_date", F.explode(horizon)).withColumn(
        "weekday", F.weekday(day)
    )
    return (
        lookup(grid, weekday_medians, ["weekday"])
        .join(counts.filter(day >= start_date), [category, "sale_date"], "left")
        .select(
            category,
            day,
            F.col("count").alias("actual_sales"),
            (F.col("share") * F.col("usual_total")).alias("forecast_sales"),
        )
        .fillna(0)
    )
