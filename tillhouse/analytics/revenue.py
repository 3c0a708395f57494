"""Revenue reports by period and category. Sales are pre-aggregated before further processing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_if, sum_columns
from tillhouse.functions.dates import month_start
from tillhouse.operators.periods import fill_missing_dates
from tillhouse.plans.star import Star
from tillhouse.sales import is_bulk, price_category

_QUARTERLY_REVENUE_SQL = """
WITH by_keys AS (
    SELECT product_key, date_key,
        count(*) AS sale_count, sum(quantity) AS units, sum(total_amount) AS revenue
    FROM fact_sales
    GROUP BY ALL
)
SELECT product_category, year, quarter,
    sum(sale_count) AS sale_count, sum(units) AS units, sum(revenue) AS revenue
FROM by_keys
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_date USING (date_key)
GROUP BY ALL
"""


def quarterly_revenue(star: Star) -> DataFrame:
    """Aggregate sales by category and quarter from the star schema.

    Fact rows with a missing dimension key are grouped under null.
    """
    return star.sql(_QUARTERLY_REVENUE_SQL)


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `sale_count`, `units` and `revenue`, grouped by `keys`."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of sales totals over gender, age group, category and year.

    `rolled_up` is the grouping ID, with one bit set per rolled-up dimension. It distinguishes
    subtotal nulls from nulls in the data.
    """
    dimensions = ["gender", "age_group", "product_category"]
    measures = ["sale_count", "units", "revenue"]
    return (
        aggregate_sales(sales, *dimensions, F.year("sale_date").alias("year"))
        .cube(*dimensions, "year")
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_columns(*measures))
        .select("rolled_up", *dimensions, "year", *measures)
        .withColumn("average_amount", F.col("revenue") / F.col("sale_count"))
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return daily, rolling 7-day and YTD revenue for every date from the first to last sale."""
    daily = aggregate_sales(sales.filter("sale_date IS NOT NULL"), "sale_date").drop(
        "units"
    )
    rolling_window = Window.orderBy("sale_date").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy(F.year("sale_date")).orderBy("sale_date")
    return fill_missing_dates(daily, "sale_date").withColumns(
        {
            "revenue_7_days": F.sum("revenue").over(rolling_window),
            "revenue_year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    month_number = F.year("sale_month") * 12 + F.month("sale_month")
    month_window = Window.partitionBy("product_category").orderBy("month_number")

    def lag_revenue(months: int) -> Column:
        return F.sum("revenue").over(month_window.rangeBetween(-months, -months))

    def growth_rate(base_col: str) -> Column:
        return F.when(
            F.col(base_col) > 0, (F.col("revenue") - F.col(base_col)) / F.col(base_col)
        )

    dated = sales.filter("sale_date IS NOT NULL")
    return (
        aggregate_sales(
            dated, "product_category", month_start("sale_date").alias("sale_month")
        )
        .withColumn("month_number", month_number)
        .withColumns(
            {
                "previous_month_revenue": lag_revenue(1),
                "previous_year_revenue": lag_revenue(12),
            }
        )
        .withColumn("month_growth", growth_rate("previous_month_revenue"))
        .withColumn("year_growth", growth_rate("previous_year_revenue"))
        .drop("sale_count", "units", "month_number")
    )


def revenue_by_price_band(sales: DataFrame) -> DataFrame:
    """Return each category's revenue by price band and from bulk purchases."""
    band_totals = [
        sum_if(F.col("band") == band, "total_amount").alias(f"{band.lower()}_revenue")
        for band in ("LOW", "MEDIUM", "HIGH")
    ]
    return (
        sales.withColumn("band", price_category())
        .groupBy("product_category")
        .agg(
            F.count("*").alias("sale_count"),
            *band_totals,
            sum_if(is_bulk(), "total_amount").alias("bulk_revenue"),
            (F.count_if(is_bulk()) / F.count("*")).alias("bulk_share"),
        )
    )
