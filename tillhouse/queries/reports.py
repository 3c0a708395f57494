"""Revenue reports and rankings."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import rankings, revenue
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import RUN_DATE, SNAPSHOT, read

_REVENUE = sql.sum_or_zero("total_amount")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into a cube over gender, age group, category and year.

    Dashboards can look up a pre-aggregated row for any combination instead of scanning sales.
    """
    return revenue.sales_cube(read(spark, data_dir, SNAPSHOT))


REVENUE_CUBE_SQL = f"""
SELECT grouping(gender, age_group, product_category, year)::INT AS rolled_up,
    gender, age_group, product_category, year, count(*) AS sale_count,
    {sql.sum_or_zero("quantity")} AS units, {_REVENUE} AS revenue, avg(total_amount) AS average_amount
FROM (SELECT *, year(sale_date)::INT AS year FROM txn_snapshot)
GROUP BY CUBE (gender, age_group, product_category, year) HAVING count(*) > 0
"""


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue over a date spine, with rolling 7-day and year-to-date totals.

    Days without sales are zero-filled so that charts and rolling sums do not skip them.
    """
    return revenue.daily_revenue(read(spark, data_dir, SNAPSHOT))


DAILY_REVENUE_CALENDAR_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
        AS sale_date
    FROM txn_snapshot
), daily AS (
    SELECT sale_date, count(total_amount) AS sale_count, {_REVENUE} AS revenue
    FROM days LEFT JOIN txn_snapshot USING (sale_date) GROUP BY 1
)
SELECT *, (sum(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING))::BIGINT AS revenue_7_days,
    (sum(revenue) OVER (PARTITION BY year(sale_date) ORDER BY sale_date))::BIGINT
        AS revenue_year_to_date
FROM daily
"""


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category.

    Returns one row per category and month with sales. Year-over-year controls for seasonality.
    """
    return revenue.monthly_growth(read(spark, data_dir, SNAPSHOT))


MONTHLY_CATEGORY_GROWTH_SQL = f"""
WITH months AS (
    SELECT product_category, date_trunc('month', sale_date)::DATE AS sale_month,
        {_REVENUE} AS revenue
    FROM txn_snapshot WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT t.*, m.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
    CASE WHEN m.revenue > 0 THEN (t.revenue - m.revenue) / m.revenue END AS month_growth,
    CASE WHEN y.revenue > 0 THEN (t.revenue - y.revenue) / y.revenue END AS year_growth
FROM months t
LEFT JOIN months m ON m.product_category IS NOT DISTINCT FROM t.product_category
    AND m.sale_month = t.sale_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.product_category IS NOT DISTINCT FROM t.product_category
    AND y.sale_month = t.sale_month - INTERVAL 1 YEAR
"""


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's revenue by price band, and report its bulk purchase share.

    Returns one row per category, showing whether it relies on a few large sales or many small ones.
    """
    return revenue.revenue_by_price_band(read(spark, data_dir, SNAPSHOT))


PRICE_BAND_MIX_SQL = f"""
SELECT product_category, count(*) AS sale_count,
    {sql.sum_or_zero("total_amount", "price_per_unit < 100")} AS low_revenue,
    {sql.sum_or_zero("total_amount", "price_per_unit BETWEEN 100 AND 499")} AS medium_revenue,
    {sql.sum_or_zero("total_amount", "price_per_unit >= 500")} AS high_revenue,
    {sql.sum_or_zero("total_amount", "total_amount >= 1000")} AS bulk_revenue,
    avg((total_amount >= 1000)::INT) AS bulk_share
FROM txn_snapshot GROUP BY 1
"""


def top_categories_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue for each gender and age group.

    `lift` distinguishes segment-specific preferences from categories that are popular overall.
    """
    return rankings.top_categories(read(spark, data_dir, SNAPSHOT), count=3)


TOP_CATEGORIES_PER_SEGMENT_SQL = f"""
SELECT gender, age_group,
    (row_number() OVER (segment ORDER BY revenue DESC, product_category))::INT AS place,
    product_category, revenue, sale_count,
    (sale_count / sum(sale_count) OVER segment)
        / (sum(sale_count) OVER (PARTITION BY product_category) / sum(sale_count) OVER ()) AS lift
FROM (
    SELECT gender, age_group, product_category, {_REVENUE} AS revenue, count(*) AS sale_count
    FROM txn_snapshot WHERE product_category IS NOT NULL GROUP BY 1, 2, 3
) WINDOW segment AS (PARTITION BY gender, age_group) QUALIFY place <= 3
"""


def largest_sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest bulk purchases per day.

    Errors in these are the most costly, so they are reviewed first. Each row also includes the
    bulk purchase count for its day.
    """
    return rankings.top_bulk_sales(read(spark, data_dir, SNAPSHOT), count=10)


LARGEST_SALES_PER_DAY_SQL = """
SELECT sale_date, (row_number() OVER (PARTITION BY sale_date ORDER BY total_amount DESC,
        transaction_id NULLS LAST, product_category NULLS LAST, quantity))::INT AS place,
    transaction_id, product_category, quantity, total_amount,
    count(*) OVER (PARTITION BY sale_date) AS bulk_sales
FROM txn_snapshot WHERE sale_date IS NOT NULL AND total_amount >= 1000 QUALIFY place <= 10
"""


def category_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue.

    Class A covers the first 80% and warrants the tightest inventory control. Returns one row per
    category and price band with positive revenue.
    """
    return rankings.abc_classes(read(spark, data_dir, SNAPSHOT))


CATEGORY_ABC_CLASSES_SQL = f"""
SELECT *, (row_number() OVER w)::INT AS place,
    sum(revenue) OVER w / sum(revenue) OVER () AS cumulative_share,
    CASE WHEN (sum(revenue) OVER w - revenue) * 100 < 80 * sum(revenue) OVER () THEN 'A'
        WHEN (sum(revenue) OVER w - revenue) * 100 < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT product_category, price_category, {_REVENUE} AS revenue
    FROM {sql.CLASSIFIED_SALES} GROUP BY 1, 2
) WHERE revenue > 0
WINDOW w AS (ORDER BY revenue DESC, product_category NULLS FIRST, price_category)
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer profile.

    Scores from 1 to 5 rank the profiles against each other for campaign targeting.
    """
    return rankings.rfm_scores(read(spark, data_dir, SNAPSHOT), RUN_DATE)


_SCORE = "(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER ())::INT"

CUSTOMER_RFM_SCORES_SQL = f"""
SELECT *, {_SCORE.format("recency_days DESC")} AS recency_score,
    {_SCORE.format("sale_count")} AS frequency_score, {_SCORE.format("revenue")} AS monetary_score
FROM (
    SELECT gender, age, age_group, (DATE '2024-01-01' - max(sale_date))::INT AS recency_days,
        count(*) AS sale_count, {_REVENUE} AS revenue
    FROM txn_snapshot WHERE sale_date <= DATE '2024-01-01' GROUP BY 1, 2, 3
)
"""
