"""Approximate aggregation and model-based queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import sketches
from tillhouse.models.elasticity import fit_elasticity
from tillhouse.models.forecast import forecast_sales
from tillhouse.models.imputation import CategoryImputer
from tillhouse.models.propensity import BulkPropensity
from tillhouse.models.segments import cluster_buyers
from tillhouse.queries.dataset import CHANGES, SNAPSHOT, read
from tillhouse.sales import BUYER_COLUMNS, ID, is_bulk

# The classifiers are trained on sales before this date and score all remaining sales.
TRAINING_END = date(2023, 10, 1)
FORECAST_START = date(2023, 12, 4)


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction counts in the change feed per day, per month and overall.

    Comparing them with the exact row count shows how often ids repeat, without shuffling the ids.
    """
    return sketches.estimate_distinct_transactions(read(spark, data_dir, CHANGES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category.

    Shows whether a single bulk purchase threshold suits all categories, without a full sort.
    """
    quantiles = {"amount_p50": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}
    return sketches.amount_quantiles(read(spark, data_dir, SNAPSHOT), quantiles)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent ids, dates and categories in the change feed, using a 1% support threshold.

    These usually indicate a placeholder or a stuck clock. Returns one row per column and value.
    """
    columns = [ID, "sale_date", "product_category"]
    return sketches.frequent_values(read(spark, data_dir, CHANGES), columns, share=0.01)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer profiles into five segments by purchasing behaviour.

    Returns one row per profile, with its cluster and its shares of medium-priced, high-priced and
    bulk sales.
    """
    return cluster_buyers(read(spark, data_dir, SNAPSHOT), clusters=5)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories from price and buyer features.

    A fact without a category gets no product key. Later sales are also scored as a holdout set.
    """
    sales = read(spark, data_dir, SNAPSHOT)
    is_training = (F.col("sale_date") < TRAINING_END) & F.isnotnull("product_category")
    columns = [
        ID,
        "sale_date",
        *BUYER_COLUMNS,
        "quantity",
        "price_per_unit",
        "product_category",
    ]
    scoring_df = sales.filter(~is_training.eqNullSafe(True)).select(*columns)
    return CategoryImputer.fit(sales.filter(is_training)).predict(scoring_df)


def bulk_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the bulk purchase probability of each holdout sale from buyer and category features.

    Both are available before checkout, in time to make an offer. `is_bulk` is the actual label.
    """
    sales = read(spark, data_dir, SNAPSHOT)
    is_training = F.col("sale_date") < TRAINING_END
    columns = [
        ID,
        "sale_date",
        *BUYER_COLUMNS,
        "product_category",
        is_bulk().alias("is_bulk"),
    ]
    scoring_df = sales.filter(~is_training.eqNullSafe(True)).select(*columns)
    return BulkPropensity.fit(sales.filter(is_training)).predict(scoring_df)


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily sales per category, alongside the actuals.

    Used for inventory and staff planning. Returns one row per category and day.
    """
    return forecast_sales(read(spark, data_dir, SNAPSHOT), FORECAST_START, days=28)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category.

    Returns one row per category with enough sales. An elasticity of -0.5 means that a 10% higher
    price is associated with about 5% fewer units sold.
    """
    return fit_elasticity(read(spark, data_dir, SNAPSHOT))


PRICE_ELASTICITY_SQL = """
SELECT product_category, count(*) AS sale_count, regr_slope(y, x) AS elasticity,
    regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM (
    SELECT *, ln(quantity) AS y, ln(price_per_unit) AS x FROM txn_snapshot
    WHERE product_category IS NOT NULL AND quantity > 0 AND price_per_unit > 0
) GROUP BY 1 HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
"""
