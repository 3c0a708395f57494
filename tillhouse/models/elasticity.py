"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of


def fit_elasticity(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Fit a least squares regression of log quantity on log unit price for each category.

    Categories with fewer than `min_sales` sales, or a constant price or quantity, are excluded.
    """
    y, x = F.log("quantity"), F.log("price_per_unit")
    has_variance = all_of(
        F.min(name) < F.max(name) for name in ("quantity", "price_per_unit")
    )
    return (
        sales.filter(
            "product_category IS NOT NULL AND quantity > 0 AND price_per_unit > 0"
        )
        .groupBy("product_category")
        .agg(
            F.count("*").alias("sale_count"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            F.try_divide(
                F.regr_sxy(y, x) ** 2, F.regr_sxx(y, x) * F.regr_syy(y, x)
            ).alias("r_squared"),
            has_variance.alias("varied"),
        )
        .filter(F.col("varied") & (F.col("sale_count") >= min_sales))
        .drop("varied")
    )
