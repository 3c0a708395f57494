"""Rankings of sales, categories and buyer profiles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import aggregate_sales
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.dates import days_since
from tillhouse.operators.dedupe import top_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import group_total, sum_before, with_window_columns
from tillhouse.operators.quantiles import value_ranks
from tillhouse.sales import BUYER_COLUMNS, ID, is_bulk, price_category
from tillhouse.sources.scratch import materialize

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold
# exceeds the combined revenue share of all higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def top_bulk_sales(sales: DataFrame, count: int) -> DataFrame:
    """Return the top `count` bulk sales by amount per day, with that day's bulk sale count."""
    detail_cols = [ID, "product_category", "quantity"]
    bulk_sales = sales.filter(F.isnotnull("sale_date") & is_bulk())
    sort_order = [F.desc("total_amount"), *map(F.asc_nulls_last, detail_cols)]
    daily_counts = bulk_sales.groupBy("sale_date").agg(F.count("*").alias("bulk_sales"))
    return (
        top_per_key(bulk_sales, ["sale_date"], sort_order, count)
        .join(daily_counts, "sale_date")
        .select("sale_date", "place", *detail_cols, "total_amount", "bulk_sales")
    )


def top_categories(sales: DataFrame, count: int) -> DataFrame:
    """Return the top `count` categories by revenue per gender and age group.

    `lift` is the category's share of the segment's sales divided by its share of all sales.
    """
    segment = ["gender", "age_group"]
    category = "product_category"
    totals = materialize(
        aggregate_sales(sales.filter(F.isnotnull(category)), *segment, category)
    )
    total_count = F.sum("sale_count")
    per_segment = totals.groupBy(*segment).agg(total_count.alias("in_segment"))
    per_category = totals.groupBy(category).agg(total_count.alias("in_category"))

    top = top_per_key(totals, segment, [F.desc("revenue"), category], count)
    top = lookup(
        lookup(top, per_segment, segment, null_safe=True), per_category, [category]
    )
    overall_share = F.col("in_category") / totals.agg(total_count).scalar()
    lift = F.col("sale_count") / F.col("in_segment") / overall_share
    return top.select(
        *segment, "place", category, "revenue", "sale_count", lift.alias("lift")
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share."""
    keys = ["product_category", "price_category"]
    revenue = F.col("revenue")
    banded_sales = sales.withColumn("price_category", price_category())
    products = (
        aggregate_sales(banded_sales, *keys).select(*keys, revenue).filter(revenue > 0)
    )
    ranked = with_window_columns(
        products,
        [revenue.desc(), *keys],
        {
            "ahead": sum_before(F.lit(1)),
            "before": sum_before(revenue),
            "all": group_total(revenue),
        },
    )
    preceding_revenue = F.col("before")
    total_revenue = F.col("all")
    decimal_type = "decimal(22, 0)"
    class_conditions = {
        name: preceding_revenue.cast(decimal_type) * 100
        < total_revenue.cast(decimal_type) * limit
        for name, limit in ABC_LIMITS.items()
    }
    return ranked.select(
        *keys,
        revenue,
        (F.col("ahead") + 1).cast("int").alias("place"),
        ((preceding_revenue + revenue) / total_revenue).alias("cumulative_share"),
        first_matching_label(class_conditions, "C").alias("abc_class"),
    )


def rfm_scores(sales: DataFrame, as_of_date: date, levels: int = 5) -> DataFrame:
    """Score each buyer profile from 1 to `levels` on recency, frequency and monetary value (RFM).

    Scores are based on the fraction of profiles that rank strictly lower, so ties score equally.
    """
    profiles = materialize(
        sales.filter(F.col("sale_date") <= as_of_date)
        .groupBy(*BUYER_COLUMNS)
        .agg(
            days_since(F.max("sale_date"), as_of_date).alias("recency_days"),
            F.count("*").alias("sale_count"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("sale_count"),
        "monetary_score": F.col("revenue"),
    }
    melted = profiles.withColumns(metrics).unpivot(
        profiles.columns, list(metrics), "kind", "merit"
    )
    scores = value_ranks(melted, ["kind"], "merit").selectExpr(
        "kind", "merit", f"int(1 + {levels} * below DIV group_rows) AS score"
    )
    return (
        lookup(melted, scores, ["kind", "merit"])
        .groupBy(*profiles.columns)
        .agg(
            *(
                F.max(F.when(F.col("kind") == key, F.col("score"))).alias(key)
                for key in metrics
            )
        )
    )
