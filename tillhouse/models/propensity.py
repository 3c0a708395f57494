"""Estimate the probability of a bulk purchase from product category and buyer attributes only."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_columns
from tillhouse.operators.joins import lookup
from tillhouse.sales import is_bulk
from tillhouse.sources.scratch import materialize

# Grouping levels from coarse to fine, each with the prior weight (pseudo-count) of its parent's
# estimate. Category is the strongest predictor, so the buyer levels are shrunk more heavily.
LEVELS = (
    (("product_category",), 4),
    (("product_category", "age_group"), 200),
    (("product_category", "age_group", "gender"), 400),
)


@dataclass(frozen=True)
class BulkPropensity:
    """A hierarchical model that shrinks each group's bulk purchase rate toward its parent's."""

    counts: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> "BulkPropensity":
        """Count sales and bulk purchases at the finest grouping level, in one pass."""
        group_cols, _ = LEVELS[-1]
        count_exprs = F.count("*").alias("seen"), F.count_if(is_bulk()).alias("bulk")
        return cls(materialize(sales.groupBy(*group_cols).agg(*count_exprs)))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `bulk_probability`. Unseen groups fall back to their parent's estimate."""
        sale_count, bulk_count = self.counts.agg(*sum_columns("seen", "bulk")).first()
        scored = sales.withColumn(
            "bulk_probability", F.lit((bulk_count + 1) / (sale_count + 2))
        )
        for group_cols, weight in LEVELS:
            group_counts = self.counts.groupBy(*group_cols).agg(
                *sum_columns("seen", "bulk")
            )
            smoothed = (F.col("bulk") + F.col("bulk_probability") * weight) / (
                F.col("seen") + weight
            )
            scored = lookup(scored, group_counts, group_cols, null_safe=True).select(
                *sales.columns,
                F.coalesce(smoothed, "bulk_probability").alias("bulk_probability")
            )
        return scored
