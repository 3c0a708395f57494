"""Impute a sale's product category from its price and buyer attributes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sales import price_category
from tillhouse.sources.scratch import materialize

# Feature sets a rule can match on. `_price_step` is a log-scale bucket, five per price doubling.
FEATURE_SETS = (
    ("price_per_unit", "gender", "age_group"),
    ("price_per_unit",),
    ("_price_step", "gender", "age_group"),
    ("_price_step",),
    ("_price_band",),
)
_FEATURES = sorted({feature for features in FEATURE_SETS for feature in features})


@dataclass(frozen=True)
class CategoryImputer:
    """A decision list that predicts a sale's category from the most reliable matching rule.

    Each rule predicts the most frequent category among its matching training sales. Reliability is
    a lower confidence bound on that category's share, which penalizes rules with low support.
    """

    rules: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, sales: DataFrame) -> "CategoryImputer":
        """Learn the rules for all feature sets in one pass over the labeled sales."""
        category = "product_category"
        count = F.col("count")
        grouping_sets = [[*features, category] for features in (*FEATURE_SETS, ())]
        rules = materialize(
            _with_features(sales.filter(F.isnotnull(category)))
            .groupBy(*_FEATURES, category)
            .count()
            .groupingSets(grouping_sets, *_FEATURES, category)
            .agg(F.grouping_id().alias("pattern"), F.sum(count).alias("count"))
            .groupBy("pattern", *_FEATURES)
            .agg(
                F.min(F.struct(-count, category))[category].alias("proposal"),
                _wilson_lower_bound(F.max(count), F.sum(count)).alias("reliability"),
            )
        )
        default_rule = rules.filter(F.col("pattern") == _grouping_id(())).first()
        return cls(rules, default_rule.proposal if default_rule else None)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_category`, which is null only if there was no labeled training data."""
        candidates = {
            f"_offer_{index}": features for index, features in enumerate(FEATURE_SETS)
        }
        joined = features_df = _with_features(sales)
        for candidate_col, features in candidates.items():
            rules = self.rules.filter(F.col("pattern") == _grouping_id(features))
            rules = rules.select(
                *features, F.struct("reliability", "proposal").alias(candidate_col)
            )
            joined = lookup(joined, rules, features, null_safe=True, origin=features_df)
        prediction = F.coalesce(
            F.greatest(*candidates)["proposal"], F.lit(self.commonest)
        )
        return joined.select(*sales.columns, prediction.alias("predicted_category"))


def _with_features(sales: DataFrame) -> DataFrame:
    price_bucket = F.floor(F.log2("price_per_unit") * 5)
    return sales.withColumns(
        {"_price_step": price_bucket, "_price_band": price_category()}
    )


def _grouping_id(features: tuple[str, ...]) -> int:
    """Return Spark's grouping ID: a bitmask of excluded columns, with the category as bit 0."""
    return sum(
        2 << bit for bit, name in enumerate(reversed(_FEATURES)) if name not in features
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for z = 2."""
    return (successes + 2 - 2 * F.sqrt(successes * (1 - successes / trials) + 1)) / (
        trials + 4
    )
