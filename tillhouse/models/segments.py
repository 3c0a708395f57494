"""Cluster buyer profiles into marketing segments by purchasing behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.sales import BUYER_COLUMNS, is_bulk, price_category
from tillhouse.sources.scratch import materialize

SHARE_COLUMNS = ("medium_share", "high_share", "bulk_share")

MAX_INITIALIZATIONS = 20
MIN_EXPLAINED_VARIANCE = 0.5


class ClusterQualityError(RuntimeError):
    """No k-means initialization both populated every cluster and explained enough variance."""


def build_buyer_features(sales: DataFrame) -> DataFrame:
    """Compute each buyer profile's sale count and its medium-price, high-price and bulk shares."""
    price_band = price_category()
    conditions = zip(
        SHARE_COLUMNS,
        (price_band == "MEDIUM", price_band == "HIGH", is_bulk()),
        strict=True,
    )
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions
    ]
    return sales.groupBy(*BUYER_COLUMNS).agg(F.count("*").alias("sale_count"), *shares)


def cluster_buyers(
    sales: DataFrame,
    clusters: int,
    min_explained: float = MIN_EXPLAINED_VARIANCE,
    max_inits: int = MAX_INITIALIZATIONS,
) -> DataFrame:
    """Return buyer features with a 1-based k-means `cluster_no`. Profiles are weighted equally.

    K-means can converge to a poor local optimum, so it is restarted until no cluster is empty and
    the explained variance ratio reaches `min_explained`. Raises `ClusterQualityError` if none of
    the `max_inits` initializations succeeds.
    """
    features_df = materialize(build_buyer_features(sales))
    points = features_df.groupBy(*SHARE_COLUMNS).count()
    if points.count() <= clusters:
        cluster_ids = with_row_number(points.drop("count"), SHARE_COLUMNS, "cluster_no")
        clustered = lookup(features_df, cluster_ids, SHARE_COLUMNS)
        return clustered.withColumn("cluster_no", F.col("cluster_no").cast("int"))

    total_sum_squares = features_df.agg(
        sum(map(F.var_pop, SHARE_COLUMNS)) * F.count("*")
    ).first()[0]
    model = _fit_kmeans(
        _with_feature_vector(points),
        clusters,
        total_sum_squares * (1 - min_explained),
        max_inits,
    )
    cluster_no = (F.col("prediction") + 1).alias("cluster_no")
    return model.transform(_with_feature_vector(features_df)).select(
        *features_df.columns, cluster_no
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))


def _fit_kmeans(
    points: DataFrame, clusters: int, max_cost: float, max_inits: int
) -> KMeansModel:
    costs = []
    for seed in range(max_inits):
        model = KMeans(
            k=clusters, weightCol="count", maxIter=200, tol=1e-5, seed=seed
        ).fit(points)
        costs.append(model.summary.trainingCost)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == clusters and costs[-1] <= max_cost:
            return model
    raise ClusterQualityError(
        f"None of {max_inits} starts gave {clusters} clusters with a squared distance of at most "
        f"{max_cost:.4g}; the least was {min(costs):.4g}"
    )
