"""Exact-size sampling that is independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import sum_before, with_window_columns
from tillhouse.operators.skew import materialize_unless_tiny
from tillhouse.sources.scratch import materialize

# The leading bits of a row's hash assign it to one of 2**10 buckets within its stratum.
_BUCKET_BITS = 10


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample `ceil(n / one_in)` rows from each stratum of `n` rows.

    Selects the rows with the lowest hashes. Per-bucket counts identify the buckets containing them,
    so only slightly more than the sample is sorted. Adds `stratum_rows` and `weight` columns.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    hashed = df.withColumns(
        {"_ticket": row_hash, "_lot": F.shiftright(row_hash, 64 - _BUCKET_BITS)}
    )
    bucket_keys = [*strata, "_lot"]
    by_stratum = Window.partitionBy(*strata)
    rows_before_bucket = F.sum("count").over(by_stratum.orderBy("_lot")) - F.col(
        "count"
    )
    selected_buckets = materialize_unless_tiny(
        hashed.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(by_stratum))
        .withColumn("_quota", F.ceil(F.col("stratum_rows") / one_in))
        .withColumn("_still_needed", F.col("_quota") - rows_before_bucket)
        .filter("_still_needed > 0")
        .drop("count")
    )
    candidates = materialize(
        lookup(hashed, selected_buckets, bucket_keys, "inner", null_safe=True)
    )
    ranked = with_window_columns(
        candidates,
        ["_ticket", *df.columns],
        {"_ahead": sum_before(F.lit(1))},
        within=bucket_keys,
    )
    weight = (F.col("stratum_rows") / F.col("_quota")).alias("weight")
    return ranked.filter("_ahead < _still_needed").select(
        *df.columns, "stratum_rows", weight
    )
