"""Deduplicate rows, or keep the top N rows per key.

Spark rewrites a filter on `row_number` into a window group limit on both sides of the shuffle, so
even a heavily skewed key shuffles only a few rows per task. The tradeoff is that each task sorts its
entire input, and a Parquet split is about 15 times larger in memory than on disk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.skew import (
    HOT_KEY_SHARE,
    SALT,
    fits_broadcast,
    sample_hot_key_hashes,
    is_estimated_small,
)
from tillhouse.sources.scratch import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str] = (),
    *,
    stored: bool = False,
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` or else all columns. Null counts as a key.

    Set `stored` if `df` is read directly from Parquet and is cheap to rescan. Unless it is small, it
    is then sorted only after a shuffle, so task memory does not depend on file size. Hot keys are
    detected by sampling, and their rows are redistributed first.
    """
    if stored and not is_estimated_small(df):
        df = dedupe_hot_keys(df, keys, order_by).repartition(*keys)
    return top_per_key(df, keys, order_by or df.columns, 1, "_place").drop("_place")


def dedupe_hot_keys(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    *,
    hot_by: Sequence[str] = (),
    share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Keep the first row of each hot key and all other rows, to avoid skew in a shuffle by key.

    If the shuffle uses a subset of the keys, pass it as `hot_by`: a key is then hot if its values in
    those columns account for `share` of the rows. Unless it is small, `df` is sampled, and then
    scanned twice if any key is hot.
    """
    hot_by = hot_by or keys
    if is_estimated_small(df) or not (
        hot_hashes := sample_hot_key_hashes(df, hot_by, share)
    ):
        return df
    is_hot = F.xxhash64(*hot_by).isin(hot_hashes)
    salted = df.filter(is_hot).withColumn(SALT, F.spark_partition_id())
    repartitioned = salted.repartition(*salted.columns).drop(SALT)
    return df.filter(~is_hot).unionByName(dedupe_by_key(repartitioned, keys, order_by))


def transform_and_dedupe(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Apply a row-wise `transform`, which must leave `keys` unchanged, and drop duplicate rows.

    Only rows with the same key can become duplicates. If duplicate keys are rare, as in a table
    maintained by upserts, all other rows skip the shuffle and keep their storage order.
    """
    if not is_estimated_small(df):
        key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        duplicate_keys = materialize(key_counts.filter("_rows > 1").drop("_rows"))
        if fits_broadcast(duplicate_keys):
            unique_df = anti_join(df, duplicate_keys, keys, null_safe=True)
            # Materialize, or Spark pushes the filters in `transform` below the join, onto all rows.
            duplicates_df = materialize(
                semi_join(df, duplicate_keys, keys, null_safe=True)
            )
            return transform(unique_df).unionByName(transform(duplicates_df).distinct())
    return transform(df).distinct()
