"""Estimate DataFrame sizes and mitigate data skew by detecting and salting hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import broadcast_threshold, shuffle_partitions
from tillhouse.sources.scratch import materialize

SALT = "_salt"

# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 100.
HOT_KEY_SHARE = 0.01

# Up to this fraction of the broadcast threshold, recomputing is cheaper than materializing.
_TINY_BROADCAST_FRACTION = 1 / 16

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 20

# Expected number of sampled rows for a group right at the size threshold.
_LARGE_GROUP_SAMPLE_HITS = 100

_MAX_LOCAL_COPIES = 8
_COPIES_PER_CHUNK = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes.

    The estimate is based on file sizes, so no job runs. Filters and aggregations do not reduce it.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_estimated_small(df: DataFrame, share: float = 1) -> bool:
    """Whether the estimated size is within a share of `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= broadcast_threshold(df.sparkSession) * share


def is_estimated_tiny(df: DataFrame) -> bool:
    """Check if `df` is estimated to be too small to be worth materializing or repartitioning."""
    return is_estimated_small(df, _TINY_BROADCAST_FRACTION)


def fits_broadcast(df: DataFrame) -> bool:
    """Check if `df` is small enough to broadcast, by both estimated size and actual row count.

    The estimate is in compressed bytes, which can hide tens of millions of keys, so the row count
    is also capped at a quarter of the byte threshold. The count runs in a single task without a
    shuffle and stops as soon as the cap is exceeded.
    """
    max_rows = min(broadcast_threshold(df.sparkSession) // 4, 2**30)
    return (
        is_estimated_small(df)
        and df.coalesce(1).limit(max_rows + 1).count() <= max_rows
    )


def materialize_unless_tiny(df: DataFrame) -> DataFrame:
    """Materialize `df` so that its actual size is known, unless it is estimated to be tiny."""
    return df if is_estimated_tiny(df) else materialize(df)


def skew_share_threshold(df: DataFrame) -> float:
    """Return the row fraction equal to a quarter of a shuffle partition, up to `HOT_KEY_SHARE`."""
    return min(HOT_KEY_SHARE, 1 / (4 * shuffle_partitions(df.sparkSession)))


def sample_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], share: float = HOT_KEY_SHARE
) -> list[int]:
    """Return the hashes of keys that make up at least `share` of a sample.

    Sampling error affects only performance, not correctness.
    """
    sample = df.select(F.xxhash64(*keys).alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup("hash").count().filter(F.col("count") >= _MIN_SAMPLE_HITS)
    total_and_top_counts = counts.orderBy(F.desc("count"))
    counts_by_hash = dict(total_and_top_counts.take(1 + math.ceil(1 / share)))
    min_count = counts_by_hash.pop(None, 0) * share
    return [
        key_hash for key_hash, count in counts_by_hash.items() if count >= min_count
    ]


def hot_key_hashes_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> list[int]:
    """Return the hashes of the most frequent keys, using precomputed row counts in `count_col`.

    The result includes every hot key with enough rows to be detected by sampling.
    """
    frequent_keys = counts.filter(
        F.col(count_col) >= round(_MIN_SAMPLE_HITS / _SAMPLE_FRACTION)
    )
    ranked_hashes = frequent_keys.orderBy(F.desc(count_col)).select(F.xxhash64(*keys))
    return [
        key_hash for (key_hash,) in ranked_hashes.take(math.ceil(1 / HOT_KEY_SHARE))
    ]


def salt_hot_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], hot_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both join sides, salting hot keys in `df` and replicating them in `other`.

    The salt is derived from the row's partition id, so it is deterministic across task retries.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    dtypes = dict(df.dtypes)
    is_hot = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys)).isin(
        hot_hashes
    )
    salts_per_key = F.when(is_hot, num_salts).otherwise(1)
    return (
        df.withColumn(SALT, F.pmod(F.spark_partition_id(), salts_per_key)),
        other.withColumn(SALT, F.explode(F.sequence(F.lit(0), salts_per_key - 1))),
    )


def find_large_groups(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the keys estimated to have more than `size` rows, shuffling only a sample."""
    fraction = min(1.0, _LARGE_GROUP_SAMPLE_HITS / size)
    sample = df.select(*keys).sample(fraction, seed=0)
    counts = sample.groupBy(*keys).agg(F.count("*").alias("_hits"))
    return materialize(counts.filter(F.col("_hits") > size * fraction).drop("_hits"))


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Small counts are exploded without a shuffle. Larger counts are split into chunks and
    repartitioned, so a single row can expand to billions. `df` is scanned twice.
    """
    total = F.col(count_col)
    offset = F.col("_done")
    max_local = min(chunk, _MAX_LOCAL_COPIES)
    local_rows = df.filter(total.between(1, max_local)).withColumn("_done", F.lit(0))
    chunks = df.filter(total > max_local).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), total - 1, F.lit(chunk)))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return (
        local_rows.unionByName(repartitioned)
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least(total - offset, F.lit(chunk)))),
        )
        .drop(count_col, "_done", "_copy")
    )
