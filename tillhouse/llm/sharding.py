"""Range-partition a corpus into shards of nearly equal size using sampled splitters.

Records are sorted by a hash of their text, which mixes sources and keeps duplicates adjacent. A
size-weighted sample of the keys gives quantile splitters. The resulting ranges are then measured
over all records, and oversized ones are resampled and split again. Each shard is made of
consecutive ranges, so shard sizes rely on exact measurements rather than sample estimates.

Planning reads a table of keys and sizes. The texts are shuffled once and written once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import nested_literal
from tillhouse.operators.joins import lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import literal_path
from tillhouse.sources.scratch import materialize, scratch_scope

TOLERANCE = 0.01
PART_BYTES = 1 << 30

_SAMPLES_PER_RANGE = 32

# Appended to a key prefix, this sorts after every key with that prefix.
_SENTINEL_KEY = [2**63 - 1] * 3

SortKey = list[int]


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text plus one for a terminator. Null has size 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


@scratch_scope()
def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    tolerance: float = TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write each row of `docs` to one of `shards` directories under `path`, which must not exist.

    A shard's size differs from the mean by at most `tolerance` times the mean or by one record,
    whichever is larger. Each file holds up to about `part_bytes` of text and is written by its own
    task. The query plan holds a few splitters per file or per `tolerance` fraction of a shard.

    Duplicate texts share a shard unless their combined size exceeds that tolerance or a file. They
    are then split by id and, if necessary, between duplicate rows. Null ids and null, empty or very
    long texts need no special handling, and all columns are preserved regardless of name. Empty
    shards have no directory, so an empty input produces no shard directories.

    `docs` is read twice. A retried task must see its rows in the same order, as with stored tables.
    """
    spark = docs.sparkSession
    key = F.array(
        F.xxhash64("text"), F.xxhash64("doc_id"), F.monotonically_increasing_id()
    )
    keys_df = materialize(
        docs.select(key.alias("key"), record_size(F.col("text")).alias("size"))
    )
    shard_bytes = (keys_df.agg(F.sum("size")).first()[0] or 0) / shards
    splitters, range_stats = _compute_balanced_ranges(
        keys_df, min(shard_bytes * tolerance, part_bytes)
    )
    parts_per_shard = math.ceil(
        max(shard_bytes / part_bytes, shuffle_partitions(spark) / shards)
    )
    part_ids = _assign_ranges_to_parts(
        range_stats, len(splitters) + 1, shards * parts_per_shard
    )
    part_window = Window.partitionBy("shard", "part").orderBy("key")
    sharded_df = (
        docs.select(key.alias("key"), F.struct("*").alias("record"))
        .withColumn(
            "part",
            nested_literal(part_ids, "array<int>")[
                _range_index(F.col("key"), splitters)
            ],
        )
        .repartitionById(shards * parts_per_shard, "part")
        .withColumn("shard", F.floor(F.col("part") / parts_per_shard).cast("int"))
        .select(
            "record",
            "part",
            (F.row_number().over(part_window) - 1).alias("row"),
            "shard",
        )
    )
    sharded_df.write.partitionBy("shard").parquet(f"{path}/records", compression="zstd")
    written_df = spark.read.schema(sharded_df.schema).parquet(
        literal_path(f"{path}/records")
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy("part")
    ) - F.col("count")
    part_counts_df = written_df.groupBy("shard", "part").count()
    part_counts_df.select("part", first_slot.alias("first_slot")).write.parquet(
        f"{path}/parts"
    )
    sharded_df.limit(0).write.parquet(f"{path}/schema")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the records with their `shard` and `slot`, a contiguous zero-based index in the shard.

    These two columns replace any existing ones of the same name. Filtering on `shard` enables
    partition pruning.
    """
    root = literal_path(path)
    schema = spark.read.parquet(f"{root}/schema").schema
    records_df = spark.read.schema(schema).parquet(f"{root}/records")
    joined_df = lookup(records_df, spark.read.parquet(f"{root}/parts"), ["part"])
    slot = F.col("first_slot") + F.col("row")
    record = F.col("record").withField("shard", F.col("shard")).withField("slot", slot)
    return joined_df.select(record.alias("record")).select("record.*")


def _compute_balanced_ranges(
    keys_df: DataFrame, max_bytes: float
) -> tuple[list[SortKey], list[Row]]:
    """Return splitters and per-range statistics. Only single-record ranges may exceed `max_bytes`."""
    splitters: list[SortKey] = []
    attempt = 0
    while True:
        bucketed_df = keys_df.withColumn("range", _range_index(F.col("key"), splitters))
        range_stats = (
            bucketed_df.groupBy("range")
            .agg(
                F.sum("size").alias("size"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
            .collect()
        )
        prefix_lengths = [0] * (len(splitters) + 1)
        for row in range_stats:
            if row.size > max_bytes:
                prefix_lengths[row.range] = _distinguishing_prefix_length(
                    row.low, row.high
                )
        if not any(prefix_lengths):
            return splitters, range_stats
        attempt += 1
        splitters = sorted(
            splitters
            + _sample_splitters(bucketed_df, prefix_lengths, max_bytes / 2, attempt)
        )


def _distinguishing_prefix_length(low: SortKey, high: SortKey) -> int:
    """Return the shortest prefix length at which two keys differ, or 0 if they are equal."""
    return next(
        (length for length, (a, b) in enumerate(zip(low, high), 1) if a != b), 0
    )


def _sample_splitters(
    keys_df: DataFrame, prefix_lengths: list[int], target_bytes: float, seed: int
) -> list[SortKey]:
    """Sample key prefixes about `target_bytes` apart in each range with a nonzero prefix length."""
    prefix_length = nested_literal(prefix_lengths, "array<int>")[F.col("range")]
    prefix_sizes_df = (
        keys_df.filter(prefix_length > 0)
        .groupBy("range", F.slice("key", 1, prefix_length).alias("key"))
        .agg(F.sum("size").alias("size"))
    )
    stride = target_bytes / _SAMPLES_PER_RANGE
    uniform_hash = F.xxhash64("key", F.lit(seed)) / 2.0**64 + 0.5
    weight = F.greatest("size", F.lit(stride))
    running_total = F.sum(weight).over(Window.partitionBy("range").orderBy("key"))
    at_quantile = F.floor(running_total / target_bytes) > F.floor(
        (running_total - weight) / target_bytes
    )
    splitters = F.array(
        F.when(at_quantile, F.col("key")),
        F.when(F.col("size") >= target_bytes, F.concat("key", F.lit(_SENTINEL_KEY))),
    )
    sample_df = prefix_sizes_df.filter(uniform_hash * stride < F.col("size")).select(
        splitters.alias("cuts")
    )
    return [row[0] for row in sample_df.select(F.explode("cuts")).dropna().collect()]


def _range_index(key: Column, splitters: Sequence[SortKey]) -> Column:
    """Count the splitters less than or equal to `key` using binary search."""
    if not splitters:
        return F.lit(0)
    splitter_array = nested_literal(splitters, "array<array<long>>")
    steps = [1 << power for power in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _assign_ranges_to_parts(
    range_stats: list[Row], n_ranges: int, n_parts: int
) -> list[int]:
    """Assign each range to whichever of `n_parts` equal byte intervals contains its midpoint."""
    sizes = {row.range: row.size for row in range_stats}
    total_bytes = sum(sizes.values()) or 1
    offset = 0
    part_ids = []
    for range_id in range(n_ranges):
        size = sizes.get(range_id, 0)
        part_ids.append(
            min((2 * offset + size) * n_parts // (2 * total_bytes), n_parts - 1)
        )
        offset += size
    return part_ids
