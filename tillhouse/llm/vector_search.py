"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

Queries are partitioned into blocks, and each block first searches a single shard. A query's k-th
best score there becomes its lower bound on all other shards, which prunes bounding boxes from the
start and keeps weaker candidates out of the shuffle. A task holds one shard and one block at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.kd_tree import NO_SCORE, Search
from tillhouse.llm.workers import map_cogroups
from tillhouse.sources.scratch import materialize

SHARD_ROWS = 1 << 14
BLOCK_ROWS = 1 << 14

# With squared norms below this limit, every inner product fits in a long.
_MAX_SQUARED_NORM = 9e18


def quantize(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Quantize each component `x` of `embedding` to `floor(scale * x)`; return `vec_id` and `vector`.

    Drops null vectors, vectors with a null or non-finite component, and vectors whose norm is so
    large that a score could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings_df.filter(squared_norm < _MAX_SQUARED_NORM)
    return valid_df.select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


def top_k(
    vectors_df: DataFrame,
    is_query: Column,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the top `k` neighbours of each `is_query` row in `vectors_df` (`vec_id`, integer `vector`).

    Returns `query_id`, one-based `rank`, `vec_id` and `score`. Ties go to the smaller id, and a
    query with fewer than `k` candidates returns them all. Rows with a null id or vector are dropped.
    Rows that share an id are separate queries and candidates, but a query never matches its own id.
    Shorter vectors are zero-padded. Other columns are ignored, and an empty input returns no rows.
    """
    indexed_df = materialize(
        vectors_df.dropna(subset=["vec_id", "vector"]).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.col("vector").cast("array<long>"),
            is_query.alias("is_query"),
        )
    )
    n_rows, n_queries = indexed_df.agg(F.count("*"), F.count_if("is_query")).first()
    n_shards = math.ceil(n_rows / shard_rows) or 1
    n_blocks = math.ceil(n_queries / block_rows) or 1
    points_df = indexed_df.select(
        "vec_id", "vector", _round_robin_partition_id(n_shards).alias("shard")
    )
    queries_df = indexed_df.filter("is_query").withColumn(
        "block", _round_robin_partition_id(n_blocks)
    )
    initial_shard = F.col("block") % n_shards

    assigned_blocks = F.sequence("shard", F.lit(n_blocks - 1), F.lit(n_shards))
    initial_queries_df = queries_df.withColumns(
        {"shard": initial_shard, "floor": F.lit(None).cast("long")}
    )
    initial_points_df = points_df.filter(F.col("shard") < n_blocks).withColumn(
        "block", F.explode(assigned_blocks)
    )
    initial_matches_df = materialize(
        _search_shards(initial_points_df, initial_queries_df, k)
    )

    bounds_df = initial_matches_df.filter(F.col("rank") == k).select(
        "row", F.col("score").alias("floor")
    )
    fanout_queries_df = queries_df.join(bounds_df, "row", "left").withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    is_other_shard = F.col("shard") != initial_shard
    other_points_df = points_df.withColumn(
        "block", _explode_partition_ids(n_blocks)
    ).filter(is_other_shard)
    other_matches_df = _search_shards(
        other_points_df, fanout_queries_df.filter(is_other_shard), k
    )

    rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked_df = initial_matches_df.unionByName(other_matches_df).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("rank") <= k).drop("row")


def _round_robin_partition_id(n_partitions: int) -> Column:
    """Assign a partition by hashing the row id, so duplicate vectors or ids do not cause skew."""
    return F.pmod(F.xxhash64("row"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_shards(points_df: DataFrame, queries_df: DataFrame, k: int) -> DataFrame:
    """Cogroup points and queries by `shard` and `block`, and run a top-k search on each group."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        query_matrix = _to_matrix(block["vector"])
        search = Search(
            query_ids, query_matrix, block["floor"].fill_null(NO_SCORE).to_numpy(), k
        )
        if len(shard) and len(block):
            search.run(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard["vector"], query_matrix.shape[1]),
            )
        query_indices, rank_indices = np.nonzero(search.scores != NO_SCORE)
        return pa.table(
            {
                "row": block["row"].to_numpy()[query_indices],
                "query_id": query_ids[query_indices],
                "rank": (rank_indices + 1).astype(np.int32),
                "vec_id": search.found[query_indices, rank_indices],
                "score": search.scores[query_indices, rank_indices],
            }
        )

    schema = "row long, query_id long, rank int, vec_id long, score long"
    return map_cogroups(points_df, queries_df, ["shard", "block"], search_shard, schema)


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `n_dims` (default: the maximum length)."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    n_dims = n_dims or lengths.max(initial=1)
    rows = np.repeat(np.arange(len(list_array)), lengths)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    in_bounds = columns < n_dims
    matrix = np.zeros((len(list_array), n_dims), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = list_array.flatten().to_numpy()[
        in_bounds
    ]
    return matrix
