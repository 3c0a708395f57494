"""Cluster similar sets using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

Sets with similar sizes and the same MinHash form a group, and the matrix records which groups
contain each token. Each set probes the matrix with its rarest tokens. The tokens missing from a
group's union give an upper bound on the overlap with any member, and only groups whose bound meets
the threshold are expanded and compared. Grouping affects pruning efficiency, never the results.

A dense cluster of near-duplicates would produce a link for every pair. Its members are first
compared with a single pivot; those that match it share a `label` and a group, and are not compared
with each other. They also skip probing for neighboring sets. Those sets probe the dense cluster
instead, which is a single matrix column.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.selection import prefilter_by_bitmap
from tillhouse.llm.workers import map_cogroups
from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

SIGNATURE_HASHES = 4

# A MinHash bucket with more than this many sets is treated as a dense cluster.
CROWD = 32

# Each task compares a block of about this many tokens with `_QUERY_BLOCKS` times as many query
# tokens. Every set is weighted as at least 1/`_BLOCK_SETS` of a block.
BLOCK_TOKENS = 1 << 16
_BLOCK_SETS = 256
_QUERY_BLOCKS = 16

_CELL = ["group", "block", "turn"]
_SEEKER = ["node", "label", "size", "size_class", "peers", "weight"]


def find_similarity_components(
    sets: DataFrame, percent: int, crowd: int = CROWD, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Assign each `node` to a connected `component`, linking sets of at least `percent` similarity.

    `sets` is a materialized table of unique `node`s with their `tokens`, `size`, MinHash
    `signature` and `private` token count, which is used to pick the most typical set as a pivot.
    """
    pivots = component_roots(_find_pivot_links(sets, percent, crowd))
    assignments = materialize(_assign_groups(sets, pivots, percent, block_tokens))
    cogroup_inputs = _expand_candidate_groups(
        _rank_shared_tokens(sets, pivots), assignments, percent, block_tokens
    )
    links = map_cogroups(
        *cogroup_inputs, _CELL, partial(_find_spanning_links, percent), "a long, b long"
    )
    merged = lookup(
        assignments,
        component_roots(links).withColumnRenamed("node", "label"),
        ["label"],
    )
    return merged.select("node", F.coalesce("root", "label").alias("component"))


def similarity_join(
    sets: DataFrame, percent: int, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return each similar pair (`a`, `b`, `jaccard`) once, including pairs in dense clusters."""
    empty_pivots = sets.select("node", F.col("node").alias("root")).limit(0)
    assignments = materialize(_assign_groups(sets, empty_pivots, percent, block_tokens))
    cogroup_inputs = _expand_candidate_groups(
        _rank_shared_tokens(sets, empty_pivots), assignments, percent, block_tokens
    )
    schema = "a long, b long, jaccard double"
    return map_cogroups(
        *cogroup_inputs, _CELL, partial(_find_all_links, percent), schema
    )


def _meets_threshold(overlap, size, other_size, percent: int):
    """Check the Jaccard threshold with integer arithmetic, on Spark columns or NumPy arrays."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def _find_pivot_links(sets: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Return each `node` that matches its dense cluster's `pivot`. Other sets are not fetched."""
    buckets = sets.select("node", "private", F.explode("signature").alias("slot"))
    pivot = F.min(F.struct("private", "node"))["node"].alias("pivot")
    bucket_stats = buckets.groupBy("slot").agg(F.count("*").alias("count"), pivot)
    dense_members = lookup(
        buckets,
        materialize(bucket_stats.filter(F.col("count") > crowd)),
        ["slot"],
        "inner",
    )
    pairs = dense_members.select("node", "pivot").distinct()
    candidate_sets = prefilter_by_bitmap(
        sets.select("node", "size", "tokens"), pairs, "node"
    )
    paired = materialize(candidate_sets.join(pairs, "node"))
    pivots = paired.filter("node = pivot").selectExpr(
        "pivot", "struct(size, tokens) AS other"
    )
    overlap = F.size(F.array_intersect("tokens", "other.tokens")).cast("long")
    is_similar = _meets_threshold(overlap, F.col("size"), F.col("other.size"), percent)
    return lookup(paired, pivots, ["pivot"], "inner", where=is_similar).select(
        "node", "pivot"
    )


def _assign_groups(
    sets: DataFrame, pivots: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Assign each node a `label`, a `group`, and a `block` out of that group's `blocks`.

    Similar sets differ by at most one `size_class`. A `family` too large for one block is split
    into several groups, except that a dense cluster remains one matrix column and is split into
    blocks only for comparison. `peers` is the number of sets in such a column, and 0 otherwise.
    """
    dense_members = pivots.union(pivots.select("root", "root").distinct())
    in_dense_cluster = F.isnotnull("root")
    size_class = F.floor(F.log("size") / math.log(101 / percent)).cast("int")
    bucketed_sets = sets.join(dense_members, "node", "left").select(
        *("node", "size", "root", size_class.alias("size_class")),
        F.greatest("size", F.lit(block_tokens // _BLOCK_SETS)).alias("weight"),
        F.xxhash64(size_class, F.coalesce("root", F.col("signature")[0])).alias(
            "family"
        ),
    )
    bucket_stats = bucketed_sets.groupBy("family").agg(
        F.ceil(F.sum("weight") / block_tokens).alias("pieces"),
        F.count("root").alias("peers"),
    )
    large_or_dense_buckets = materialize(bucket_stats.filter("pieces > 1 OR peers > 0"))
    n_splits = F.coalesce("pieces", F.lit(1))
    salt = F.pmod(F.xxhash64("node"), n_splits)
    return lookup(bucketed_sets, large_or_dense_buckets, ["family"]).select(
        *("node", "size", "size_class", "weight"),
        F.coalesce("peers", F.lit(0)).alias("peers"),
        F.coalesce("root", "node").alias("label"),
        F.xxhash64("family", F.when(~in_dense_cluster, salt)).alias("group"),
        F.when(in_dense_cluster, salt).otherwise(0).alias("block"),
        F.when(in_dense_cluster, n_splits).otherwise(1).alias("blocks"),
    )


def _rank_shared_tokens(sets: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return the tokens each `node` shares with another label, `ranked` by ascending frequency."""
    node_tokens = sets.select("node", F.explode("tokens").alias("token"))
    label_tokens = lookup(sets, pivots, ["node"]).select(
        F.coalesce("root", "node").alias("label"), F.explode("tokens").alias("token")
    )
    token_stats = label_tokens.groupBy("token").agg(
        F.count("*").alias("holders"),
        (F.min("label") != F.max("label")).alias("is_shared"),
    )
    shared_tokens = materialize(token_stats.filter("is_shared").drop("is_shared"))
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "token"))).alias(
        "ranked"
    )
    return (
        lookup(node_tokens, shared_tokens, ["token"], "inner")
        .groupBy("node")
        .agg(rarest_first)
    )


def _filter_candidate_sets(
    ranked: DataFrame, assignments: DataFrame, percent: int
) -> DataFrame:
    """Keep sets with enough shared `tokens` to match, with the token frequencies in `holders`."""
    return (
        ranked.join(assignments, "node")
        .filter(100 * F.size("ranked").cast("long") >= percent * F.col("size"))
        .withColumns(
            {"tokens": F.col("ranked.token"), "holders": F.col("ranked.holders")}
        )
        .drop("ranked")
    )


def _explode_probe_tokens(members: DataFrame, min_overlap: Column) -> DataFrame:
    """Return one row per probe `token` used to find matches that share `min_overlap` tokens.

    `slack` is how many of a set's shared tokens a match may lack, so `slack + 1` probes are enough.
    Extra probes tighten the bound and are included as long as they are about as rare.
    """
    slack = F.col("slack")
    prefix_counts = F.slice("holders", 1, 2 * (slack + 1))
    n_probes = F.size(
        F.filter(prefix_counts, lambda count: count <= 2 * F.get("holders", slack))
    )
    token = F.explode(F.slice("tokens", 1, F.col("n_probes"))).alias("token")
    return (
        members.withColumn("n_shared", F.size("tokens").cast("long"))
        .withColumn("slack", (F.col("n_shared") - min_overlap).cast("int"))
        .filter(slack >= 0)
        .withColumn("n_probes", n_probes)
        .select(*_SEEKER, "n_shared", "slack", "n_probes", token)
    )


def _build_token_group_matrix(members: DataFrame) -> DataFrame:
    """Return one row per token and group, summarizing the labels and sizes of its sets."""
    return (
        members.withColumn("token", F.explode("tokens"))
        .groupBy("token", "size_class", "peers", "group", "blocks")
        .agg(
            F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                "only_label"
            ),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )


def _probe_equal_size_groups(
    members: DataFrame, matrix: DataFrame, percent: int
) -> DataFrame:
    """Probe groups with the same `peers` count for sets at least as large as the query set."""
    min_overlap = F.expr(f"({2 * percent} * size + {99 + percent}) DIV {100 + percent}")
    probes = _explode_size_classes(_explode_probe_tokens(members, min_overlap), 0, 1)
    is_candidate = ~F.equal_null("only_label", "label") & (
        F.col("largest") >= F.col("size")
    )
    return lookup(
        probes, matrix, ["token", "size_class", "peers"], "inner", where=is_candidate
    )


def _probe_larger_groups(
    members: DataFrame, dense_groups: DataFrame, percent: int
) -> DataFrame:
    """Probe groups with a higher `peers` count, also considering sets smaller than the query."""
    min_overlap = F.expr(f"({percent} * size + 99) DIV 100")
    probes = _explode_size_classes(
        prefilter_by_bitmap(
            _explode_probe_tokens(members, min_overlap), dense_groups, "token"
        ),
        -1,
        0,
        1,
    )
    can_match = _meets_threshold(
        F.col("n_shared"), F.col("size"), F.col("smallest"), percent
    )
    is_candidate = (F.col("other_peers") > F.col("peers")) & can_match
    other_groups = dense_groups.withColumnRenamed("peers", "other_peers")
    return lookup(
        probes, other_groups, ["token", "size_class"], "inner", where=is_candidate
    )


def _explode_size_classes(probes: DataFrame, *offsets: int) -> DataFrame:
    size_classes = F.array(*(F.col("size_class") + offset for offset in offsets))
    return probes.withColumn("size_class", F.explode(size_classes))


def _find_candidate_groups(members: DataFrame, percent: int) -> DataFrame:
    """Return (`node`, `group`) pairs where the group is missing at most `slack` probe tokens."""
    matrix = materialize(_build_token_group_matrix(members))
    hits = _probe_equal_size_groups(members, matrix, percent)
    dense_groups = matrix.filter("peers > 0")
    if not dense_groups.isEmpty():
        dense_hits = _probe_larger_groups(members, materialize(dense_groups), percent)
        hits = hits.unionByName(dense_hits.drop("other_peers"))
    return (
        hits.groupBy("node", "weight", "slack", "n_probes", "group", "blocks")
        .count()
        .filter("n_probes - count <= slack")
        .select("node", "weight", "group", "blocks")
    )


def _expand_candidate_groups(
    ranked: DataFrame, assignments: DataFrame, percent: int, block_tokens: int
) -> list[DataFrame]:
    """Return the members and queries of candidate groups, batching the queries of hot groups."""
    members = materialize(_filter_candidate_sets(ranked, assignments, percent))
    candidates = materialize(_find_candidate_groups(members, percent))
    n_batches = F.ceil(F.sum("weight") / (block_tokens * _QUERY_BLOCKS)).alias("turns")
    batch_counts = materialize(candidates.groupBy("group").agg(n_batches))
    payload_cols = ["label", "size", "tokens"]
    blocks = lookup(members, batch_counts, ["group"], "inner").withColumn(
        "turn", _explode_range("turns")
    )
    queries = (
        lookup(candidates, batch_counts, ["group"])
        .join(members.select("node", *payload_cols), "node")
        .withColumn("turn", F.pmod(F.xxhash64("node"), "turns"))
        .withColumn("block", _explode_range("blocks"))
    )
    return [df.select(*_CELL, *payload_cols) for df in (blocks, queries)]


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _count_overlaps(
    block: pa.Table, queries: pa.Table
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each query's label, size and token overlap with every member of the block."""
    if not len(block):
        return
    tokens = block["tokens"].combine_chunks()
    vocab, token_indices = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(vocab), len(block)), bool)
    incidence[
        token_indices,
        np.repeat(np.arange(len(block)), tokens.value_lengths().to_numpy()),
    ] = True
    for label, size, query_tokens in zip(
        *(queries[c].to_numpy() for c in ("label", "size", "tokens"))
    ):
        indices = np.minimum(np.searchsorted(vocab, query_tokens), len(vocab) - 1)
        yield label, size, incidence[indices[vocab[indices] == query_tokens]].sum(
            axis=0
        )


def _find_spanning_links(percent: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    """Return label pairs that give the same connected components as all query-member links."""
    pairs: list[tuple[int, int]] = []
    labels = block["label"].to_numpy().copy()
    sizes = block["size"].to_numpy()
    for label, size, overlaps in _count_overlaps(block, queries):
        for other in set(
            labels[_meets_threshold(overlaps, size, sizes, percent)].tolist()
        ) - {label}:
            pairs.append((label, other))
            labels[labels == other] = label
    return pa.table(list(np.array(pairs, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_all_links(percent: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    """Link each query to the similar members that sort after it by size, then by label."""
    links = []
    labels = block["label"].to_numpy()
    sizes = block["size"].to_numpy()
    for label, size, overlaps in _count_overlaps(block, queries):
        sorts_after = np.where(sizes == size, labels > label, sizes > size)
        similarity = overlaps / (size + sizes - overlaps)
        matches = np.flatnonzero(
            sorts_after & _meets_threshold(overlaps, size, sizes, percent)
        )
        links += [
            {"a": label, "b": labels[i], "jaccard": similarity[i]} for i in matches
        ]
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
    return pa.Table.from_pylist(links, schema)
