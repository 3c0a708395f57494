"""Cluster documents whose word shingles have a Jaccard similarity at or above a threshold.

There are no false negatives: each step prunes only texts that provably cannot match. Shingles are
compared by their 64-bit hashes.

1. Deduplicate identical texts.
2. Prune texts with too many private shingles (those found in no other text) to reach the threshold.
   Counting them in a sample of the hash space is enough to rule out most of a corpus.
3. Join the remaining texts using the token-group matrix in `group_matrix`.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import text_digest
from tillhouse.llm.group_matrix import (
    BLOCK_TOKENS,
    CROWD,
    SIGNATURE_HASHES,
    find_similarity_components,
    similarity_join,
)
from tillhouse.llm.selection import (
    DOCUMENT_KEY,
    pack_documents,
    prefilter_by_bitmap,
    unpack_documents,
    exclude_documents,
)
from tillhouse.llm.shingles import (
    count_private_shingles,
    sample_by_hash,
    minhash_signatures,
    shingle_sets,
)
from tillhouse.llm.workers import map_column
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.session import temporary_settings
from tillhouse.sources.scratch import materialize, materialize_scoped

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

# The sampling rate, as a multiple of the fraction of private shingles a matching text may have.
_SLICE_MARGIN = 2.5

# Every step is materialized, so its shuffle files can be removed before the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    crowd: int = CROWD,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Assign each document the smallest `doc_id` in its connected component as `component_id`.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent` / 100.
    Returns one row per input row: `doc_id`, `text_key`, `n_shingles`, `component_id` and
    `is_leader`, which marks the id and text that represent the cluster.

    Null and blank texts have no shingles and match nothing. Texts are never truncated. Rows that
    share an id are matched only by their texts. A cluster's id is null only if all its members
    have null ids. Other columns are ignored, and an empty input returns no rows.

    `crowd` and `block_tokens` tune performance and do not affect the result.
    """
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches, distinct_texts, candidates = _prefilter_candidates(
            docs, shingle_words, percent
        )
        components = find_similarity_components(
            candidates, percent, crowd, block_tokens
        )
        clusters = materialize(
            _select_representatives(
                distinct_texts,
                materialize(_get_component_members(candidates, components)),
            )
        )
    representative = F.coalesce("leader", _document_sort_key())
    return lookup(sketches, clusters, ["text_key"]).select(
        *DOCUMENT_KEY,
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        representative.eqNullSafe(_document_sort_key()).alias("is_leader"),
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Return each matching pair of distinct texts once, with its `jaccard` similarity.

    Exact duplicates are represented by their first document: `doc_id` and `text_key` on one side,
    `other_doc_id` and `other_text_key` on the other. Edge cases are handled as in
    `cluster_near_duplicates`, which lists exact duplicates by `text_key` and is the better choice
    for large clusters of near duplicates.
    """
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        _, _, candidates = _prefilter_candidates(docs, shingle_words, percent)
        pairs = materialize(similarity_join(candidates, percent))
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            candidates.select("node", "first").toDF(side, f"first_{side}"),
            [side],
        )
    sides = {
        "": F.least("first_a", "first_b"),
        "other_": F.greatest("first_a", "first_b"),
    }
    key_cols = [
        side[key].alias(prefix + key)
        for prefix, side in sides.items()
        for key in DOCUMENT_KEY
    ]
    return pairs.select(*key_cols, "jaccard")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, preserving all columns.

    Ties between rows with the same id and text are broken by a hash of the row. Rows with no words
    are singleton clusters, so they are all kept.
    """

    def find_duplicate_keys() -> DataFrame:
        clusters = cluster_near_duplicates(docs, shingle_words, percent).filter(
            "n_shingles > 0"
        )
        key_counts = clusters.groupBy(*DOCUMENT_KEY, "is_leader").count()
        return key_counts.filter("NOT is_leader OR count > 1").drop("count")

    duplicate_keys = materialize_scoped(docs.sparkSession, find_duplicate_keys)
    packed_docs = pack_documents(docs)
    deduplicated = exclude_documents(packed_docs, duplicate_keys)
    duplicated_leaders = duplicate_keys.filter("is_leader")
    if not duplicated_leaders.isEmpty():
        tied_rows = semi_join(
            packed_docs, duplicated_leaders, DOCUMENT_KEY, null_safe=True
        )
        selected = F.min_by(
            "document", F.xxhash64(F.col("document").cast("string"))
        ).alias("document")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy(*DOCUMENT_KEY).agg(selected)
        )
    return unpack_documents(deduplicated)


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id (nulls last), then by text digest."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)


def _prefilter_candidates(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the per-row sketches, the distinct texts and the candidates' shingle sets."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    sample_rate = min(1.0, _SLICE_MARGIN * max(100 - percent, 2) / 100)

    def build_sketches(texts: pa.Array) -> list[pa.Array]:
        shingles = shingle_sets(texts, shingle_words)
        return [shingles.value_lengths(), sample_by_hash(shingles, sample_rate)]

    texts = docs.select("doc_id", text_digest(F.col("text")).alias("text_key"), "text")
    sketches = materialize(
        map_column(texts, "text", build_sketches, "size long, shingles array<long>")
    )
    distinct_texts = materialize(_deduplicate_texts(sketches, sample_rate))
    candidates = materialize(
        distinct_texts.filter(f"100 * private <= {100 - percent} * size")
    )
    return (
        sketches,
        distinct_texts,
        materialize(_build_full_shingle_sets(texts, candidates, shingle_words)),
    )


def _deduplicate_texts(sketches: DataFrame, sample_rate: float) -> DataFrame:
    """Return one row per distinct non-blank text.

    Each row has the text's `first` document, its shingle count (`size`) and a lower bound on its
    number of `private` shingles.
    """
    non_empty = sketches.filter("size > 0").withColumn("owner", F.xxhash64("text_key"))
    n_shingles = non_empty.agg(F.sum("size")).first()[0] or 0
    texts = non_empty.groupBy("owner", "text_key", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    # A hash collision on `owner` merges two texts' counts, making them unsafe for pruning.
    is_collision_free = F.count("*").over(Window.partitionBy("owner")) == 1
    return texts.join(
        count_private_shingles(non_empty, int(n_shingles * sample_rate)),
        "owner",
        "left",
    ).select(
        *("text_key", "size"),
        _document_sort_key().alias("first"),
        F.coalesce(F.when(is_collision_free, F.col("private")), F.lit(0)).alias(
            "private"
        ),
    )


def _build_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_and_minhash(batch: pa.Array) -> list[pa.Array]:
        shingles = shingle_sets(batch, shingle_words)
        return [shingles, minhash_signatures(shingles, SIGNATURE_HASHES)]

    prefiltered = prefilter_by_bitmap(
        texts.drop("doc_id"), candidates, "text_key"
    ).dropDuplicates(["text_key"])
    schema = "tokens array<long>, signature array<long>"
    shingled = map_column(
        prefiltered.join(candidates, "text_key"), "text", shingle_and_minhash, schema
    )
    return shingled.withColumn("node", F.monotonically_increasing_id())


def _get_component_members(candidates: DataFrame, components: DataFrame) -> DataFrame:
    return candidates.join(components, "node").select("text_key", "first", "component")


def _select_representatives(distinct_texts: DataFrame, members: DataFrame) -> DataFrame:
    """Map each text to its representative (`leader`): the smallest `first` in its cluster."""
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    assignments = lookup(members, representatives, ["component"]).select(
        "text_key", "leader"
    )
    representative = F.coalesce("leader", "first").alias("leader")
    return distinct_texts.join(assignments, "text_key", "left").select(
        "text_key", representative
    )
