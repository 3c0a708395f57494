"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram of a text and keeps the minimum
hash in each sliding window. Two texts that share a full window select the same k-gram from it, so
joining on fingerprints finds every shared span of that length with under a third of the lookups.
Each hit is then extended to the surrounding benchmark windows and verified word by word, so hash
collisions affect only performance, not correctness.

The corpus is scanned once, and tasks emit only the few context words around each hit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    tokenize_with_row_ids,
    map_sliding_windows,
    tokenize_words,
)
from tillhouse.llm.selection import (
    DOCUMENT_KEY,
    pack_documents,
    unpack_documents,
    exclude_documents,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

WINDOW_WORDS = 10
KGRAM_WORDS = 5

# Fingerprints are four bytes each; this covers benchmarks of about seven million words.
MAX_BROADCAST_FINGERPRINTS = 2_000_000

# A packed hash (`mark`) is a long: fingerprint in the high 32 bits, k-gram position in the low 32.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram: int = KGRAM_WORDS,
    broadcast_fingerprints: int = MAX_BROADCAST_FINGERPRINTS,
) -> DataFrame:
    """Find the words in each document that overlap with `benchmark` (`item_id`, `text`).

    A window is `window_size` consecutive words of a benchmark item, or the entire item if it is
    shorter. A word is a hit if it falls within any occurrence of a window. Returns one row per
    input row, including duplicates and null IDs: `doc_id`, `n_words`, `n_hit`, `spans` (runs of
    hits as zero-based `first` and `last` positions) and `item_ids` (distinct and sorted).

    Null and empty texts have no words and no hits. Items with a null ID produce hits but are not
    listed, and duplicate item IDs are listed once. Texts are never truncated. If the benchmark has
    more than `broadcast_fingerprints` fingerprints, a shuffle join is used, with the same result.
    Other columns are ignored. An empty corpus yields no rows; an empty benchmark yields no hits.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_size, gram))
    guarantees, n_fingerprints = windows.agg(
        F.collect_set("guarantee"), F.count_distinct("fingerprint")
    ).first()
    fingerprints = _fingerprint_documents(
        docs, sorted(guarantees) or [window_size], gram
    )
    if n_fingerprints <= broadcast_fingerprints:
        benchmark_keys = windows.select(
            "fingerprint", F.lit(True).alias("known")
        ).distinct()
        fingerprints = fingerprints.join(
            F.broadcast(benchmark_keys), "fingerprint", "left"
        ).filter("known OR is_first")
    hits = materialize(_with_context_words(fingerprints, window_size))
    documents = hits.filter("is_first").select("row", "doc_id", "n_words")
    covered_positions = F.coalesce("covered", F.array())
    return documents.join(_find_covered_words(hits, windows), "row", "left").select(
        "doc_id",
        "n_words",
        F.size(covered_positions).cast("long").alias("n_hit"),
        _to_spans(covered_positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` where `find_contamination` reports a hit, preserving all columns."""
    packed_docs = pack_documents(docs)
    texts = packed_docs.select(F.struct(*DOCUMENT_KEY).alias("doc_id"), "document.text")
    contaminated = find_contamination(texts, benchmark, window_size).filter("n_hit > 0")
    contaminated_keys = materialize(contaminated.select("doc_id.*").distinct())
    return unpack_documents(exclude_documents(packed_docs, contaminated_keys))


def winnow(words: Column, guarantee: int, gram: int) -> Column:
    """Return the minimum packed k-gram hash per window of `guarantee` words, leftmost on ties."""
    k = min(gram, guarantee)
    packed_hashes = map_sliding_windows(
        words,
        k,
        lambda kgram, pos: F.shiftleft(F.xxhash64(*kgram), _POSITION_BITS).bitwiseOR(
            pos
        ),
    )
    if k == guarantee:
        return packed_hashes
    return F.array_distinct(
        map_sliding_windows(
            packed_hashes, guarantee - k + 1, lambda window, _: F.least(*window)
        )
    )


def _unpack_fingerprint(packed_hash: Column) -> Column:
    return F.shiftright(packed_hash, _POSITION_BITS).cast("int").alias("fingerprint")


def _unpack_position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(_POSITION_MASK).cast("int")


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, gram: int
) -> DataFrame:
    """Return each item's windows with their fingerprint and the selected k-gram's `offset`.

    Winnowing does not guarantee detection of items shorter than the window. These are winnowed
    with their length rounded down to a power of two, and the documents are winnowed again for
    each such length in use.
    """
    items = benchmark.select("item_id", tokenize_words(F.col("text")).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    windows = (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id", F.slice("words", F.col("start"), window_size).alias("wanted")
        )
        .distinct()
    )

    def add_guarantee_case(fallback: Column, guarantee: int) -> Column:
        packed_hash = winnow(F.slice("wanted", 1, guarantee), guarantee, gram)[0]
        selected = F.struct(
            F.lit(guarantee).alias("guarantee"), packed_hash.alias("mark")
        )
        return F.when(F.size("wanted") >= guarantee, selected).otherwise(fallback)

    guarantees = [
        *(1 << power for power in range((window_size - 1).bit_length())),
        window_size,
    ]
    packed_hash = F.col("chosen.mark")
    return windows.withColumn(
        "chosen", reduce(add_guarantee_case, guarantees, F.lit(None))
    ).select(
        "item_id",
        "wanted",
        "chosen.guarantee",
        _unpack_fingerprint(packed_hash),
        _unpack_position(packed_hash).alias("offset"),
    )


def _fingerprint_documents(
    docs: DataFrame, guarantees: list[int], gram: int
) -> DataFrame:
    """Return one row per fingerprint, with `is_first` set on exactly one row per document."""
    packed_hashes = F.concat(
        *(winnow(F.col("words"), guarantee, gram) for guarantee in guarantees)
    )
    return (
        tokenize_with_row_ids(docs)
        .withColumn("marks", packed_hashes)
        .select(
            "row",
            "doc_id",
            "words",
            F.posexplode_outer("marks").alias("number", "mark"),
        )
        .select(
            *("row", "doc_id", "words"),
            (F.coalesce("number", F.lit(0)) == 0).alias("is_first"),
            _unpack_fingerprint(F.col("mark")),
            _unpack_position(F.col("mark")).alias("place"),
        )
    )


def _with_context_words(fingerprints: DataFrame, window_size: int) -> DataFrame:
    """Replace the full `words` array with the context within one window of each fingerprint."""
    start = F.greatest(F.col("place") - window_size + 1, F.lit(0))
    return fingerprints.select(
        *("row", "doc_id", "is_first", "fingerprint", "place"),
        F.size("words").cast("long").alias("n_words"),
        start.alias("nearby_start"),
        F.slice("words", start + 1, F.col("place") + window_size - start).alias(
            "nearby"
        ),
    )


def _find_covered_words(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify hits against full windows and collect `covered` positions and `item_ids` per `row`."""
    start = F.col("place") - F.col("offset")
    length = F.size("wanted")
    doc_window = F.when(
        start >= 0, F.slice("nearby", start - F.col("nearby_start") + 1, length)
    )
    matches = lookup(
        hits, windows, ["fingerprint"], "inner", where=doc_window == F.col("wanted")
    )
    return (
        matches.withColumn("word", F.explode(F.sequence(start, start + length - 1)))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set("word")).alias("covered"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _to_spans(positions: Column) -> Column:
    """Collapse consecutive positions in a sorted array into (`first`, `last`) spans."""

    def find_bounds(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    return F.zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda a, b: F.struct(a.alias("first"), b.alias("last")),
    )
