"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are bit-sliced, so one lookup
per hash function gives a bitmask of all languages that contain an n-gram. Hits are counted per
language over the whole text. A fuller filter has more false positives, so each count is corrected
for its filter's false-positive rate before the languages are compared.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import literal_df
from tillhouse.llm.workers import (
    split_batches,
    mix_hashes,
    lengths_to_offsets,
    prepare_workers,
    iter_run_bounds,
)

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 2_000
NGRAMS_PER_LANGUAGE = 100_000
MAX_LANGUAGES = 256

NGRAM_LENGTHS = (1, 3, 5)

# An n-gram is typical of a language if its frequency there is at least this fraction of its highest
# frequency in any language. This filters out noise from quotations and mislabelled documents.
_TYPICAL_SHARE = 0.25

_NUM_HASHES = 3
_ADDRESS_BITS = 20

# Texts are hashed in chunks of this many characters, regardless of their length.
_CHUNK_SIZE = 1 << 16

_SPACE = ord(" ")
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters for `languages`, which are ordered most frequent first.

    The filter for language i is stored in bit `i % 8` of plane `i // 8`.
    """

    languages: tuple[str, ...]
    planes: np.ndarray

    @classmethod
    def of(cls, ngram_hashes: dict[str, np.ndarray]) -> "LanguageModel":
        """Build the filters from the hashes of each language's n-grams."""
        planes = np.zeros((-(-len(ngram_hashes) // 8), 1 << _ADDRESS_BITS), np.uint8)
        for lang_idx, hashes in enumerate(ngram_hashes.values()):
            for positions in _bloom_filter_positions(hashes):
                planes[lang_idx // 8, positions] |= 1 << lang_idx % 8
        return cls(tuple(ngram_hashes), planes)

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false-positive rate of each language's Bloom filter."""
        slices = (self.planes[i // 8] >> i % 8 & 1 for i in range(len(self.languages)))
        return np.array([bits.mean() for bits in slices]) ** _NUM_HASHES

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and its n-gram hit rate, corrected for false positives."""
        code_points, offsets, has_letters = _normalize_texts(texts)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for base_idx, text_indices, hashes in _hash_ngrams(code_points, offsets):
            positions, bins = _bloom_filter_positions(hashes), text_indices << 8
            text_slice = slice(base_idx, base_idx + text_indices[-1] + 1)
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(pos) for pos in positions])
                histogram = np.bincount(bins + masks, minlength=bins[-1] + 256).reshape(
                    -1, 256
                )
                hits[text_slice, plane_idx] += histogram @ _BYTE_TO_BITS
            totals[text_slice] += histogram.sum(axis=1)
        counts = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        fpr = self.false_positive_rates
        scores = np.clip(
            (counts / np.maximum(totals, 1)[:, None] - fpr) / (1 - fpr), 0, 1
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            scores.max(axis=1) * has_letters,
        )


def fit_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    ngrams_per_language: int = NGRAMS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using up to `sample_documents` distinct texts per language.

    Texts are sampled by hash and are not truncated. Rows with a null in either column are ignored,
    and an empty input gives a model with no languages. The model takes 128 KB per language.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    spark = labelled_docs.sparkSession
    examples = labelled_docs.select("lang", "text").dropna()
    text_counts = examples.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_rows = text_counts.orderBy(F.desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    languages = literal_df(
        spark, (row.asDict() for row in lang_rows), "lang: string, texts: long"
    )
    hash_fraction = F.xxhash64("text") / 2.0**64 + 0.5
    sample = (
        examples.join(F.broadcast(languages), "lang")
        .filter(hash_fraction * F.col("texts") <= 1.5 * sample_documents)
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy(hash_fraction)),
        )
        .filter(F.col("rank") <= sample_documents)
    )
    prepare_workers(spark)
    sanitized = sample.withColumn("text", F.make_valid_utf8("text"))
    ngram_counts = sanitized.mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    typical = _select_typical_ngrams(ngram_counts, ngrams_per_language).toArrow()
    ngrams_by_lang = dict(zip(typical["lang"].to_pylist(), typical["grams"].to_numpy()))
    empty = np.zeros(0, np.int64)
    return LanguageModel.of(
        {row.lang: ngrams_by_lang.get(row.lang, empty) for row in lang_rows}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1), replacing any existing columns with those names.

    Predictions use only `text`, without truncation. A text that is null or has no letters gets
    `und` with score 0, as does every text if the model has no languages. Ties go to the more
    frequent language. All rows are kept, including duplicates, and an empty input stays empty.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        results = zip(
            *(broadcast_model.value.predict(batch["text"]) for batch in batches)
        )
        return pa.StructArray.from_arrays(
            list(map(np.concatenate, results)), ["lang", "score"]
        )

    # Mark the UDF nondeterministic so a downstream filter on the prediction does not run it twice.
    predict_udf = predict.asNondeterministic()
    predictions = docs.withColumn("lang_pred", predict_udf(F.make_valid_utf8("text")))
    return predictions.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose identified language scores at least `min_score`, preserving all columns.

    If the model has no languages to score against, keep every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("document")), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_confident).select("document.*")


def _select_typical_ngrams(ngram_counts: DataFrame, limit: int) -> DataFrame:
    """Collect the `limit` most frequent typical n-grams of each `lang` into `grams`."""
    lang_window = Window.partitionBy("lang")
    return (
        ngram_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rate", F.col("count") / F.sum("count").over(lang_window))
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= F.col("top_rate") * _TYPICAL_SHARE)
        .withColumn(
            "rank", F.row_number().over(lang_window.orderBy(F.desc("count"), "gram"))
        )
        .filter(F.col("rank") <= limit)
        .groupBy("lang")
        .agg(F.collect_list("gram").alias("grams"))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        for start, end in iter_run_bounds(batch["lang"].to_numpy(zero_copy_only=False)):
            code_points, offsets, _ = _normalize_texts(batch["text"][start:end])
            if hash_arrays := [
                hashes for _, _, hashes in _hash_ngrams(code_points, offsets)
            ]:
                ngrams, counts = np.unique(
                    np.concatenate(hash_arrays), return_counts=True
                )
                lang = pa.repeat(batch["lang"][start], len(ngrams))
                yield pa.record_batch({"lang": lang, "gram": ngrams, "count": counts})


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables, indexed by code point.

    The lowercase table maps everything except letters and marks to a space.
    """
    lowercase = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if unicodedata.category(character)[0] in "LM":
            lowercase[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return lowercase, is_letter


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words delimited by single spaces, and concatenate them.

    Returns the code points, the offsets of the texts, and a mask of the texts containing a letter.
    """
    lowercase, is_letter = _character_tables()
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    starts = lengths_to_offsets(list(map(len, padded)))[:-1]
    raw = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    code_points = lowercase[raw]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int32))
    return (
        code_points[keep_mask],
        offsets,
        np.logical_or.reduceat(is_letter[raw], starts),
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the n-grams of each text, one chunk at a time.

    Yields the index of the chunk's first text, each n-gram's text index relative to it, and the
    n-gram hashes.
    """
    for start in range(0, len(code_points), _CHUNK_SIZE):
        chunk = code_points[
            start : start + _CHUNK_SIZE + max(NGRAM_LENGTHS) - 1
        ].astype(np.uint64)
        base_idx = int(np.searchsorted(offsets, start, "right")) - 1
        lengths = np.diff(np.clip(offsets[base_idx:], start, start + len(chunk)))
        text_indices = np.repeat(np.arange(len(lengths)), lengths)
        hashes = mix_hashes(chunk)
        for length in range(1, min(max(NGRAM_LENGTHS), len(chunk)) + 1):
            if length > 1:
                hashes = mix_hashes(hashes[:-1] + chunk[length - 1 :])
            if length in NGRAM_LENGTHS:
                in_same_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
                is_valid = in_same_text if length > 1 else chunk != _SPACE
                if len(valid_starts := np.flatnonzero(is_valid[:_CHUNK_SIZE])):
                    yield base_idx, text_indices[valid_starts], hashes[
                        valid_starts
                    ].view(np.int64)


def _bloom_filter_positions(hashes: np.ndarray) -> list[np.ndarray]:
    """Return Bloom filter positions, using a separate bit range of the hash per hash function."""
    shifts = (64 - _ADDRESS_BITS * (i + 1) for i in range(_NUM_HASHES))
    return [(hashes >> shift) & ((1 << _ADDRESS_BITS) - 1) for shift in shifts]
