"""Compute word shingles as 64-bit hashes and count the shingles unique to each text."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm.workers import (
    to_list_array,
    split_batches,
    mix_hashes,
    lengths_to_offsets,
    is_run_start,
    prepare_workers,
)

# Approximate number of shingles compared in one task.
BUCKET_SHINGLES = 1 << 20

_MULTIPLE_OWNERS = 0
_BUCKET_SCHEMA = "bucket long, keys array<long>, values array<long>"


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `width`
    words produces one shingle; null and blank texts produce none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero padding stops shingles from crossing text boundaries and extends short texts to `width`.
    starts = lengths_to_offsets(word_counts + width)[:-1]
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(np.arange(len(texts)) * width, word_counts)
    ] = word_hashes
    hashes = mix_hashes(padded)
    for step in range(1, width):
        hashes = mix_hashes(hashes[:-1] + padded[step:])
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end].view(np.int64)) for start, end in zip(starts, ends)
    )
    sets = [shingles[is_run_start(shingles)] for shingles in sorted_hashes]
    return to_list_array(np.concatenate(sets), list(map(len, sets)))


def minhash_signatures(sets: pa.ListArray, n_hashes: int) -> pa.ListArray:
    """Compute `n_hashes` independent MinHash values for each set. Sets must not be empty."""
    shingles = sets.values.to_numpy().view(np.uint64)
    starts = sets.offsets.to_numpy()[:-1]
    min_hashes = []
    for _ in range(n_hashes):
        shingles = mix_hashes(shingles)
        min_hashes.append(np.minimum.reduceat(shingles, starts).view(np.int64))
    return to_list_array(np.column_stack(min_hashes).ravel(), [n_hashes] * len(sets))


def sample_by_hash(sets: pa.ListArray, fraction: float) -> pa.ListArray:
    """Keep the shingles in each set that fall within a fixed `fraction` of the hash space."""
    shingles = sets.values.to_numpy()
    is_sampled = (shingles & 0xFF) < fraction * 0x100
    return to_list_array(
        shingles[is_sampled],
        np.diff(lengths_to_offsets(is_sampled)[sets.offsets.to_numpy()]),
    )


def count_private_shingles(
    sets_df: DataFrame, total: int, bucket_shingles: int = BUCKET_SHINGLES
) -> DataFrame:
    """Count the `shingles` unique to each `owner`, returning the count as `private`.

    `total` is the approximate number of shingles. They are shuffled as sorted arrays, because one
    row per shingle would cost far more than the shingle itself. Each batch is deduplicated before
    the shuffle.
    """
    n_buckets = math.ceil(total / bucket_shingles) or 1

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shingles", bucket_shingles):
            shingles = batch["shingles"]
            owners = np.repeat(
                batch["owner"].to_numpy(), shingles.value_lengths().to_numpy()
            )
            yield _pack_buckets(
                *_resolve_shingle_owners(shingles.flatten().to_numpy(), owners),
                n_buckets
            )

    def count_by_owner(bucket_rows: pa.Table) -> pa.Table:
        _, owners = _resolve_shingle_owners(*_unpack_buckets(bucket_rows))
        owner_counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
        return pa.table(_pack_buckets(*owner_counts, n_buckets))

    def sum_partial_counts(bucket_rows: pa.Table) -> pa.Table:
        owners, counts = _unpack_buckets(bucket_rows)
        distinct_owners, owner_indices = np.unique(owners, return_inverse=True)
        totals = np.bincount(owner_indices, counts).astype(np.int64)
        return pa.table({"owner": distinct_owners, "private": totals})

    prepare_workers(sets_df.sparkSession)
    return (
        sets_df.select("owner", "shingles")
        .mapInArrow(bucket_by_shingle, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_by_owner, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "owner long, private long")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    indices = words.indices.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy()[indices] > 0
    return hashes[indices[is_word]], np.diff(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles and each one's owner, or `_MULTIPLE_OWNERS` if shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(is_run_start(shingles))
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )


def _pack_buckets(
    keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Group sorted hashes and their values into one row per bucket."""
    bucket_ids = ((keys >> 32) + (1 << 31)) * n_buckets >> 32
    starts = np.flatnonzero(is_run_start(bucket_ids))
    sizes = np.diff(starts, append=len(keys))
    columns = [
        bucket_ids[starts],
        to_list_array(keys, sizes),
        to_list_array(values, sizes),
    ]
    return pa.record_batch(columns, ["bucket", "keys", "values"])


def _unpack_buckets(bucket_rows: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(bucket_rows[name]).to_numpy() for name in ("keys", "values")
    ]
