"""Filter a table of documents by key while preserving its other columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import text_digest
from tillhouse.operators.joins import anti_join
from tillhouse.operators.skew import is_estimated_small

DOCUMENT_KEY = ["doc_id", "text_key"]

# Maximum number of 64-bit words in the `prefilter_by_bitmap` bitmap, regardless of data size.
BITMAP_WORDS = 1 << 20


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return `DOCUMENT_KEY` and the full row as a `document` struct, avoiding name collisions."""
    return docs.select(
        "doc_id",
        text_digest(F.col("text")).alias("text_key"),
        F.struct("*").alias("document"),
    )


def unpack_documents(packed_docs: DataFrame) -> DataFrame:
    """Restore the original rows from the output of `pack_documents`."""
    return packed_docs.select("document.*")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` may be in `keys_df`, using a hash bitmap to avoid shuffling `df`.

    There are no false negatives, but false positives are possible, so an exact join must follow.
    Prefiltering keeps large non-matching rows out of that join. With tens of millions of keys the
    bitmap saturates and the false-positive rate rises.
    """
    return _join_bitmap(df, keys_df, key, "left_semi")


def exclude_documents(packed_docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose `DOCUMENT_KEY` is in `excluded_keys`, shuffling few other rows, if any."""
    if is_estimated_small(excluded_keys):
        return anti_join(packed_docs, excluded_keys, DOCUMENT_KEY, null_safe=True)
    candidates = prefilter_by_bitmap(packed_docs, excluded_keys, "text_key")
    false_positives = anti_join(candidates, excluded_keys, DOCUMENT_KEY, null_safe=True)
    return _join_bitmap(
        packed_docs, excluded_keys, "text_key", "left_anti"
    ).unionByName(false_positives)


def _join_bitmap(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    key_hash = F.xxhash64(key)
    word_idx = F.pmod(F.shiftright(key_hash, 6), BITMAP_WORDS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)
