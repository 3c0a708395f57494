"""Native Spark expressions shared by the corpus operators. None of them use Python UDFs."""

import json
from collections.abc import Callable, Iterable, Mapping
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches a run of digits, a-z and non-ASCII characters. Java uses a lookup table for explicitly
# listed characters, whereas a negated class of ranges costs a chain of calls per character.
WORD_PATTERN = "[" + digits + ascii_lowercase + r"\x{80}-\x{10FFFF}]+"

# Splits text into ASCII segments that start with an uppercase letter, and segments without A-Z.
_CASE_SEGMENT_PATTERN = r"[A-Z][\x00-\x7F]*|[^A-Z]+"

# Capture groups: host, path and query string.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version.

    `lower` is applied only to ASCII. `translate` would allocate and look up a string per character.
    """

    def lower_segment(segment: Column) -> Column:
        starts_with_upper = F.ascii(segment).between(ord("A"), ord("Z"))
        return F.when(starts_with_upper, F.lower(segment)).otherwise(segment)

    is_ascii = F.octet_length(text) == F.length(text)
    segments = F.transform(
        F.regexp_extract_all(text, F.lit(_CASE_SEGMENT_PATTERN), 0), lower_segment
    )
    return F.when(is_ascii, F.lower(text)).otherwise(F.array_join(segments, ""))


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words. Null yields an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def tokenize_with_row_ids(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `words` and a `row` ID that is unique even when `doc_id` is not.

    Row IDs are not stable across evaluations, so the result of the pass must be materialized.
    """
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        tokenize_words(F.col("text")).alias("words"),
    )


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of the text for use as a join key. Null is treated as empty."""
    return F.unhex(F.left(F.sha2(F.coalesce(text, F.lit("")), 256), F.lit(32)))


def url_host(url: Column) -> Column:
    """Extract the lowercase host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if absent."""
    return _url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, including the leading `?`; empty if absent."""
    return _url_part(url, 3)


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def map_sliding_windows(
    values: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Return an array of `func(window, start)` for each sliding window of `width` elements.

    Spark re-evaluates expressions inside a lambda for every element, and `slice` copies the whole
    array there. To avoid both costs, `values` is first bound to a lambda variable, and windows are
    read by index.
    """

    def map_windows(array: Column) -> Column:
        last_start = F.size(array) - width
        starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        )
        return F.transform(
            starts, lambda pos: func([array[pos + i] for i in range(width)], pos)
        )

    return F.transform(F.array(values), map_windows)[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to Spark in one call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a small config DataFrame. Unlike `createDataFrame`, this starts no Python worker."""
    rows_literal = nested_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))
