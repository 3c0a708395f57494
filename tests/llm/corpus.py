"""Builders for small test corpora. All texts, pages and URLs in these tests are synthetic."""

import os
import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row words key size count part shard slot record document text_key score lang_pred host path "
    "rule verdict vector block rank ids start lines is_leader _salt _right_doc_id"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame and append columns that collide with the operators' internal names."""
    extra_columns = {
        name: F.lit("extra")
        for name in _CONFLICTING_COLUMNS
        if f"{name} " not in schema
    }
    return (
        spark.createDataFrame(make_arrow_table(rows, schema))
        .coalesce(2)
        .withColumns(extra_columns)
    )


def to_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def random_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lowercase_ascii(text))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(text: str | None, name: str = WORD_BPE) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids
