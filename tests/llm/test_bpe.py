import json
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    to_multiset,
    library,
    library_ids,
    table,
    tokenizer_path,
)
from tillhouse.llm.bpe import TrieCodec, decode, encode, round_trip
from tillhouse.llm.bpe_trie import MergeTable, build_trie
from tillhouse.llm.tokenizing import LibraryEncoder, unpack_token_ids

EDGE_CASE_STRINGS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'s",
        "'LL",
        "'",
        "don't",
    ),
    *(
        "ΟΔΟΣ",
        "İ",
        "ẞ",
        "ß",
        "ÿ",
        "µ",
        "×",
        "É",
        "J\u030c",
        "e\u0301",
        "\u0301",
        "中文",
        "🙂",
    ),
    *(" ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2028", "\x00"),
    *(".", ",", "$$$", "12", "½"),
    *("a", "aa", "the", "The", "in", "ing", "th", "er", "ha"),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=30
).map("".join)


def read_tokenizer_config(name):
    return Path(tokenizer_path(name)).read_text("utf-8")


@cache
def encoders(name):
    """Build both encoders with caches small enough to force frequent eviction."""
    return [
        encoder_cls(read_tokenizer_config(name), memo_bytes=2000)
        for encoder_cls in (TrieCodec, LibraryEncoder)
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=150)
@given(st.lists(TEXT_STRATEGY | st.none(), min_size=1, max_size=5))
def test_encode_matches_reference_for_arbitrary_text(name, texts):
    for encoder in encoders(name):
        ids = unpack_token_ids(encoder.encode(pa.array(texts, pa.string()))).to_pylist()
        assert ids == [library_ids(text, name) for text in texts]


def test_encode_matches_reference_for_latin_characters():
    texts = [f"{c} a{c} {c}a A{c}. {c}{c}," for c in map(chr, range(0x250))]
    for encoder in encoders(WORD_BPE):
        assert unpack_token_ids(encoder.encode(pa.array(texts))).to_pylist() == list(
            map(library_ids, texts)
        )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 52_000) | st.sampled_from([49_407, 50_256])), min_size=1
    )
)
def test_decode_matches_reference_for_arbitrary_ids(name, id_lists):
    texts = (
        encoders(name)[0].decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    )
    assert texts == [
        library(name).decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_shared_prefix_is_encoded_once(monkeypatch):
    merges = MergeTable({"a": 0, "b": 1, "c": 2, "aa": 3}, [("a", "a")], "")
    calls = []
    original_last_token = merges._last_token
    monkeypatch.setattr(
        merges,
        "_last_token",
        lambda *args: calls.append(args) or original_last_token(*args),
    )
    prefix = "a" * 101
    encoded = merges.encode(build_trie([f"{prefix}b", f"{prefix}c"]))
    assert encoded == {f"{prefix}b": [3] * 50 + [0, 1], f"{prefix}c": [3] * 50 + [0, 2]}
    assert len(calls) == len(prefix) + 2


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(read_tokenizer_config(BYTE_BPE))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        TrieCodec(json.dumps(config))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, "No id."),
    (3, "Twice"),
    (3, "Twice"),
    (4, " ".join(EDGE_CASE_STRINGS)),
]


def test_round_trip_matches_reference_for_edge_cases_and_long_documents(spark):
    docs = [*EDGE_CASE_DOCS, (5, "ha" * 20_000), (6, "Many words, " * 20_000)]
    actual = Counter(
        (row.doc_id, row.n_tokens, tuple(row.ids), row.decoded)
        for row in round_trip(table(spark, docs)).collect()
    )
    assert actual == Counter(
        (
            doc_id,
            len(ids),
            tuple(ids),
            library(WORD_BPE).decode(ids, skip_special_tokens=False),
        )
        for doc_id, text in docs
        for ids in [library_ids(text)]
    )


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []])
def test_byte_level_round_trip_is_lossless(spark, docs):
    path = tokenizer_path(BYTE_BPE)
    decoded_df = decode(encode(table(spark, docs), path), f"file:{path}")
    assert to_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in docs
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, cast(x'61FF62' AS string) AS text")
    assert encode(docs_df).first().ids == library_ids("a\ufffdb")


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = table(
        spark, [(1, None), (2, [None, -1, 0, 10**6])], "doc_id long, ids array<int>"
    )
    assert to_multiset(decode(encoded_df)) == Counter([(1, ""), (2, "!")])
