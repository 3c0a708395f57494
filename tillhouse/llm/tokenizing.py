"""Encode batches of texts so that each distinct word is tokenized only once.

Token ids are *packed* as one binary value per text, holding little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.workers import to_list_array, lengths_to_offsets
from tillhouse.sources.files import Location

DEFAULT_TOKENIZER = "word_bpe_49k.json"

ID_TYPE = np.dtype("<u4")

# Size limit for each worker's cache of encoded words.
CACHE_BYTES = 32 << 20

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_SYMBOLS = "".join(
    chr(b if b in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(256)
)

# Config of tokenizers that lowercase, drop whitespace and split letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters and ASCII punctuation, which behave the same in all Unicode versions.
_PUNCTUATION = r"[!-/:-@\[-`{-~]"
_PLAIN_CHUNK = f"[A-Za-zÀ-ÖØ-öø-ÿ]*{_PUNCTUATION}*"
_PLAIN_WORD = re.compile(f"[a-zß-öø-ÿ]+|{_PUNCTUATION}+")
_LOWER_CASE = "".join(filter(str.islower, map(chr, range(256))))


def default_tokenizer_path() -> str:
    """Return the path to `DEFAULT_TOKENIZER`, based on the `TOKENIZER_DIR` environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"


def read_tokenizer(spark: SparkSession, path: str | None) -> str:
    """Read tokenizer JSON from a local path or Spark-readable URI. Executors do not need the file."""
    path = path or default_tokenizer_path()
    return (
        Location(spark, path).read_text()
        if ":/" in path
        else Path(path).read_text("utf-8")
    )


def pack_token_ids(ids: np.ndarray, counts: np.ndarray | list[int]) -> pa.BinaryArray:
    """Pack a flat array of token ids into binary values, with `counts` giving the ids per value."""
    offsets = pa.array(lengths_to_offsets(counts) * ID_TYPE.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids.astype(ID_TYPE).tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    """Unpack token ids into lists of 32-bit integers."""
    buffer = pc.binary_join(to_list_array(packed, [len(packed)]), b"")[0].as_buffer()
    counts = pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize
    return to_list_array(np.frombuffer(buffer, "<i4"), counts)


class WordwiseEncoder(ABC):
    """Encoder that matches the `tokenizers` library, without special tokens, truncation or padding.

    Texts are split into pieces that the tokenizer is known to encode independently. With an
    unrecognized config, each text is a single piece. An encoder starts with only its JSON and
    initializes the rest lazily, so it can be broadcast and then reused by all tasks on a worker.
    """

    def __init__(self, tokenizer_json: str, memo_bytes: int = CACHE_BYTES):
        self._json = tokenizer_json
        self._memo_bytes = memo_bytes
        self._memo = pa.schema({"piece": pa.string(), "ids": pa.binary()}).empty_table()
        self._by_words = _supports_word_splitting(json.loads(tokenizer_json))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text. Null texts produce no ids."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_words:
            return self._remembered(texts)
        chunks = pc.ascii_split_whitespace(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        ids = self._encode_chunks(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(chunks.offsets, ids), b"")

    @abstractmethod
    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Return the token ids of distinct, uncached pieces."""

    def _as_word(self, piece: str) -> str | None:
        """Return the piece as byte-level symbols if it is known to be one normalized word, else None."""
        if not (self._by_words and _PLAIN_WORD.fullmatch(piece)):
            return None
        if piece.isascii():
            return piece
        return piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Encode a plain chunk like `Word,` as the pieces `word` and `,`, and any other chunk as is."""
        is_plain = pc.match_substring_regex(chunks, f"^{_PLAIN_CHUNK}$")
        lowercased = pc.utf8_lower(chunks)
        prefixes = pc.if_else(
            is_plain, pc.ascii_rtrim(lowercased, string.punctuation), chunks
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(lowercased, _LOWER_CASE), "")
        ids = self._remembered(pa.concat_arrays([prefixes, suffixes]))
        return pc.binary_join_element_wise(ids[: len(chunks)], ids[len(chunks) :], b"")

    def _remembered(self, pieces: pa.StringArray) -> pa.BinaryArray:
        while self._memo.nbytes > self._memo_bytes and len(self._memo):
            # Evict the newer half of the cache, since the most frequent pieces tend to appear first.
            self._memo = self._memo[: len(self._memo) // 2]
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        cache_hits = self._memo.filter(pc.is_in(self._memo["piece"], distinct_pieces))
        cache_misses = distinct_pieces.filter(
            pc.invert(pc.is_in(distinct_pieces, cache_hits["piece"]))
        )
        encoded = self._encode_pieces(
            cache_misses.to_numpy(zero_copy_only=False).tolist()
        )
        ids = pack_token_ids(
            np.fromiter(chain.from_iterable(encoded), ID_TYPE), list(map(len, encoded))
        )
        new_entries = pa.table({"piece": cache_misses, "ids": ids})
        self._memo = pa.concat_tables([self._memo, new_entries]).combine_chunks()
        batch_entries = pa.concat_tables([cache_hits, new_entries])
        indices = pc.index_in(distinct_pieces, batch_entries["piece"]).take(
            dict_encoded.indices
        )
        return batch_entries["ids"].combine_chunks().take(indices)


class LibraryEncoder(WordwiseEncoder):
    """Encoder that delegates each piece to the `tokenizers` library, so it supports any model."""

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        tokenizer = self.tokenizer
        tokenize_word = self.tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize_word(word)]
                if (word := self._as_word(piece))
                else tokenizer.encode(piece, add_special_tokens=False).ids
            )
            for piece in pieces
        ]


def _supports_word_splitting(config: dict) -> bool:
    """Return whether whitespace, case and trailing punctuation can safely be preprocessed."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not any(
            token["normalized"] or re.search(rf"\s|^{_PLAIN_CHUNK}$", token["content"])
            for token in config["added_tokens"]
        )
    )
