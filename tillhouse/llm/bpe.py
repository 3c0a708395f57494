"""BPE encoding and decoding compatible with the `tokenizers` library.

For each batch of texts, a task collects the words its worker has not seen yet and encodes them
using a trie. No shuffle is required. The tokenizer can be any byte-level BPE in the library's JSON
format; only normalization and pre-tokenization of unusual text are delegated to the library.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.bpe_trie import MergeTable, build_trie
from tillhouse.llm.tokenizing import (
    BYTE_SYMBOLS,
    WordwiseEncoder,
    read_tokenizer,
    unpack_token_ids,
)
from tillhouse.llm.workers import to_list_array, map_column

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each document without truncating, padding or adding special tokens.

    Returns `doc_id` and `ids` for every input row, including duplicates and rows with a null
    `doc_id`. Null and empty texts produce no tokens. Special tokens that appear literally in the
    text are mapped to their IDs. Other columns are ignored, and empty input produces no rows.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [unpack_token_ids(codec.value.encode(texts))]

    return map_column(
        docs.select("doc_id", "text"), "text", encode_batch, "ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's `ids`, keeping special tokens, and return `doc_id` and `text`.

    A null list decodes to an empty string. Null and out-of-vocabulary token IDs are skipped.
    """
    codec = _broadcast_codec(encoded.sparkSession, tokenizer_path)

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        return [codec.value.decode(ids)]

    return map_column(
        encoded.select("doc_id", "ids"), "ids", decode_batch, "text string"
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str | None = None, *, packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `ids` and `decoded`.

    If `packed` is true, `ids` is a single binary value of little-endian unsigned 32-bit integers.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        packed_ids = codec.value.encode(texts)
        ids = unpack_token_ids(packed_ids)
        return [
            ids.value_lengths(),
            packed_ids if packed else ids,
            codec.value.decode(ids),
        ]

    output_schema = (
        f"n_tokens long, ids {'binary' if packed else 'array<int>'}, decoded string"
    )
    return map_column(
        docs.select("doc_id", "text"), "text", round_trip_batch, output_schema
    )


def _broadcast_codec(spark: SparkSession, path: str | None) -> "Broadcast[TrieCodec]":
    """Broadcast the codec. Its size depends on the tokenizer file, not on the corpus."""
    return spark.sparkContext.broadcast(TrieCodec(read_tokenizer(spark, path)))


class TrieCodec(WordwiseEncoder):
    """Encodes and decodes Arrow arrays. Raises `ValueError` for unsupported tokenizers."""

    def __init__(self, tokenizer_json: str, **options):
        super().__init__(tokenizer_json, **options)
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._decodes_bytes = config["decoder"] is not None

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to a string."""
        flat_ids = ids.flatten().fill_null(-1)
        unknown_id = len(self._spellings) - 1
        is_known = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, unknown_id))
        tokens = self._spellings.take(pc.if_else(is_known, flat_ids, unknown_id))
        joined = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        if self._decodes_bytes:
            texts = [raw.decode(errors="replace") for raw in joined.to_pylist()]
            return pa.array(texts, pa.string())
        return pc.binary_replace_slice(joined, 0, 1, b"").view(pa.string())

    @cached_property
    def _merges(self) -> MergeTable:
        model = json.loads(self._json)["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return MergeTable(model["vocab"], merges, model.get("end_of_word_suffix") or "")

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Lookup table from token ID to bytes, with a final empty entry for unknown IDs.

        If the tokenizer has no decoder, each token is prefixed with a space.
        """
        tokens = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

        def to_bytes(token: str) -> bytes:
            if not self._decodes_bytes:
                return f" {token}".encode()
            is_byte_level = set(token) <= symbol_to_byte.keys()
            return (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )

        return pa.array(
            [
                to_bytes(tokens[i]) if i in tokens else b""
                for i in range(max(tokens) + 2)
            ]
        )

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        pre_tokenized = [
            (word,) if (word := self._as_word(piece)) else tuple(self._parts(piece))
            for piece in pieces
        ]
        words = {
            part for parts in pre_tokenized for part in parts if isinstance(part, str)
        }
        ids = self._merges.encode(build_trie(words)) | {
            i: [i] for i in self._special.values()
        }
        return [
            [token_id for part in parts for token_id in ids[part]]
            for parts in pre_tokenized
        ]

    def _parts(self, piece: str) -> Iterator[str | int]:
        """Pre-tokenize `piece`, yielding byte-level words and special token IDs in order."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        for segment in self._special_pattern.split(piece):
            if segment in self._special:
                yield self._special[segment]
            elif segment:
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                yield from (
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("The tokenizer is not a byte-level BPE")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append("decoder")
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer settings: {', '.join(sorted(set(unsupported)))}"
        )
