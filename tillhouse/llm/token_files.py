"""Store token ids so that any document can be read with a single seek.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so they
share a dictionary trained on a sample of id arrays. A store is a directory containing:

- `dictionary.zstd` and `format.json`, which records the dictionary's SHA-256 and the id dtype.
- `frames/*.bin`: that hash, followed by the frames for one range of documents.
- `index/`, in Parquet: each document's `doc_id`, its frame's `file`, `offset` and `n_bytes`, its
  `n_tokens`, and `start`, the total number of ids in all preceding documents.

Every task attempt writes a uniquely named frame file, and only the index, which Spark commits,
determines which files are valid. Retried and speculative tasks therefore cannot corrupt a store.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.tokenizing import (
    ID_TYPE,
    LibraryEncoder,
    pack_token_ids,
    read_tokenizer,
    unpack_token_ids,
)
from tillhouse.llm.workers import (
    split_batches,
    lengths_to_offsets,
    prepare_workers,
    iter_run_bounds,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import range_partition_and_sort
from tillhouse.sources.files import Location, literal_path
from tillhouse.sources.scratch import materialize, scratch_scope

DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3

# Limits on the number and size of the documents used to train the dictionary.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_DOCUMENT_BYTES = 8 << 10

_READ_TOKENS = 1 << 20
_FRAME_SCHEMA = "file string, offset long, n_bytes long, n_tokens long, start long"


@dataclass(frozen=True)
class FrameFormat:
    """Metadata needed to read or write a store's frames. Usable without Spark."""

    folder: str
    dictionary: bytes
    id_type: str

    @property
    def digest(self) -> bytes:
        """The SHA-256 of the dictionary, used as the header of every frame file."""
        return hashlib.sha256(self.dictionary).digest()

    def read(self, file_name: str, offset: int, sizes: list[int]) -> list[np.ndarray]:
        """Read token ids from consecutive frames of the given sizes. Each frame has a checksum."""
        filesystem, folder = _resolve_filesystem(self.folder)
        with filesystem.open_input_file(f"{folder}/{file_name}") as source:
            if source.read_at(len(digest := self.digest), 0) != digest:
                raise ValueError(f"{file_name} was written with another dictionary")
            data = memoryview(source.read_at(sum(sizes), offset))
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        bounds = lengths_to_offsets(sizes).tolist()
        frames = (data[start:end] for start, end in zip(bounds, bounds[1:]))
        return [
            np.frombuffer(decompressor.decompress(frame), self.id_type)
            for frame in frames
        ]


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Tokenize each full text, append `end_id`, and write the ids to `path`, which must not exist.

    Documents are sorted by ascending `doc_id`, nulls last, with ties broken by a hash of the text.
    Duplicate rows are kept. A null or empty text is stored as just the end id. A corpus that is
    empty or too small to train on gets an empty dictionary. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", "text")
    tokenizer_json = read_tokenizer(spark, tokenizer_path)
    encoder = LibraryEncoder(tokenizer_json)
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    samples = _serialize_token_ids(
        encoder.encode(_sample_texts(texts_df, sample_documents)), end_id, id_type
    )
    frame_format = _create_store(spark, path, _train_zstd_dictionary(samples), id_type)

    prepare_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_json))
    sorted_df = range_partition_and_sort(
        texts_df, [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    )
    index = sorted_df.mapInArrow(
        lambda batches: _write_frames(batches, frame_format, broadcast_encoder, end_id),
        f"doc_id {dict(texts_df.dtypes)['doc_id']}, {_FRAME_SCHEMA}",
    )
    _with_global_offsets(materialize(index)).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's document index."""
    return spark.read.parquet(literal_path(f"{path}/index"))


def read_format(spark: SparkSession, path: str) -> FrameFormat:
    """Read a store's frame format. Raises `ValueError` on a dictionary hash mismatch."""
    metadata = json.loads(Location(spark, f"{path}/format.json").read_text())
    dictionary = Location(spark, f"{path}/dictionary.zstd").read_bytes()
    frame_format = FrameFormat(
        Location(spark, f"{path}/frames").absolute(), dictionary, metadata["id_type"]
    )
    if frame_format.digest.hex() != metadata["dictionary_sha256"]:
        raise ValueError(f"The dictionary of {path} does not have its recorded hash")
    return frame_format


def read_token_files(
    spark: SparkSession,
    path: str,
    index: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or only those in `index`.

    Only the required frames are read. If `packed`, each document's ids are a single binary value of
    little-endian unsigned 32-bit integers.
    """
    frame_format = read_format(spark, path)
    index = read_index(spark, path) if index is None else index

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chain.from_iterable(map(_group_adjacent_frames, batches)):
            file_name = rows["file"][0].as_py()
            offset = rows["offset"][0].as_py()
            id_arrays = frame_format.read(
                file_name, offset, rows["n_bytes"].to_pylist()
            )
            counts = list(map(len, id_arrays))
            ids = pack_token_ids(np.concatenate(id_arrays), counts)
            token_columns = {
                "n_tokens": pa.array(counts),
                "ids": ids if packed else unpack_token_ids(ids),
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "start": rows["start"], **token_columns}
            )

    prepare_workers(spark)
    doc_id_field = f"doc_id {dict(index.dtypes)['doc_id']}"
    ids_field = f"ids {'binary' if packed else 'array<int>'}"
    return index.mapInArrow(
        read_frames, f"{doc_id_field}, start long, n_tokens long, {ids_field}"
    )


def _sample_texts(texts_df: DataFrame, sample_size: int) -> pa.Array:
    """Sample up to `sample_size` distinct short texts by hash from across the corpus."""
    fraction = 2 * sample_size / max(texts_df.count(), 1)
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    short_texts_df = texts_df.select("text").filter(
        F.octet_length("text") <= SAMPLE_DOCUMENT_BYTES
    )
    sampled_rows = (
        short_texts_df.filter(uniform_hash < fraction)
        .distinct()
        .orderBy(uniform_hash)
        .take(sample_size)
    )
    return pa.array([row.text for row in sampled_rows], pa.string())


def _serialize_token_ids(
    packed: pa.BinaryArray, end_id: int, id_type: str
) -> list[bytes]:
    terminator = np.array([end_id], id_type).tobytes()
    return [
        np.frombuffer(ids, ID_TYPE).astype(id_type).tobytes() + terminator
        for ids in packed.tolist()
    ]


def _train_zstd_dictionary(samples: list[bytes]) -> bytes:
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails if the samples are too few or too short.
        return b""


def _create_store(
    spark: SparkSession, path: str, dictionary: bytes, id_type: str
) -> FrameFormat:
    folder = Location(spark, f"{path}/frames")
    frame_format = FrameFormat(folder.absolute(), dictionary, id_type)
    metadata = {"dictionary_sha256": frame_format.digest.hex(), "id_type": id_type}
    Location(spark, f"{path}/format.json").write_text(json.dumps(metadata))
    Location(spark, f"{path}/dictionary.zstd").write_bytes(dictionary)
    folder.make_folder()
    return frame_format


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path, which is not percent-encoded."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    frame_format: FrameFormat,
    encoder: "Broadcast[LibraryEncoder]",
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one file and yield index rows with a file-relative `start`."""
    batches = split_batches(batches, "text")
    if (first_batch := next(batches, None)) is None:
        return
    dictionary = zstandard.ZstdCompressionDict(frame_format.dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True, write_dict_id=False
    )
    filesystem, folder = _resolve_filesystem(frame_format.folder)
    file_name = f"{TaskContext.get().partitionId():010d}-{uuid4().hex}.bin"
    with filesystem.open_output_stream(f"{folder}/{file_name}") as sink:
        byte_offset, token_offset = sink.write(frame_format.digest), 0
        for batch in chain([first_batch], batches):
            payloads = _serialize_token_ids(
                encoder.value.encode(batch["text"]), end_id, frame_format.id_type
            )
            compressed = [compressor.compress(payload) for payload in payloads]
            sink.write(b"".join(compressed))
            n_bytes = np.array(list(map(len, compressed)))
            n_tokens = (
                np.array(list(map(len, payloads)))
                // np.dtype(frame_format.id_type).itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": byte_offset + lengths_to_offsets(n_bytes)[:-1],
                    "n_bytes": n_bytes,
                    "n_tokens": n_tokens,
                    "start": token_offset + lengths_to_offsets(n_tokens)[:-1],
                }
            )
            byte_offset, token_offset = (
                byte_offset + n_bytes.sum(),
                token_offset + n_tokens.sum(),
            )


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Convert `start` from a file-relative token offset to a global one.

    File names sort in partition order. The unpartitioned window holds only one row per file.
    """
    sizes_df = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    joined_df = lookup(
        index,
        materialize(sizes_df.select("file", base_offset.alias("before"))),
        ["file"],
    )
    return joined_df.withColumn("start", F.col("start") + F.col("before")).drop(
        "before"
    )


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into contiguous byte ranges, each fetchable with one bounded-size read."""
    index = index.sort_by([("file", "ascending"), ("offset", "ascending")])
    offsets, n_bytes, n_tokens = (
        index[c].to_numpy() for c in ("offset", "n_bytes", "n_tokens")
    )
    file_ids = index["file"].dictionary_encode().indices.to_numpy()
    is_boundary = np.ones(len(index), bool)
    is_boundary[1:] = (file_ids[1:] != file_ids[:-1]) | (
        offsets[1:] != (offsets + n_bytes)[:-1]
    )
    for start, end in iter_run_bounds(
        np.cumsum(is_boundary) + lengths_to_offsets(n_tokens)[:-1] // _READ_TOKENS
    ):
        yield index.slice(start, end - start)
