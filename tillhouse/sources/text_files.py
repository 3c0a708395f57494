"""Read the header and data lines of text files without silently skipping any file or line."""

import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, count, islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import clone_session
from tillhouse.sources.files import Location, literal_path
from tillhouse.sources.scratch import scratch_folder

# The file listing is paginated so that only one page is held in memory at a time.
_PAGE_FILES = 10_000
_THREADS = 16

# A very high open cost forces Spark to put each file or split in its own partition.
_ONE_SPLIT_PER_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(1 << 40)}
_ROWS_PER_PARTITION = 1 << 33


def read_first_lines(
    spark: SparkSession, paths: Sequence[str], *, only_unreadable: bool = False
) -> DataFrame:
    """Return the `uri` and first `line` of every file under `paths`, without reading further.

    Files that Spark's readers would skip have a reason in `obstacle` instead of a line: the file
    is empty, or it or a parent directory has a hidden name. `_SUCCESS` and checksum files are
    excluded.
    """
    reader = _FirstLineReader(spark)
    listing_dir = scratch_folder(spark, "listing")
    files = chain.from_iterable(map(reader.walk, paths))
    if only_unreadable:
        files = (file for file in files if file[1])
    with ThreadPoolExecutor(_THREADS) as pool:
        for page_no in count():
            if not (
                page := list(pool.map(reader.describe, islice(files, _PAGE_FILES)))
            ):
                break
            Location(spark, f"{listing_dir}/{page_no}.json").write_text(
                "\n".join(map(json.dumps, page))
            )
    return spark.read.json(
        literal_path(listing_dir), "uri string, line string, obstacle string"
    )


def read_data_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return every `line` after the header of each file under `paths`, with the file's `uri`.

    The text source has no line numbers, so a header can only be identified as the first row of a
    partition at file offset 0. The scan is planned with one split per partition, and that plan is
    pinned by converting it to an RDD.
    """
    scan_session = clone_session(spark, _ONE_SPLIT_PER_FILE_SETTINGS)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    text_df = scan_session.read.text(
        list(map(literal_path, paths)), recursiveFileLookup=True
    )
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    flagged_df = text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("value").alias("line"),
        (is_first_row & (F.input_file_block_start() == 0)).alias("is_first"),
    )
    lines_df = flagged_df.filter("NOT is_first").drop("is_first")
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines_df._jdf.javaRDD(), lines_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


class _FirstLineReader:
    """Lists and opens files through Hadoop, decompressing them as Spark would."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsc.hadoopConfiguration()
        class_names = (
            "fs.Path",
            "io.compress.CompressionCodecFactory",
            "util.LineReader",
            "io.Text",
        )
        self._new_path, codec_factory, self._line_reader, self._new_text = (
            getattr(spark._jvm, f"org.apache.hadoop.{name}") for name in class_names
        )
        self._codecs = codec_factory(self._settings)

    def walk(self, path: str) -> Iterator[tuple[Any, str | None]]:
        """Yield the Hadoop path and skip reason, if any, of each file under `path`."""
        root = self._new_path(path)
        fs = root.getFileSystem(self._settings)
        pending_dirs = [(root, False)]
        while pending_dirs:
            directory, in_hidden_dir = pending_dirs.pop()
            for status in fs.listStatus(directory):
                entry = status.getPath()
                name = entry.getName()
                is_hidden = in_hidden_dir or _is_hidden(name)
                if status.isDirectory():
                    pending_dirs.append((entry, is_hidden))
                elif not is_hidden:
                    yield entry, None if status.getLen() else "empty file"
                elif name != "_SUCCESS" and not name.endswith(".crc"):
                    yield entry, "hidden name"

    def describe(self, file: tuple[Any, str | None]) -> dict[str, str | None]:
        """Build the `read_first_lines` record for one file."""
        path, skip_reason = file
        uri = self._new_path(path.toString()).toUri().toString()
        return {
            "uri": uri,
            "line": None if skip_reason else self._read(path),
            "obstacle": skip_reason,
        }

    def _read(self, path: Any) -> str:
        stream = path.getFileSystem(self._settings).open(path)
        line = self._new_text()
        try:
            if (codec := self._codecs.getCodec(path)) is not None:
                stream = codec.createInputStream(stream)
            self._line_reader(stream).readLine(line)
        finally:
            stream.close()
        return line.toString().removeprefix("\ufeff")


def _is_hidden(name: str) -> bool:
    is_partition = "=" in name
    return (
        name[0] == "."
        or (name[0] == "_" and not is_partition)
        or name.endswith("._COPYING_")
    )
