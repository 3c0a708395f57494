"""Run this package's Arrow functions on executors, in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import Context
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

import tillhouse
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import scratch_folder

BATCH_BYTES = 2 << 20

# By default a batch of strings can reach 64 MB, and Spark holds several copies of it off-heap.
_ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to current and future executors, so they do not need it installed.

    Also caps the Arrow batch size at `BATCH_BYTES`, unless the session already sets a limit.
    """
    spark.conf.set(
        _ARROW_MAX_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_MAX_BATCH_BYTES_KEY, str(BATCH_BYTES)),
    )
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(tillhouse.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.write(source, source.relative_to(package_dir.parent))
    # An empty context keeps the folder out of any scratch scope, so it lives as long as the app.
    path = (
        f"{Context().run(scratch_folder, spark, 'library')}/tillhouse-{uuid4().hex}.zip"
    )
    Location(spark, path).write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Apply `func` to batches of `column`, replacing it with the columns in `output_ddl`.

    In a string column, invalid UTF-8 bytes are first converted to the replacement character.
    """
    if isinstance(df.schema[column].dataType, StringType):
        df = df.withColumn(column, F.make_valid_utf8(column))
    other_cols = [name for name in df.columns if name != column]
    new_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*(df.schema[name] for name in other_cols), *new_fields])
    arrow_types = to_arrow_schema(new_fields).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column):
            results = zip(func(batch[column]), arrow_types, strict=True)
            new_arrays = [
                pa.array(values, arrow_type) for values, arrow_type in results
            ]
            yield pa.record_batch(
                [*batch.select(other_cols).columns, *new_arrays], schema.names
            )
        # Python workers are reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    output_ddl: str,
) -> DataFrame:
    """Cogroup both sides by `keys` and apply `func`. The caller must bound the group size.

    The cost comes from comparing rows rather than their size, so small partitions are not coalesced.
    """
    prepare_workers(left.sparkSession)
    num_partitions = shuffle_partitions(left.sparkSession)
    # Re-alias the columns to avoid ambiguous references when both sides derive from one table.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(func, output_ddl)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so the total length of `column` exceeds `limit` by at most one value."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = length_func(values).fill_null(0).to_numpy()
        for start, end in iter_run_bounds(
            (np.cumsum(lengths, dtype=np.int64) - lengths) // limit
        ):
            yield batch.slice(start, end - start)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return zip(starts, [*starts[1:], len(values)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit hashes bijectively, so both high and low bits are well distributed."""
    product = hashes * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))
