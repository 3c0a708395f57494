"""Scratch space in the folder that the cluster shares, named by `spark.checkpoint.dir`.

Intermediate results are written there as Parquet rather than cached on executors: they survive
the loss of an executor, and Spark knows their true size when it decides on a broadcast.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Location, literal_path


class _ScratchFolder(Location):
    """A temporary directory created with a unique name, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark, f"{_shared_root(spark)}/tillhouse-{label}-{uuid4().hex}"
        )
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


_scope: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when the enclosing `scratch_scope` or application exits."""
    scratch_dir = _ScratchFolder(spark, label)
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.absolute()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Also works as a decorator."""
    scoped_dirs: list[_ScratchFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `df` once, write it to scratch space, and return a DataFrame that reads it back."""
    return _write_and_read_back(
        df, scratch_folder(df.sparkSession, "step"), compression
    )


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute()` and delete its intermediate scratch directories."""
    result_dir = scratch_folder(spark, "result")
    with scratch_scope():
        return _write_and_read_back(compute(), result_dir)


def _write_and_read_back(
    df: DataFrame, directory: str, compression: str | None = None
) -> DataFrame:
    path = f"{directory}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
