"""Versioned Parquet tables that are safe to update.

Spark cannot overwrite Parquet files that it is reading, and a failed overwrite loses data.
Each write therefore goes to a new directory and then commits a small JSON manifest listing the
partition directories that make up the new version::

    <table>/write=00000001-3f9c01aa/id_range=17/part-....parquet
    <table>/write=00000001-3f9c01aa/id_range=18/part-....parquet
    <table>/write=00000002-b41e77d0/id_range=18/part-....parquet
    <table>/_versions/00000001.json
    <table>/_versions/00000002.json

A write is not visible until its manifest exists. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.skew import is_estimated_small
from tillhouse.sources.files import Location, literal_path
from tillhouse.sources.partitions import (
    filter_partition_folders,
    rebalance_for_write,
    get_partitions,
    with_id_range,
)
from tillhouse.sources.schemas import check_same_columns, merge_schemas

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]
CommitMetadata = Mapping[str, Any]

# Maximum partitions each task may write to. Above this, a shuffle costs less than the small files.
_FEW_PARTITIONS = 8


class MissingTable(LookupError):
    """Raised when a table's path has no committed version."""


@dataclass(frozen=True)
class _Version:
    number: int = 0
    paths: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    partition_by: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table.

    `partition_by` takes effect on the next full write. Besides regular columns it may include
    `ID_RANGE`, a hidden partition column derived from the transaction id. Every write accepts
    `notes`: JSON metadata that is committed atomically with the data and kept until replaced. Jobs
    use it to record their progress, which makes restarts idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = Location(spark, path).absolute()
        self.partition_by = list(partition_by)
        self._newest_seen = _Version(partition_by=self.partition_by)

    def version(self) -> int:
        """Return the latest version number, which equals the number of commits."""
        return self._latest().number

    def exists(self) -> bool:
        """Return whether the table has a committed version. A directory alone does not count."""
        return self.version() > 0

    def note(self, key: str, default: Any = None, version: int | None = None) -> Any:
        """Return the commit metadata value for `key` as of `version` (latest by default)."""
        return self._as_of(version).notes.get(key, default)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at `version` (latest by default). Later writes do not affect it."""
        snapshot = self._as_of(version)
        return self._scan(snapshot, snapshot.paths)

    def read_partitions(self, touching: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `touching` map to, without listing the others."""
        snapshot = self._latest()
        partitions = get_partitions(touching, snapshot.partition_by)
        return self._scan(
            snapshot,
            filter_partition_folders(
                partitions, snapshot.paths, len(snapshot.partition_by)
            ),
        )

    def adopt(self, parquet_path: str) -> "Table":
        """Initialize the table from existing unpartitioned Parquet data, leaving it in place."""
        source_path = Location(self.spark, parquet_path).absolute()
        schema = self.spark.read.parquet(literal_path(source_path)).schema
        self._publish(_Version(1, [source_path], schema.jsonValue()))
        return self

    def declare(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            schema_json = StructType.fromDDL(schema).jsonValue()
            self._publish(_Version(1, [], schema_json, self.partition_by))

    def create(self, df: DataFrame, notes: CommitMetadata | None = None) -> bool:
        """Create the table from `df` if it does not exist. Return whether it was created."""
        if self.exists():
            return False
        self.append(df, notes)
        return True

    def overwrite(
        self,
        df: DataFrame,
        *,
        replace_schema: bool = False,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Replace all rows. Column names and types must match unless `replace_schema` is set.

        Unlike the other writes, this never shuffles: data rebuilt from a partitioned table is
        already clustered by partition.
        """
        snapshot = self._latest()
        if snapshot.number and not replace_schema:
            schema = StructType.fromJson(snapshot.schema)
            check_same_columns(schema, df.schema)
            df = df.select(*schema.names)
        empty_base = _Version(
            snapshot.number, partition_by=self.partition_by, notes=snapshot.notes
        )
        self._write(empty_base, df, [], notes, gather=False)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows, creating the table if needed. Columns missing on either side read as null."""
        snapshot = self._latest()
        self._write(snapshot, df, snapshot.paths, notes, gather=True)

    def rewrite(
        self,
        transform: Transform,
        touching: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Rewrite only the affected partitions, leaving the others unchanged.

        Affected partitions are derived from the partition columns available in `touching`; if it
        is omitted, all are rewritten. `transform` takes their rows and returns the replacement.
        """
        snapshot = self._latest()
        base = replace(
            snapshot, partition_by=snapshot.partition_by or self.partition_by
        )
        partitions = get_partitions(touching, base.partition_by)
        affected_paths = filter_partition_folders(
            partitions, snapshot.paths, len(snapshot.partition_by)
        )
        df = self._scan(snapshot, affected_paths)
        retained_paths = sorted(set(snapshot.paths) - set(affected_paths))
        has_few_partitions = (
            partitions is not None and len(partitions) <= _FEW_PARTITIONS
        )
        should_rebalance = not (
            has_few_partitions and (snapshot.partition_by or is_estimated_small(df))
        )
        self._write(base, transform(df), retained_paths, notes, should_rebalance)

    def _scan(self, snapshot: _Version, paths: list[str]) -> DataFrame:
        if not snapshot.number:
            raise MissingTable(f"No table at {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        reader = self.spark.read.schema(schema)
        paths = list(map(literal_path, paths))
        if snapshot.partition_by:
            return (
                reader.option("basePath", self.path)
                .parquet(*paths)
                .select(*schema.names)
            )
        return reader.parquet(*paths)

    def _write(
        self,
        base: _Version,
        df: DataFrame,
        retained_paths: list[str],
        notes: CommitMetadata | None,
        gather: bool,
    ) -> None:
        schema = merge_schemas(StructType.fromJson(base.schema), df.schema)
        next_version = base.number + 1
        partition_by = base.partition_by
        output_dir = f"{self.path}/write={next_version:08d}-{uuid4().hex[:8]}"
        df = with_id_range(df, partition_by)
        if gather and partition_by:
            df = rebalance_for_write(df, partition_by)
        df.write.parquet(output_dir, partitionBy=partition_by or None)
        paths = retained_paths + Location(self.spark, output_dir).find(
            "/*=*" * len(partition_by)
        )
        metadata = {**base.notes, **(notes or {})}
        self._publish(
            _Version(next_version, paths, schema.jsonValue(), partition_by, metadata)
        )

    def _publish(self, version: _Version) -> None:
        """Commit a version. Paths are stored relative to the table root, so it can be moved."""
        paths = [path.replace(f"{self.path}/", "./", 1) for path in version.paths]
        temp_file = Location(self.spark, f"{self.path}/_versions/draft-{uuid4().hex}")
        temp_file.write_text(json.dumps({**asdict(version), "paths": paths}))
        if not temp_file.rename(self._version_file(version.number)):
            raise FileExistsError(
                f"Version {version.number} of {self.path} is already written"
            )
        self._newest_seen = version
        log.info("Wrote version %d of %s", version.number, self.path)

    def _as_of(self, version: int | None) -> _Version:
        return self._latest() if version is None else self._load(version)

    def _load(self, version: int) -> _Version:
        manifest = json.loads(self._version_file(version).read_text())
        paths = [
            self.path + path[1:] if path.startswith("./") else path
            for path in manifest["paths"]
        ]
        return _Version(**{**manifest, "paths": paths})

    def _latest(self) -> _Version:
        """Find the latest version by exponential search; contiguous numbering avoids a listing."""
        version, step = self._newest_seen.number, 1
        while step:
            if self._version_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._newest_seen.number:
            self._newest_seen = self._load(version)
        return self._newest_seen

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version:08d}.json")
