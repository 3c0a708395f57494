"""Append-only streams for the raw log of CSV lines and for deduplicated exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import join_on, prefilter
from tillhouse.sales import DELIVERED_SCHEMA, ID, SALE_FIELDS, SOURCE
from tillhouse.sources.exports import (
    read_delivery,
    report_rejected_files,
    unreadable_files,
)
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import MicroBatch, Runner, read_file_stream

EXPORT_COLUMNS = (ID, *SALE_FIELDS, "exported_at")

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_EXPORT_DAY_COLUMN = "export_day"


def ingest_exports(
    landing: str,
    raw_log: Table,
    refused: Table,
    runner: Runner,
    files_per_trigger: int = 10_000,
) -> StreamingQuery:
    """Append the lines of each new CSV file under `landing` to `raw_log` exactly once.

    Files with an invalid header are logged and recorded in `refused`, which is created on the
    first rejection. The stream carries only file paths, at most `files_per_trigger` at a time,
    because a CSV stream would apply one header to all files. The file source skips empty and
    hidden files, so these are detected and recorded each time the stream starts.
    """
    spark = raw_log.spark
    raw_log.declare(DELIVERED_SCHEMA)
    _record_unreadable_files(landing, refused)
    files_df = read_file_stream(
        spark, landing, "binaryFile", _FILE_SCHEMA, maxFilesPerTrigger=files_per_trigger
    )

    def process_batch(batch: MicroBatch) -> None:
        paths = [path for (path,) in batch.rows.collect()]
        if not paths or not batch.is_due(raw_log):
            return
        delivery = read_delivery(spark, landing, paths)
        if batch.is_due(refused) and report_rejected_files(delivery.refused):
            refused.append(delivery.refused, batch.receipt)
        raw_log.append(delivery.rows, batch.receipt)

    return runner.for_each_batch(files_df.select("path"), process_batch)


@scratch_scope()
def _record_unreadable_files(landing: str, refused: Table) -> None:
    files_df = unreadable_files(refused.spark, landing)
    if refused.exists():
        files_df = files_df.join(
            refused.read(), [SOURCE, "reason"], "left_anti"
        ).select(*files_df.columns)
    if report_rejected_files(files_df):
        refused.append(files_df)


def export_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for `drop_resends`, partitioned by export day."""
    return Table(spark, path, partition_by=[_EXPORT_DAY_COLUMN])


def drop_resends(changes: DataFrame, exports: Table, runner: Runner) -> StreamingQuery:
    """Deduplicate exported rows and append only new ones to `exports`.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict streaming state.
    Rows are deduplicated against the target table instead. A resent row keeps its `exported_at`,
    so only the micro-batch's day partitions are read, and only rows with a matching hash are
    compared.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_due(exports):
            return
        new_df = batch.rows.distinct()
        if exports.exists():
            hash_column = {"_hash": F.xxhash64(*EXPORT_COLUMNS)}
            existing_df = exports.read_partitions(batch.rows).withColumns(hash_column)
            candidates_df = prefilter(
                existing_df,
                batch.rows.withColumns(hash_column).select("_hash"),
                ["_hash"],
            )
            new_df = join_on(
                new_df, candidates_df, EXPORT_COLUMNS, "left_anti", null_safe=True
            )
        exports.append(new_df, batch.receipt)

    # Use epoch days: a bad clock can produce years that cannot be parsed from a partition path.
    export_day = F.unix_date(utc_date("exported_at")).alias(_EXPORT_DAY_COLUMN)
    return runner.for_each_batch(
        changes.select(*EXPORT_COLUMNS, export_day), process_batch
    )
