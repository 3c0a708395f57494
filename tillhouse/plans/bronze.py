"""Bronze layer: raw sales, one row per transaction, with source and ingestion metadata.

A batch is the set of rows sharing an `ingestion_timestamp`. Merged batches are recorded in the
table's commit metadata, so rerunning a job does not merge a batch twice.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import from_micros, to_utc, to_micros
from tillhouse.operators.dedupe import dedupe_by_key, dedupe_hot_keys
from tillhouse.operators.joins import anti_join
from tillhouse.operators.skew import skew_share_threshold
from tillhouse.plans.tables import COMPACTIONS, upsert_into
from tillhouse.sales import BATCH, ID, SALE_COLUMNS, SOURCE, TIE_BREAK_COLUMNS
from tillhouse.sources.exports import (
    first_existing_path,
    read_delivery,
    report_rejected_files,
)
from tillhouse.sources.inferred_types import apply_file_types, file_types
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)

MERGED_BATCHES = "merged_batches"
BATCH_SIZES = "batch_sizes"

# Incoming rows are deduplicated by id, or by batch if the id is null (one such row per batch).
MERGE_KEYS = (ID, "unkeyed_batch")


class RejectedFilesError(ValueError):
    """Raised in strict mode when a delivery contains rejected files."""


class LateRowsError(ValueError):
    """Raised in strict mode when rows arrive for batches that are already merged."""


@dataclass(frozen=True)
class LoadReport:
    """A load's input path, whether it wrote data, and the first rejected files with reasons."""

    input_path: str
    written: bool
    refused: list[Row] = field(default_factory=list)


def prepare_batch(df: DataFrame, run_time: datetime) -> DataFrame:
    """Deduplicate incoming rows by transaction and set their ingestion timestamp to `run_time`."""
    deduped = dedupe_by_key(df, [ID], TIE_BREAK_COLUMNS)
    return deduped.withColumn(BATCH, F.lit(to_utc(run_time))).select(*SALE_COLUMNS)


def dedupe_batches(changes: DataFrame, *, by_id: bool = False) -> DataFrame:
    """Deduplicate by batch and transaction, keeping the row that merging the batch would apply.

    With `by_id`, rows are partitioned by id alone, so a window over each transaction needs no
    further shuffle or sort. Hot ids are reduced to one row per batch first to avoid skew.
    """
    df = changes.select(*SALE_COLUMNS)
    keys = [ID, BATCH]
    if not by_id:
        return dedupe_by_key(df, keys, TIE_BREAK_COLUMNS, stored=True)
    balanced = dedupe_hot_keys(
        df, keys, TIE_BREAK_COLUMNS, hot_by=[ID], share=skew_share_threshold(df)
    )
    return dedupe_by_key(balanced.repartition(ID), keys, TIE_BREAK_COLUMNS)


def latest_first() -> list[Column | str]:
    """Return the sort order that ranks a transaction's rows by precedence, latest batch first."""
    return [F.desc(BATCH), *TIE_BREAK_COLUMNS]


def effective_export_time() -> Column:
    """Return `exported_at`, or the ingestion time if `exported_at` is null or later (clock skew)."""
    return F.least("exported_at", BATCH)


def with_merge_keys(changes: DataFrame) -> DataFrame:
    """Select the raw sale columns and the `MERGE_KEYS` columns."""
    return changes.select(
        *SALE_COLUMNS, F.when(F.isnull(ID), F.col(BATCH)).alias("unkeyed_batch")
    )


def remove_unkeyed_rows(existing: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove the null-id rows in `deletes` from `existing`, matching on all sale columns."""
    content = F.when(F.isnull(ID), F.struct(*SALE_COLUMNS)).alias("_content")
    delete_keys = materialize(deletes.filter(F.isnull(ID)).select(content).distinct())
    if delete_keys.isEmpty():
        return existing
    return anti_join(existing.select("*", content), delete_keys, ["_content"]).drop(
        "_content"
    )


def batch_sizes(changes: DataFrame) -> dict[int, int]:
    """Return the row count of each batch, keyed by batch timestamp in microseconds."""
    return dict(changes.groupBy(F.unix_micros(BATCH)).count().collect())


def get_batch_growth(
    recorded_sizes: Mapping[str, int], sizes: Mapping[int, int]
) -> dict[int, int]:
    """Return added row counts for batches that exceed their `BATCH_SIZES` entry, oldest first."""
    growth = {
        ts: sizes[ts] - recorded_sizes.get(str(ts), sizes[ts]) for ts in sorted(sizes)
    }
    return {ts: added_rows for ts, added_rows in growth.items() if added_rows > 0}


@scratch_scope()
def load_initial(
    bronze: Table,
    path: str,
    run_time: datetime,
    *,
    strict: bool = False,
    type_log: Table | None = None,
) -> LoadReport:
    """Create the table from the initial export. If the table exists, the export is not read.

    Rejected files are skipped, or fail the load if `strict`. If all files are rejected, nothing is
    written, so the load can be retried once they are fixed.

    With a `type_log`, column types are inferred per file from all values in each column, and that
    table gets one row per file with its inferred types or rejection reason.
    """
    if bronze.exists():
        log.info("%s exists; skipping the initial load", bronze.path)
        return LoadReport(path, written=False)
    batch, rejected = _read_batch(bronze.spark, path, run_time, strict, type_log)
    return LoadReport(path, batch is not None and bronze.create(batch), rejected)


@scratch_scope()
def merge_delivery(
    bronze: Table,
    paths: Sequence[str],
    run_time: datetime,
    *,
    strict: bool = False,
    type_log: Table | None = None,
) -> LoadReport:
    """Upsert the first existing path in `paths` as the batch for `run_time`.

    The batch overwrites existing rows even if its data is older, so falling back to the initial
    export reverts any corrections merged since. The table is created if missing. Files are read as
    in `load_initial`.
    """
    path = first_existing_path(bronze.spark, paths)
    merged = bronze.note(MERGED_BATCHES, [])
    batch_ts = to_micros(run_time)
    if batch_ts in merged:
        log.info("The batch of %s is already merged", run_time)
        return LoadReport(path, written=False)
    log.info("Merging %s", path)
    batch, rejected = _read_batch(bronze.spark, path, run_time, strict, type_log)
    if batch is not None:
        upsert_into(bronze, batch, [ID], {MERGED_BATCHES: [*merged, batch_ts]})
    return LoadReport(path, batch is not None, rejected)


def merge_backlog(bronze: Table, changes: DataFrame, *, strict: bool = False) -> int:
    """Merge all pending batches as if applied oldest first, and return the number merged.

    Sequential merges would keep only the latest row per transaction, so a single upsert is enough.

    Batch sizes are recorded in the commit metadata. A batch that has grown since it was merged has
    a late-arriving file, whose rows are left to `merge_late_rows`. This logs a warning or, if
    `strict`, fails the job before anything is written.
    """
    merged = bronze.note(MERGED_BATCHES, [])
    recorded_sizes = bronze.note(BATCH_SIZES, {})
    sizes = batch_sizes(changes)
    if growth := get_batch_growth(recorded_sizes, sizes):
        details = "; ".join(
            f"{from_micros(ts)} by {count} rows" for ts, count in growth.items()
        )
        message = f"Batches have grown since they were merged: {details}"
        if strict:
            raise LateRowsError(message)
        log.warning("%s", message)
    if pending := sorted(sizes.keys() - set(merged)):
        pending_rows = changes.filter(
            F.col(BATCH).isin([from_micros(ts) for ts in pending])
        )
        latest = dedupe_by_key(
            with_merge_keys(pending_rows), MERGE_KEYS, latest_first(), stored=True
        )
        updates = latest.select(*SALE_COLUMNS)
        recorded_sizes = recorded_sizes | {str(ts): sizes[ts] for ts in pending}
        upsert_into(
            bronze,
            updates,
            [ID],
            {MERGED_BATCHES: merged + pending, BATCH_SIZES: recorded_sizes},
        )
    return len(pending)


@scratch_scope()
def merge_newest(bronze: Table, changes: DataFrame) -> None:
    """Upsert the latest row per id by effective export time, which is stored in `written_at`.

    The merge is idempotent and independent of delivery order. Null is treated as a single id, and
    duplicate ids left by other merges are deduplicated.
    """
    incoming = changes.select(
        *SALE_COLUMNS, effective_export_time().alias("written_at")
    )

    def keep_latest(existing: DataFrame) -> DataFrame:
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        combined = combined.withColumn("written_at", F.coalesce("written_at", BATCH))
        return dedupe_by_key(
            combined,
            [ID],
            [F.desc("written_at"), BATCH, *TIE_BREAK_COLUMNS],
            stored=True,
        )

    if not bronze.exists():
        bronze.create(keep_latest(incoming.limit(0)))
    elif "written_at" not in (existing := bronze.read()).columns:
        bronze.rewrite(keep_latest)
    else:
        missing_written_at = existing.filter("written_at IS NULL")
        bronze.rewrite(
            keep_latest, incoming.select(ID).union(missing_written_at.select(ID))
        )


def changed_ids_predicate(
    bronze: Table, old_version: int, new_version: int
) -> Column | None:
    """Return a predicate matching all bronze or silver rows for ids merged between two versions.

    Null ids always match. Returns None if bronze was also changed by an operation that does not
    set a batch timestamp on its rows, such as a rollback.
    """
    commits = [
        (bronze.note(MERGED_BATCHES, [], version), bronze.note(COMPACTIONS, 0, version))
        for version in range(old_version, new_version + 1)
    ]
    if any(before == after for before, after in pairwise(commits)):
        return None
    (old_batches, _), (all_batches, _) = commits[0], commits[-1]
    return F.col(BATCH).isin(
        [from_micros(ts) for ts in all_batches[len(old_batches) :]]
    ) | F.isnull(ID)


def _read_batch(
    spark: SparkSession,
    path: str,
    run_time: datetime,
    strict: bool,
    type_log: Table | None,
) -> tuple[DataFrame | None, list[Row]]:
    """Return the batch (None if every file was rejected) and the first rejected files."""
    delivery = read_delivery(spark, path)
    batch = prepare_batch(delivery.rows, run_time)
    rejected = report_rejected_files(delivery.refused)
    if type_log is not None:
        types = materialize(file_types(delivery))
        entries = types.withColumns(
            {"input_path": F.lit(path), BATCH: F.lit(to_utc(run_time))}
        )
        upsert_into(type_log, entries, [BATCH, "input_path", SOURCE, "accepted"])
        batch = apply_file_types(batch, types)
    if strict and rejected:
        raise RejectedFilesError(
            f"Files in {path} were refused, first of all {rejected[0][SOURCE]}"
        )
    if rejected and delivery.files.filter("accepted").isEmpty():
        log.warning("No file in %s was accepted, so nothing is written", path)
        return None, rejected
    return batch, rejected
