"""Run the pipeline from CSV exports to the seven bronze, silver and gold tables.

A full run rebuilds silver and the star schema and compares all of silver with history. An
incremental run propagates only newly merged transactions, so its shuffles scale with the delivery
rather than the warehouse. To support this, each table records the bronze version it last processed.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.clock import to_utc
from tillhouse.plans.bronze import (
    RejectedFilesError,
    changed_ids_predicate,
    load_initial,
    merge_delivery,
)
from tillhouse.plans.history import history_table, update_history
from tillhouse.plans.silver import rebuild_silver, reclean_silver, with_iso_dates
from tillhouse.plans.star import Star
from tillhouse.plans.tables import compact, ranged_table
from tillhouse.sales import ID
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import CommitMetadata, Table

log = logging.getLogger(__name__)

Job = Callable[[], object]

JOB_NAMES = ("load", "merge", "silver", "history", "star")

_LAST_RUN = "last_run"
_BRONZE_VERSION = "bronze_version"


class JobFailedError(RuntimeError):
    """Raised when a job exhausts its retries. `job` holds its name, and the cause is chained."""

    def __init__(self, job: str):
        super().__init__(f"Job '{job}' failed; the jobs after it were not started")
        self.job = job


@dataclass(frozen=True)
class Warehouse:
    """The tables maintained by the pipeline."""

    bronze: Table
    silver: Table
    history: Table
    set_aside: Table
    file_types: Table
    star: Star

    @classmethod
    def at(cls, spark: SparkSession, base_path: str) -> "Warehouse":
        """Return the warehouse rooted at `base_path`."""
        return cls(
            bronze=ranged_table(spark, f"{base_path}/bronze/sales"),
            silver=ranged_table(spark, f"{base_path}/silver/sales"),
            history=history_table(spark, f"{base_path}/gold/sales_history"),
            set_aside=Table(spark, f"{base_path}/quarantine/ambiguous_sales"),
            file_types=Table(spark, f"{base_path}/bronze/file_types"),
            star=Star(spark, f"{base_path}/gold"),
        )

    def read(self) -> dict[str, DataFrame]:
        """Return the seven tables keyed by name, omitting any that do not exist yet."""
        layers = {"bronze": self.bronze, "silver": self.silver, "history": self.history}
        tables = {
            name: table.read() for name, table in layers.items() if table.exists()
        }
        return tables | (self.star.read() if self.star.fact.exists() else {})

    def compact(self) -> None:
        """Rewrite the large tables sorted by id, with one directory per partition."""
        for table in (self.bronze, self.silver, self.history, self.star.fact):
            if table.exists():
                compact(table, [ID])


@dataclass
class Run:
    """The five jobs of a pipeline run. Downstream jobs read the tables written upstream.

    Attributes:
        tables: Target warehouse.
        initial: File or directory of the initial export.
        increment: File or directory of the changes. If absent, the initial export is merged again.
        time: Run timestamp recorded on every write; defaults to now. Jobs that already committed
            for this timestamp are skipped, so rerunning with it resumes an interrupted run.
        incremental: Whether to propagate only the merged transactions. Other rows then keep their
            `processing_date`, and dimension members keep their keys. A table is still fully
            rebuilt if it is missing or its changes are unknown.
        strict: Whether a rejected file fails its job. Otherwise it is reported and skipped.
        iso_dates: Whether cleaning also accepts dates in yyyy-MM-dd format.
        infer_types: Whether to infer each column's type per file from all of its values.
            Every file is then logged in the `file_types` table.
    """

    tables: Warehouse
    initial: str
    increment: str | None = None
    time: datetime | None = None
    incremental: bool = False
    strict: bool = False
    iso_dates: bool = False
    infer_types: bool = False

    def __post_init__(self) -> None:
        self.time = to_utc(self.time)
        log.info("Run time: %s", self.time.isoformat())

    def jobs(self) -> dict[str, Job]:
        """Return the jobs keyed by name, in execution order."""
        steps = self._load, self._merge, self._clean, self._track, self._model
        return dict(zip(JOB_NAMES, steps, strict=True))

    def _load(self) -> None:
        load_initial(self.tables.bronze, self.initial, self.time, **self._reading())
        if not self.tables.bronze.exists():
            # Otherwise the merge would create bronze from the increment and block the initial load.
            raise RejectedFilesError(f"All files in {self.initial} were refused")

    def _merge(self) -> None:
        input_paths = (
            [self.increment, self.initial] if self.increment else [self.initial]
        )
        merge_delivery(self.tables.bronze, input_paths, self.time, **self._reading())

    def _reading(self) -> dict:
        type_log = self.tables.file_types if self.infer_types else None
        return {"strict": self.strict, "type_log": type_log}

    def _clean(self) -> None:
        bronze = self.tables.bronze
        silver = self.tables.silver
        if self._is_done(silver):
            return
        raw_df = with_iso_dates(bronze.read()) if self.iso_dates else bronze.read()
        change_filter, metadata = self._catch_up(silver, bronze.version())
        if change_filter is None:
            rebuild_silver(silver, raw_df, self.time.date(), metadata)
        else:
            reclean_silver(
                silver, raw_df.filter(change_filter), self.time.date(), metadata
            )

    @scratch_scope()
    def _track(self) -> None:
        silver = self.tables.silver
        history = self.tables.history
        if self._is_done(history):
            return
        change_filter, metadata = self._catch_up(history, silver.note(_BRONZE_VERSION))
        snapshot_df = (
            silver.read()
            if change_filter is None
            else materialize(silver.read().filter(change_filter))
        )
        update_history(
            history,
            snapshot_df,
            self.time.date(),
            self.tables.set_aside,
            notes=metadata,
        )

    def _model(self) -> None:
        silver = self.tables.silver
        star = self.tables.star
        if self._is_done(star.fact):
            return
        bronze_version = silver.note(_BRONZE_VERSION)
        change_filter, metadata = self._catch_up(star.fact, bronze_version)
        if change_filter is None:
            star.rebuild(silver.read(), notes=metadata)
        else:
            # Use bronze: sales that became invalid are gone from silver but still have stale facts.
            outdated_df = self.tables.bronze.read(bronze_version).filter(change_filter)
            star.refresh(outdated_df, silver.read().filter(change_filter), metadata)

    def _is_done(self, table: Table) -> bool:
        return table.note(_LAST_RUN) == self.time.isoformat()

    def _catch_up(
        self, table: Table, bronze_version: int
    ) -> tuple[Column | None, CommitMetadata]:
        """Return the change filter for `table` (None for a full refresh) and commit metadata."""
        metadata = {_LAST_RUN: self.time.isoformat(), _BRONZE_VERSION: bronze_version}
        processed_version = table.note(_BRONZE_VERSION)
        if not self.incremental or processed_version is None:
            return None, metadata
        return (
            changed_ids_predicate(
                self.tables.bronze, processed_version, bronze_version
            ),
            metadata,
        )


def run_medallion(
    spark: SparkSession,
    initial_path: str,
    increment_path: str | None,
    base_path: str,
    run_time: datetime | None = None,
    *,
    retries: int = 1,
    **options: bool,
) -> Warehouse:
    """Build bronze, silver, history and the star schema in `base_path`. See `Run` for options."""
    warehouse = Warehouse.at(spark, base_path)
    run_jobs(
        Run(warehouse, initial_path, increment_path, run_time, **options).jobs(),
        retries,
    )
    return warehouse


def run_jobs(jobs: Mapping[str, Job], retries: int = 1) -> None:
    """Run jobs in order, retrying each up to `retries` times, and stop if one still fails."""
    for name, job in jobs.items():
        for retries_left in range(retries, -1, -1):
            log.info("Starting job '%s'", name)
            try:
                job()
                break
            except Exception as error:
                log.error(
                    "Job '%s' failed with %d retries left: %s",
                    name,
                    retries_left,
                    error,
                )
                if not retries_left:
                    raise JobFailedError(name) from error
