"""SCD Type 2 sales history: every version of each sale, with its validity period."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import from_micros
from tillhouse.operators.bitemporal import build_bitemporal_periods
from tillhouse.operators.dedupe import dedupe_by_key
from tillhouse.operators.joins import lookup, prefilter, semi_join, anti_join
from tillhouse.operators.periods import coalesce_periods, resolve_overlaps
from tillhouse.operators.skew import materialize_unless_tiny
from tillhouse.operators.versions import (
    SnapshotChanges,
    TrackingConfig,
    active_versions,
    close_versions,
    open_versions,
    replay_versions,
)
from tillhouse.plans.bronze import dedupe_batches, effective_export_time
from tillhouse.plans.silver import valid_sales
from tillhouse.sales import (
    BATCH,
    ID,
    ID_RANGE,
    MEASURE_COLUMNS,
    SALE_COLUMNS,
    SALE_FIELDS,
    TIE_BREAK_COLUMNS,
    TRACKED_COLUMNS,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import CommitMetadata, Table

log = logging.getLogger(__name__)

PRODUCT_AND_MEASURE_TRACKING = TrackingConfig((ID,), TRACKED_COLUMNS)
FULL_SYNC_TRACKING = TrackingConfig(
    (ID,), SALE_FIELDS, null_safe=True, close_missing=True, open_unkeyed=False
)

LAST_REPLAYED_BATCH = "last_replayed_batch"


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table, partitioned so updates neither read nor rewrite closed versions."""
    return Table(spark, path, partition_by=["is_active", ID_RANGE])


def initialize_history(
    history: Table,
    snapshot: DataFrame,
    as_of: date,
    notes: CommitMetadata | None = None,
) -> bool:
    """Create history, if missing, with one active version per row. Return True if created."""
    if history.exists():
        return False
    history.overwrite(open_versions(snapshot, as_of), notes=notes)
    return True


@scratch_scope()
def update_history(
    history: Table,
    snapshot: DataFrame,
    as_of: date,
    set_aside: Table,
    tracking: TrackingConfig = PRODUCT_AND_MEASURE_TRACKING,
    notes: CommitMetadata | None = None,
) -> int:
    """Apply a snapshot, writing closed and new versions in one commit. Create the table if missing.

    Snapshot rows that cannot be applied overwrite the `set_aside` quarantine table, which is only
    created when first needed. Returns the number of quarantined rows.
    """
    if initialize_history(history, snapshot, as_of, notes):
        return 0
    changes = SnapshotChanges(history.read(), snapshot, tracking)
    quarantined = changes.set_aside()
    count = quarantined.count()
    if count or set_aside.exists():
        set_aside.overwrite(quarantined, replace_schema=True)
    if count:
        log.warning("%d snapshot rows were set aside in %s", count, set_aside.path)
    history.rewrite(
        lambda existing: changes.apply(existing, as_of),
        _mark_active(changes.keys()),
        notes,
    )
    return count


def append_new_sales(history: Table, snapshot: DataFrame, as_of: date) -> None:
    """Append snapshot rows that have no active version, without closing or rewriting any rows."""
    active_ids = (
        prefilter(active_versions(history.read()), snapshot, [ID]).select(ID).distinct()
    )
    history.append(open_versions(anti_join(snapshot, active_ids, [ID]), as_of))


@scratch_scope()
def replay_batches(
    history: Table, changes: DataFrame, notes: CommitMetadata | None = None
) -> None:
    """Extend history as if the merge, cleaning and history jobs had run after each raw batch.

    Batches must be complete and newer than any already replayed. Null ids are excluded. Existing
    versions, whichever job wrote them, are only ever modified by closing them. If an id has several
    active versions, the latest is used for comparison and all are closed together.
    """
    min_ts, max_ts = changes.agg(
        F.unix_micros(F.min(BATCH)), F.unix_micros(F.max(BATCH))
    ).first()
    watermark = history.note(LAST_REPLAYED_BATCH)
    if min_ts is not None and watermark is not None and min_ts <= watermark:
        raise ValueError(
            f"The batch of {from_micros(min_ts)} comes too late: "
            f"history has reached {from_micros(watermark)}"
        )
    notes = {
        **(notes or {}),
        LAST_REPLAYED_BATCH: watermark if max_ts is None else max_ts,
    }
    states = valid_sales(dedupe_batches(changes.filter(F.isnotnull(ID))))
    if not history.exists():
        history.create(_build_versions(states), notes)
        return

    states = materialize(states)
    ids = materialize_unless_tiny(states.select(ID).distinct())

    def extend_history(existing: DataFrame) -> DataFrame:
        active = semi_join(active_versions(existing), ids, [ID])
        current = dedupe_by_key(
            active, [ID], [F.desc("start_date"), *TIE_BREAK_COLUMNS]
        )
        # A null batch timestamp sorts the existing state first and identifies it after the replay.
        baseline = current.select(*SALE_COLUMNS).withColumn(BATCH, F.lit(None))
        replayed = materialize(_build_versions(states.unionByName(baseline)))
        end_dates = replayed.filter(F.isnull(BATCH)).select(
            ID, F.col("end_date").alias("_ends")
        )
        updated = close_versions(
            lookup(existing, end_dates, [ID]), F.isnotnull("_ends"), F.col("_ends")
        )
        new_versions = replayed.filter(F.isnotnull(BATCH))
        return updated.drop("_ends").unionByName(new_versions, allowMissingColumns=True)

    history.rewrite(extend_history, _mark_active(ids), notes)


def build_bitemporal_history(changes: DataFrame) -> DataFrame:
    """Return each valid state of a sale with its valid-time and system-time (batch) periods.

    Valid time starts at the effective export time, so late-arriving corrections are ordered
    correctly. Ties on export time keep the first row ingested. An invalid row closes the previous
    state but is not returned. Null ids are excluded.
    """
    timestamped = changes.filter(F.isnotnull(ID)).withColumn(
        "valid_from", effective_export_time()
    )
    first_arrivals = dedupe_by_key(
        timestamped, [ID, "valid_from"], [BATCH, *SALE_FIELDS], stored=True
    )
    states = materialize(first_arrivals)
    periods = build_bitemporal_periods(
        states.select(ID, "valid_from", F.col(BATCH).alias("known_from")), [ID]
    )
    sales = valid_sales(states.select(ID, *SALE_FIELDS, "valid_from"))
    return sales.join(periods, [ID, "valid_from"]).select(
        ID, *SALE_FIELDS, *periods.columns[1:]
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions with equal sale fields.

    Null ids and empty periods are dropped.
    """
    periods = coalesce_periods(history.filter(F.isnotnull(ID)), [ID, *SALE_FIELDS])
    return periods.withColumn("is_active", F.isnull("end_date"))


def repair_history(history: DataFrame) -> DataFrame:
    """Resolve overlapping versions of each transaction and recompute `is_active` from the dates.

    Date coverage is preserved for every id. Overlaps are resolved by latest start, then latest
    batch, and an interrupted version resumes after the overlap. Empty periods are dropped.

    Two cases are left unchanged for manual review: null ids, and ids flagged as active although all
    their versions have ended, since correcting the flag would deactivate the sale.
    """
    flags = history.groupBy(ID).agg(
        F.bool_or("is_active").alias("active"),
        F.bool_or(F.isnull("end_date")).alias("open"),
    )
    ambiguous_ids = materialize(
        flags.filter(F.isnull(ID) | F.expr("active AND NOT open")).select(ID)
    )
    repairable = anti_join(history, ambiguous_ids, [ID], null_safe=True)
    extra_cols = history.drop(
        *SALE_COLUMNS, "start_date", "end_date", "is_active"
    ).columns
    return (
        resolve_overlaps(
            repairable, [ID], F.struct(BATCH, *TIE_BREAK_COLUMNS, *extra_cols)
        )
        .select(
            ID,
            "value.*",
            "start_date",
            "end_date",
            F.isnull("end_date").alias("is_active"),
        )
        .select(*history.columns)
        .unionByName(semi_join(history, ambiguous_ids, [ID], null_safe=True))
    )


def _mark_active(ids: DataFrame) -> DataFrame:
    return ids.withColumn("is_active", F.lit(True))


def _build_versions(states: DataFrame) -> DataFrame:
    return replay_versions(states, [ID], BATCH, MEASURE_COLUMNS, "product_category")
