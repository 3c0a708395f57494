"""Queries that maintain and audit SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.versions import TrackingConfig
from tillhouse.plans.history import (
    FULL_SYNC_TRACKING,
    PRODUCT_AND_MEASURE_TRACKING,
    build_bitemporal_history,
    compact_history,
    history_table,
    repair_history,
    replay_batches,
    initialize_history,
    update_history,
)
from tillhouse.quality.integrity import check_history_integrity, snapshot_drift
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    CHANGES,
    HISTORY,
    NEXT_RUN_TIME,
    RUN_DATE,
    SNAPSHOT,
    new_table,
    read,
    write_and_read_back,
    create_table_from_dataset,
)
from tillhouse.sources.scratch import scratch_folder


def history_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize history from the first snapshot; repeating this the next day is a no-op.

    Every row becomes an active version, the baseline that later snapshots are compared with.
    """
    history = history_table(spark, scratch_folder(spark, "history"))
    snapshot = read(spark, data_dir, SNAPSHOT)
    initialize_history(history, snapshot, RUN_DATE)
    initialize_history(history, snapshot, NEXT_RUN_TIME.date())
    return history.read()


HISTORY_FIRST_LOAD_SQL = f"SELECT * FROM {sql.open_versions(SNAPSHOT)}"


def _update_history(
    spark: SparkSession, data_dir: str, tracking: TrackingConfig
) -> DataFrame:
    history = create_table_from_dataset(spark, data_dir, HISTORY)
    snapshot = read(spark, data_dir, SNAPSHOT)
    update_history(history, snapshot, RUN_DATE, new_table(spark, "set_aside"), tracking)
    return history.read()


def history_scd2_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an SCD Type 2 update that tracks changes to the product and measure columns.

    Closes superseded versions, preserving their values, and opens versions for changed and new
    sales. Snapshot rows with duplicate ids are quarantined because the correct row is ambiguous.
    Returns the full history.
    """
    return _update_history(spark, data_dir, PRODUCT_AND_MEASURE_TRACKING)


HISTORY_SCD2_UPDATE_SQL = (
    f"SELECT * FROM {sql.apply_snapshot(HISTORY, SNAPSHOT, '2024-01-01')}"
)


def history_scd2_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an SCD Type 2 update with null-safe comparison of all fields, closing deleted sales.

    Use this when the active versions must mirror the snapshot. Rows with a null or duplicate id
    are quarantined. Returns the full history.
    """
    return _update_history(spark, data_dir, FULL_SYNC_TRACKING)


HISTORY_SCD2_FULL_SYNC_SQL = f"""
WITH usable AS (
    SELECT * FROM txn_snapshot WHERE transaction_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
), judged AS (
    SELECT h.*, h.is_active AND h.transaction_id IS NOT NULL AND if(s.transaction_id IS NULL,
        NOT EXISTS (FROM txn_snapshot x WHERE x.transaction_id = h.transaction_id),
        {sql.sale_fields_struct("h")} IS DISTINCT FROM {sql.sale_fields_struct("s")}) AS closes
    FROM txn_history h LEFT JOIN usable s ON s.transaction_id = h.transaction_id
), {sql.close_and_open_versions("2024-01-01")}
"""


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history from raw batches, as if the jobs had run after each batch.

    Reconstructs versions for a period with no recorded history, in a single pass rather than one
    run per batch. Each version starts on its batch date.
    """
    history = history_table(spark, scratch_folder(spark, "history"))
    replay_batches(history, read(spark, data_dir, CHANGES))
    return history.read()


HISTORY_BACKFILL_SQL = f"""
WITH RECURSIVE states AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp) AS turn
    FROM {sql.convert_rows(sql.DEDUPED_CHANGES)} WHERE {sql.IS_VALID} AND transaction_id IS NOT NULL
), walk AS (
    SELECT transaction_id, turn, s AS active FROM states s WHERE turn = 1
    UNION ALL
    SELECT s.transaction_id, s.turn, if({sql.tracked_change("w.active", "s")}, s, w.active)
    FROM walk w JOIN states s ON s.transaction_id = w.transaction_id AND s.turn = w.turn + 1
), versions AS (
    SELECT {sql.COLUMNS}, {sql.utc_day("ingestion_timestamp")} AS start_date,
        lead(start_date) OVER (PARTITION BY transaction_id ORDER BY turn) AS end_date
    FROM (SELECT unnest(active) FROM walk WHERE turn = active.turn)
)
SELECT *, end_date IS NULL AS is_active FROM versions
"""


def history_bitemporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bitemporal history with the valid time and system time of each sale version.

    Late-arriving corrections apply at their valid time, and past reports remain reproducible.
    Returns the stored table, with one row for each `valid_to` that a version has had.
    """
    return write_and_read_back(
        build_bitemporal_history(read(spark, data_dir, CHANGES)), "bitemporal_history"
    )


HISTORY_BITEMPORAL_SQL = f"""
WITH states AS (
    SELECT *, least(exported_at, ingestion_timestamp) AS valid_from
    FROM txn_changes WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, valid_from
        ORDER BY ingestion_timestamp, {sql.TIEBREAK_ORDER}) = 1
), after_each_batch AS (
    SELECT transaction_id, valid_from, batch,
        lead(valid_from) OVER (PARTITION BY transaction_id, batch ORDER BY valid_from) AS valid_to
    FROM states JOIN (SELECT DISTINCT transaction_id, ingestion_timestamp AS batch FROM states)
    USING (transaction_id) WHERE ingestion_timestamp <= batch
), periods AS (
    SELECT transaction_id, valid_from, valid_to, min(batch) AS known_from, lead(min(batch))
        OVER (PARTITION BY transaction_id, valid_from ORDER BY min(batch)) AS known_to
    FROM after_each_batch GROUP BY 1, 2, 3
)
SELECT transaction_id, {sql.FIELDS}, valid_from, valid_to, known_from, known_to
FROM {sql.convert_rows("states")} JOIN periods USING (transaction_id, valid_from) WHERE {sql.IS_VALID}
"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compacted history, dropping empty intervals and merging adjacent identical versions.

    Reruns leave redundant versions. Removing them shrinks the table without changing point-in-time
    query results.
    """
    return write_and_read_back(
        compact_history(read(spark, data_dir, HISTORY)), "compacted_history"
    )


HISTORY_COMPACTION_SQL = f"""
WITH periods AS (
    SELECT *, max(stop) OVER (PARTITION BY transaction_id, {sql.FIELDS} ORDER BY start_date
        RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS reached
    FROM (SELECT *, coalesce(end_date, DATE 'infinity') AS stop FROM txn_history)
    WHERE transaction_id IS NOT NULL AND stop > start_date
), chains AS (
    SELECT *, max(if(start_date <= reached, NULL, start_date))
        OVER (PARTITION BY transaction_id, {sql.FIELDS} ORDER BY start_date) AS first_day
    FROM periods
)
SELECT transaction_id, {sql.FIELDS}, first_day AS start_date,
    nullif(max(stop), DATE 'infinity') AS end_date, isinf(max(stop)) AS is_active
FROM chains GROUP BY transaction_id, {sql.FIELDS}, first_day
"""


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose versions have overlaps, gaps or inconsistent active flags.

    These cause reports to double-count or miss a sale. Returns one row per id and problem.
    """
    return check_history_integrity(read(spark, data_dir, HISTORY))


HISTORY_INTEGRITY_AUDIT_SQL = """
WITH periods AS (
    SELECT *, max(stop) OVER (PARTITION BY transaction_id ORDER BY start_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM (SELECT *, coalesce(end_date, DATE 'infinity') AS stop FROM txn_history)
    WHERE stop > start_date
), ids AS (
    SELECT transaction_id, count(*) AS versions, count(*) FILTER (is_active) AS active
    FROM txn_history GROUP BY 1
), problems AS (
    SELECT transaction_id, 'no_active' AS problem FROM ids WHERE active = 0
    UNION SELECT transaction_id, 'many_active' FROM ids WHERE active > 1
    UNION SELECT transaction_id, 'wrong_flag' FROM txn_history WHERE is_active <> (end_date IS NULL)
    UNION SELECT transaction_id, 'negative_length' FROM txn_history WHERE end_date < start_date
    UNION SELECT transaction_id, 'overlap' FROM periods WHERE start_date < reached
    UNION SELECT transaction_id, 'gap' FROM periods WHERE start_date > reached
)
SELECT transaction_id, problem, versions FROM problems JOIN ids USING (transaction_id)
UNION ALL SELECT transaction_id, 'null_id', versions FROM ids WHERE transaction_id IS NULL
"""


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history with overlaps resolved, duplicates removed and active flags matching the dates.

    Each transaction covers the same dates as before, but with exactly one version per date, so
    point-in-time reports count it once.
    """
    return write_and_read_back(
        repair_history(read(spark, data_dir, HISTORY)), "repaired_history"
    )


_LARGEST_FIRST = sql.TIEBREAK_ORDER.replace("NULLS FIRST", "DESC NULLS LAST")

HISTORY_REPAIR_SQL = f"""
WITH marked AS (
    SELECT *, transaction_id IS NULL OR (bool_or(is_active) OVER id
        AND NOT bool_or(end_date IS NULL) OVER id) AS unclear
    FROM txn_history WINDOW id AS (PARTITION BY transaction_id)
), cuts AS (
    SELECT *, lead(day) OVER (PARTITION BY transaction_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT transaction_id, unnest([start_date, end_date]) AS day FROM marked)
    WHERE day IS NOT NULL
), won AS (
    FROM marked JOIN cuts USING (transaction_id) WHERE NOT unclear AND {sql.valid_on("day")}
    QUALIFY row_number() OVER (PARTITION BY transaction_id, day ORDER BY start_date DESC,
        ingestion_timestamp DESC, {_LARGEST_FIRST}, end_date DESC NULLS FIRST) = 1
), resumed AS (
    SELECT *, if(lag(next_day) OVER (PARTITION BY {sql.COLUMNS}, start_date, end_date ORDER BY day)
        = day, NULL, day) AS begins
    FROM won
), runs AS (
    SELECT {sql.COLUMNS}, since AS start_date, last(next_day ORDER BY day) AS end_date
    FROM (SELECT *, max(begins) OVER (PARTITION BY transaction_id ORDER BY day) AS since
        FROM resumed)
    GROUP BY {sql.COLUMNS}, since
)
SELECT *, end_date IS NULL AS is_active FROM runs
UNION ALL SELECT * EXCLUDE (unclear) FROM marked WHERE unclear
"""


def history_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the snapshot and history, including changes the next update would miss.

    Returns one row per mismatched id, with the drift status and the columns that differ.
    """
    return snapshot_drift(
        read(spark, data_dir, HISTORY), read(spark, data_dir, SNAPSHOT)
    )


HISTORY_SNAPSHOT_DRIFT_SQL = f"""
WITH active AS (FROM txn_history WHERE is_active), ids AS (
    SELECT transaction_id, count(*) FILTER (offered) AS in_snapshot,
        count(*) FILTER (NOT offered) AS in_history
    FROM (SELECT transaction_id, true AS offered FROM txn_snapshot
        UNION ALL SELECT transaction_id, false FROM active)
    WHERE transaction_id IS NOT NULL GROUP BY 1
)
SELECT transaction_id,
    if({sql.tracked_change("h", "s")}, 'tracked_change', 'missed_change') AS status,
    {sql.changed_columns("h", "s", sql.FIELD_NAMES)} AS differing_columns
FROM (FROM ids WHERE in_snapshot = 1 AND in_history = 1)
JOIN txn_snapshot s USING (transaction_id) JOIN active h USING (transaction_id)
WHERE {sql.sale_fields_struct("h")} IS DISTINCT FROM {sql.sale_fields_struct("s")}
UNION ALL
SELECT transaction_id, CASE WHEN in_snapshot > 1 OR in_history > 1 THEN 'ambiguous'
    WHEN in_history = 0 THEN 'new' ELSE 'vanished' END, []
FROM ids WHERE in_snapshot <> 1 OR in_history <> 1
"""
