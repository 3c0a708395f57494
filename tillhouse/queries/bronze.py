"""Bronze layer jobs that load and merge raw sales."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.bronze import (
    load_initial,
    merge_backlog,
    merge_delivery,
    merge_newest,
)
from tillhouse.plans.rollback import find_largest_batch, roll_back_batch
from tillhouse.quality import merges
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    BRONZE,
    CHANGES,
    INCREMENT_LINES,
    INITIAL_LINES,
    NEXT_RUN_TIME,
    RUN_TIME,
    create_export_folders,
    export_folder,
    new_sales_table,
    read,
    write_and_read_back,
    create_table_from_dataset,
)
from tillhouse.sources.scratch import scratch_scope


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bronze table from the initial export; a second load is a no-op.

    Returns the table, with one row per id. Fields stay as strings so that cleaning rules can
    change without the shops having to resend their files.
    """
    bronze = new_sales_table(spark, "bronze")
    with scratch_scope():
        export_dir = export_folder(spark, data_dir, INITIAL_LINES)
        load_initial(bronze, export_dir, RUN_TIME)
        load_initial(bronze, export_dir, NEXT_RUN_TIME)
    return bronze.read()


BRONZE_INITIAL_LOAD_SQL = f"SELECT * FROM {sql.csv_batch(INITIAL_LINES, '2024-01-01')}"


def bronze_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of CSV files into the bronze table by transaction id.

    Shops send full records with no insert/update flag, so the id determines the operation. Returns
    the full table after the merge.
    """
    bronze = create_table_from_dataset(spark, data_dir, BRONZE)
    with scratch_scope():
        merge_delivery(
            bronze, [export_folder(spark, data_dir, INCREMENT_LINES)], NEXT_RUN_TIME
        )
    return bronze.read()


BRONZE_INCREMENTAL_MERGE_SQL = f"""
WITH batch AS {sql.csv_batch(INCREMENT_LINES, "2024-01-02")}
SELECT * FROM {sql.upsert(BRONZE, "batch")}
"""


def bronze_merge_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with no target table, then with no increment, which replays the initial export.

    The merge job must handle both the first run and a day with no new files. Returns the table,
    in which the replay has reverted the corrections.
    """
    bronze = new_sales_table(spark, "bronze")
    with scratch_scope():
        initial_dir, increment_dir = create_export_folders(spark, data_dir)
        merge_delivery(bronze, [increment_dir, initial_dir], RUN_TIME)
        merge_delivery(
            bronze, [f"{increment_dir}-of-next-day", initial_dir], NEXT_RUN_TIME
        )
    return bronze.read()


BRONZE_MERGE_FALLBACK_SQL = f"""
WITH created AS {sql.csv_batch(INCREMENT_LINES, "2024-01-01")},
     replayed AS {sql.csv_batch(INITIAL_LINES, "2024-01-02")}
SELECT * FROM {sql.upsert("created", "replayed")}
"""


def bronze_backlog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending batches in a single upsert.

    After an outage this rewrites the table once instead of once per batch, with the same result.
    Returns the full table.
    """
    bronze = create_table_from_dataset(spark, data_dir, BRONZE)
    merge_backlog(bronze, read(spark, data_dir, CHANGES))
    return bronze.read()


BRONZE_BACKLOG_MERGE_SQL = f"""
WITH latest AS {sql.LATEST_CHANGES}
SELECT * FROM {sql.upsert(BRONZE, "latest")}
UNION ALL SELECT * FROM {sql.DEDUPED_CHANGES} WHERE transaction_id IS NULL
"""


def bronze_merge_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by effective export time, so late-arriving rows never overwrite a newer correction.

    Suitable for out-of-order or redelivered data. Returns one row per id, with `written_at`.
    """
    bronze = create_table_from_dataset(spark, data_dir, BRONZE)
    merge_newest(bronze, read(spark, data_dir, CHANGES))
    return bronze.read()


BRONZE_MERGE_NEWEST_WINS_SQL = f"""
SELECT * FROM (
    SELECT {sql.COLUMNS}, ingestion_timestamp AS written_at FROM txn_bronze
    UNION ALL
    SELECT {sql.COLUMNS}, if(exported_at <= ingestion_timestamp, exported_at, ingestion_timestamp)
    FROM txn_changes
) QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY written_at DESC, ingestion_timestamp, {sql.TIEBREAK_ORDER}) = 1
"""


def bronze_batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog, roll back its largest batch, and return the restored and deleted rows.

    A bad batch is often detected only after later ones have been merged. Their rows must be
    preserved, so restoring an earlier table version is not an option.
    """
    bronze = create_table_from_dataset(spark, data_dir, BRONZE)
    changes = read(spark, data_dir, CHANGES)
    original = bronze.read()
    merge_backlog(bronze, changes)
    return roll_back_batch(
        bronze, original, changes, find_largest_batch(changes) or RUN_TIME
    )


_STORED_ONCE = f"""(SELECT * FROM txn_bronze QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY {sql.TIEBREAK_ORDER}, ingestion_timestamp) = 1)"""

BRONZE_BATCH_ROLLBACK_SQL = f"""
WITH batches AS {sql.DEDUPED_CHANGES}, bad AS (
    SELECT ingestion_timestamp FROM txn_changes GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), standing AS (
    SELECT transaction_id FROM batches b WHERE ingestion_timestamp = (FROM bad) AND NOT EXISTS (
        FROM batches later WHERE later.transaction_id = b.transaction_id
        AND later.ingestion_timestamp > b.ingestion_timestamp)
), previous AS (
    SELECT * EXCLUDE (merged) FROM (
        SELECT *, true AS merged FROM batches WHERE ingestion_timestamp < (FROM bad)
        UNION ALL SELECT *, false FROM {_STORED_ONCE}
    ) QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY merged DESC, ingestion_timestamp DESC) = 1
)
SELECT transaction_id, if(source_file IS NULL, 'delete', 'restore') AS action,
    {sql.FIELDS}, ingestion_timestamp, source_file
FROM standing LEFT JOIN previous USING (transaction_id)
"""


def batch_key_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch by transaction id, counting the copies and distinct variants.

    A merge can apply only one row per id. Multiple variants mean that the duplicates conflict.
    """
    return merges.batch_conflicts(read(spark, data_dir, CHANGES))


BATCH_KEY_DEDUPE_SQL = f"""
SELECT r.*, copies, variants FROM {sql.DEDUPED_CHANGES} r JOIN (
    SELECT ingestion_timestamp, transaction_id, count(*) AS copies,
        count(DISTINCT {sql.sale_fields_struct("c")}) AS variants
    FROM txn_changes c GROUP BY ALL
) g ON r.ingestion_timestamp = g.ingestion_timestamp
    AND r.transaction_id IS NOT DISTINCT FROM g.transaction_id
"""


def merge_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch that a merge drops, inserts, updates or leaves unchanged.

    Returns one row per batch, with the table's row count after the merge. A mostly unchanged batch
    suggests that a shop is resending data unnecessarily.
    """
    return merges.batch_metrics(
        read(spark, data_dir, BRONZE), read(spark, data_dir, CHANGES)
    )


MERGE_BATCH_METRICS_SQL = f"""
WITH steps AS (
    SELECT transaction_id, ingestion_timestamp, {sql.sale_fields_struct("r")} AS sale,
        lag({sql.sale_fields_struct("r")}) OVER w AS before, row_number() OVER w AS turn
    FROM {sql.DEDUPED_CHANGES} r
    WINDOW w AS (PARTITION BY transaction_id ORDER BY ingestion_timestamp)
), outcomes AS (
    SELECT ingestion_timestamp, CASE
        WHEN transaction_id IS NULL THEN 'inserted'
        WHEN turn > 1 THEN if(sale IS DISTINCT FROM before, 'updated', 'unchanged')
        WHEN NOT EXISTS (FROM txn_bronze b WHERE b.transaction_id = s.transaction_id)
            THEN 'inserted'
        WHEN EXISTS (FROM txn_bronze b WHERE b.transaction_id = s.transaction_id
            AND {sql.sale_fields_struct("b")} IS DISTINCT FROM s.sale) THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM steps s
), counts AS (
    SELECT ingestion_timestamp, count(*) AS kept,
        count(*) FILTER (outcome = 'inserted') AS inserted,
        count(*) FILTER (outcome = 'updated') AS updated,
        count(*) FILTER (outcome = 'unchanged') AS unchanged
    FROM outcomes GROUP BY 1
)
SELECT ingestion_timestamp, received, received - kept AS dropped, inserted, updated, unchanged,
    (SELECT count(*) FROM txn_bronze)
        + (sum(inserted) OVER (ORDER BY ingestion_timestamp))::BIGINT AS table_rows
FROM counts JOIN (SELECT ingestion_timestamp, count(*) AS received FROM txn_changes GROUP BY 1)
USING (ingestion_timestamp)
"""


def merge_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit trail of the raw values that merges overwrite.

    Bronze keeps only the latest value. The audit trail has one row per batch, id and field, with
    the old and new values, for resolving disputes.
    """
    bronze = read(spark, data_dir, BRONZE)
    changes = read(spark, data_dir, CHANGES)
    return write_and_read_back(
        merges.overwritten_values(bronze, changes), "audit_trail"
    )


MERGE_FIELD_CHANGES_SQL = f"""
WITH steps AS (
    SELECT *, lag(r) OVER w AS before, row_number() OVER w AS turn FROM (
        SELECT *, true AS merged FROM {sql.DEDUPED_CHANGES}
        UNION ALL SELECT *, false FROM {_STORED_ONCE}
    ) r WHERE transaction_id IS NOT NULL
    WINDOW w AS (PARTITION BY transaction_id ORDER BY merged, ingestion_timestamp)
)
""" + " UNION ALL ".join(
    f"""SELECT ingestion_timestamp, transaction_id, '{name}' AS field_name,
        before.{name} AS old_value, {name} AS new_value, source_file
    FROM steps WHERE turn > 1 AND before.{name} IS DISTINCT FROM {name}"""
    for name in sql.FIELD_NAMES
)
