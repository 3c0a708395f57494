"""Queries that clean raw sales and audit the data lost during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.silver import rebuild_silver, refresh_silver
from tillhouse.quality import raw
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    BRONZE,
    CHANGES,
    RUN_DATE,
    new_sales_table,
    read,
    write_and_read_back,
)
from tillhouse.sources.table import Table


def _rebuild_silver(spark: SparkSession, data_dir: str) -> Table:
    silver = new_sales_table(spark, "silver")
    rebuild_silver(silver, read(spark, data_dir, BRONZE), RUN_DATE)
    return silver


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table from bronze.

    All downstream jobs rely on its schema and on every sale being valid. Returns one row per
    distinct valid sale, with its derived columns.
    """
    return _rebuild_silver(spark, data_dir).read()


SILVER_REBUILD_SQL = f"SELECT * FROM {sql.silver(BRONZE)}"


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh silver from the changed transactions, and return the applied changes.

    Avoids reprocessing unchanged sales. Returns one row per id that was inserted, updated, or
    deleted because a correction made it invalid.
    """
    silver = _rebuild_silver(spark, data_dir)
    return refresh_silver(silver, read(spark, data_dir, CHANGES), RUN_DATE)


SILVER_INCREMENTAL_REFRESH_SQL = f"""
WITH latest AS {sql.LATEST_CHANGES}
SELECT l.transaction_id,
    CASE WHEN c.transaction_id IS NULL THEN 'delete' WHEN known THEN 'update' ELSE 'insert' END
        AS action,
    c.* EXCLUDE (transaction_id)
FROM latest l
LEFT JOIN {sql.silver("latest")} c ON c.transaction_id = l.transaction_id
LEFT JOIN (SELECT DISTINCT transaction_id, true AS known FROM {sql.silver(BRONZE)}) k
    ON k.transaction_id = l.transaction_id
WHERE known OR c.transaction_id IS NOT NULL
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail validation, with all rejection reasons.

    Cleaning drops these rows silently; they are stored unchanged here for correction at the source.
    """
    return write_and_read_back(
        raw.rejected_rows(read(spark, data_dir, BRONZE)), "rejected_rows"
    )


_FAILURES = ", ".join(
    f"""'{name}:' || CASE WHEN {name} IS NULL THEN 'missing'
        WHEN {sql.convert_field(name)} IS NULL THEN 'unreadable'
        WHEN {sql.convert_field(name)} <= 0 THEN 'not_positive' END"""
    for name in ("age", "quantity", "price_per_unit")
)

SILVER_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, [r FOR r IN [{_FAILURES}] IF r IS NOT NULL] AS reasons FROM txn_bronze)
WHERE reasons <> []
"""


def dedupe_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows that represent the same sale after cleaning.

    Shops resend sales with different casing, padding or date formats. Returns one row per id and
    cleaned sale, with its row count, raw variant count and earliest ingestion timestamp.
    """
    return raw.dedupe_raw_variants(read(spark, data_dir, CHANGES))


DEDUPE_CLEANED_ROWS_SQL = f"""
WITH spelled AS (SELECT *, {sql.sale_fields_struct("c")} AS spelling FROM txn_changes c)
SELECT transaction_id, {sql.FIELDS}, count(*) AS copies, count(DISTINCT spelling) AS spellings,
    min(ingestion_timestamp) AS first_ingested
FROM {sql.convert_rows("spelled")} GROUP BY ALL
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sale field, counting missing, unparseable and distinct values.

    Returns one row per field, showing how many values cleaning discards and how many variants it
    normalizes.
    """
    return raw.profile_fields(read(spark, data_dir, BRONZE))


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(*) AS row_count,
        count(*) - count({name}) AS null_values,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_values,
        count({name}) - count({sql.convert_field(name)}) AS unreadable_values,
        count(DISTINCT {name}) AS distinct_raw, count(DISTINCT {sql.convert_field(name)}) AS distinct_clean,
        max(length({name}))::INT AS max_length
    FROM txn_bronze""" for name in sql.FIELD_NAMES
)


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in each source file, counting unparseable and suspect dates.

    Returns one row per file. If a point-of-sale system uses a different format, its dates are
    silently nulled or parsed with day and month swapped.
    """
    return raw.profile_date_formats(read(spark, data_dir, BRONZE))


DATE_FORMAT_AUDIT_SQL = f"""
SELECT source_file, count(dmy) AS day_first, count(mdy) AS month_first, count(iso) AS iso_dates,
    count(*) - count(sale_date) AS missing,
    count(sale_date) - count(dmy) - count(mdy) - count(iso) AS unreadable,
    count(*) FILTER (day(parsed) <= 12 AND day(parsed) <> month(parsed)) AS ambiguous,
    count(*) FILTER (parsed > {sql.utc_day("ingestion_timestamp")}) AS after_load
FROM (
    SELECT *, {sql.DAY_FIRST} AS dmy, {sql.MONTH_FIRST} AS mdy,
        {sql.parse_iso_date("sale_date")} AS iso, {sql.convert_field("sale_date")} AS parsed
    FROM txn_bronze
) GROUP BY 1
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue for each load across bronze, silver and the star schema.

    Returns one row per load. Explains why reports show fewer sales or less revenue than the source.
    """
    return raw.reconcile_layers(read(spark, data_dir, BRONZE))


_KEYED = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("sale_date", "gender", "age_group", "product_category")
)

LAYER_RECONCILIATION_SQL = f"""
WITH loads AS (
    SELECT ingestion_timestamp, count(*) AS bronze_rows,
        count(*) FILTER (NOT {sql.IS_VALID}) AS rejected_rows
    FROM {sql.convert_rows(BRONZE)} GROUP BY 1
)
SELECT ingestion_timestamp, bronze_rows, rejected_rows,
    bronze_rows - rejected_rows - count(age) AS duplicate_rows, count(age) AS silver_rows,
    {sql.sum_or_zero("total_amount")} AS revenue, count(*) FILTER ({_KEYED}) AS fully_keyed_rows,
    {sql.sum_or_zero("total_amount", _KEYED)} AS fully_keyed_revenue
FROM loads LEFT JOIN {sql.silver(BRONZE)} USING (ingestion_timestamp) GROUP BY 1, 2, 3
"""
