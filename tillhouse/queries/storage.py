"""Queries that write, maintain and inspect stored tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_of
from tillhouse.functions.dates import month_start
from tillhouse.operators.versions import active_versions
from tillhouse.plans import retention
from tillhouse.plans.history import append_new_sales
from tillhouse.plans.star import DATE, Star
from tillhouse.plans.tables import compact, reload_partitions, try_overwrite
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    BRONZE,
    HISTORY,
    RUN_DATE,
    SNAPSHOT,
    new_sales_table,
    new_table,
    table_path,
    read,
    read_classified,
    create_table_from_dataset,
)
from tillhouse.sales import ID, SALE_COLUMNS, SOURCE
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.table import Table
from tillhouse.sources.views import preview

RELOADED_MONTHS = [date(2023, month, 1) for month in (10, 11, 12)]
RETAINED_FROM = date(2023, 1, 1)


def _read_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_versions(read(spark, data_dir, HISTORY)).select(*SALE_COLUMNS)


def append_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append versions with two new columns to history; the columns are null for existing rows.

    Schema evolution adds derived columns without a table rewrite. Returns the updated table.
    """
    history = new_table(spark, "history")
    history.create(read(spark, data_dir, HISTORY))
    append_new_sales(history, read_classified(spark, data_dir, SNAPSHOT), RUN_DATE)
    return history.read()


APPEND_SCHEMA_EVOLUTION_SQL = f"""
SELECT * FROM txn_history
UNION ALL BY NAME
SELECT * FROM {sql.open_versions(sql.CLASSIFIED_SALES)}
ANTI JOIN (FROM txn_history WHERE is_active) USING (transaction_id)
"""


def overwrite_schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt four overwrites under schema enforcement, reporting each outcome and table state.

    The first has extra columns, the second has mismatched types, the third matches the schema, and
    the fourth is allowed to replace it.
    """
    table = new_table(spark, "sales")
    table.create(_read_current_sales(spark, data_dir))
    overwrites = ((HISTORY, False), (BRONZE, False), (SNAPSHOT, False), (HISTORY, True))
    outcomes = []
    for attempt, (name, replace_schema) in enumerate(overwrites, start=1):
        accepted = try_overwrite(table, read(spark, data_dir, name), replace_schema)
        df = table.read()
        outcome = df.agg(
            F.lit(attempt).alias("attempt"),
            F.lit(accepted).alias("accepted"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            sum_of("total_amount").alias("revenue"),
        )
        outcomes.append(outcome)
    return reduce(DataFrame.unionByName, outcomes)


OVERWRITE_SCHEMA_GUARD_SQL = " UNION ALL ".join(
    f"""SELECT {attempt} AS attempt, {accepted} AS accepted, {column_count} AS column_count,
        count(*) AS row_count, {sql.sum_or_zero("total_amount")} AS revenue FROM {source}"""
    for attempt, accepted, column_count, source in (
        (1, False, 11, "txn_history WHERE is_active"),
        (2, False, 11, "txn_history WHERE is_active"),
        (3, True, 11, "txn_snapshot"),
        (4, True, 14, "txn_history"),
    )
)


def month_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition sales by month and reload one quarter without touching other partitions.

    Recent months are restated often, older ones rarely. Returns the full table.
    """
    month_column = {"sale_month": month_start("sale_date")}
    table = Table(
        spark, scratch_folder(spark, "monthly_sales"), partition_by=["sale_month"]
    )
    table.create(_read_current_sales(spark, data_dir).withColumns(month_column))
    snapshot = read(spark, data_dir, SNAPSHOT).withColumns(month_column)
    reload_partitions(table, snapshot, "sale_month", RELOADED_MONTHS)
    return table.read()


MONTH_PARTITION_RELOAD_SQL = f"""
SELECT * EXCLUDE (offered), date_trunc('month', sale_date)::DATE AS sale_month FROM (
    SELECT {sql.COLUMNS}, false AS offered FROM txn_history WHERE is_active
    UNION ALL SELECT *, true FROM txn_snapshot
) WHERE offered = coalesce(sale_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31', false)
"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bronze table into sorted id-range partitions, so later merges touch less data.

    Imported data has adjacent ids scattered across all files. Returns the table, whose rows are
    unchanged.
    """
    bronze = create_table_from_dataset(spark, data_dir, BRONZE)
    compact(bronze, [ID])
    return bronze.read()


BRONZE_COMPACTION_SQL = "SELECT * FROM txn_bronze"


def retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive transactions last dated before 2023 from the bronze, silver, history and fact tables.

    This bounds the size of the tables that jobs scan. No transaction is split between a table and
    its archive. Returns retained and archived row counts and revenue per table and sale month.
    """
    star = Star(spark, scratch_folder(spark, "star"))
    dim_date = star.rebuild(read_classified(spark, data_dir, SNAPSHOT)).read()[
        DATE.table_name
    ]
    tables = {
        "bronze": (
            create_table_from_dataset(spark, data_dir, BRONZE),
            retention.dated_raw,
        ),
        "silver": (
            create_table_from_dataset(spark, data_dir, SNAPSHOT),
            retention.dated_typed,
        ),
        "history": (
            create_table_from_dataset(spark, data_dir, HISTORY),
            retention.dated_typed,
        ),
        "fact_sales": (star.fact, partial(retention.dated_facts, dim_date)),
    }
    layers = {
        name: retention.Layer(table, new_sales_table(spark, f"{name}_archive"), date_fn)
        for name, (table, date_fn) in tables.items()
    }
    retention.archive_expired(layers, new_table(spark, "expired_ids"), RETAINED_FROM)
    return retention.compute_retention_metrics(layers)


RETENTION_ARCHIVE_SQL = f"""
WITH stored AS (
    SELECT 'bronze' AS table_name, transaction_id, {sql.convert_field("sale_date")} AS day,
        {sql.convert_field("total_amount")} AS amount FROM txn_bronze
    UNION ALL SELECT 'history', transaction_id, sale_date, total_amount FROM txn_history
    UNION ALL SELECT unnest(['silver', 'fact_sales']), transaction_id, sale_date, total_amount
    FROM txn_snapshot
), judged AS (
    SELECT *, coalesce(if(transaction_id IS NULL, day, max(day) OVER (PARTITION BY transaction_id))
        < DATE '2023-01-01', false) AS moves
    FROM stored
)
SELECT table_name, date_trunc('month', day)::DATE AS sale_month,
    count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows,
    {sql.sum_or_zero("amount", "NOT moves")} AS kept_revenue,
    {sql.sum_or_zero("amount", "moves")} AS archived_revenue
FROM judged GROUP BY ALL
"""


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and three arbitrary rows of each stored layer.

    Intended as a sanity check after a write; it reads very little data even from a large table.
    """
    output_columns = [
        "row_no",
        "column_names",
        "column_types",
        ID,
        "product_category",
        SOURCE,
    ]
    previews = (
        preview(spark.read.parquet(table_path(data_dir, name))).select(
            F.lit(name).alias("table_name"), *output_columns
        )
        for name in (BRONZE, SNAPSHOT, HISTORY)
    )
    return reduce(DataFrame.unionByName, previews)
