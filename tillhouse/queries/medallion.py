"""End-to-end pipeline runs, from CSV files to the seven warehouse tables."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.medallion import (
    JobFailedError,
    Run,
    Warehouse,
    run_jobs,
    run_medallion,
)
from tillhouse.quality.integrity import compute_table_metrics
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    INCREMENT_LINES,
    INITIAL_LINES,
    NEXT_RUN_TIME,
    RUN_TIME,
    create_export_folders,
)
from tillhouse.sources.scratch import scratch_folder, scratch_scope
from tillhouse.sources.table import Table


def medallion_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five jobs on empty storage, and return the facts with their dimension attributes.

    This bootstraps the warehouse. The increment is merged before history is initialized, so the
    values it overwrites are not recorded.
    """
    warehouse_dir = scratch_folder(spark, "warehouse")
    with scratch_scope():
        initial, increment = create_export_folders(spark, data_dir)
        warehouse = run_medallion(spark, initial, increment, warehouse_dir, RUN_TIME)
    return warehouse.star.described_facts()


MEDALLION_FIRST_RUN_SQL = f"""
WITH loaded AS {sql.csv_batch(INITIAL_LINES, "2024-01-01")},
     batch AS {sql.csv_batch(INCREMENT_LINES, "2024-01-01")},
     silver AS {sql.silver(sql.upsert("loaded", "batch"))}
{sql.facts("silver", "silver", also=sql.ATTRIBUTES)}
"""


def medallion_rerun_with_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on two consecutive days, the second with an increment, and return history.

    This is the daily workflow: corrections become new versions and the star schema is rebuilt.
    Each version retains the silver column values from when it was opened.
    """
    warehouse_dir = scratch_folder(spark, "warehouse")
    with scratch_scope():
        initial, increment = create_export_folders(spark, data_dir)
        run_medallion(spark, initial, None, warehouse_dir, RUN_TIME)
        warehouse = run_medallion(
            spark, initial, increment, warehouse_dir, NEXT_RUN_TIME
        )
    return warehouse.history.read()


_TWO_RUNS = f"""
WITH loaded AS {sql.csv_batch(INITIAL_LINES, "2024-01-01")},
     first_bronze AS {sql.upsert("loaded", "loaded")},
     first_silver AS {sql.silver("first_bronze")},
     batch AS {sql.csv_batch(INCREMENT_LINES, "2024-01-02")},
     bronze AS {sql.upsert("first_bronze", "batch")},
     silver AS {sql.silver("bronze", "2024-01-02")},
     history AS {sql.apply_snapshot(sql.open_versions("first_silver"), "silver", "2024-01-02")}
"""

MEDALLION_RERUN_WITH_INCREMENT_SQL = f"{_TWO_RUNS} SELECT * FROM history"


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load followed by an incremental load, and return the facts.

    Daily rebuilds are impractical for a large warehouse. The facts match a full rebuild, except
    that existing dimension members keep their surrogate keys and new ones get the next keys.
    """
    warehouse_dir = scratch_folder(spark, "warehouse")
    with scratch_scope():
        initial, increment = create_export_folders(spark, data_dir)
        run_medallion(spark, initial, None, warehouse_dir, RUN_TIME)
        warehouse = run_medallion(
            spark, initial, increment, warehouse_dir, NEXT_RUN_TIME, incremental=True
        )
    return warehouse.star.described_facts()


MEDALLION_INCREMENTAL_RUN_SQL = (
    f"{_TWO_RUNS} {sql.facts('silver', 'first_silver', 'silver', also=sql.ATTRIBUTES)}"
)


class _InterruptedTable(Table):
    """A table that simulates a failure after writing data files but before publishing them."""

    def _publish(self, version: object) -> None:
        raise InterruptedError(f"The restart drill stopped a write to {self.path}")


def medallion_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the second run during its history write, resume it, and return table metrics.

    Demonstrates failure recovery without manual repair. Returns one row per table, with the same
    metrics as two uninterrupted runs.
    """
    warehouse_dir = scratch_folder(spark, "warehouse")
    with scratch_scope():
        initial, increment = create_export_folders(spark, data_dir)
        warehouse = run_medallion(spark, initial, None, warehouse_dir, RUN_TIME)
        failing_warehouse = replace(
            warehouse, history=_InterruptedTable(spark, warehouse.history.path)
        )
        with suppress(JobFailedError):
            run_jobs(
                Run(failing_warehouse, initial, increment, NEXT_RUN_TIME).jobs(),
                retries=0,
            )
        run_medallion(spark, initial, increment, warehouse_dir, NEXT_RUN_TIME)
    return compute_table_metrics(warehouse.read())


MEDALLION_RESTART_AFTER_STOP_SQL = f"""{_TWO_RUNS}
SELECT 'history' AS table_name, count(*) AS row_count,
    count(DISTINCT transaction_id) AS distinct_ids, count(*) FILTER (is_active) AS active_rows,
    {sql.sum_or_zero("total_amount")} AS revenue
FROM history
UNION ALL SELECT 'bronze', count(*), count(DISTINCT transaction_id), NULL, NULL FROM bronze
UNION ALL SELECT unnest(['silver', 'fact_sales']), count(*), count(DISTINCT transaction_id), NULL,
    {sql.sum_or_zero("total_amount")} FROM silver
UNION ALL SELECT unnest(['dim_customer', 'dim_product', 'dim_date']), unnest([
        count(DISTINCT row(gender, age, age_group)),
        count(DISTINCT row(product_category, price_category)), count(DISTINCT row(sale_date))
    ]), NULL, NULL, NULL FROM silver
"""


def export_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, merge and clean the exports with per-file schema inference.

    Dates in yyyy-MM-dd format are preserved if the whole file uses that format, and scientific
    notation is parsed in decimal columns. The warehouse's `file_types` covers every file. Returns
    the stored silver table.
    """
    warehouse = Warehouse.at(spark, scratch_folder(spark, "warehouse"))
    with scratch_scope():
        initial, increment = create_export_folders(spark, data_dir)
        jobs = Run(warehouse, initial, increment, RUN_TIME, infer_types=True).jobs()
        run_jobs({name: jobs[name] for name in ("load", "merge", "silver")})
    return warehouse.silver.read()


def _typed_batch_sql(lines_table: str) -> str:
    decimal_check = (
        r"regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN')"
    )
    numeric_columns = ("age", "quantity", "price_per_unit", "total_amount")
    numeric_flags = ", ".join(
        f"bool_and({decimal_check.format(n)}) AS numeric_{n}" for n in numeric_columns
    )
    integer_casts = ", ".join(
        f"if(numeric_{n}, try_cast(trunc(try_cast({n} AS DOUBLE)) AS INT)::VARCHAR, {n}) AS {n}"
        for n in numeric_columns
    )
    return f"""(SELECT batch.* REPLACE ({integer_casts}, if(all_iso,
            strftime({sql.parse_iso_date("sale_date")}, '%d-%m-%Y'), sale_date) AS sale_date)
        FROM {sql.csv_batch(lines_table, "2024-01-01")} batch JOIN (
            SELECT source_file, {numeric_flags},
                count(sale_date) = count({sql.parse_iso_date("sale_date")}) AS all_iso
            FROM {sql.parse_csv_lines(lines_table)} GROUP BY source_file) USING (source_file))"""


EXPORT_TYPED_LOAD_SQL = f"""
WITH loaded AS {_typed_batch_sql(INITIAL_LINES)}, merged AS {_typed_batch_sql(INCREMENT_LINES)}
SELECT * FROM {sql.silver(sql.upsert("loaded", "merged"))}
"""
