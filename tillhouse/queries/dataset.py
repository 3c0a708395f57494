"""Helpers for reading dataset tables and creating scratch tables for jobs.

A dataset stores the input of each job as `<name>.parquet`:

- `txn_initial_csv` and `txn_increment_csv`: the initial and incremental exports, one row per line.
- `txn_bronze`: the existing bronze table.
- `txn_changes`: raw batches pending merge, with each row's export time.
- `txn_snapshot`: typed sales, the input to the history and star schema jobs.
- `txn_history`: the versions of those sales before the snapshot is applied.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import sales
from tillhouse.plans.history import history_table
from tillhouse.plans.tables import ranged_table
from tillhouse.session import run_concurrently
from tillhouse.sources.line_archive import LINE_SCHEMA, unpack_archive
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.table import Table

INITIAL_LINES = "txn_initial_csv"
INCREMENT_LINES = "txn_increment_csv"
BRONZE = "txn_bronze"
CHANGES = "txn_changes"
SNAPSHOT = "txn_snapshot"
HISTORY = "txn_history"

SCHEMAS = {
    INITIAL_LINES: LINE_SCHEMA,
    INCREMENT_LINES: LINE_SCHEMA,
    BRONZE: sales.RAW_SCHEMA,
    CHANGES: sales.CHANGE_SCHEMA,
    SNAPSHOT: sales.TYPED_SCHEMA,
    HISTORY: sales.HISTORY_SCHEMA,
}

# Jobs use fixed timestamps so that their results are reproducible.
RUN_TIME = datetime(2024, 1, 1, tzinfo=UTC)
NEXT_RUN_TIME = datetime(2024, 1, 2, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_classified(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read typed sales and add the price band and purchase type, as the silver layer does."""
    return read(spark, data_dir, name).withColumns(sales.classification_columns())


def export_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Unpack a line archive into CSV files in a scratch folder and return its path."""
    return unpack_archive(
        read(spark, data_dir, name), f"{scratch_folder(spark, 'exports')}/files"
    )


def create_export_folders(spark: SparkSession, data_dir: str) -> list[str]:
    """Unpack the initial and incremental exports into scratch folders and return their paths."""
    names = INITIAL_LINES, INCREMENT_LINES
    return run_concurrently(
        spark, *(partial(export_folder, spark, data_dir, name) for name in names)
    )


def new_table(spark: SparkSession, label: str) -> Table:
    """Return a handle to a scratch table that does not exist yet."""
    return Table(spark, scratch_folder(spark, label))


def new_sales_table(spark: SparkSession, label: str) -> Table:
    """Return a handle to a new range-partitioned scratch table for sales that will be updated."""
    return ranged_table(spark, scratch_folder(spark, label))


def create_table_from_dataset(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Create a scratch table from a dataset table; it is partitioned on its first update."""
    table_factory = history_table if name == HISTORY else ranged_table
    return table_factory(spark, scratch_folder(spark, name)).adopt(
        table_path(data_dir, name)
    )


def write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and read it back."""
    table = new_table(df.sparkSession, label)
    table.overwrite(df)
    return table.read()
