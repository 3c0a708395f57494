"""Test data builders and result comparison helpers."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.queries.dataset import SCHEMAS, table_path
from tillhouse.sales import SALE_FIELDS

HEADER = "Transaction ID,Date,Gender,Age,Age Group,Product Category,Quantity,Price per Unit,Total Amount"

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in January 2024."""
    return datetime(2024, 1, day, hour, tzinfo=UTC)


def raw_sale(transaction_id: int | None, day: int = 1, **fields) -> dict:
    """Build a valid raw sale ingested on `day` of January 2024, with optional field overrides."""
    return {
        "transaction_id": transaction_id,
        "sale_date": "3/4/2023",
        "gender": "Female",
        "age": "26",
        "age_group": "Young",
        "product_category": "Beauty",
        "quantity": "1",
        "price_per_unit": "25",
        "total_amount": "25",
        "ingestion_timestamp": at(day),
        "source_file": "shop.csv",
        "exported_at": at(day),
        **fields,
    }


def make_sale(transaction_id: int | None, **fields) -> dict:
    """Build a valid typed sale, overriding or adding the given fields."""
    return {
        **raw_sale(transaction_id),
        "sale_date": date(2023, 3, 4),
        "gender": "FEMALE",
        "age": 26,
        "age_group": "YOUNG",
        "product_category": "BEAUTY",
        "quantity": 1,
        "price_per_unit": 25,
        "total_amount": 25,
        **fields,
    }


def export_line(transaction_id: int | str, **fields) -> str:
    """Build a valid CSV export line matching `HEADER`, with optional field overrides."""
    values = raw_sale(None, **fields)
    return ",".join([str(transaction_id), *(values[name] for name in SALE_FIELDS)])


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = to_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    return df.repartition(2).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which adaptive query execution may still change."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_csv(path: Path, *lines: str, header: str = HEADER) -> str:
    """Write a CSV file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def assert_equals_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `result_df` matches the DuckDB query's schema and rows, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {statement}")
        schemas = [
            [column[:2] for column in connection.execute(f"DESCRIBE {name}").fetchall()]
            for name in ("result", "expected")
        ]
        assert schemas[0] == schemas[1]
        sort_columns = ", ".join(
            f'"{name}"' for name, dtype in schemas[0] if dtype != "DOUBLE"
        )
        actual, expected = (
            connection.execute(f"FROM {name} ORDER BY {sort_columns}").fetchall()
            for name in ("result", "expected")
        )
    assert actual == [tuple(map(_approx_if_float, row)) for row in expected]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
