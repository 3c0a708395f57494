"""Export the star schema for external reporting tools as flat CSVs partitioned by sale month."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_of
from tillhouse.plans.star import Star
from tillhouse.sales import ID, SALE_FIELDS
from tillhouse.sources.files import literal_path

MONTH = "sale_month"

# Multiline CSV files are not splittable, so each file is read by a single task.
RECORDS_PER_FILE = 2_000_000

_RECORD_SCHEMA = (
    f"{ID} bigint, sale_date date, gender string, age int, age_group string, "
    "product_category string, quantity int, price_per_unit int, total_amount int, "
    f"price_category string, {MONTH} string"
)
_TOTALS_SCHEMA = f"{MONTH} string, row_count bigint, revenue bigint"

# Nulls are written as empty fields, and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(star: Star, path: str) -> None:
    """Write one record per fact under `path`, which must not already exist.

    Control totals are computed from the star schema and written last, so consumers can use them
    both as a completion marker and to reconcile the extract.
    """
    month = F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit("undated")).alias(
        MONTH
    )
    records = star.described_facts().select(ID, *SALE_FIELDS, "price_category", month)
    writer = records.hint("rebalance", MONTH).write.partitionBy(MONTH)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        f"{path}/sales"
    )
    compute_control_totals(records).write.options(**_CSV_OPTIONS).csv(
        f"{path}/control_totals"
    )


def compute_control_totals(records: DataFrame) -> DataFrame:
    """Return the row count and revenue for each month."""
    revenue = sum_of("total_amount").alias("revenue")
    return records.groupBy(MONTH).agg(F.count("*").alias("row_count"), revenue)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract's records exactly as they were written."""
    # Spark reads fields equal to `nullValue` as null, which by default includes empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(literal_path(f"{path}/sales"), _RECORD_SCHEMA)


def read_control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the control totals written with an extract."""
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(literal_path(f"{path}/control_totals"), _TOTALS_SCHEMA)
