"""Helpers for querying DataFrames with SQL and previewing their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql(spark: SparkSession, query: str, /, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temp view named after its keyword, and run `query`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def preview(
    df: DataFrame, num_rows: int = 3, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to `num_rows` numbered rows with the schema: the first by `order_by`, or any."""
    names, types = map(list, zip(*df.dtypes, strict=True))
    sample_df = (df.orderBy(*order_by) if order_by else df).limit(num_rows)
    return (
        sample_df.agg(F.collect_list(F.struct(*names)).alias("shown"))
        .select(F.posexplode("shown").alias("index", "row"))
        .select(
            (F.col("index") + 1).alias("row_no"),
            F.lit(names).alias("column_names"),
            F.lit(types).alias("column_types"),
            "row.*",
        )
    )
