"""Validate CSV exports before they are loaded.

Each check takes a DataFrame of lines with `line_no` and `line_text`, in which the `file_keys`
columns identify the source file. Line 1 is the header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.csv_text import (
    field_count,
    header_names,
    is_blank,
    split_fields,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import materialize_unless_tiny
from tillhouse.sources.exports import validate_header
from tillhouse.sources.inferred_types import common_type, infer_type_code


def check_headers(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Report each file's actual, missing and extra columns, acceptance and data line count."""
    line_counts_df = lines_df.groupBy(*file_keys).agg(
        F.count_if(_is_data_line()).alias("data_lines")
    )
    headers_df = lines_df.filter("line_no = 1").select(*file_keys, "line_text")
    result_columns = ["column_names", "missing_columns", "extra_columns", "accepted"]
    return (
        line_counts_df.join(headers_df, list(file_keys), "left")
        .withColumn("column_names", header_names(F.col("line_text")))
        .withColumns(validate_header(F.col("column_names")))
        .select(*file_keys, *result_columns, "data_lines")
    )


def find_malformed_lines(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Return the data lines that repeat the header or differ from it in field count."""
    text = F.col("line_text")
    actual = F.col("field_count")
    expected = F.col("expected_fields")
    headers_df = lines_df.filter("line_no = 1").select(
        *file_keys, text.alias("header"), field_count(text).alias("expected_fields")
    )
    problem = first_matching_label(
        {"too_few_fields": actual < expected, "too_many_fields": actual > expected},
        "repeated_header",
    )
    data_lines_df = lines_df.filter(_is_data_line()).withColumn(
        "field_count", field_count(text)
    )
    return (
        lookup(data_lines_df, materialize_unless_tiny(headers_df), file_keys, "inner")
        .filter((actual != expected) | (text == F.col("header")))
        .select(*file_keys, "line_no", problem.alias("problem"), actual, expected, text)
    )


def infer_column_types(lines_df: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column, in a single pass."""
    text = F.col("line_text")
    types_df = (
        lines_df.filter(_is_data_line())
        .select(*file_keys, F.posexplode(split_fields(text)).alias("index", "value"))
        .filter("value <> ''")
        .withColumn("kind", infer_type_code(F.col("value")))
        .groupBy(*file_keys, "index")
        .agg(
            common_type("kind").alias("inferred_type"),
            F.count("*").alias("filled_values"),
        )
    )
    column_no = (F.col("index") + 1).alias("column_no")
    return (
        lines_df.filter("line_no = 1")
        .select(
            *file_keys, F.posexplode(header_names(text)).alias("index", "column_name")
        )
        .join(types_df, [*file_keys, "index"], "left")
        .select(*file_keys, column_no, "column_name", "inferred_type", "filled_values")
        .fillna({"inferred_type": "string", "filled_values": 0})
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & ~is_blank(F.col("line_text"))
