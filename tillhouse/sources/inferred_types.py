"""Infer the narrowest type for each column of each CSV file.

Inferred types can differ between files, but a table column has a single type. Bronze therefore
stores strings, and values that depend on their file's type are normalized to the format that the
cleaning step parses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.parsing import is_full_match, parse_iso_date
from tillhouse.operators.dedupe import dedupe_by_key
from tillhouse.operators.joins import lookup
from tillhouse.sales import ID, MEASURE_COLUMNS, SALE_FIELDS, SOURCE
from tillhouse.sources.exports import Delivery

# Numeric type codes are ordered from narrowest to widest.
_INT, _BIGINT, _DOUBLE, _DATE, _STRING = range(5)


def infer_type_code(value: Column) -> Column:
    """Return the code of the narrowest type for a string value, as input to `common_type`."""
    number = value.try_cast("bigint")
    int_code = F.when(number.between(-(2**31), 2**31 - 1), _INT).when(
        number.isNotNull(), _BIGINT
    )
    return (
        F.when(is_full_match(value, r"[+-]?\d+"), int_code.otherwise(_DOUBLE))
        .when(
            is_full_match(value, r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN"),
            _DOUBLE,
        )
        .when(parse_iso_date(value).isNotNull(), _DATE)
        .when(value.isNotNull(), _STRING)
    )


def common_type(type_code: Column | str) -> Column:
    """Aggregate `infer_type_code` results to their common type name, defaulting to 'string'."""
    min_code = F.min(type_code)
    max_code = F.max(type_code)
    type_conditions = {
        "int": max_code == _INT,
        "bigint": max_code == _BIGINT,
        "double": max_code == _DOUBLE,
        "date": (min_code == _DATE) & (max_code == _DATE),
    }
    return first_matching_label(type_conditions, "string")


def file_types(delivery: Delivery) -> DataFrame:
    """Return the delivery's `files`, with a `types` struct of column types for accepted files."""
    columns = (ID, *SALE_FIELDS)
    codes_df = delivery.texts.withColumns(
        {name: infer_type_code(F.col(name)) for name in columns}
    )
    # Include every accepted file, even those with no data rows.
    accepted_df = delivery.files.filter("accepted").select(SOURCE)
    types_df = (
        codes_df.unionByName(accepted_df, allowMissingColumns=True)
        .groupBy(SOURCE, F.lit(True).alias("accepted"))
        .agg(
            F.struct(*(common_type(name).alias(name) for name in columns)).alias(
                "types"
            )
        )
    )
    join_keys = [SOURCE, "accepted"]
    return dedupe_by_key(delivery.files, join_keys).join(types_df, join_keys, "left")


def apply_file_types(raw_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Reformat columns inferred as date to dd-MM-yyyy, and those inferred as double to integers.

    Doubles are truncated toward zero. NaN and values outside the 32-bit range become null.
    """

    def replace_if_type(name: str, type_name: str, value: Column) -> Column:
        return F.when(F.col("types")[name] == type_name, value).otherwise(F.col(name))

    day_first_date = F.array_join(F.reverse(F.split("sale_date", "-")), "-")
    normalized_columns = {
        "sale_date": replace_if_type("sale_date", "date", day_first_date)
    }
    for name in ("age", *MEASURE_COLUMNS):
        truncated = F.col(name).try_cast("double").try_cast("int").cast("string")
        normalized_columns[name] = replace_if_type(name, "double", truncated)
    accepted_types_df = types_df.filter("accepted").select(SOURCE, "types")
    return (
        lookup(raw_df, accepted_types_df, [SOURCE])
        .withColumns(normalized_columns)
        .drop("types")
    )
