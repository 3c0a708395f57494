"""Data quality reports for the raw table: rejected rows, parse failures and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_of, sum_if, sum_columns
from tillhouse.functions.conditions import all_not_null, first_matching_label
from tillhouse.functions.csv_text import is_blank
from tillhouse.functions.dates import utc_date
from tillhouse.functions.parsing import (
    parse_day_first_date,
    parse_iso_date,
    parse_month_first_date,
)
from tillhouse.plans.silver import convert_fields, converted
from tillhouse.sales import (
    BATCH,
    BUYER_COLUMNS,
    ID,
    POSITIVE_COLUMNS,
    SALE_FIELDS,
    SOURCE,
    is_valid,
)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with all `reasons`, such as 'age:missing'."""

    def get_rejection_reason(name: str) -> Column:
        value = converted(name)
        return first_matching_label(
            {
                f"{name}:missing": F.isnull(name),
                f"{name}:unreadable": value.isNull(),
                f"{name}:not_positive": value <= 0,
            }
        )

    reasons = F.array_compact(F.array(*map(get_rejection_reason, POSITIVE_COLUMNS)))
    return raw.filter(~is_valid(converted)).withColumn("reasons", reasons)


def dedupe_raw_variants(raw: DataFrame) -> DataFrame:
    """Deduplicate by id and parsed fields, with row and variant counts and first ingestion time."""
    raw_variants = raw.groupBy(ID, *SALE_FIELDS).agg(
        F.count("*").alias("copies"), F.min(BATCH).alias("first_ingested")
    )
    return (
        convert_fields(raw_variants)
        .groupBy(ID, *SALE_FIELDS)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("spellings"),
            F.min("first_ingested").alias("first_ingested"),
        )
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Count null, blank, unparseable, distinct raw and distinct parsed values per sale field.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    field, text = F.col("field_name"), F.col("text")
    parsed = F.coalesce(
        *(
            F.when(field == name, converted(name, text).cast("string"))
            for name in SALE_FIELDS
        )
    )
    count_columns = [
        "row_count",
        "null_values",
        "blank_values",
        "unreadable_values",
        "distinct_raw",
    ]
    profile = (
        raw.unpivot([], list(SALE_FIELDS), "field_name", "text")
        .groupBy("field_name", "text")
        .count()
        .withColumn("clean", parsed)
        .groupBy("field_name", "clean")
        .agg(
            sum_of("count").alias("row_count"),
            sum_if(text.isNull(), "count").alias("null_values"),
            sum_if(is_blank(text), "count").alias("blank_values"),
            sum_if(text.isNotNull() & F.isnull("clean"), "count").alias(
                "unreadable_values"
            ),
            F.count(text).alias("distinct_raw"),
            F.max(F.length(text)).alias("max_length"),
        )
        .groupBy("field_name")
        .agg(
            *sum_columns(*count_columns),
            F.count("clean").alias("distinct_clean"),
            F.max("max_length").alias("max_length"),
        )
    )
    all_fields = raw.sparkSession.tvf.explode(F.lit(list(SALE_FIELDS))).toDF(
        "field_name"
    )
    return all_fields.join(profile, "field_name", "left").fillna(
        0, [*count_columns, "distinct_clean"]
    )


def profile_date_formats(raw: DataFrame) -> DataFrame:
    """Count each source file's dates by format, along with ambiguous and future dates."""
    text = F.col("sale_date")
    parsed = F.coalesce("day_first", "month_first")
    day, month = F.dayofmonth(parsed), F.month(parsed)
    formats = {
        "day_first": parse_day_first_date(text),
        "month_first": parse_month_first_date(text),
        "iso_dates": parse_iso_date(text),
    }
    return (
        raw.withColumns(formats)
        .groupBy(SOURCE)
        .agg(
            *(F.count(name).alias(name) for name in formats),
            F.count_if(text.isNull()).alias("missing"),
            F.count_if(text.isNotNull() & F.coalesce(*formats).isNull()).alias(
                "unreadable"
            ),
            F.count_if((day <= 12) & (day != month)).alias("ambiguous"),
            F.count_if(parsed > utc_date(BATCH)).alias("after_load"),
        )
    )


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Reconcile each batch's bronze rows with rejected, duplicate, silver and fully keyed rows."""
    valid, keyed = F.col("valid"), F.col("keyed")
    has_all_keys = all_not_null(["sale_date", *BUYER_COLUMNS, "product_category"])
    return (
        convert_fields(raw)
        .groupBy(*raw.columns)
        .count()
        .withColumn("valid", is_valid())
        .withColumn("keyed", valid & has_all_keys)
        .groupBy(BATCH)
        .agg(
            sum_of("count").alias("bronze_rows"),
            sum_if(~valid, "count").alias("rejected_rows"),
            (sum_if(valid, "count") - F.count_if(valid)).alias("duplicate_rows"),
            F.count_if(valid).alias("silver_rows"),
            sum_if(valid, "total_amount").alias("revenue"),
            F.count_if(keyed).alias("fully_keyed_rows"),
            sum_if(keyed, "total_amount").alias("fully_keyed_revenue"),
        )
    )
