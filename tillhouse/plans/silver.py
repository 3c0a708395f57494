"""Silver layer: typed, standardized and validated sales with derived columns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.dates import days_since
from tillhouse.functions.parsing import (
    parse_iso_date,
    parse_mixed_date,
    standardize_text,
    to_int,
)
from tillhouse.operators.dedupe import dedupe_by_key, transform_and_dedupe
from tillhouse.operators.joins import prefilter
from tillhouse.plans.bronze import latest_first
from tillhouse.plans.tables import replace_keys
from tillhouse.sales import (
    ID,
    MEASURE_COLUMNS,
    SALE_COLUMNS,
    is_valid,
    classification_columns,
)
from tillhouse.sources.scratch import materialize, materialize_scoped, scratch_scope
from tillhouse.sources.table import CommitMetadata, Table

# The parser and target type for each raw sale field.
CONVERSIONS = {
    "sale_date": (parse_mixed_date, "date"),
    "gender": (standardize_text, "string"),
    "age": (to_int, "int"),
    "age_group": (standardize_text, "string"),
    "product_category": (standardize_text, "string"),
    "quantity": (to_int, "int"),
    "price_per_unit": (to_int, "int"),
    "total_amount": (to_int, "int"),
}


def converted(name: str, text: Column | None = None) -> Column:
    """Parse the sale field `name` from `text` if given, otherwise from the column of that name."""
    parse, _ = CONVERSIONS[name]
    return parse(F.col(name) if text is None else text)


def with_iso_dates(raw: DataFrame) -> DataFrame:
    """Parse `sale_date` before cleaning, accepting yyyy-MM-dd and the two default formats."""
    text = F.col("sale_date")
    return raw.withColumn(
        "sale_date", F.coalesce(parse_mixed_date(text), parse_iso_date(text))
    )


def convert_fields(raw: DataFrame) -> DataFrame:
    """Convert sale fields to their target types and fill null measures with 0. No row is dropped.

    Non-string fields, such as those whose type was inferred on read, are cast rather than parsed.
    """
    dtypes = dict(raw.dtypes)
    fields = {
        name: (
            converted(name)
            if dtypes[name] == "string"
            else F.col(name).try_cast(target_type)
        )
        for name, (_, target_type) in CONVERSIONS.items()
    }
    return raw.withColumns(fields).fillna(0, list(MEASURE_COLUMNS))


def valid_sales(raw: DataFrame) -> DataFrame:
    """Convert the fields and return the valid rows, without deduplicating."""
    return convert_fields(raw).filter(is_valid())


def with_derived_columns(sales_df: DataFrame, as_of: date) -> DataFrame:
    """Add price band, purchase type, processing date and days since purchase as of that date."""
    days_since_purchase = days_since("sale_date", as_of)
    return sales_df.withColumns(
        {
            **classification_columns(),
            "processing_date": F.lit(as_of),
            "days_since_purchase": days_since_purchase,
        }
    )


def build_silver(bronze_df: DataFrame, as_of: date) -> DataFrame:
    """Clean raw sales and deduplicate rows that are identical after conversion."""
    return with_derived_columns(
        transform_and_dedupe(bronze_df, valid_sales, [ID]), as_of
    )


@scratch_scope()
def rebuild_silver(
    silver: Table, raw: DataFrame, as_of: date, notes: CommitMetadata | None = None
) -> None:
    """Rebuild the silver table from all bronze rows, overwriting its data and schema."""
    silver.overwrite(build_silver(raw, as_of), replace_schema=True, notes=notes)


@scratch_scope()
def reclean_silver(
    silver: Table, raw: DataFrame, as_of: date, notes: CommitMetadata | None = None
) -> None:
    """Reprocess the ids in `raw`, which must hold all their bronze rows. Null counts as an id."""
    ids_df = materialize(raw.select(ID).distinct())
    cleaned_df = with_derived_columns(valid_sales(raw).distinct(), as_of)
    replace_keys(silver, ids_df, cleaned_df, [ID], notes)


def refresh_silver(silver: Table, changes_df: DataFrame, as_of: date) -> DataFrame:
    """Update silver incrementally from changed transactions, and return the action taken for each.

    The latest row for each id is upserted. If it is invalid, the existing rows are deleted instead,
    and all returned columns except `action` and the id are null. Null ids are ignored.
    """
    actions_df = materialize_scoped(
        silver.spark, lambda: _plan_refresh(silver, changes_df, as_of)
    )
    replace_keys(
        silver, actions_df, actions_df.filter("action <> 'delete'").drop("action"), [ID]
    )
    return actions_df


def _plan_refresh(silver: Table, changes_df: DataFrame, as_of: date) -> DataFrame:
    keyed_df = changes_df.select(*SALE_COLUMNS).filter(F.isnotnull(ID))
    deduped_df = dedupe_by_key(keyed_df, [ID], latest_first(), stored=True)
    latest_df = with_derived_columns(convert_fields(deduped_df), as_of)
    candidates_df = prefilter(
        silver.read_partitions(keyed_df.select(ID)), keyed_df, [ID]
    )
    existing_ids_df = candidates_df.select(ID, F.lit(True).alias("known")).distinct()
    is_valid_sale = F.isnotnull("sale")
    id_exists = F.col("known")
    action = first_matching_label(
        {
            "update": is_valid_sale & id_exists,
            "insert": is_valid_sale,
            "delete": id_exists,
        }
    )
    return (
        latest_df.select(
            ID, F.when(is_valid(), F.struct(*latest_df.columns[1:])).alias("sale")
        )
        .join(existing_ids_df, ID, "left")
        .select(ID, action.alias("action"), "sale.*")
        .filter("action IS NOT NULL")
    )
