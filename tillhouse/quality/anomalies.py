"""Detect anomalies in typed sales that pass cleaning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_not_null, first_matching_label
from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import last_before, with_window_columns
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.skew import materialize_unless_tiny
from tillhouse.sales import BATCH, ID, MEASURE_COLUMNS, SALE_FIELDS
from tillhouse.sources.scratch import materialize

EARLIEST_PLAUSIBLE_DATE = date(2000, 1, 1)

# Nearby ids are compared in blocks of 2**16 consecutive ids.
_BLOCK_BITS = 16


def find_total_mismatches(sales_df: DataFrame) -> DataFrame:
    """Return the sales whose total is not quantity times price, with the most likely cause."""
    amount = F.col("total_amount")
    difference = F.col("difference")
    finding_rules = {
        "negative_total": amount < 0,
        "zero_total": amount == 0,
        "cut_cents": (difference > 0) & (difference < F.col("quantity")),
        "overcharged": difference > 0,
    }
    expected = F.col("quantity").cast("bigint") * F.col("price_per_unit")
    return (
        sales_df.select(ID, *MEASURE_COLUMNS)
        .withColumns({"expected_amount": expected, "difference": amount - expected})
        .filter(difference != 0)
        .withColumn("finding", first_matching_label(finding_rules, "undercharged"))
    )


def find_price_outliers(sales_df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return sales priced more than `iqr_multiplier` * IQR outside their category's quartiles."""
    group_keys = ["product_category"]
    prices_df = sales_df.filter(all_not_null(group_keys)).select(
        ID, *group_keys, "price_per_unit"
    )
    percentiles = {"lower_quartile": 25, "upper_quartile": 75}
    quartiles_df = materialize_unless_tiny(
        exact_quantiles(prices_df, group_keys, "price_per_unit", percentiles)
    )
    price = F.col("price_per_unit")
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = (q3.cast("bigint") - q1) * iqr_multiplier
    side = first_matching_label(
        {"low": price < q1 - margin, "high": price > q3 + margin}
    )
    joined_df = lookup(prices_df, quartiles_df, group_keys, "inner")
    return joined_df.withColumn("side", side).filter("side IS NOT NULL")


def find_duplicate_entries(sales_df: DataFrame, max_id_gap: int = 5) -> DataFrame:
    """Find groups of sales with identical fields and successive ids at most `max_id_gap` apart.

    Sales with a null id or date are ignored.
    """
    entries_df = (
        sales_df.filter(all_not_null([ID, "sale_date"]))
        .select(ID, *SALE_FIELDS)
        .distinct()
    )
    linked_df = materialize(_linked_entries(entries_df, max_id_gap))
    windowed_df = with_window_columns(
        linked_df, [ID], {"earlier": last_before(F.col("head"))}, within=SALE_FIELDS
    )
    first_id = F.coalesce("head", "earlier").alias("first_id")
    duplicates_df = materialize(windowed_df.select(ID, first_id, *SALE_FIELDS))
    group_keys = ["first_id", *SALE_FIELDS]
    sizes_df = duplicates_df.groupBy(*group_keys).agg(F.count("*").alias("group_size"))
    return lookup(duplicates_df, sizes_df, group_keys, null_safe=True).select(
        ID, "first_id", "group_size", "sale_date", "total_amount"
    )


def propose_dates(
    sales_df: DataFrame, min_date: date = EARLIEST_PLAUSIBLE_DATE
) -> DataFrame:
    """Propose replacements for missing or implausible sale dates by forward-filling in id order.

    Each replacement comes from the nearest lower id with a plausible date. A date is plausible if
    it falls between `min_date` and the row's load date, inclusive.
    """
    is_plausible = (
        F.col("sale_date").between(F.lit(min_date), utc_date(BATCH)).eqNullSafe(True)
    )
    per_id_df = (
        sales_df.filter(F.isnotnull(ID))
        .groupBy(ID)
        .agg(
            F.min(F.when(is_plausible, F.col("sale_date"))).alias("repaired_date"),
            F.bool_or(~is_plausible).alias("in_need"),
        )
    )
    candidate = F.struct(F.col(ID).alias("donor_id"), "repaired_date")
    nearest_candidate = last_before(F.when(F.isnotnull("repaired_date"), candidate))
    imputed_df = with_window_columns(
        per_id_df, [ID], {"donor": nearest_candidate}
    ).filter("in_need")
    implausible_df = sales_df.filter(~is_plausible).select(ID, "sale_date")
    return lookup(
        implausible_df, materialize_unless_tiny(imputed_df.select(ID, "donor.*")), [ID]
    )


def _linked_entries(entries_df: DataFrame, max_id_gap: int) -> DataFrame:
    """Return the entries that have a duplicate at most `max_id_gap` ids away.

    `head` is the entry's id if it has the lowest id in its group, and null otherwise.

    To avoid skew, each block of ids is processed separately, along with the entries within
    `max_id_gap` of its boundaries, so a sale repeated millions of times never lands in one task.
    """
    id_col = F.col(ID)
    own_block = F.shiftright(ID, _BLOCK_BITS)
    offset = id_col.bitwiseAND(2**_BLOCK_BITS - 1)
    min_block = own_block + F.shiftright(offset - max_id_gap, _BLOCK_BITS)
    max_block = own_block + F.shiftright(offset + max_id_gap, _BLOCK_BITS)
    window = Window.partitionBy("block", *SALE_FIELDS).orderBy(ID)
    has_previous = (id_col - F.lag(ID).over(window) <= max_id_gap).eqNullSafe(True)
    has_next = F.lead(ID).over(window) - id_col <= max_id_gap
    return (
        entries_df.withColumn("block", F.explode(F.sequence(min_block, max_block)))
        .withColumns(
            {"linked": has_previous | has_next, "head": F.when(~has_previous, id_col)}
        )
        .filter(F.col("linked") & (F.col("block") == own_block))
        .drop("block", "linked")
    )
