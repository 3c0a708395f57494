"""Sales columns, schemas and business rules shared by all layers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of, bucketize

ID = "transaction_id"
BATCH = "ingestion_timestamp"
SOURCE = "source_file"

SALE_FIELDS = (
    "sale_date",
    "gender",
    "age",
    "age_group",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
)
SALE_COLUMNS = (ID, *SALE_FIELDS, BATCH, SOURCE)

_AUDIT_SCHEMA = "ingestion_timestamp timestamp, source_file string"
_RAW_SALE_SCHEMA = f"{ID} bigint, {', '.join(f'{name} string' for name in SALE_FIELDS)}"
DELIVERED_SCHEMA = f"{_RAW_SALE_SCHEMA}, source_file string"
RAW_SCHEMA = f"{_RAW_SALE_SCHEMA}, {_AUDIT_SCHEMA}"
CHANGE_SCHEMA = f"{RAW_SCHEMA}, exported_at timestamp"
TYPED_SCHEMA = (
    f"{ID} bigint, sale_date date, gender string, age int, age_group string, "
    f"product_category string, quantity int, price_per_unit int, total_amount int, {_AUDIT_SCHEMA}"
)
HISTORY_SCHEMA = f"{TYPED_SCHEMA}, start_date date, end_date date, is_active boolean"

BUYER_COLUMNS = ("gender", "age", "age_group")
MEASURE_COLUMNS = ("quantity", "price_per_unit", "total_amount")
POSITIVE_COLUMNS = ("age", "quantity", "price_per_unit")

# A change in any of these columns creates a new SCD2 version.
TRACKED_COLUMNS = ("product_category", *MEASURE_COLUMNS)

# Tie-breakers for deduplicating raw rows: the row that sorts first by these columns is kept.
TIE_BREAK_COLUMNS = (*SALE_FIELDS, SOURCE)

# Minimum unit price of each price band, and minimum total of a bulk purchase.
HIGH_PRICE_THRESHOLD = 500
MEDIUM_PRICE_THRESHOLD = 100
BULK_AMOUNT_THRESHOLD = 1000

# Sentinel id written by offline POS terminals. Merges treat it like any other id.
OFFLINE_ID = 0

# Large tables are partitioned into ranges of 2**28 consecutive ids, several gigabytes each.
# Partition numbers wrap around, so outlier ids cannot create an unbounded number of partitions.
ID_RANGE = "id_range"
ID_RANGE_BITS = 28
_NUM_ID_RANGES = 4096

# A row ingested more than two weeks after its export time is late.
MAX_DELAY_HOURS = 336


def id_range() -> Column:
    """Return the id-range partition of a transaction.

    Offline sales appear in every delivery, so they get a dedicated partition.
    """
    partition = F.pmod(F.shiftright(ID, ID_RANGE_BITS), _NUM_ID_RANGES)
    return F.when(F.col(ID) == OFFLINE_ID, -1).otherwise(partition).cast("int")


def price_category() -> Column:
    """Return the price band of a typed sale."""
    return bucketize(
        F.col("price_per_unit"),
        {"HIGH": HIGH_PRICE_THRESHOLD, "MEDIUM": MEDIUM_PRICE_THRESHOLD},
        "LOW",
    )


def purchase_type() -> Column:
    """Classify a typed sale as a bulk or regular purchase."""
    return bucketize(
        F.col("total_amount"),
        {"BULK_PURCHASE": BULK_AMOUNT_THRESHOLD},
        "REGULAR_PURCHASE",
    )


def classification_columns() -> dict[str, Column]:
    """Return the price category and purchase type expressions as a mapping for `withColumns`."""
    return {"price_category": price_category(), "purchase_type": purchase_type()}


def is_bulk() -> Column:
    """Return whether a typed sale is a bulk purchase."""
    return F.col("total_amount") >= BULK_AMOUNT_THRESHOLD


def is_valid(get_column: Callable[[str], Column] = F.col) -> Column:
    """Return whether a sale's age, quantity and price are all positive; never null.

    `get_column` maps a field name to a typed expression, for DataFrames without typed columns.
    """
    return all_of(get_column(name) > 0 for name in POSITIVE_COLUMNS).eqNullSafe(True)
