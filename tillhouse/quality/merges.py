"""Metrics and audits for merging a backlog of batches into the bronze table.

Each batch is first deduplicated by transaction id, so a window partitioned by id holds at most
one row per batch, regardless of how many duplicates were received.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import unique_value_or_null
from tillhouse.functions.conditions import differs
from tillhouse.operators.joins import prefilter
from tillhouse.plans.bronze import dedupe_batches
from tillhouse.sales import (
    BATCH,
    ID,
    SALE_COLUMNS,
    SALE_FIELDS,
    SOURCE,
    TIE_BREAK_COLUMNS,
)


def batch_conflicts(changes: DataFrame) -> DataFrame:
    """Deduplicate by batch and id, counting each key's `copies` and distinct `variants`."""
    return (
        changes.groupBy(ID, BATCH, *SALE_FIELDS)
        .agg(F.min(SOURCE).alias(SOURCE), F.count("*").alias("copies"))
        .groupBy(ID, BATCH)
        .agg(
            F.min(F.struct(*TIE_BREAK_COLUMNS)).alias("kept"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select("*", "kept.*")
        .select(*SALE_COLUMNS, "copies", "variants")
    )


def batch_metrics(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each batch's row counts by merge outcome and the table's row count after the merge."""
    sale = F.struct(*SALE_FIELDS)
    incoming = changes.groupBy(ID, BATCH).agg(
        F.min(sale).alias("sale"), F.count("*").alias("sent")
    )
    # If the existing rows for an id conflict, any incoming row changes at least one of them.
    existing = (
        prefilter(bronze, changes, [ID])
        .groupBy(ID)
        .agg(unique_value_or_null(sale).alias("held"), F.count("*").alias("held_rows"))
    )

    previous_sale = F.lag("sale").over(Window.partitionBy(ID).orderBy(BATCH))
    is_new = F.isnull(ID) | (previous_sale.isNull() & F.isnull("held_rows"))
    is_changed = differs(F.coalesce(previous_sale, "held"), F.col("sale"))
    # This unpartitioned window runs after the final aggregation, so it holds one row per batch.
    cumulative_inserts = F.sum("inserted").over(Window.orderBy(BATCH))
    return (
        incoming.join(existing, ID, "left")
        .select(BATCH, "sent", is_new.alias("new"), is_changed.alias("alters"))
        .groupBy(BATCH)
        .agg(
            F.sum("sent").alias("received"),
            (F.sum("sent") - F.count("*")).alias("dropped"),
            F.count_if("new").alias("inserted"),
            F.count_if(~F.col("new") & F.col("alters")).alias("updated"),
            F.count_if(~F.col("new") & ~F.col("alters")).alias("unchanged"),
        )
        .withColumn("table_rows", cumulative_inserts + bronze.count())
    )


def overwritten_values(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the old and new raw value for each batch, id and field that the merge changes."""
    null_timestamp = F.lit(None).cast(
        "timestamp"
    )  # Sorts existing rows before all batches.
    candidates = prefilter(bronze, changes, [ID]).select(*SALE_COLUMNS)
    # An existing row's source file is never output and only breaks ties between equal sales.
    existing = candidates.withColumns(
        {BATCH: null_timestamp, SOURCE: F.lit(None).cast("string")}
    )
    combined = (
        changes.select(*SALE_COLUMNS).unionByName(existing).filter(F.isnotnull(ID))
    )
    value_pairs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"old.{name}").alias("old_value"),
            F.col(f"new.{name}").alias("new_value"),
        )
        for name in SALE_FIELDS
    ]
    return (
        dedupe_batches(combined, by_id=True)
        .select(BATCH, ID, F.struct(*SALE_FIELDS).alias("new"), SOURCE)
        .withColumn("old", F.lag("new").over(Window.partitionBy(ID).orderBy(BATCH)))
        .filter(F.col("old") != F.col("new"))
        .select(BATCH, ID, F.inline(F.array(*value_pairs)), SOURCE)
        .filter(differs(F.col("old_value"), F.col("new_value")))
    )
