"""Streams that apply the latest delivered record per transaction, regardless of arrival order.

Each stream maintains a state table, `winners`, with the current raw record for each transaction.
A micro-batch is compared against it to find the newer records and the ones they supersede. The
target table is updated first and the state table last, so a micro-batch replayed after a restart
finds the same changes.

The state table is unique on the merge keys, so it has no skew and hot key detection is skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.aggregates import sum_columns
from tillhouse.operators.dedupe import dedupe_by_key, dedupe_hot_keys
from tillhouse.operators.joins import prefilter, semi_join, anti_join
from tillhouse.operators.merge import upsert
from tillhouse.plans.bronze import (
    MERGE_KEYS,
    latest_first,
    with_merge_keys,
    remove_unkeyed_rows,
)
from tillhouse.plans.silver import valid_sales
from tillhouse.sales import BATCH, ID, SALE_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import CommitMetadata, Table
from tillhouse.streaming.runner import MicroBatch, Runner

# Updates a table from the incoming and existing latest records, committing the batch metadata too.
Update = Callable[[Table, DataFrame, DataFrame, CommitMetadata], None]


def upsert_bronze(
    changes: DataFrame, bronze: Table, winners: Table, runner: Runner
) -> StreamingQuery:
    """Upsert changes into bronze, with the same result as merging all batches oldest first."""
    return _stream_latest_records(changes, bronze, _update_bronze, winners, runner)


def keep_net_revenue(
    changes: DataFrame, revenue: Table, winners: Table, runner: Runner
) -> StreamingQuery:
    """Maintain totals by sale date and category, retracting corrected or voided records."""
    keyed_df = changes.filter(F.isnotnull(ID))
    return _stream_latest_records(keyed_df, revenue, _update_totals, winners, runner)


def _stream_latest_records(
    changes: DataFrame,
    target: Table,
    update_target: Update,
    winners: Table,
    runner: Runner,
) -> StreamingQuery:
    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_due(winners):
            return
        existing_df = batch.rows.limit(0)
        if winners.exists():
            state_df = winners.read_partitions(batch.rows.select(ID))
            existing_df = prefilter(state_df, batch.rows, [ID], null_safe=True)
        updates_df = materialize(_get_superseding_records(existing_df, batch.rows))

        def upsert_state(df: DataFrame) -> DataFrame:
            return anti_join(
                df, updates_df, MERGE_KEYS, null_safe=True, hot=[]
            ).unionByName(updates_df)

        if batch.is_due(target):
            update_target(target, updates_df, existing_df, batch.receipt)
        if not winners.create(updates_df, batch.receipt):
            winners.rewrite(upsert_state, updates_df.select(ID), batch.receipt)

    return runner.for_each_batch(with_merge_keys(changes), process_batch)


def _get_superseding_records(holders: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the batch's latest record per merge key, if new or newer than the one in `holders`."""
    deduped_df = dedupe_hot_keys(batch_df, MERGE_KEYS, latest_first()).withColumn(
        "arrived", F.lit(True)
    )
    candidates_df = deduped_df.unionByName(holders.withColumn("arrived", F.lit(False)))
    # Repartition first so that no task has to sort an entire input split.
    latest_df = dedupe_by_key(
        candidates_df.repartition(*MERGE_KEYS), MERGE_KEYS, [*latest_first(), "arrived"]
    )
    return latest_df.filter("arrived").drop("arrived")


def _update_bronze(
    bronze: Table, incoming: DataFrame, holders: DataFrame, receipt: CommitMetadata
) -> None:
    incoming = incoming.select(*SALE_COLUMNS)
    if bronze.create(incoming, receipt):
        return
    # The upsert replaces rows by id, so only superseded rows with a null id need a lookup.
    existing_unkeyed_df = holders.filter(F.isnull(ID))
    incoming_unkeyed_df = incoming.filter(F.isnull(ID))
    superseded_df = semi_join(
        existing_unkeyed_df, incoming_unkeyed_df, [BATCH], null_safe=True, hot=[]
    )
    bronze.rewrite(
        lambda df: upsert(remove_unkeyed_rows(df, superseded_df), incoming, [ID]),
        touching=incoming.select(ID),
        notes=receipt,
    )


def _update_totals(
    revenue: Table, incoming: DataFrame, holders: DataFrame, receipt: CommitMetadata
) -> None:
    superseded_df = semi_join(holders, incoming, MERGE_KEYS, null_safe=True, hot=[])
    group_keys = ["sale_date", "product_category"]
    sign = F.col("sign").cast("bigint")
    signed_df = incoming.withColumn("sign", F.lit(1)).unionByName(
        superseded_df.withColumn("sign", F.lit(-1))
    )
    amounts_df = valid_sales(signed_df).select(
        *group_keys,
        sign.alias("sale_count"),
        (sign * F.col("quantity")).alias("units"),
        (sign * F.col("total_amount")).alias("revenue"),
    )
    if revenue.exists():
        amounts_df = amounts_df.unionByName(revenue.read())
    totals_df = amounts_df.groupBy(*group_keys).agg(
        *sum_columns("sale_count", "units", "revenue")
    )
    revenue.overwrite(totals_df.filter("sale_count > 0"), notes=receipt)
