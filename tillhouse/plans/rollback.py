"""Roll back one merged batch from bronze, preserving everything merged after it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.clock import from_micros, to_utc, to_micros
from tillhouse.operators.dedupe import dedupe_by_key
from tillhouse.operators.joins import semi_join
from tillhouse.operators.merge import upsert
from tillhouse.plans.bronze import MERGED_BATCHES, dedupe_batches, remove_unkeyed_rows
from tillhouse.sales import BATCH, ID, SALE_COLUMNS, TIE_BREAK_COLUMNS
from tillhouse.sources.scratch import materialize, materialize_scoped, scratch_scope
from tillhouse.sources.table import Table

ROLLED_BACK_BATCHES = "withdrawn_batches"


def find_largest_batch(changes_df: DataFrame) -> datetime | None:
    """Return the batch with the most rows (the earliest on a tie), or None if there are none."""
    sizes_df = changes_df.groupBy(F.unix_micros(BATCH).alias("stamp")).count()
    largest = sizes_df.orderBy(F.desc("count"), "stamp").first()
    return from_micros(largest.stamp) if largest else None


def roll_back_batch(
    bronze: Table, original_df: DataFrame, changes_df: DataFrame, batch: datetime
) -> DataFrame:
    """Roll back `batch` from a table built by merging `changes_df` into `original_df`.

    Returns one row for each row of the batch that no later batch superseded. Its `action` is
    'restore', with the previous version of the row, or 'delete' if there was none. The batch stays
    recorded as merged, so a later catch-up does not reapply it. It is also recorded as rolled back,
    so further rollbacks, in any order, neither restore its rows nor treat them as newer versions.
    """
    batch_ts = to_micros(batch)
    rolled_back = bronze.note(ROLLED_BACK_BATCHES, [])
    active_batches = sorted(set(bronze.note(MERGED_BATCHES, [])) - set(rolled_back))
    changes_df = changes_df.filter(F.unix_micros(BATCH).isin(active_batches))
    batch_df = dedupe_batches(changes_df.filter(F.col(BATCH) == to_utc(batch)))
    actions_df = materialize_scoped(
        bronze.spark, lambda: _plan_rollback(batch_df, original_df, changes_df, batch)
    )

    def apply_rollback(target_df: DataFrame) -> DataFrame:
        retained_df = upsert(target_df, actions_df, [ID]).filter(
            "action IS DISTINCT FROM 'delete'"
        )
        return remove_unkeyed_rows(retained_df.drop("action"), batch_df)

    if batch_ts in active_batches:
        with scratch_scope():
            bronze.rewrite(
                apply_rollback,
                actions_df.select(ID),
                {ROLLED_BACK_BATCHES: [*rolled_back, batch_ts]},
            )
    return actions_df


def _plan_rollback(
    batch_df: DataFrame, original_df: DataFrame, changes_df: DataFrame, batch: datetime
) -> DataFrame:
    batch_ts = F.lit(to_utc(batch))
    batch_col = F.col(BATCH)
    superseded_ids_df = changes_df.filter(batch_col > batch_ts).select(ID).distinct()
    rollback_ids_df = materialize(
        batch_df.select(ID).join(superseded_ids_df, ID, "left_anti")
    )

    earlier_df = changes_df.filter(batch_col < batch_ts).select(
        *SALE_COLUMNS, batch_col.alias("merged_at")
    )
    candidates_df = semi_join(
        earlier_df.unionByName(original_df, allowMissingColumns=True),
        rollback_ids_df,
        [ID],
    )
    previous_df = dedupe_by_key(
        candidates_df, [ID], [F.desc_nulls_last("merged_at"), *TIE_BREAK_COLUMNS, BATCH]
    )
    action = F.when(batch_col.isNull(), "delete").otherwise("restore").alias("action")
    return rollback_ids_df.join(previous_df, ID, "left").select(
        ID, action, *SALE_COLUMNS[1:]
    )
