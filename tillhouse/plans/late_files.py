"""Merge late-arriving files as if they had arrived with their original batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.clock import from_micros
from tillhouse.operators.dedupe import dedupe_by_key
from tillhouse.operators.joins import prefilter
from tillhouse.operators.merge import upsert
from tillhouse.plans.bronze import (
    BATCH_SIZES,
    MERGED_BATCHES,
    MERGE_KEYS,
    batch_sizes,
    get_batch_growth,
    with_merge_keys,
)
from tillhouse.plans.rollback import ROLLED_BACK_BATCHES
from tillhouse.sales import BATCH, ID, SALE_COLUMNS, TIE_BREAK_COLUMNS
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Table


@scratch_scope()
def merge_late_rows(bronze: Table, changes: DataFrame) -> int:
    """Re-merge the batches that gained rows since `merge_backlog`, and return the batch count.

    `changes` must contain those batches in full, because late rows are deduplicated against the
    on-time rows with the same id. The original merge order is preserved: rows from batches merged
    later take precedence, and each batch still has at most one row with a null id. Rolled-back
    batches are not reapplied.
    """
    current_sizes = batch_sizes(changes)
    recorded_sizes = bronze.note(BATCH_SIZES, {})
    if not (batch_growth := get_batch_growth(recorded_sizes, current_sizes)):
        return 0
    active_batches = sorted(
        batch_growth.keys() - set(bronze.note(ROLLED_BACK_BATCHES, []))
    )
    is_reprocessed = F.col(BATCH).isin(
        [from_micros(batch_ts) for batch_ts in active_batches]
    )
    merge_order = F.array_position(
        F.lit(bronze.note(MERGED_BATCHES)), F.unix_micros(BATCH)
    )
    reprocessed_df = with_merge_keys(changes.filter(is_reprocessed))
    deduped_df = dedupe_by_key(
        reprocessed_df,
        MERGE_KEYS,
        [merge_order.desc(), *TIE_BREAK_COLUMNS],
        stored=True,
    )
    source_df = materialize(deduped_df.select(*SALE_COLUMNS))

    def remerge_batches(target_df: DataFrame) -> DataFrame:
        last_merge_df = (
            prefilter(target_df, source_df, [ID])
            .groupBy(ID)
            .agg(F.max(merge_order).alias("_turn"))
        )
        updates_df = source_df.join(last_merge_df, ID, "left").filter(
            merge_order >= F.zeroifnull("_turn")
        )
        retained_df = target_df.filter(
            ~(F.isnull(ID) & is_reprocessed).eqNullSafe(True)
        )
        return upsert(retained_df, materialize(updates_df.drop("_turn")), [ID])

    recorded_sizes = recorded_sizes | {
        str(batch_ts): current_sizes[batch_ts] for batch_ts in batch_growth
    }
    bronze.rewrite(remerge_batches, source_df.select(ID), {BATCH_SIZES: recorded_sizes})
    return len(batch_growth)
