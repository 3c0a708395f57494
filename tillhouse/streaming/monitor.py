"""Monitor the feed in hourly event-time windows to detect tills going offline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_HOUR, micros_between
from tillhouse.plans.tables import upsert_into
from tillhouse.sales import BATCH, ID, MAX_DELAY_HOURS, OFFLINE_ID
from tillhouse.session import with_cloned_session
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import MicroBatch, Runner

# State is one row per open window (a few hundred at any volume), and counts are emitted as they
# change. More partitions or no-data micro-batches would only write more state files.
_STATE_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def count_hourly_exports(
    changes: DataFrame,
    counts: Table,
    set_aside_path: str,
    runner: Runner,
    max_delay_hours: int = MAX_DELAY_HOURS,
) -> list[StreamingQuery]:
    """Maintain hourly counts of on-time rows, and quarantine all others in `set_aside_path`.

    Lateness is based on each row's own delay rather than the watermark, so the result does not
    depend on micro-batch boundaries. Rows must arrive in ingestion order, so that the watermark
    never drops an on-time row and only evicts closed windows from the state.
    """
    delay = micros_between("exported_at", BATCH)
    is_on_time = delay.between(0, max_delay_hours * MICROS_PER_HOUR).eqNullSafe(True)
    hourly_df = (
        changes.filter(is_on_time)
        .withWatermark("exported_at", f"{max_delay_hours} hours")
        .groupBy(F.window("exported_at", "1 hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(ID) == OFFLINE_ID).alias("offline_rows"),
            F.count_if(F.isnull(ID)).alias("null_id_rows"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )

    def upsert_counts(batch: MicroBatch) -> None:
        # The counts are running totals, so the upsert is idempotent.
        upsert_into(counts, batch.rows, ["window_start"])

    hourly_df = with_cloned_session(hourly_df, _STATE_SETTINGS)
    counts_query = runner.branch("counts").for_each_batch(
        hourly_df, upsert_counts, mode="update"
    )
    quarantine_query = runner.branch("set_aside").append_to(
        changes.filter(~is_on_time), set_aside_path
    )
    return [counts_query, quarantine_query]
