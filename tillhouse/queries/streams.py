"""Queries that replay a dataset through the streaming jobs.

The input lands in two increments. Each job processes the first, stops, and restarts from its
checkpoint to process the second, simulating a scheduled stream.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import from_micros
from tillhouse.plans.history import history_table
from tillhouse.plans.star import Star
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.bronze import BRONZE_BACKLOG_MERGE_SQL
from tillhouse.queries.dataset import (
    BRONZE,
    CHANGES,
    INCREMENT_LINES,
    SNAPSHOT,
    new_sales_table,
    new_table,
    read,
    read_classified,
    create_table_from_dataset,
)
from tillhouse.queries.history import HISTORY_BACKFILL_SQL
from tillhouse.sales import BATCH
from tillhouse.sources.line_archive import unpack_archive
from tillhouse.sources.scratch import scratch_folder, scratch_scope
from tillhouse.streaming.gold import append_facts, track_history
from tillhouse.streaming.ingest import (
    EXPORT_COLUMNS,
    drop_resends,
    export_table,
    ingest_exports,
)
from tillhouse.streaming.latest import keep_net_revenue, upsert_bronze
from tillhouse.streaming.monitor import count_hourly_exports
from tillhouse.streaming.runner import Runner, await_streams, read_change_stream


@scratch_scope()
def _replay_change_feed(
    spark: SparkSession, data_dir: str, job: Callable, *targets: object
) -> None:
    """Land the change feed in two time-ordered increments, running `job` on `targets` after each."""
    changes = read(spark, data_dir, CHANGES)
    stream_dir = scratch_folder(spark, "stream")
    landing_dir = f"{stream_dir}/landing"
    runner = Runner(f"{stream_dir}/checkpoint")
    cutoff_micros = changes.agg(F.ceil(F.avg(F.unix_micros(BATCH)))).first()[0]
    in_first_increment = F.col(BATCH) <= from_micros(cutoff_micros or 0)
    for increment, condition in enumerate([in_first_increment, ~in_first_increment]):
        changes.filter(condition).write.parquet(f"{landing_dir}/{increment}")
        await_streams(job(read_change_stream(spark, landing_dir), *targets, runner))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming CSV file to a raw log exactly once.

    This lets stores deliver files at any time. Returns the log: one row per data line of an
    accepted file, including duplicates.
    """
    lines = read(spark, data_dir, INCREMENT_LINES)
    in_first_increment = F.hash("file_name") < 0
    raw_log = new_table(spark, "raw_log")
    rejected_files = new_table(spark, "refused_files")
    with scratch_scope():
        stream_dir = scratch_folder(spark, "stream")
        landing_dir = f"{stream_dir}/landing"
        runner = Runner(f"{stream_dir}/checkpoint")
        for increment, condition in enumerate(
            [in_first_increment, ~in_first_increment]
        ):
            unpack_archive(lines.filter(condition), f"{landing_dir}/{increment}")
            await_streams(ingest_exports(landing_dir, raw_log, rejected_files, runner))
    return raw_log.read()


STREAM_CSV_INGEST_SQL = f"SELECT * FROM {sql.parse_csv_lines(INCREMENT_LINES)}"


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of possibly out-of-order changes into the bronze table.

    Consumers need not wait for the next batch run. Returns the table, which matches a batch merge
    of the full backlog.
    """
    bronze = create_table_from_dataset(spark, data_dir, BRONZE)
    latest_records = new_sales_table(spark, "winners")
    _replay_change_feed(spark, data_dir, upsert_bronze, bronze, latest_records)
    return bronze.read()


STREAM_BRONZE_UPSERT_SQL = BRONZE_BACKLOG_MERGE_SQL


def stream_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming batches and merge them into SCD2 history.

    This also captures intermediate states between daily runs. Returns the history, which matches
    the result of a backfill.
    """
    history = history_table(spark, scratch_folder(spark, "history"))
    _replay_change_feed(spark, data_dir, track_history, history)
    return history.read()


STREAM_HISTORY_SCD2_SQL = HISTORY_BACKFILL_SQL


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exported rows, regardless of how often or how late they are resent.

    Stores resend when a delivery may have failed, and consumers must not double-count those rows.
    Corrections differ in at least one column, so they are retained.
    """
    exports = export_table(spark, scratch_folder(spark, "exports"))
    _replay_change_feed(spark, data_dir, drop_resends, exports)
    return exports.read().select(*EXPORT_COLUMNS)


STREAM_DROP_RESENDS_SQL = f"""
SELECT DISTINCT transaction_id, {sql.FIELDS}, exported_at FROM txn_changes
"""


def stream_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live revenue per day and category, net of corrections and voids.

    Only the latest record per id is aggregated, to avoid double-counting corrected sales.
    Returns one row per sale date and category that still has a sale.
    """
    revenue = new_table(spark, "net_revenue")
    latest_records = new_sales_table(spark, "winners")
    _replay_change_feed(spark, data_dir, keep_net_revenue, revenue, latest_records)
    return revenue.read()


STREAM_NET_REVENUE_SQL = f"""
SELECT sale_date, product_category, count(*) AS sale_count, {sql.sum_or_zero("quantity")} AS units,
    {sql.sum_or_zero("total_amount")} AS revenue
FROM {sql.convert_rows(sql.LATEST_CHANGES)} WHERE {sql.IS_VALID} GROUP BY 1, 2
"""


def stream_export_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change feed rows in hourly windows of export time, quarantining late rows.

    Returns one row per hour. A spike in rows with the offline id indicates that POS terminals lost
    their connection.
    """
    counts = new_table(spark, "hourly_counts")
    quarantine_dir = scratch_folder(spark, "set_aside")
    _replay_change_feed(spark, data_dir, count_hourly_exports, counts, quarantine_dir)
    return counts.read()


STREAM_EXPORT_WINDOWS_SQL = """
SELECT to_timestamp(floor(epoch(exported_at) / 3600) * 3600) AS window_start, count(*) AS row_count,
    count(*) FILTER (transaction_id = 0) AS offline_rows,
    count(*) - count(transaction_id) AS null_id_rows
FROM txn_changes
WHERE epoch_us(ingestion_timestamp) - epoch_us(exported_at) BETWEEN 0 AND 336 * 3600e6 GROUP BY 1
"""


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming sales and look up their surrogate keys in the stored dimensions.

    This lets reports include sales newer than the last star schema build. Returns one row per valid
    input record; a missing dimension member results in a null key.
    """
    star = Star(spark, scratch_folder(spark, "star"))
    facts = new_table(spark, "facts")
    dimensions = star.rebuild_dimensions(read_classified(spark, data_dir, SNAPSHOT))
    _replay_change_feed(spark, data_dir, append_facts, dimensions, facts)
    return facts.read()


STREAM_FACT_LOOKUP_SQL = sql.facts(
    f"(SELECT *, {sql.CLASSIFICATION_COLUMNS} FROM {sql.convert_rows(CHANGES)} WHERE {sql.IS_VALID})",
    sql.CLASSIFIED_SALES,
    also="ingestion_timestamp",
)
