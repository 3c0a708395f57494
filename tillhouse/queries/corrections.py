"""Reports on sales corrections, built from the SCD Type 2 history table."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import corrections
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import HISTORY, SNAPSHOT, read

AUDIT_DAY = date(2023, 9, 30)
CORRECTION_DEADLINE_DAYS = 30
MONTH_ENDS = [date(2023, month, monthrange(2023, month)[1]) for month in range(1, 13)]


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the sales table as of the audit date.

    This keeps reported figures traceable after their sales are corrected. Returns one row per
    version valid on that date.
    """
    return corrections.get_versions_as_of(read(spark, data_dir, HISTORY), AUDIT_DAY)


HISTORY_AS_OF_SQL = (
    f"""SELECT * FROM txn_history WHERE {sql.valid_on("DATE '2023-09-30'")}"""
)


def history_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the version valid 30 days after its sale date to show later corrections.

    The books are closed by then, so later changes need review. Returns one row per snapshot sale.
    """
    sales = read(spark, data_dir, SNAPSHOT)
    history = read(spark, data_dir, HISTORY)
    return corrections.changes_after_deadline(sales, history, CORRECTION_DEADLINE_DAYS)


HISTORY_POINT_IN_TIME_JOIN_SQL = f"""
WITH due AS (
    SELECT transaction_id, sale_date + 30 AS check_date, total_amount FROM txn_snapshot
), recorded AS (
    SELECT transaction_id, check_date, start_date AS version_start, total_amount AS recorded_amount
    FROM (SELECT DISTINCT transaction_id, check_date FROM due)
    JOIN txn_history USING (transaction_id) WHERE {sql.valid_on("check_date")}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, check_date ORDER BY start_date DESC, total_amount DESC) = 1
)
SELECT *, total_amount::BIGINT - recorded_amount AS later_change
FROM due LEFT JOIN recorded USING (transaction_id, check_date)
"""


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of corrections from the history versions.

    Returns one row per version after the first, with the changed fields, deltas and days since the
    previous version. This shows which values shops initially report incorrectly.
    """
    return corrections.build_change_log(read(spark, data_dir, HISTORY))


HISTORY_CHANGE_LOG_SQL = f"""
SELECT transaction_id, version_no, start_date,
    (start_date - before.start_date)::INT AS days_since_previous,
    {sql.changed_columns("before", "v", sql.FIELD_NAMES[4:])} AS changed_columns,
    quantity::BIGINT - before.quantity AS quantity_change,
    total_amount::BIGINT - before.total_amount AS amount_change
FROM (
    SELECT *, (row_number() OVER w)::INT AS version_no, lag(h) OVER w AS before
    FROM txn_history h WHERE transaction_id IS NOT NULL
    WINDOW w AS (PARTITION BY transaction_id ORDER BY start_date, end_date NULLS LAST,
        ingestion_timestamp, product_category NULLS LAST, quantity, price_per_unit, total_amount)
) v WHERE version_no > 1
"""


def history_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of opened, closed and valid versions, and the recorded revenue.

    Returns one row per calendar day, so runs with no changes or unusually many stand out.
    """
    return corrections.daily_totals(read(spark, data_dir, HISTORY))


HISTORY_DAILY_TOTALS_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(least(start_date, end_date)),
        max(greatest(start_date, end_date)), INTERVAL 1 DAY))::DATE AS run_date
    FROM txn_history
)
SELECT run_date, (SELECT count(*) FROM txn_history WHERE start_date = run_date) AS opened,
    (SELECT count(*) FROM txn_history WHERE end_date = run_date) AS closed,
    count(start_date) AS valid_versions, {sql.sum_or_zero("total_amount")} AS revenue_on_record
FROM days LEFT JOIN txn_history ON {sql.valid_on("run_date")} GROUP BY run_date
"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each sale month's revenue was restated from one month end to the next.

    Returns one row per sale month and month end, showing how long revenue takes to stabilize.
    """
    return corrections.restatements(read(spark, data_dir, HISTORY), MONTH_ENDS)


REVENUE_RESTATEMENT_SQL = f"""
WITH reported AS (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, report_date,
        count(*) FILTER ({sql.valid_on("report_date")}) AS sale_count,
        {sql.sum_or_zero("total_amount", sql.valid_on("report_date"))} AS revenue
    FROM (SELECT *, last_day(make_date(2023, unnest(range(1, 13)), 1)) AS report_date
        FROM txn_history)
    GROUP BY 1, 2
)
SELECT *, revenue - lag(revenue) OVER (PARTITION BY sale_month ORDER BY report_date) AS restated_by
FROM reported QUALIFY max(sale_count) OVER (PARTITION BY sale_month) > 0
"""
