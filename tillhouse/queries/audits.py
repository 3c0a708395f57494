"""Data quality audits for the change feed and typed sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.spelling import group_spelling_variants
from tillhouse.quality import anomalies, drift, feed
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    BRONZE,
    CHANGES,
    SNAPSHOT,
    new_table,
    read,
    read_classified,
)
from tillhouse.sales import ID


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine source files in which more than 10% of the rows are invalid.

    Merging them would overwrite valid rows with bad data. Returns each file's status and counts.
    """
    ready = new_table(spark, "ready")
    quarantine = new_table(spark, "quarantine")
    return feed.route_files_by_quality(
        read(spark, data_dir, CHANGES), ready, quarantine
    )


FILE_QUALITY_GATE_SQL = f"""
SELECT ingestion_timestamp, source_file, count(*) AS row_count,
    count(*) FILTER (NOT {sql.IS_VALID}) AS invalid_rows, count(*) - count(sale_date) AS undated_rows,
    count(*) FILTER (coalesce(transaction_id, 0) = 0) AS unkeyed_rows,
    invalid_rows * 10 <= row_count AS passed
FROM {sql.convert_rows(CHANGES)} GROUP BY 1, 2
"""


def batch_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift between each batch and the stored sales.

    This catches issues that row-level checks miss, such as a POS terminal sending prices in cents.
    """
    return drift.distribution_drift(
        read(spark, data_dir, BRONZE), read(spark, data_dir, CHANGES)
    )


def _field_drift_sql(name: str) -> str:
    is_categorical = name in ("gender", "age_group", "product_category")
    return f"""SELECT batch AS ingestion_timestamp, '{name}' AS field_name,
        {sql.sum_or_zero("own")} AS batch_rows, {sql.sum_or_zero("usual")} AS baseline_rows,
        {"sum(abs(gap)) / 2" if is_categorical else "max(abs(gap_so_far))"} AS distance
    FROM (
        SELECT *, sum(gap) OVER (PARTITION BY batch ORDER BY {name}) AS gap_so_far FROM (
            SELECT batch, {name}, count(side) AS own, count(age) - own AS usual,
                own / nullif(sum(own) OVER whole, 0)
                    - usual / nullif(sum(usual) OVER whole, 0) AS gap
            FROM batches LEFT JOIN sales ON coalesce(side, batch) = batch GROUP BY 1, 2
            WINDOW whole AS (PARTITION BY batch)))
    GROUP BY batch"""


BATCH_DISTRIBUTION_DRIFT_SQL = f"""
WITH batches AS (SELECT DISTINCT ingestion_timestamp AS batch FROM txn_changes),
sales AS MATERIALIZED (
    SELECT ingestion_timestamp AS side, {sql.FIELDS} FROM {sql.convert_rows(CHANGES)} WHERE {sql.IS_VALID}
    UNION ALL SELECT NULL, {sql.FIELDS} FROM {sql.convert_rows(BRONZE)} WHERE {sql.IS_VALID})
{" UNION ALL ".join(map(_field_drift_sql, sql.FIELD_NAMES[1:]))}
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and count the stale rows that would overwrite a newer correction.

    Returns one row per batch. If many rows are stale, consider merging by export time instead.
    """
    return feed.arrival_delays(read(spark, data_dir, CHANGES))


LATE_ARRIVAL_REPORT_SQL = """
WITH timed AS (
    SELECT *, (epoch_us(ingestion_timestamp) - epoch_us(exported_at)) / 3600e6 AS hours,
        max(exported_at) OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest_before
    FROM txn_changes
)
SELECT ingestion_timestamp, count(*) AS row_count, count(*) - count(hours) AS untimed_rows,
    count(*) FILTER (hours < 0) AS early_rows, count(*) FILTER (hours > 336) AS late_rows,
    floor(max(hours) FILTER (hours >= 0))::BIGINT AS max_delay_hours,
    count(*) FILTER (transaction_id <> 0 AND newest_before > exported_at) AS stale_rows
FROM timed GROUP BY 1
"""


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing transaction ids.

    Ids are assigned sequentially, so a large gap suggests a lost file. Returns one row per range.
    """
    bronze = read(spark, data_dir, BRONZE)
    changes = read(spark, data_dir, CHANGES)
    return feed.find_id_gaps(bronze.select(ID).union(changes.select(ID)))


TRANSACTION_ID_GAPS_SQL = """
SELECT id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - id - 1 AS missing_count
FROM (
    SELECT id, lead(id) OVER (ORDER BY id) AS next_id
    FROM (SELECT transaction_id FROM txn_bronze UNION SELECT transaction_id FROM txn_changes) t(id)
    WHERE id > 0
) WHERE next_id - id > 1
"""


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose total is not quantity times price.

    Cleaning does not validate totals. Each row includes the difference and its most likely cause,
    to distinguish truncated cents from real errors.
    """
    return anomalies.find_total_mismatches(read(spark, data_dir, SNAPSHOT))


TOTAL_AMOUNT_AUDIT_SQL = """
SELECT transaction_id, quantity, price_per_unit, total_amount,
    quantity::BIGINT * price_per_unit AS expected_amount,
    total_amount - expected_amount AS difference,
    CASE WHEN total_amount < 0 THEN 'negative_total' WHEN total_amount = 0 THEN 'zero_total'
        WHEN difference < 0 THEN 'undercharged' WHEN difference < quantity THEN 'cut_cents'
        ELSE 'overcharged' END AS finding
FROM txn_snapshot WHERE difference <> 0
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unit price outliers within each category using the interquartile range.

    A price entered in cents passes validation but distorts revenue. Returns one row per outlier,
    with the exact quartiles of its category.
    """
    return anomalies.find_price_outliers(read(spark, data_dir, SNAPSHOT))


PRICE_OUTLIERS_SQL = """
WITH quartiles AS (
    SELECT product_category, prices[(len(prices) + 3) // 4] AS lower_quartile,
        prices[(3 * len(prices) + 3) // 4] AS upper_quartile,
        3 * (upper_quartile::BIGINT - lower_quartile) AS reach
    FROM (SELECT product_category, list_sort(list(price_per_unit)) AS prices
        FROM txn_snapshot GROUP BY 1)
)
SELECT transaction_id, product_category, price_per_unit, lower_quartile, upper_quartile,
    if(price_per_unit < lower_quartile, 'low', 'high') AS side
FROM txn_snapshot JOIN quartiles USING (product_category)
WHERE price_per_unit NOT BETWEEN lower_quartile - reach AND upper_quartile + reach
"""


def double_entry_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales recorded under nearby ids.

    The merge cannot deduplicate them because their ids differ. Returns one row per member of a
    duplicate group, with the group's first id and size.
    """
    return anomalies.find_duplicate_entries(read(spark, data_dir, SNAPSHOT))


DOUBLE_ENTRY_SUSPECTS_SQL = f"""
WITH entries AS (
    SELECT *, lag(transaction_id) OVER (PARTITION BY {sql.FIELDS} ORDER BY transaction_id) AS before
    FROM (SELECT DISTINCT transaction_id, {sql.FIELDS} FROM txn_snapshot)
    WHERE transaction_id IS NOT NULL AND sale_date IS NOT NULL
), chains AS (
    SELECT *, max(if(transaction_id::HUGEINT - before <= 5, NULL, transaction_id))
        OVER (PARTITION BY {sql.FIELDS} ORDER BY transaction_id) AS first_id
    FROM entries
)
SELECT transaction_id, first_id, count(*) OVER (PARTITION BY first_id, {sql.FIELDS}) AS group_size,
    sale_date, total_amount
FROM chains QUALIFY group_size > 1
"""


def sale_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replacements for missing or implausible sale dates by forward-filling in id order.

    Ids increase over time, so the preceding valid date is a good estimate. Returns one row per
    affected sale, with the id that supplied the date.
    """
    return anomalies.propose_dates(read(spark, data_dir, SNAPSHOT))


SALE_DATE_REPAIR_SQL = f"""
WITH sales AS (
    SELECT *, sale_date BETWEEN DATE '2000-01-01' AND {sql.utc_day("ingestion_timestamp")} AS sound
    FROM txn_snapshot
), donors AS (
    SELECT transaction_id AS donor_id, min(sale_date) AS repaired_date
    FROM sales WHERE sound GROUP BY 1
)
SELECT transaction_id, sale_date, donor_id, repaired_date
FROM (FROM sales WHERE sound IS NOT TRUE) ASOF LEFT JOIN donors ON transaction_id > donor_id
"""


def category_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster categories transitively by edit distance and map each to its most common spelling.

    Each misspelling becomes a separate product dimension member and splits the category's revenue.
    Returns one row per distinct label.
    """
    sales = read(spark, data_dir, SNAPSHOT).filter("product_category IS NOT NULL")
    counts = sales.groupBy("product_category").agg(F.count("*").alias("sale_count"))
    groups = group_spelling_variants(counts, "product_category", "sale_count")
    return groups.withColumnRenamed("canonical", "canonical_category")


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1-in-50 sample of sales, stratified by price band and purchase type.

    Stratifying ensures that rare, high-value sale types are covered. Use `weight` to extrapolate
    audit findings to all sales.
    """
    sales = read_classified(spark, data_dir, SNAPSHOT)
    return stratified_sample(sales, ["price_category", "purchase_type"], one_in=50)
