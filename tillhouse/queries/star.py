"""Queries that build, validate and report on the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import quarterly_revenue
from tillhouse.operators.dimensions import Dimension
from tillhouse.operators.joins import join_on
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans.extract import read_extract, write_extract
from tillhouse.plans.star import (
    CUSTOMER,
    DATE,
    PRODUCT,
    Star,
    extend_dimension,
    rebuild_dimension,
)
from tillhouse.quality.integrity import check_referential_integrity
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    HISTORY,
    SNAPSHOT,
    new_table,
    read,
    read_classified,
)
from tillhouse.sales import ID
from tillhouse.sources.scratch import scratch_folder, scratch_scope


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    table = new_table(spark, dimension.table_name)
    return rebuild_dimension(
        table, dimension, read_classified(spark, data_dir, SNAPSHOT)
    )


def _build_star(spark: SparkSession, data_dir: str, null_safe: bool = False) -> Star:
    star = Star(spark, scratch_folder(spark, "star"))
    return star.rebuild(read_classified(spark, data_dir, SNAPSHOT), null_safe=null_safe)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the distinct customer profiles.

    POS data has no customer id, so gender, age and age group form the natural key.
    """
    return _build_dimension(spark, data_dir, CUSTOMER)


DIM_CUSTOMER_BUILD_SQL = f"""
SELECT customer_key, gender, age, age_group
FROM {sql.dimension("customer_key", "gender, age_group, age")}
"""


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the distinct pairs of category and price band.

    POS data has no product id, so this is the finest product grain available to reports.
    """
    return _build_dimension(spark, data_dir, PRODUCT)


_PRODUCT = "product_category, price_category"

DIM_PRODUCT_BUILD_SQL = f"SELECT * FROM {sql.dimension('product_key', _PRODUCT)}"


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct sale dates.

    Year, quarter, month and day are precomputed so that reports need no date arithmetic.
    """
    return _build_dimension(spark, data_dir, DATE)


DIM_DATE_BUILD_SQL = f"""
SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    day(sale_date)::INT AS day, quarter(sale_date)::INT AS quarter
FROM {sql.dimension("date_key", "sale_date")}
"""


def dim_product_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from history, then add snapshot members, keeping existing keys.

    A full rebuild reassigns surrogate keys, which breaks existing facts. Returns one row per member,
    flagging whether it is new and whether it appears in the snapshot.
    """
    table = new_table(spark, PRODUCT.table_name)
    sales = read_classified(spark, data_dir, SNAPSHOT)
    existing_count = extend_dimension(
        table, PRODUCT, read_classified(spark, data_dir, HISTORY)
    ).count()
    members = extend_dimension(table, PRODUCT, sales)
    flagged = members.withColumn("is_new", F.col(PRODUCT.key) > existing_count)
    snapshot_members = PRODUCT.members(sales).withColumn("in_snapshot", F.lit(True))
    return join_on(
        flagged, snapshot_members, PRODUCT.attributes, "left", null_safe=True
    ).fillna(False)


DIM_PRODUCT_STABLE_KEYS_SQL = f"""
SELECT (row_number() OVER (ORDER BY is_new, product_category NULLS FIRST, price_category))::INT
    AS product_key, *
FROM (
    SELECT {_PRODUCT}, bool_and(offered) AS is_new, bool_or(offered) AS in_snapshot FROM (
        SELECT product_category, {sql.CLASSIFICATION_COLUMNS}, false AS offered FROM txn_history
        UNION ALL SELECT product_category, {sql.CLASSIFICATION_COLUMNS}, true FROM txn_snapshot
    ) GROUP BY ALL
)
"""


def surrogate_keys_large_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense, ordered surrogate keys to transaction versions, a fact-sized dimension.

    Returns one row per id and start date. A plain `row_number` would sort them all in a single task.
    """
    history = read(spark, data_dir, HISTORY)
    versions = history.groupBy(ID, "start_date").agg(F.count("*").alias("version_rows"))
    return with_row_number(versions, ["start_date", ID], "version_key")


SURROGATE_KEYS_LARGE_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY start_date, transaction_id NULLS FIRST) AS version_key,
    transaction_id, start_date, count(*) AS version_rows
FROM txn_history GROUP BY transaction_id, start_date
"""


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three dimensions and the fact table, and return the stored facts.

    Reporting tools expect a star schema. There is one fact row per sale, with three foreign keys
    and three measures; a null attribute results in a null key.
    """
    return _build_star(spark, data_dir).fact.read()


STAR_SCHEMA_BUILD_SQL = sql.facts(sql.CLASSIFIED_SALES, sql.CLASSIFIED_SALES)


def star_null_safe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with null-safe lookups, so that null attributes still match a member.

    No foreign key is null, so an inner join to a dimension loses no revenue.
    """
    return _build_star(spark, data_dir, null_safe=True).fact.read()


STAR_NULL_SAFE_LOOKUP_SQL = sql.facts(
    sql.CLASSIFIED_SALES, sql.CLASSIFIED_SALES, equals="IS NOT DISTINCT FROM"
)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's referential integrity and measure sales with null foreign keys.

    Returns one row per dimension. Orphan facts mean that the fact and dimension tables come from
    different builds.
    """
    return check_referential_integrity(_build_star(spark, data_dir).read())


STAR_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, count(*) AS members,
        count(*) FILTER ({has_nulls}) AS unused_members,
        {sql.sum_or_zero("sales", f"NOT ({has_nulls})")} AS linked_facts, 0::BIGINT AS orphan_facts,
        {sql.sum_or_zero("sales", has_nulls)} AS unkeyed_facts,
        {sql.sum_or_zero("revenue", has_nulls)} AS unkeyed_revenue
    FROM (SELECT {attributes}, count(*) AS sales, sum(total_amount) AS revenue
        FROM {sql.CLASSIFIED_SALES} GROUP BY ALL)"""
    for name, attributes, has_nulls in (
        ("customer", "gender, age, age_group", "gender IS NULL OR age_group IS NULL"),
        ("product", _PRODUCT, "product_category IS NULL"),
        ("date", "sale_date", "sale_date IS NULL"),
    )
)


def sql_revenue_by_category_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and query revenue by category and quarter in SQL.

    This is a typical analyst query. Facts with a null key are grouped under null, so the rows add
    up to total revenue.
    """
    return quarterly_revenue(_build_star(spark, data_dir))


SQL_REVENUE_BY_CATEGORY_QUARTER_SQL = f"""
SELECT product_category, year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter,
    count(*) AS sale_count, {sql.sum_or_zero("quantity")} AS units, {sql.sum_or_zero("total_amount")} AS revenue
FROM txn_snapshot GROUP BY 1, 2, 3
"""


def star_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as flat monthly CSVs with control totals for external reporting tools.

    Returns the records read back from the files. The round trip is lossless.
    """
    extract_dir = scratch_folder(spark, "extract")
    with scratch_scope():
        write_extract(_build_star(spark, data_dir), extract_dir)
    return read_extract(spark, extract_dir)


STAR_CSV_EXTRACT_SQL = f"""
SELECT transaction_id, {sql.FIELDS}, price_category,
    coalesce(strftime(sale_date, '%Y-%m'), 'undated') AS sale_month
FROM ({sql.facts(sql.CLASSIFIED_SALES, sql.CLASSIFIED_SALES, also=sql.ATTRIBUTES)})
"""
