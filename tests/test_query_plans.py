"""Tests for physical plans: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from tests.helpers import get_physical_plan
from tillhouse.operators.versions import active_versions
from tillhouse.plans.star import DIMENSIONS, PRODUCT, Star, with_dimension_keys
from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.dataset import HISTORY, SNAPSHOT, read, read_classified
from tillhouse.session import temporary_settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", " ".join(schemas)))


def get_pushed_filters(df):
    return " ".join(
        re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(df))
    )


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("name", "expected_shuffles", "columns"),
    [
        (
            "total_amount_audit",
            0,
            "transaction_id quantity price_per_unit total_amount",
        ),
        ("price_band_mix", 1, "product_category price_per_unit total_amount"),
        ("price_elasticity", 1, "product_category quantity price_per_unit"),
        ("date_format_audit", 1, "source_file sale_date ingestion_timestamp"),
        ("approx_amount_quantiles", 2, "product_category total_amount"),
        ("approx_frequent_keys", 2, "transaction_id sale_date product_category"),
        ("monthly_category_growth", 2, "product_category sale_date total_amount"),
        ("history_daily_totals", 2, "start_date end_date total_amount"),
    ],
)
def test_reports_prune_columns_and_minimize_shuffles(
    spark, small_data, name, expected_shuffles, columns
):
    result_df = QUERIES[name](spark, small_data)
    assert get_scanned_columns(result_df) == set(columns.split())
    assert count_shuffles(result_df) == expected_shuffles


def test_history_filters_are_pushed_down(spark, small_data):
    active_df = active_versions(read(spark, small_data, HISTORY))
    assert "EqualTo(is_active,true)" in get_pushed_filters(active_df)
    as_of_filters = get_pushed_filters(QUERIES["history_as_of"](spark, small_data))
    assert (
        "LessThanOrEqual(start_date" in as_of_filters
        and "GreaterThan(end_date" in as_of_filters
    )


def test_dimension_scans_only_required_columns(spark, small_data):
    members_df = PRODUCT.members(read_classified(spark, small_data, SNAPSHOT))
    assert get_scanned_columns(members_df) == {"product_category", "price_per_unit"}


def test_dimension_key_lookup_uses_broadcast_joins_without_shuffle(
    spark, small_data, tmp_path
):
    sales_df = read_classified(spark, small_data, SNAPSHOT)
    facts_df = with_dimension_keys(
        sales_df, Star(spark, str(tmp_path)).rebuild_dimensions(sales_df)
    )
    assert get_physical_plan(facts_df).count("BroadcastHashJoin") == len(DIMENSIONS)
    assert count_shuffles(facts_df) == 0


@pytest.mark.parametrize(
    ("name", "table", "most_shuffles", "broadcast_joins"),
    [
        ("bronze_initial_load", "bronze", 2, 1),
        ("bronze_incremental_merge", "txn_bronze", 3, 2),
        ("silver_rebuild", "silver", 1, 0),
        ("history_scd2_update", "txn_history", 1, 3),
        ("star_schema_build", "fact_sales", 0, 3),
    ],
)
def test_write_plans_limit_shuffles_and_use_broadcast_joins(
    spark, small_data, written_plans, name, table, most_shuffles, broadcast_joins
):
    written_plans.clear()
    QUERIES[name](spark, small_data)
    (path,) = filter(re.compile(f"{table}.*/write=").search, written_plans)
    final_plan = written_plans[path]
    assert len(re.findall(r"\bExchange ", final_plan)) <= most_shuffles
    assert (
        final_plan.count("BroadcastHashJoin") >= broadcast_joins
        and "SortMergeJoin" not in final_plan
    )
    assert not any("SortAggregate" in plan for plan in written_plans.values())
