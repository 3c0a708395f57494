"""Tests for the merge audit trail: reported changes and shuffle behavior."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_physical_plan, make_df, raw_sale
from tillhouse.operators.dedupe import dedupe_hot_keys
from tillhouse.operators.skew import skew_share_threshold
from tillhouse.quality.merges import overwritten_values
from tillhouse.sales import CHANGE_SCHEMA, ID, RAW_SCHEMA, SOURCE
from tillhouse.session import temporary_settings
from tillhouse.sources.scratch import materialize


def build_audit_trail(spark, bronze, changes):
    bronze_df = materialize(make_df(spark, bronze, RAW_SCHEMA))
    return overwritten_values(
        bronze_df, materialize(make_df(spark, changes, CHANGE_SCHEMA))
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_handles_nulls_and_duplicates_with_one_shuffle_and_one_sort(spark, threshold):
    bronze = [
        raw_sale(1, quantity="3", source_file="a.csv"),
        raw_sale(1, day=9, quantity="2", source_file="z.csv"),
        *map(raw_sale, [None, 2, 3, 5]),
    ]
    changes = [
        raw_sale(1, day=2, quantity="4", source_file="c.csv"),
        raw_sale(1, day=2, quantity="4", source_file="b.csv"),
        *[raw_sale(1, day=3, quantity=None)] * 2,
        raw_sale(1, day=4, quantity="", source_file=None),
        raw_sale(2, day=2),
        raw_sale(None, day=2, quantity="9"),
        raw_sale(4, day=2, quantity="9"),
        raw_sale(5, quantity="0", ingestion_timestamp=None),
        raw_sale(5, day=2),
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        audit_df = build_audit_trail(spark, bronze, changes)
        assert (
            build_audit_trail(spark, bronze, []).isEmpty()
            and build_audit_trail(spark, [], []).isEmpty()
        )
    assert to_multiset(audit_df, ID, "old_value", "new_value", SOURCE) == {
        (1, "2", "4", "b.csv"): 1,
        (1, "4", None, "shop.csv"): 1,
        (1, None, "", None): 1,
        (5, "0", "1", "shop.csv"): 1,
    }
    assert re.findall(r"\b(Sort|Exchange) ", get_physical_plan(audit_df)) == [
        "Sort",
        "Exchange",
    ]


def test_source_column_is_pruned_from_bronze_scan(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(
            build_audit_trail(spark, [raw_sale(1)], [raw_sale(1, day=2)])
        )
    assert [SOURCE in schema for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        True,
        False,
    ]


def test_id_skewed_only_across_batches_is_deduplicated_before_shuffle(
    spark, as_if_large
):
    changes = [raw_sale(7, day=n % 30 + 1, quantity=f"{n:04}") for n in range(9000)]
    audit_df = build_audit_trail(spark, [raw_sale(7, quantity="stored")], changes)
    values = ["stored", *(f"{n:04}" for n in range(30))]
    assert to_multiset(audit_df, "old_value", "new_value") == Counter(
        zip(values, values[1:])
    )
    assert "WindowGroupLimit" in get_physical_plan(audit_df).partition("Exchange")[2]


@pytest.mark.parametrize(("partitions", "rows_of_key"), [("8", 5000), ("2000", 3)])
def test_more_shuffle_partitions_lower_hot_key_threshold(
    spark, as_if_large, partitions, rows_of_key
):
    df = spark.range(1_000_000).withColumns(
        {"key": F.expr("if(id % 200 = 0, 0, id)"), "batch": F.col("id") % 3}
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        threshold = skew_share_threshold(df)
    result_df = dedupe_hot_keys(
        df, ["key", "batch"], ["id"], hot_by=["key"], share=threshold
    )
    assert result_df.filter("key = 0").count() == rows_of_key
