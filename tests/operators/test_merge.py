"""Tests for upserts and deduplication."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_physical_plan, make_df, largest_task_share
from tillhouse.operators.dedupe import dedupe_by_key, transform_and_dedupe, top_per_key
from tillhouse.operators.merge import upsert
from tillhouse.session import temporary_settings

SCHEMA = "id bigint, quantity int"

small_numbers = st.none() | st.integers(0, 4)


def reference_upsert(target, source, null_safe):
    source_by_key = {
        key: value for key, value in source if key is not None or null_safe
    }
    matched_keys = {key for key, _ in target if key in source_by_key}
    updated_target = [(key, source_by_key.get(key, value)) for key, value in target]
    return Counter(
        updated_target + [row for row in source if row[0] not in matched_keys]
    )


def test_upsert_replaces_entire_rows_and_does_not_match_null_keys(spark):
    target = make_df(spark, [(1, 1), (2, 2), (2, 5), (None, 7)], SCHEMA)
    source = make_df(spark, [(2, None), (3, 3), (None, 8)], SCHEMA)
    expected = [(1, 1), (2, None), (2, None), (3, 3), (None, 7), (None, 8)]
    assert to_multiset(upsert(target, source, ["id"])) == Counter(expected)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    target=st.lists(st.tuples(small_numbers, small_numbers), max_size=20),
    source=st.dictionaries(small_numbers, small_numbers).map(
        lambda rows: list(rows.items())
    ),
    null_safe=st.booleans(),
)
def test_upsert_matches_row_by_row_merge(spark, target, source, null_safe):
    input_dfs = make_df(spark, target, SCHEMA), make_df(spark, source, SCHEMA)
    result = upsert(*input_dfs, ["id"], null_safe=null_safe)
    assert to_multiset(result) == reference_upsert(target, source, null_safe)


def test_upsert_sets_columns_missing_from_source_to_null(spark):
    target = make_df(spark, [(1, 1, "a"), (2, 2, "b")], f"{SCHEMA}, note string")
    result = upsert(target, make_df(spark, [(2, 9)], SCHEMA), ["id"])
    assert to_multiset(result) == Counter([(1, 1, "a"), (2, 9, None)])


def test_upsert_with_small_source_does_not_shuffle_unmatched_rows(spark):
    target = spark.range(0, 400, numPartitions=4).withColumn(
        "home", F.expr("int(id DIV 100)")
    )
    result = upsert(target, make_df(spark, [(7, -1)], "id bigint, home int"), ["id"])
    moved_df = result.withColumn("now", F.spark_partition_id()).filter("now <> home")
    assert to_multiset(moved_df, "id") == {(7,): 1}


def test_upsert_does_not_broadcast_source_values(spark):
    target = spark.range(50_000).select(
        (F.col("id") % 49_990).alias("id"), F.lit(1).alias("n")
    )
    source = make_df(spark, [(7, 2), (70, 3)], "id bigint, n int")
    result = upsert(target, source, ["id"])
    assert "BuildLeft" not in get_physical_plan(result)
    assert to_multiset(result, "n") == {(1,): 49_997, (2,): 2, (3,): 1}


@pytest.mark.parametrize("hot_key", [0, None])
def test_upsert_distributes_hot_target_key_across_tasks(spark, as_if_large, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    target = spark.range(0, 20_000, numPartitions=8).select(
        key.alias("id"), F.lit(1).alias("n")
    )
    result = upsert(target, make_df(spark, [(1, 2)], "id bigint, n int"), ["id"])
    assert to_multiset(result, "n") == {(1,): 19_999, (2,): 1}
    assert largest_task_share(result) < 0.35


def test_dedupe_keeps_same_entire_row_regardless_of_partitioning(spark):
    rows = [(1, "b", 1), (1, "a", 9), (1, "a", None), (None, "z", 1), (None, None, 2)]
    for num_partitions in (1, 5):
        df = make_df(spark, rows, "id int, label string, n int").repartition(
            num_partitions
        )
        assert to_multiset(dedupe_by_key(df, ["id"])) == Counter(
            [(1, "a", None), (None, None, 2)]
        )


def test_top_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_per_key(df, ["key"], [F.desc("id")], 2)
    _, pre_shuffle_plan = get_physical_plan(top_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert to_multiset(top_df, "id", "place") == Counter(
        [(99, 1), (98, 1), (97, 2), (96, 2)]
    )


@pytest.mark.parametrize("hot_rows", [0, 10_000])
def test_dedupes_materialized_input_with_and_without_hot_keys(
    spark, as_if_large, hot_rows
):
    rows = [(n % 1000 or None, n) for n in range(3000)]
    rows += [(n % 2 or None, n % 100) for n in range(hot_rows)]
    deduped_df = dedupe_by_key(
        make_df(spark, rows, "id int, n int"), ["id"], stored=True
    )
    assert to_multiset(deduped_df) == Counter((n or None, n) for n in range(1000))
    assert ("Union" in get_physical_plan(deduped_df)) == bool(hot_rows)


@pytest.mark.parametrize("threshold", ["-1", "20k", "10m"])
def test_transform_and_dedupe_returns_same_rows_for_each_strategy(spark, threshold):
    duplicate_key_rows = [
        (1, "a"),
        (1, "A"),
        (1, "b"),
        (None, "c"),
        (None, "C"),
        (None, None),
    ]
    input_df = make_df(
        spark,
        duplicate_key_rows + [(n, "x") for n in range(2, 3000)],
        "id int, label string",
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = transform_and_dedupe(
            input_df, lambda df: df.withColumn("label", F.upper("label")), ["id"]
        )
        actual = to_multiset(result)
    expected = [
        (1, "A"),
        (1, "B"),
        (None, "C"),
        (None, None),
        *((n, "X") for n in range(2, 3000)),
    ]
    assert actual == Counter(expected)
    assert ("LeftAnti" in get_physical_plan(result)) == (threshold == "20k")


def test_duplicate_target_keys_add_no_tasks_to_upsert(spark):
    source = spark.range(0, 100, numPartitions=1).withColumn("value", F.lit("new"))
    target = spark.range(0, 200, numPartitions=1).selectExpr(
        "id % 100 AS id", "'old' AS value"
    )
    merged_df = upsert(target, source, ["id"])
    assert to_multiset(merged_df) == {(key, "new"): 2 for key in range(100)}
    assert largest_task_share(merged_df) == 1
