"""Tests for row numbers, running aggregates and quantiles against pure Python references."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import LARGE_DATA_CONF, to_multiset, make_df, largest_task_share
from tillhouse.operators import ordering
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.session import temporary_settings
from tillhouse.sources.scratch import materialize

SCHEMA = "shop string, place int, value int"


@pytest.fixture(params=["one slice", "many slices"])
def either_size(spark, request):
    with temporary_settings(
        spark, LARGE_DATA_CONF if request.param == "many slices" else {}
    ):
        yield


@pytest.fixture
def entries():
    """Return rows for two hot shop keys (one null) and many rare ones, with long runs of nulls."""
    rng = random.Random(3)
    shops = ["big"] * 40 + [None] * 20 + list("abcdefghij")

    def generate_value(position):
        return None if 200 < position < 600 else rng.choice([None, -5, 1, 20])

    rows = [
        (rng.choice(shops), position, generate_value(position))
        for position in range(900)
    ]
    return rng.sample(rows, len(rows))


def reference_running_aggregates(rows, key_fn):
    expected = Counter()
    for row in rows:
        group_rows = [r for r in rows if key_fn(r) == key_fn(row) and r[2] is not None]
        preceding = [
            r[2] for r in sorted(group_rows, key=lambda r: r[1]) if r[1] < row[1]
        ]
        total = sum(r[2] for r in group_rows) if group_rows else None
        expected[*row, sum(preceding), preceding[-1] if preceding else None, total] += 1
    return expected


def running_aggregate_columns():
    agg_fns = ordering.sum_before, ordering.last_before, ordering.group_total
    return {agg_fn.__name__: agg_fn(F.col("value")) for agg_fn in agg_fns}


def test_rows_are_numbered_without_gaps(spark, entries, either_size):
    numbered_df = ordering.with_row_number(
        make_df(spark, entries, SCHEMA), ["shop", F.desc("place")], "no"
    )
    sorted_rows = sorted(entries, key=lambda row: (row[0] or "", -row[1]))
    assert to_multiset(numbered_df) == Counter(
        (row_num, *row) for row_num, row in enumerate(sorted_rows, start=1)
    )


def test_row_numbering_distributes_duplicates_across_tasks(spark, as_if_large):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(
        F.lit("same").alias("label")
    )
    numbered_df = ordering.with_row_number(duplicates_df, ["label"], "no")
    assert to_multiset(numbered_df, "no") == Counter(
        (row_num,) for row_num in range(1, 8001)
    )
    assert (
        largest_task_share(ordering.range_partition_and_sort(duplicates_df, ["label"]))
        <= 1 / 4
    )


def test_global_running_aggregates_match_reference(spark, entries, either_size):
    result = ordering.with_window_columns(
        make_df(spark, entries, SCHEMA), ["place"], running_aggregate_columns()
    )
    assert to_multiset(result) == reference_running_aggregates(
        entries, lambda row: "all"
    )


@pytest.mark.parametrize("large_group", [50, 100_000])
def test_grouped_running_aggregates_match_reference(
    spark, entries, either_size, large_group
):
    df = make_df(spark, entries, SCHEMA)
    result = ordering.with_window_columns(
        df,
        ["place"],
        running_aggregate_columns(),
        within=["shop"],
        large_group=large_group,
    )
    assert to_multiset(result) == reference_running_aggregates(
        entries, lambda row: row[0]
    )


def test_distributes_highly_compressed_large_group_across_tasks(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "'big' AS shop", "1 AS value"
    )
    result = ordering.with_window_columns(
        materialize(duplicates_df),
        ["value"],
        running_aggregate_columns(),
        within=["shop"],
        large_group=1000,
    )
    assert to_multiset(result, "sum_before") == Counter(
        (count,) for count in range(8000)
    )
    assert largest_task_share(result) < 1 / 3


def test_handles_empty_input(spark, either_size):
    empty_df = make_df(spark, [], SCHEMA)
    assert ordering.with_row_number(empty_df, ["place"], "no").isEmpty()
    assert ordering.with_window_columns(
        empty_df, ["place"], running_aggregate_columns()
    ).isEmpty()


def test_exact_quantiles_use_nearest_rank(spark, entries):
    percentiles = {"low": 25, "middle": 50, "top": 100}
    result = exact_quantiles(
        make_df(spark, entries, SCHEMA), ["shop"], "place", percentiles
    )
    assert result.count() == len({shop for shop, _, _ in entries})
    for shop, *actual in result.collect():
        positions = sorted(position for name, position, _ in entries if name == shop)
        assert actual == [
            positions[math.ceil(len(positions) * p / 100) - 1]
            for p in percentiles.values()
        ]
