"""Tests for size-checked broadcast joins and hot-key salting in shuffle joins."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    to_multiset,
    with_task_failure,
    get_physical_plan,
    make_df,
    largest_task_share,
)
from tillhouse.operators.joins import join_on, lookup, prefilter, semi_join
from tillhouse.operators.skew import (
    fits_broadcast,
    sample_hot_key_hashes,
    find_large_groups,
    is_estimated_small,
    repeat_rows,
)
from tillhouse.session import temporary_settings
from tillhouse.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third null and the rest unique."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 2 THEN id END")
    return spark.range(0, 18_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def names(spark):
    rows = [(7, "hot"), (None, "none"), (2, "cold"), (-1, "unused")]
    return make_df(spark, rows, "key int, name string")


def test_broadcasts_only_within_size_threshold(spark, skewed, names):
    large_df = spark.range(10**9).withColumnRenamed("id", "key")
    assert fits_broadcast(names) and not fits_broadcast(large_df)
    assert "BroadcastHashJoin" in get_physical_plan(lookup(skewed, names, ["key"]))
    assert "Broadcast" not in get_physical_plan(lookup(skewed, large_df, ["key"]))


def test_does_not_broadcast_when_size_is_underestimated(spark, skewed):
    padding = {f"empty_{i}": F.lit("") for i in range(10)}
    keys_df = materialize(spark.range(50_000).toDF("key").withColumns(padding)).select(
        "key"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert is_estimated_small(keys_df) and not fits_broadcast(keys_df)
        matched_df = lookup(skewed, keys_df, ["key"], "inner")
        assert "Broadcast" not in get_physical_plan(
            matched_df
        ) and "_salt" in get_physical_plan(matched_df)
        assert matched_df.count() == 12_000


def test_deduplicates_highly_compressed_keys_before_broadcast(spark):
    duplicates_df = materialize(
        spark.range(3_000_000).select(F.lit(0).cast("bigint").alias("id"))
    )
    assert is_estimated_small(duplicates_df, share=1 / 100) and not fits_broadcast(
        duplicates_df
    )
    filtered_df = prefilter(spark.range(1_000_000), duplicates_df, ["id"])
    assert (
        "HashAggregate"
        in get_physical_plan(filtered_df).partition("BroadcastExchange")[2]
    )
    assert to_multiset(filtered_df) == {(0,): 1}


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, names, as_if_large, how, null_safe):
    salted_df = lookup(skewed, names, ["key"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        join_on(skewed, names, ["key"], how, null_safe=null_safe)
    )


def test_salting_distributes_hot_keys_across_tasks(skewed, names, as_if_large):
    assert largest_task_share(join_on(skewed, names, ["key"], "left")) > 1 / 3
    assert largest_task_share(lookup(skewed, names, ["key"])) < 1 / 4


def test_salts_chained_lookups_without_executing_upstream_joins(
    skewed, names, as_if_large
):
    first_df = lookup(skewed, with_task_failure(names), ["key"], "inner")
    second_df = lookup(first_df, names.toDF("key", "alias"), ["key"], origin=skewed)
    assert get_physical_plan(second_df).count("_right__salt") > get_physical_plan(
        first_df
    ).count("_right__salt")


def test_skew_detection_flags_only_hot_keys(skewed):
    assert len(sample_hot_key_hashes(skewed, ["key"])) == 2
    assert sample_hot_key_hashes(skewed, ["id"]) == []
    assert sample_hot_key_hashes(skewed.limit(0), ["key"]) == []
    assert to_multiset(find_large_groups(skewed, ["key"], size=2000)) == {
        (7,): 1,
        (None,): 1,
    }


def test_prefilters_only_when_right_side_is_much_smaller(skewed, names):
    assert set(to_multiset(prefilter(skewed, names, ["key"]), "key")) == {(7,), (2,)}
    assert prefilter(skewed, skewed, ["key"]) is skewed


def test_prefilters_by_key_range_when_keys_exceed_broadcast_threshold(spark):
    left_df = spark.range(-(2**25), 2**25, step=2**8).select(
        F.nullif("id", F.lit(0)).alias("id")
    )
    right_df = make_df(
        spark, [(None,), *((key,) for key in range(-20_000, 0))], "id int"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        filtered_df = prefilter(left_df, right_df, ["id"], null_safe=True)
        assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
        assert filtered_df.count() == 2**12 + 1
        for null_safe in (False, True):
            expected_df = join_on(
                left_df, right_df, ["id"], "left_semi", null_safe=null_safe
            )
            assert to_multiset(
                semi_join(left_df, right_df, ["id"], null_safe=null_safe)
            ) == to_multiset(expected_df)


def test_repeat_rows_distributes_copies_across_tasks(spark):
    repeat_counts = {"none": 0, "one": 1, "a chunk": 10, "more": 11, "many": 3003}
    df = make_df(spark, list(repeat_counts.items()), "name string, times bigint")
    repeated_df = repeat_rows(df, "times", chunk=10)
    assert to_multiset(repeated_df) == Counter(
        {(name,): count for name, count in repeat_counts.items()}
    )
    assert largest_task_share(repeated_df) < 1 / 4
