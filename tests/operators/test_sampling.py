"""Tests for stratified sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.helpers import to_multiset, make_df
from tillhouse.operators.sampling import stratified_sample
from tillhouse.queries.audits import stratified_audit_sample
from tillhouse.queries.dataset import SNAPSHOT, read_classified
from tillhouse.sales import classification_columns

STRATUM_SIZES = {"single": 1, "exact": 10, "just over": 11, "large": 6000, None: 25}


@pytest.fixture
def rows(spark):
    distinct_rows = [
        (stratum, number)
        for stratum, size in STRATUM_SIZES.items()
        for number in range(size)
    ]
    return make_df(
        spark, distinct_rows + [("copies", None)] * 95, "stratum string, number int"
    )


def test_sample_size_and_weight_are_exact_per_stratum(rows):
    sample_df = stratified_sample(rows, ["stratum"], one_in=10)
    expected = {
        (stratum, size, size / math.ceil(size / 10)): math.ceil(size / 10)
        for stratum, size in {**STRATUM_SIZES, "copies": 95}.items()
    }
    assert to_multiset(sample_df, "stratum", "stratum_rows", "weight") == expected


def test_samples_lowest_hashes_regardless_of_row_order(rows, as_if_large):
    sorted_by_hash = rows.orderBy(F.xxhash64(F.lit(0), *rows.columns)).collect()
    expected = Counter()
    for stratum in [*STRATUM_SIZES, "copies"]:
        stratum_rows = [tuple(row) for row in sorted_by_hash if row.stratum == stratum]
        expected.update(stratum_rows[: math.ceil(len(stratum_rows) / 10)])
    sample_df = stratified_sample(rows.repartition(7), ["stratum"], one_in=10)
    assert to_multiset(sample_df, *rows.columns) == expected


def test_different_seeds_produce_different_uniform_samples(rows):
    large_df = rows.filter("stratum = 'large'")
    samples = [
        sorted(
            row.number
            for row in stratified_sample(large_df, ["stratum"], 10, seed).collect()
        )
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    for sample in samples:
        assert max(abs(rank / 600 - n / 6000) for rank, n in enumerate(sample)) < 0.07


def test_audit_sample_covers_every_stratum_without_modifying_rows(spark, dataset_of):
    data_dir = dataset_of(generate_edge_case_tables(seed=4))
    sales_df = read_classified(spark, data_dir, SNAPSHOT)
    sample_df = stratified_audit_sample(spark, data_dir)
    sizes = to_multiset(sales_df, *classification_columns())
    assert to_multiset(sample_df, *classification_columns()) == {
        key: math.ceil(n / 50) for key, n in sizes.items()
    }
    assert to_multiset(sample_df, *sales_df.columns) <= to_multiset(sales_df)
