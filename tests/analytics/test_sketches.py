"""Tests that compare sketch-based estimates with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.helpers import at, to_multiset, raw_sale, make_sale
from tillhouse.queries import estimates
from tillhouse.queries.dataset import CHANGES, SNAPSHOT
from tillhouse.sales import ID


def test_approx_distinct_counts_per_day_month_and_overall(spark, dataset_of):
    rng = random.Random(1)
    timestamps = [at(1), at(1, hour=23), at(31, hour=23), at(31) + timedelta(days=1)]
    rows = [
        (rng.choice([None, 0, *rng.sample(range(40_000), 4)]), ts)
        for ts in timestamps * 20_000
    ]
    rows += [(None, at(9)), (2**63 - 1, at(10))]
    ids_by_period = defaultdict(list)
    for key, ts in rows:
        for period in [
            ("day", ts.date()),
            ("month", ts.date().replace(day=1)),
            ("all", None),
        ]:
            ids_by_period[period].append(key)

    data_dir = dataset_of(
        {CHANGES: [raw_sale(key, ingestion_timestamp=ts) for key, ts in rows]}
    )
    actual = estimates.approx_distinct_transactions(spark, data_dir).collect()
    assert Counter((row.level, row.period_start) for row in actual) == Counter(
        ids_by_period.keys()
    )
    for level, period_start, row_count, estimate in actual:
        ids = ids_by_period[level, period_start]
        assert row_count == len(ids)
        assert estimate == pytest.approx(len(set(ids) - {None}), rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_error(spark, dataset_of):
    rng = random.Random(2)
    amounts_by_category = {
        "SKEWED": [int(rng.lognormvariate(5, 2)) - 50 for _ in range(30_000)],
        "TIED": [5] * 900 + [2**31 - 1] * 100,
        "SINGLE": [-1],
        None: [3, 1, 2],
    }
    sales = [
        make_sale(None, product_category=category, total_amount=amount)
        for category, values in amounts_by_category.items()
        for amount in values
    ]
    actual = estimates.approx_amount_quantiles(
        spark, dataset_of({SNAPSHOT: sales})
    ).collect()
    assert len(actual) == len(amounts_by_category)
    for category, row_count, *quantiles in actual:
        values = sorted(amounts_by_category[category])
        assert row_count == len(values) and set(quantiles) <= set(values)
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            assert (
                bisect_left(values, quantile) <= (probability + 0.002) * row_count + 1
            )
            assert (
                bisect_right(values, quantile) >= (probability - 0.002) * row_count - 1
            )


def test_detects_heavy_hitters_in_high_cardinality_columns(spark, dataset_of):
    row_count = 40_000
    ids = list(Counter({0: 13_000, -1: 400, -2: 199, None: 5000}).elements())
    ids += range(1, row_count - len(ids) + 1)
    random.Random(3).shuffle(ids)
    rows = [
        raw_sale(
            key, sale_date=None, product_category=f"label {index}" if index % 50 else ""
        )
        for index, key in enumerate(ids)
    ]
    result_df = estimates.approx_frequent_keys(spark, dataset_of({CHANGES: rows}))
    actual = {(column, value): count for column, value, count in result_df.collect()}
    expected = {(ID, "0"): 13_000, (ID, "-1"): 400, ("product_category", ""): 800}
    assert actual == pytest.approx(expected, abs=row_count * 0.001)


def test_empty_feed_returns_only_the_grand_total_row(spark, dataset_of):
    data_dir = dataset_of({})
    assert to_multiset(estimates.approx_distinct_transactions(spark, data_dir)) == {
        ("all", None, 0, 0): 1
    }
    assert estimates.approx_frequent_keys(spark, data_dir).isEmpty()
