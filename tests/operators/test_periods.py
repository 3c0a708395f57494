"""Tests for validity period operators against a day-by-day reference implementation."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df
from tillhouse.operators.periods import coalesce_periods, fill_missing_dates, join_as_of

SCHEMA = "id int, start_date date, end_date date, amount int"
DAYS = [date(2023, 12, 20) + timedelta(offset) for offset in range(20)]


@pytest.fixture
def versions():
    """Return overlapping, adjacent, duplicate, open-ended and zero- or negative-length periods."""
    rng = random.Random(5)
    ids = [None, *[0] * 10, *range(60)]
    rows = [
        (
            rng.choice(ids),
            rng.choice(DAYS[1:-1]),
            rng.choice([None, *DAYS[:-1]]),
            rng.randrange(4),
        )
        for _ in range(300)
    ]
    return rows + rows[:20]


def is_valid_on(version, day):
    _, start, end, *_ = version
    return start <= day and (end is None or day < end)


def test_coalesce_merges_overlapping_and_adjacent_periods_preserving_coverage(
    spark, versions
):
    periods_df = coalesce_periods(make_df(spark, versions, SCHEMA), ["id"])
    coalesced_rows = periods_df.orderBy("id", "start_date").collect()

    def get_covered_days(rows):
        return {(row[0], day) for row in rows for day in DAYS if is_valid_on(row, day)}

    assert get_covered_days(coalesced_rows) == get_covered_days(versions)
    assert all(
        a.end_date < b.start_date for a, b in pairwise(coalesced_rows) if a.id == b.id
    )
    assert to_multiset(coalesce_periods(periods_df, ["id"])) == to_multiset(periods_df)


def test_as_of_join_matches_latest_valid_version(spark, versions):
    left_rows = [(key, day) for key in [None, *range(62)] for day in [None, *DAYS]] + [
        (0, DAYS[9])
    ]

    def lookup_as_of(key, day):
        key_versions = [v for v in versions if v[0] == key and None not in (key, day)]
        return max(
            ((v[1], v[3]) for v in key_versions if is_valid_on(v, day)),
            default=(None, None),
        )

    left_df = make_df(spark, left_rows, "id int, day date")
    history_df = make_df(spark, versions, SCHEMA)
    result = join_as_of(left_df, history_df, ["id"], "day", F.col("amount"))
    assert to_multiset(result) == Counter(
        (*row, *lookup_as_of(*row)) for row in left_rows
    )


def test_fills_missing_dates_with_zeros(spark):
    daily_df = make_df(
        spark, [(DAYS[3], 4), (DAYS[0], 1), (DAYS[4], 5)], "day date, sales int"
    )
    expected = zip(DAYS, [1, 0, 0, 4, 5], strict=False)
    assert to_multiset(fill_missing_dates(daily_df, "day")) == Counter(expected)
