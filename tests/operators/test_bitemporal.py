"""Tests for bitemporal validity periods as of each ingestion batch."""

import random
from collections import Counter
from itertools import zip_longest

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, make_df
from tillhouse.operators.bitemporal import build_bitemporal_periods


def replay_deliveries(states):
    """Recompute all periods after each batch and yield each version with its system-time range."""
    for key, start, ingested_at in states:
        first_seen_by_end = {}
        for as_of in sorted(
            {known_at for _, _, known_at in states if known_at >= ingested_at}
        ):
            later_starts = (
                t
                for k, t, known_at in states
                if k == key and t > start and known_at <= as_of
            )
            first_seen_by_end.setdefault(min(later_starts, default=None), as_of)
        for (end, known_from), known_to in zip_longest(
            first_seen_by_end.items(), list(first_seen_by_end.values())[1:]
        ):
            yield key, start, end, known_from, known_to


@pytest.mark.parametrize("large_group", [10**6, 20])
def test_periods_match_full_batch_replay(spark, large_group):
    rng = random.Random(3)
    states = [
        (rng.choice([0, rng.randrange(40)]), time, rng.randrange(11))
        for time in range(200)
    ]
    epoch_df = make_df(spark, states, "id int, valid_from int, known_from int")
    states_df = epoch_df.withColumns(
        {name: F.timestamp_seconds(name) for name in epoch_df.columns[1:]}
    )
    periods_df = build_bitemporal_periods(states_df, ["id"], large_group)
    actual = to_multiset(periods_df, "id", *map(F.unix_seconds, periods_df.columns[1:]))
    assert actual == Counter(replay_deliveries(states))
