"""Tests for the SCD Type 2 DataFrame operators."""

from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import combinations_with_replacement, product

import pytest

from tests.helpers import at, to_multiset, make_df
from tillhouse.operators.versions import (
    SnapshotChanges,
    TrackingConfig,
    apply_snapshot,
    open_versions,
    replay_versions,
)

SCHEMA = "id int, category string, quantity int, age int"
TRACKING = TrackingConfig(("id",), ("category", "quantity"))
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

# Each ID maps to its values in the Monday and Tuesday snapshots.
UNCHANGED, TRACKED, UNTRACKED, FROM_NULL, VANISHED, NEW, BESIDE_NULL = range(7)
STATES = {
    UNCHANGED: [("TOYS", 2, 30), ("TOYS", 2, 30)],
    TRACKED: [("TOYS", 2, 30), ("TOYS", 3, 30)],
    UNTRACKED: [("TOYS", 2, 30), ("TOYS", 2, 31)],
    FROM_NULL: [(None, 2, 30), ("TOYS", 2, 30)],
    VANISHED: [("TOYS", 2, 30), None],
    NEW: [None, ("TOYS", 2, 30)],
    BESIDE_NULL: [(None, 1, 30), (None, 2, 30)],
}


def make_snapshot(spark, day):
    rows = [(key, *states[day]) for key, states in STATES.items() if states[day]]
    return make_df(spark, rows, SCHEMA)


def expected_versions(closed_keys, opened_keys):
    initial_versions = [
        (
            key,
            *before,
            MONDAY,
            TUESDAY if key in closed_keys else None,
            key not in closed_keys,
        )
        for key, (before, _) in STATES.items()
        if before
    ]
    return Counter(
        initial_versions
        + [(key, *STATES[key][1], TUESDAY, None, True) for key in opened_keys]
    )


@pytest.mark.parametrize(
    ("options", "also_closed", "also_opened"),
    [
        ({}, [], []),
        ({"null_safe": True}, [FROM_NULL], [FROM_NULL]),
        ({"close_missing": True}, [VANISHED], []),
    ],
)
def test_apply_snapshot_tracks_changes_and_is_idempotent(
    spark, options, also_closed, also_opened
):
    config = replace(TRACKING, **options)
    history = open_versions(make_snapshot(spark, 0), MONDAY)
    changed_keys = [TRACKED, BESIDE_NULL]
    for _ in range(2):
        history = apply_snapshot(history, make_snapshot(spark, 1), config, TUESDAY)
        assert to_multiset(history) == expected_versions(
            changed_keys + also_closed, [*changed_keys, NEW, *also_opened]
        )


def test_same_day_change_creates_zero_length_version(spark):
    history = open_versions(make_df(spark, [(1, "TOYS", 2, 30)], SCHEMA), MONDAY)
    result = apply_snapshot(
        history, make_df(spark, [(1, "TOYS", 3, 30)], SCHEMA), TRACKING, MONDAY
    )
    periods = to_multiset(result, "quantity", "start_date", "end_date")
    assert periods == Counter([(2, MONDAY, MONDAY), (3, MONDAY, None)])


def test_closes_only_stale_version_when_two_are_active(spark):
    history = open_versions(
        make_df(spark, [(1, "TOYS", 2, 30), (1, "TOYS", 3, 30)], SCHEMA), MONDAY
    )
    result = apply_snapshot(
        history, make_df(spark, [(1, "TOYS", 3, 30)], SCHEMA), TRACKING, TUESDAY
    )
    assert to_multiset(result, "quantity", "is_active") == Counter(
        [(2, False), (3, True)]
    )


@pytest.mark.parametrize("open_unkeyed", [True, False])
def test_duplicate_keys_are_quarantined_and_null_keys_never_match(spark, open_unkeyed):
    null_key_row = (None, "TOYS", 1, 30)
    duplicates = [(1, "TOYS", 2, 30), (1, "TOYS", 2, 31)]
    history = open_versions(
        make_df(spark, [null_key_row, (1, "TOYS", 1, 30)], SCHEMA), MONDAY
    )
    snapshot_df = make_df(spark, [null_key_row, *duplicates], SCHEMA)
    changes = SnapshotChanges(
        history, snapshot_df, replace(TRACKING, open_unkeyed=open_unkeyed)
    )

    new_versions = Counter(
        [(*null_key_row, TUESDAY, None, True)] if open_unkeyed else []
    )
    assert (
        to_multiset(changes.apply(history, TUESDAY))
        == to_multiset(history) + new_versions
    )
    assert to_multiset(changes.set_aside()) == Counter(
        duplicates if open_unkeyed else [*duplicates, null_key_row]
    )


@pytest.mark.parametrize("follow_fully", [False, True])
def test_apply_snapshot_matches_close_then_insert_reference(spark, follow_fully):
    """Check all combinations of 0-2 active versions and 0-2 snapshot rows, including nulls."""
    values = list(product([None, "TOYS", "RUGS"], [1, 2]))
    row_sets = [
        rows
        for size in range(3)
        for rows in combinations_with_replacement(values, size)
    ]

    def should_close(version, incoming):
        if len(incoming) != 1:
            return follow_fully and not incoming
        pairs = zip(version, incoming[0], strict=True)
        return any(
            old != new and (follow_fully or None not in (old, new))
            for old, new in pairs
        )

    history_rows = []
    snapshot_rows = []
    expected = Counter()
    for key, (active, incoming) in enumerate(product(row_sets, repeat=2)):
        history_rows += [(key, *version, 30) for version in active]
        snapshot_rows += [(key, *row, 31) for row in incoming]
        end_dates = [
            TUESDAY if should_close(version, incoming) else None for version in active
        ]
        for version, end in zip(active, end_dates, strict=True):
            expected[key, *version, 30, MONDAY, end, not end] += 1
        if len(incoming) == 1 and all(end_dates):
            expected[key, *incoming[0], 31, TUESDAY, None, True] += 1

    history = open_versions(make_df(spark, history_rows, SCHEMA), MONDAY)
    config = replace(TRACKING, null_safe=follow_fully, close_missing=follow_fully)
    result = apply_snapshot(
        history, make_df(spark, snapshot_rows, SCHEMA), config, TUESDAY
    )
    assert to_multiset(result) == expected


def test_single_pass_replay_matches_sequential_updates(spark):
    """Check every four-state sequence built from two quantities and three labels (one null)."""
    sequences = product(product([1, 2], [None, "A", "B"]), repeat=4)
    states, expected = [], Counter()
    for key, sequence in enumerate(sequences):
        versions = []
        for day, (quantity, label) in enumerate(sequence, start=1):
            states.append((key, at(day, hour=23), quantity, label))
            active_quantity, active_label, _ = (
                versions[-1] if versions else (None, None, None)
            )
            if quantity != active_quantity or {label, active_label} == {"A", "B"}:
                versions.append((quantity, label, at(day).date()))
        end_dates = [start for *_, start in versions[1:]] + [None]
        expected.update(
            (key, *v, end, not end) for v, end in zip(versions, end_dates, strict=True)
        )

    states_df = make_df(
        spark, states, "id int, time timestamp, quantity int, label string"
    )
    result = replay_versions(states_df, ["id"], "time", ["quantity"], "label")
    assert to_multiset(result.drop("time")) == expected
