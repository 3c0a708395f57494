"""Tests for loading, merging and rolling back raw sales in the bronze layer."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, to_multiset, export_line, make_df, raw_sale, write_csv
from tillhouse.plans import bronze as jobs
from tillhouse.plans.late_files import merge_late_rows
from tillhouse.plans.rollback import find_largest_batch, roll_back_batch
from tillhouse.plans.tables import compact
from tillhouse.quality.feed import route_files_by_quality
from tillhouse.sales import BATCH, CHANGE_SCHEMA, ID, ID_RANGE, RAW_SCHEMA, SOURCE

DAYS = (2, 3, 4)


@pytest.fixture
def stored(spark):
    """Return initial rows with a duplicate ID 2; their later load time must not affect merges."""
    return make_df(
        spark, [raw_sale(key, day=9) for key in (None, 1, 2, 2, 3, 99)], RAW_SCHEMA
    )


@pytest.fixture
def changes(spark):
    rng = random.Random(7)
    rows = [
        raw_sale(
            rng.choice([None, None, *range(20)]),
            day=rng.choice(DAYS),
            quantity=rng.choice([None, "2", "3"]),
            exported_at=rng.choice([None, at(1), at(2), at(30)]),
        )
        for _ in range(50)
    ]
    return make_df(spark, rows, CHANGE_SCHEMA)


def test_initial_load_reports_rejected_files_and_runs_once(new_table, tmp_path):
    write_csv(
        tmp_path / "in" / "a.csv", export_line(1, quantity="3"), export_line("01")
    )
    write_csv(tmp_path / "in" / "b.csv", export_line(2), header="Transaction ID")
    bronze = new_table()
    report = jobs.load_initial(bronze, str(tmp_path / "in"), at(1))
    assert report.written and [file.source_file for file in report.refused] == ["b.csv"]
    assert not jobs.load_initial(bronze, str(tmp_path / "not even read"), at(2)).written
    assert to_multiset(bronze.read(), ID, "quantity", SOURCE) == {(1, "1", "a.csv"): 1}


def test_fully_rejected_delivery_does_not_block_corrected_delivery(new_table, tmp_path):
    bronze = new_table()
    export_path = tmp_path / "a.csv"
    path = write_csv(export_path, export_line(1), header="Transaction ID")
    assert not jobs.load_initial(bronze, path, at(1)).written
    assert (
        not jobs.merge_delivery(bronze, [path], at(2)).written and not bronze.exists()
    )
    write_csv(export_path, export_line(1))
    assert jobs.load_initial(bronze, path, at(1)).written
    assert (
        jobs.merge_delivery(bronze, [path], at(2)).written
        and bronze.read().count() == 1
    )


def test_reports_late_file_for_already_merged_batch(spark, new_table, caplog):
    bronze = new_table()
    sales = [raw_sale(1, source_file="a.csv"), raw_sale(2, source_file="b.csv")]
    jobs.merge_backlog(bronze, make_df(spark, sales[:1], CHANGE_SCHEMA), strict=True)
    assert jobs.merge_backlog(bronze, make_df(spark, sales, CHANGE_SCHEMA)) == 0
    assert (
        "grown since they were merged: 2024-01-01 00:00:00+00:00 by 1 rows"
        in caplog.text
    )
    with pytest.raises(jobs.LateRowsError):
        jobs.merge_backlog(bronze, make_df(spark, sales, CHANGE_SCHEMA), strict=True)


@pytest.mark.parametrize("late_days", [(3,), (2, 4)])
def test_merging_late_rows_matches_on_time_merge(new_table, stored, changes, late_days):
    is_late = F.col(BATCH).isin([at(day) for day in late_days]) & ~F.col(
        "quantity"
    ).eqNullSafe("3")
    delayed = new_table("delayed", partition_by=(ID_RANGE,))
    on_time = new_table("punctual")
    for table, df in ((delayed, changes.filter(~is_late)), (on_time, changes)):
        table.create(stored)
        jobs.merge_backlog(table, df)
    assert to_multiset(delayed.read()) != to_multiset(on_time.read())
    assert [merge_late_rows(delayed, changes) for _ in range(2)] == [len(late_days), 0]
    assert to_multiset(delayed.read()) == to_multiset(on_time.read())
    assert jobs.merge_backlog(delayed, changes, strict=True) == 0
    assert jobs.changed_ids_predicate(delayed, 2, 3) is None


def test_late_row_does_not_overwrite_older_batch_merged_after_its_own(spark, new_table):
    bronze = new_table()
    sales = [
        raw_sale(1, day=5),
        raw_sale(2, day=3),
        raw_sale(2, day=5),
        raw_sale(3, day=5),
    ]
    for received_count in (1, 2):
        jobs.merge_backlog(
            bronze, make_df(spark, sales[:received_count], CHANGE_SCHEMA)
        )
    assert merge_late_rows(bronze, make_df(spark, sales, CHANGE_SCHEMA)) == 1
    batch_flags_df = bronze.read().select(ID, F.col(BATCH) == at(5))
    assert to_multiset(batch_flags_df) == Counter([(1, True), (2, False), (3, True)])


def test_late_file_does_not_restore_rolled_back_batch(spark, new_table, stored):
    bronze = new_table()
    sales = [raw_sale(1, day=2), raw_sale(7, day=2)]
    on_time_df, full_batch_df = (
        make_df(spark, rows, CHANGE_SCHEMA) for rows in (sales[:1], sales)
    )
    bronze.create(stored)
    jobs.merge_backlog(bronze, on_time_df)
    roll_back_batch(bronze, stored, on_time_df, at(2))
    merge_late_rows(bronze, full_batch_df)
    assert jobs.merge_backlog(bronze, full_batch_df, strict=True) == 0
    assert to_multiset(bronze.read()) == to_multiset(stored)


def test_merge_delivery_is_idempotent_and_fallback_input_reverts_updates(
    new_table, tmp_path
):
    initial = write_csv(tmp_path / "initial.csv", export_line(1))
    increment = write_csv(
        tmp_path / "more.csv", export_line(1, quantity="5"), export_line("")
    )
    bronze = new_table()
    assert (
        jobs.merge_delivery(bronze, [increment, initial], at(1)).input_path == increment
    )
    assert not jobs.merge_delivery(bronze, [increment, initial], at(1)).written
    assert to_multiset(bronze.read(), ID, "quantity") == Counter(
        [(1, "5"), (None, "1")]
    )

    missing_path = str(tmp_path / "absent.csv")
    assert (
        jobs.merge_delivery(bronze, [missing_path, initial], at(2)).input_path
        == initial
    )
    assert to_multiset(bronze.read(), ID, "quantity") == Counter(
        [(1, "1"), (None, "1")]
    )


def test_bulk_backlog_merge_matches_sequential_merges(new_table, stored, changes):
    bulk = new_table("at_once")
    sequential = new_table("in_turn")
    bulk.create(stored)
    sequential.create(stored)
    assert [jobs.merge_backlog(bulk, changes) for _ in range(2)] == [len(DAYS), 0]
    for day in DAYS:
        assert (
            jobs.merge_backlog(sequential, changes.filter(F.col(BATCH) <= at(day))) == 1
        )
    assert to_multiset(bulk.read()) == to_multiset(sequential.read())


@pytest.mark.parametrize("loaded", [False, True])
def test_merge_newest_is_order_independent_and_idempotent(
    new_table, stored, changes, loaded
):
    bulk = new_table("at_once")
    out_of_order = new_table("jumbled", partition_by=(SOURCE,))
    if loaded:
        bulk.create(stored)
        out_of_order.create(stored)
    jobs.merge_newest(bulk, changes)
    for day in (4, 2, 3, 2):
        jobs.merge_newest(out_of_order, changes.filter(F.col(BATCH) == at(day)))
    assert to_multiset(bulk.read()) == to_multiset(out_of_order.read())
    assert set(to_multiset(out_of_order.read(), ID).values()) == {1}


@pytest.mark.parametrize("day", DAYS)
def test_rollback_matches_skipping_the_batch(new_table, stored, changes, day):
    rolled_back = new_table("withdrawn")
    expected = new_table("spared")
    for table, df in (
        (rolled_back, changes),
        (expected, changes.filter(F.col(BATCH) != at(day))),
    ):
        table.create(stored)
        jobs.merge_backlog(table, df)
    assert not roll_back_batch(rolled_back, stored, changes, at(day)).isEmpty()
    assert jobs.merge_backlog(rolled_back, changes) == 0
    assert to_multiset(rolled_back.read()) == to_multiset(expected.read())


@pytest.mark.parametrize("days", [(2, 3), (3, 4, 3), (4, 2, 3)])
def test_rollbacks_in_any_order_match_skipping_the_batches(
    new_table, stored, changes, days
):
    rolled_back = new_table("withdrawn", partition_by=(ID_RANGE,))
    expected = new_table("spared")
    remaining_df = changes.filter(~F.col(BATCH).isin([at(day) for day in days]))
    for table, df in ((rolled_back, changes), (expected, remaining_df)):
        table.create(stored)
        jobs.merge_backlog(table, df)
    for day in days:
        roll_back_batch(rolled_back, stored, changes, at(day))
    assert to_multiset(rolled_back.read()) == to_multiset(expected.read())


def test_find_largest_batch_breaks_ties_by_earliest_timestamp(spark):
    df = make_df(spark, [raw_sale(1, day) for day in (5, 5, 3, 3, 1)], CHANGE_SCHEMA)
    assert find_largest_batch(df) == at(3)
    assert find_largest_batch(df.limit(0)) is None


def test_changed_ids_are_tracked_only_across_merges_and_compactions(
    spark, new_table, stored
):
    bronze = new_table()
    bronze.create(stored)
    jobs.merge_backlog(bronze, make_df(spark, [raw_sale(2, day=5)], CHANGE_SCHEMA))
    compact(bronze, [ID])
    jobs.merge_backlog(bronze, make_df(spark, [raw_sale(7, day=4)], CHANGE_SCHEMA))

    def get_changed_ids(since_version):
        changed_df = bronze.read().filter(
            jobs.changed_ids_predicate(bronze, since_version, 4)
        )
        return {key for (key,) in to_multiset(changed_df, ID)}

    assert [get_changed_ids(version) for version in (1, 2, 4)] == [
        {None, 2, 7},
        {None, 7},
        {None},
    ]
    bronze.overwrite(stored)
    assert jobs.changed_ids_predicate(bronze, 3, 5) is None


def test_quality_check_accepts_or_quarantines_entire_files(spark, new_table):
    rows = [
        raw_sale(
            sale_id, source_file=name, age="x" if sale_id < invalid_count else "30"
        )
        for name, invalid_count in (("borderline.csv", 1), ("bad.csv", 2))
        for sale_id in range(10)
    ]
    ready = new_table("ready")
    quarantine = new_table("quarantine")
    route_files_by_quality(make_df(spark, rows, CHANGE_SCHEMA), ready, quarantine)
    assert to_multiset(ready.read(), SOURCE) == {("borderline.csv",): 10}
    assert to_multiset(quarantine.read(), SOURCE) == {("bad.csv",): 10}
