"""Tests for the persisted SCD Type 2 history table."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.helpers import at, to_multiset, make_df, raw_sale, make_sale
from tillhouse.operators.periods import coalesce_periods
from tillhouse.operators.versions import open_versions
from tillhouse.plans import history as jobs
from tillhouse.plans.bronze import merge_backlog
from tillhouse.plans.silver import valid_sales
from tillhouse.quality.integrity import check_history_integrity
from tillhouse.queries.dataset import HISTORY
from tillhouse.sales import BATCH, CHANGE_SCHEMA, HISTORY_SCHEMA, ID, TYPED_SCHEMA
from tillhouse.sources.scratch import materialize


@pytest.fixture
def history(spark, tmp_path):
    return jobs.history_table(spark, str(tmp_path / "history"))


def make_snapshot(spark, *quantities):
    return make_df(
        spark, [make_sale(key, quantity=n) for key, n in quantities], TYPED_SCHEMA
    )


def test_updates_never_rewrite_closed_versions_and_allow_new_columns(
    spark, history, new_table
):
    def update_and_list_files(day, snapshot_df):
        jobs.update_history(
            history, snapshot_df, date(2024, 1, day), new_table("set_aside")
        )
        return set(history.read().inputFiles())

    update_and_list_files(1, make_snapshot(spark, (1, 1)))
    closed_files = {
        path
        for path in update_and_list_files(2, make_snapshot(spark, (1, 2)))
        if "is_active=false" in path
    }
    assert closed_files and closed_files < update_and_list_files(
        3, make_snapshot(spark, (1, 3)).withColumn("shop", F.lit("north"))
    )
    expected = [(1, False, None), (2, False, None), (3, True, "north")]
    assert to_multiset(history.read(), "quantity", "is_active", "shop") == Counter(
        expected
    )
    assert not new_table("set_aside").exists()


def test_quarantined_rows_are_reported_until_resolved(
    spark, history, new_table, caplog
):
    quarantine = new_table("set_aside")
    day = date(2024, 1, 2)
    jobs.initialize_history(history, make_snapshot(spark, (1, 1)), date(2024, 1, 1))
    assert (
        jobs.update_history(
            history, make_snapshot(spark, (1, 2), (1, 3)), day, quarantine
        )
        == 2
    )
    assert to_multiset(quarantine.read(), "quantity") == {(2,): 1, (3,): 1}
    assert "2 snapshot rows were set aside" in caplog.text
    assert (
        jobs.update_history(history, make_snapshot(spark, (1, 1)), day, quarantine) == 0
    )
    assert quarantine.read().isEmpty() and history.read().count() == 1


def test_backfill_matches_running_all_jobs_after_each_batch(spark, history, new_table):
    states_by_id = {
        1: [{}, {"quantity": "2"}, {"quantity": "1"}],
        2: [{}, {"quantity": "0"}, {"age": "27"}],
        3: [{}, {"product_category": None}, {"product_category": "Toys"}],
        4: [{"product_category": None}, {}, {"product_category": "Toys"}],
        5: [{"age": "x"}, {"price_per_unit": "25.9"}, {"product_category": " beauty"}],
    }
    rows = [
        raw_sale(key, day, **fields)
        for key, states in states_by_id.items()
        for day, fields in enumerate(states, start=1)
    ]
    changes = make_df(spark, rows, CHANGE_SCHEMA)
    bronze = new_table("bronze")
    sequential = new_table("stepwise")
    for batch_time in (at(1), at(2), at(3)):
        merge_backlog(bronze, changes.filter(F.col(BATCH) == batch_time))
        jobs.update_history(
            sequential,
            valid_sales(bronze.read()),
            batch_time.date(),
            new_table("aside"),
        )

    jobs.replay_batches(history, changes)
    assert to_multiset(history.read()) == to_multiset(sequential.read())
    assert to_multiset(history.read(), ID) == {
        (1,): 3,
        (2,): 1,
        (3,): 2,
        (4,): 1,
        (5,): 1,
    }


def test_replay_rejects_out_of_order_batch(spark, history):
    jobs.replay_batches(history, make_df(spark, [raw_sale(1, day=5)], CHANGE_SCHEMA))
    with pytest.raises(ValueError, match="comes too late"):
        jobs.replay_batches(
            history, make_df(spark, [raw_sale(2, day=4)], CHANGE_SCHEMA)
        )
    assert history.version() == 1


@pytest.mark.parametrize("files", [32, 33])
def test_replay_modifies_only_versions_it_closes(spark, new_table, tmp_path, files):
    start_date = date(2023, 6, 1)
    initial_df = open_versions(
        make_snapshot(spark, *((key, 1) for key in range(400))), start_date
    )
    initial_df = initial_df.withColumn("shop", F.lit("north"))
    initial_df.repartition(files).write.parquet(source_path := str(tmp_path / "source"))
    history = new_table().adopt(source_path)
    batch = [raw_sale(7, day=5, quantity="2"), raw_sale(8, day=5)]
    jobs.replay_batches(history, make_df(spark, batch, CHANGE_SCHEMA))

    assert to_multiset(history.read().filter(f"{ID} <> 7")) == to_multiset(
        initial_df.filter(f"{ID} <> 7")
    )
    changed_versions = to_multiset(
        history.read().filter(f"{ID} = 7"), "quantity", "shop", "start_date", "end_date"
    )
    assert set(changed_versions) == {
        (1, "north", start_date, at(5).date()),
        (2, None, at(5).date(), None),
    }


def make_history(spark, *rows):
    records = [
        make_sale(
            key, quantity=quantity, start_date=start, end_date=end, is_active=active
        )
        for key, quantity, start, end, active in rows
    ]
    return make_df(spark, records, HISTORY_SCHEMA)


def test_repair_splits_version_around_overlap_and_keeps_sales_active(spark):
    jan_1 = date(2023, 1, 1)
    feb_1 = date(2023, 2, 1)
    feb_5 = date(2023, 2, 5)
    overlapping = (1, 2, feb_1, feb_5, False)
    active_with_end_date = (2, 1, jan_1, feb_5, True)
    repaired_df = jobs.repair_history(
        make_history(
            spark, (1, 1, jan_1, None, True), overlapping, active_with_end_date
        )
    )
    split_versions = (1, 1, jan_1, feb_1, False), (1, 1, feb_5, None, True)
    assert to_multiset(repaired_df) == to_multiset(
        make_history(spark, *split_versions, overlapping, active_with_end_date)
    )


def test_repair_preserves_date_coverage_and_adds_no_violations(spark):
    corrupt_df = make_df(
        spark, generate_edge_case_tables(seed=2)[HISTORY], HISTORY_SCHEMA
    )
    repaired_df = materialize(jobs.repair_history(corrupt_df))
    before, after = (
        set(to_multiset(check_history_integrity(df), ID, "problem"))
        for df in (corrupt_df, repaired_df)
    )
    id_sets = [
        set(to_multiset(corrupt_df.filter(predicate), ID))
        for predicate in ("is_active", "end_date IS NULL")
    ]

    repairable = {"overlap", "many_active", "wrong_flag", "negative_length"}
    assert repairable <= {problem for _, problem in before} and after <= before
    assert {(key,) for key, problem in after if problem in repairable} <= id_sets[
        0
    ] - id_sets[1]
    assert to_multiset(coalesce_periods(repaired_df, [ID])) == to_multiset(
        coalesce_periods(corrupt_df, [ID])
    )
    assert to_multiset(jobs.repair_history(repaired_df)) == to_multiset(repaired_df)
