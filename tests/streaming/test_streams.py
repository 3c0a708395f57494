"""Tests that streaming jobs match batch results regardless of micro-batch grouping or restarts."""

import os
import random
import re
from collections import Counter
from datetime import timedelta
from itertools import count, groupby, pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.helpers import (
    make_arrow_table,
    assert_equals_sql,
    at,
    to_multiset,
    export_line,
    make_df,
    raw_sale,
    make_sale,
    write_csv,
)
from tillhouse.plans.history import history_table
from tillhouse.plans.star import Star
from tillhouse.queries import streams as statements
from tillhouse.queries.dataset import BRONZE, CHANGES, table_path
from tillhouse.sales import (
    BATCH,
    CHANGE_SCHEMA,
    ID,
    RAW_SCHEMA,
    SALE_COLUMNS,
    TYPED_SCHEMA,
    classification_columns,
)
from tillhouse.session import temporary_settings
from tillhouse.streaming.gold import append_facts, track_history
from tillhouse.streaming.ingest import (
    EXPORT_COLUMNS,
    drop_resends,
    export_table,
    ingest_exports,
)
from tillhouse.streaming.latest import keep_net_revenue, upsert_bronze
from tillhouse.streaming.monitor import count_hourly_exports
from tillhouse.streaming.runner import Runner, await_streams, read_change_stream

TABLES = generate_edge_case_tables(seed=3)


class StreamFixture:
    """Manage the landing directory and checkpoint for a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.checkpoint = base_dir / "checkpoint"
        self.runner = Runner(str(self.checkpoint))
        self._file_numbers = count()
        self.landing.mkdir()

    def land(self, rows):
        path = self.landing / f"{next(self._file_numbers)}.parquet"
        pq.write_table(make_arrow_table(rows, CHANGE_SCHEMA), path)

    def run(self, job, *job_args):
        await_streams(
            job(
                read_change_stream(self.spark, str(self.landing)),
                *job_args,
                self.runner,
            )
        )

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash right after the sink writes."""
        for commits_dir in self.checkpoint.rglob("commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def play(self, deliveries, job, *job_args):
        """Run the job after each delivery, forcing a replay of the second-to-last one."""
        for rows in deliveries:
            if rows is deliveries[-1]:
                self.lose_last_commit()
            self.land(rows)
            self.run(job, *job_args)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFixture(spark, tmp_path)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("streamed"), TABLES)


def make_shuffled_deliveries():
    """Split all changes into three overlapping deliveries in random order."""
    rows = random.Random(1).sample(TABLES[CHANGES], len(TABLES[CHANGES]))
    return [rows[:60], rows[40:200], rows[150:] + rows[:10]]


def make_ordered_deliveries():
    """Split all changes into three deliveries of complete batches, oldest first."""
    batch_key = itemgetter(SALE_COLUMNS.index(BATCH))
    batches = [
        list(rows)
        for _, rows in groupby(sorted(TABLES[CHANGES], key=batch_key), batch_key)
    ]
    return [sum(delivery, []) for delivery in (batches[:3], batches[3:8], batches[8:])]


def test_bronze_upsert_handles_out_of_order_changes(feed, new_table, data_dir):
    bronze = new_table("bronze").adopt(table_path(data_dir, BRONZE))
    feed.play(make_shuffled_deliveries(), upsert_bronze, bronze, new_table("winners"))
    assert_equals_sql(bronze.read(), statements.STREAM_BRONZE_UPSERT_SQL, data_dir)


def test_bronze_upsert_creates_table_and_ignores_stale_batch(feed, new_table):
    bronze = new_table("bronze")
    deliveries = [
        [raw_sale(1, day=5, quantity="5")],
        [raw_sale(1, day=4, quantity="4")],
    ]
    feed.play(deliveries, upsert_bronze, bronze, new_table("winners"))
    assert to_multiset(bronze.read(), ID, "quantity") == {(1, "5"): 1}


@pytest.mark.parametrize("job", [upsert_bronze, keep_net_revenue])
def test_scan_stages_do_not_sort(feed, new_table, as_if_large, written_plans, job):
    feed.land([raw_sale(n % 2 * n, quantity=str(n + 1)) for n in range(10_000)])
    written_plans.clear()
    feed.run(job, new_table("output"), state_table := new_table("winners"))
    expected = Counter((n, str(n + 1)) for n in (0, *range(1, 10_000, 2)))
    assert to_multiset(state_table.read(), ID, "quantity") == expected

    (plan,) = (plan for plan in written_plans.values() if "Window" in plan)
    operators = re.findall(r"\b(Sort|Exchange|FileScan|Scan) ", plan)
    assert {parent for parent, child in pairwise(operators) if "Scan" in child} == {
        "Exchange"
    }


def test_hot_key_detection_does_not_scan_stored_tables(
    spark, feed, new_table, as_if_large, written_plans, monkeypatch
):
    bronze = new_table("bronze")
    state_table = new_table("winners")
    feed.land([raw_sale(n) for n in range(100)])
    feed.run(upsert_bronze, bronze, state_table)
    stored_files = {*bronze.read().inputFiles(), *state_table.read().inputFiles()}
    dataframe_cls = type(spark.range(0))
    sampled_files = set()
    original_sample = dataframe_cls.sample

    def sample_spy(df, *args, **kwargs):
        sampled_files.update(df.inputFiles())
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    written_plans.clear()
    feed.land([raw_sale(n % 2 * n, day=2, quantity=str(n + 1)) for n in range(10_000)])
    feed.run(upsert_bronze, bronze, state_table)
    expected = dict.fromkeys(range(100), "1") | {
        n: str(n + 1) for n in range(1, 10_000, 2)
    }
    assert to_multiset(bronze.read(), ID, "quantity") == Counter(expected.items())
    assert not sampled_files & stored_files
    (plan,) = (plan for plan in written_plans.values() if "Window" in plan)
    assert plan.count("FileScan") == 1


def test_bronze_upsert_handles_null_and_duplicate_ids(
    spark, feed, new_table, as_if_large
):
    bronze = new_table("bronze")
    bronze.create(
        make_df(spark, [raw_sale(1), raw_sale(1), raw_sale(None)], RAW_SCHEMA)
    )
    base_rows = [
        raw_sale(1, day=2),
        raw_sale(None, day=2),
        raw_sale(None, ingestion_timestamp=None),
    ]
    initial, higher_ranked = (
        [{**row, "quantity": quantity} for row in base_rows] for quantity in "53"
    )
    initial.append(raw_sale(None, day=3, quantity="7"))
    lower_ranked = [raw_sale(None, day=3, quantity="8")]
    feed.play(
        [initial, [], higher_ranked * 2 + lower_ranked],
        upsert_bronze,
        bronze,
        new_table("winners"),
    )
    expected = {(1, "3"): 2, (None, "1"): 1, (None, "3"): 2, (None, "7"): 1}
    assert to_multiset(bronze.read(), ID, "quantity") == expected


def test_net_revenue_handles_out_of_order_changes(feed, new_table, data_dir):
    revenue = new_table("revenue")
    feed.play(
        make_shuffled_deliveries(), keep_net_revenue, revenue, new_table("winners")
    )
    assert_equals_sql(revenue.read(), statements.STREAM_NET_REVENUE_SQL, data_dir)


def test_large_state_update_from_small_file_is_not_broadcast(
    spark, feed, new_table, written_plans
):
    revenue = new_table("revenue")
    state_table = new_table("winners")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for delivery in (
            [raw_sale(1, quantity="9")],
            [raw_sale(n, day=2) for n in range(10_000)],
        ):
            written_plans.clear()
            feed.land(delivery)
            feed.run(keep_net_revenue, revenue, state_table)
    assert to_multiset(revenue.read().drop("sale_date")) == {
        ("BEAUTY", 10_000, 10_000, 250_000): 1
    }
    assert to_multiset(state_table.read(), ID, "quantity") == Counter(
        (n, "1") for n in range(10_000)
    )
    (plan,) = (plan for path, plan in written_plans.items() if "winners/write=" in path)
    assert "LeftAnti" in plan and "Broadcast" not in plan


def test_failure_between_writes_does_not_double_count_corrections(
    feed, new_table, monkeypatch
):
    revenue = new_table("revenue")
    state_table = new_table("winners")
    feed.land([raw_sale(1), raw_sale(2, product_category="Toys")])
    feed.run(keep_net_revenue, revenue, state_table)

    feed.land([raw_sale(1, day=2, total_amount="40"), raw_sale(2, day=2, quantity="0")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(state_table, "rewrite", None)
        feed.run(keep_net_revenue, revenue, state_table)
    feed.run(keep_net_revenue, revenue, state_table)
    assert to_multiset(revenue.read().drop("sale_date")) == {("BEAUTY", 1, 1, 40): 1}


def test_resent_records_are_deduplicated(spark, feed, tmp_path, data_dir):
    exports = export_table(spark, str(tmp_path / "exports"))
    feed.play(make_shuffled_deliveries(), drop_resends, exports)
    deduplicated_df = exports.read().select(*EXPORT_COLUMNS)
    assert_equals_sql(deduplicated_df, statements.STREAM_DROP_RESENDS_SQL, data_dir)


def test_micro_batch_reads_only_matching_export_day_partitions(spark, feed, tmp_path):
    exports = export_table(spark, str(tmp_path / "exports"))
    feed.play([[raw_sale(1, day=1), raw_sale(2, day=2)]], drop_resends, exports)
    # Corrupt the first day's file so that any job that reads it fails.
    first_day_file = min((tmp_path / "exports").glob("*/export_day=*/part-*"))
    content = first_day_file.read_bytes()
    first_day_file.write_bytes(content[::-1])
    resent_row = raw_sale(2, day=9, exported_at=at(2))
    feed.play([[resent_row, raw_sale(3, day=2)]], drop_resends, exports)
    first_day_file.write_bytes(content)
    assert to_multiset(exports.read(), ID) == {(1,): 1, (2,): 1, (3,): 1}


def test_scd2_history_matches_batch_result(spark, feed, tmp_path, data_dir):
    history = history_table(spark, str(tmp_path / "history"))
    feed.play(make_ordered_deliveries(), track_history, history)
    assert_equals_sql(history.read(), statements.STREAM_HISTORY_SCD2_SQL, data_dir)


def test_every_row_is_counted_in_hourly_window_or_quarantined(
    spark, feed, new_table, tmp_path, data_dir
):
    counts = new_table("counts")
    quarantine_path = str(tmp_path / "set_aside")
    feed.play(make_ordered_deliveries(), count_hourly_exports, counts, quarantine_path)
    assert_equals_sql(counts.read(), statements.STREAM_EXPORT_WINDOWS_SQL, data_dir)
    windowed_count = sum(row.row_count for row in counts.read().collect())
    assert windowed_count + spark.read.parquet(quarantine_path).count() == len(
        TABLES[CHANGES]
    )


def test_watermark_keeps_row_at_lateness_threshold(feed, new_table, tmp_path):
    counts = new_table("counts")
    boundary_row = raw_sale(0, day=20, exported_at=at(20) - timedelta(hours=336))
    deliveries = [[raw_sale(1, day=20)], [raw_sale(2, day=20)], [boundary_row]]
    feed.play(deliveries, count_hourly_exports, counts, str(tmp_path / "set_aside"))
    assert to_multiset(counts.read(), "row_count", "offline_rows") == Counter(
        [(2, 0), (1, 1)]
    )


def test_streamed_facts_use_existing_dimension_keys(spark, feed, new_table, tmp_path):
    existing_df = make_df(spark, [make_sale(1)], TYPED_SCHEMA).withColumns(
        classification_columns()
    )
    dimensions = Star(spark, str(tmp_path / "gold")).rebuild_dimensions(existing_df)
    invalid_row = raw_sale(2, age="0")
    unmatched_row = raw_sale(3, product_category="Art")
    deliveries = [[raw_sale(1), invalid_row], [raw_sale(1), unmatched_row]]
    feed.play(deliveries, append_facts, dimensions, new_table("facts"))
    facts_df = new_table("facts").read()
    assert to_multiset(facts_df, ID, "customer_key", "product_key") == {
        (1, 1, 1): 2,
        (3, 1, None): 1,
    }


def test_exports_are_ingested_exactly_once_regardless_of_file_age(feed, new_table):
    raw_log = new_table("raw_log")
    rejected = new_table("refused")
    write_csv(feed.landing / "shop [1] é.csv", export_line(1), export_line(1))
    write_csv(feed.landing / "broken.csv", export_line(2), header="Transaction ID")
    (feed.landing / "empty.csv").touch()
    await_streams(ingest_exports(str(feed.landing), raw_log, rejected, feed.runner))

    feed.lose_last_commit()
    old_mtime = at(1).timestamp()
    os.utime(
        write_csv(feed.landing / "old" / "late.csv", export_line(3)),
        (old_mtime, old_mtime),
    )
    await_streams(ingest_exports(str(feed.landing), raw_log, rejected, feed.runner))
    ingested = to_multiset(raw_log.read(), ID, "source_file")
    assert ingested == {(1, "shop [1] é.csv"): 2, (3, "old/late.csv"): 1}
    assert to_multiset(rejected.read(), "source_file") == {
        ("broken.csv",): 1,
        ("empty.csv",): 1,
    }


def test_stream_with_trigger_interval_picks_up_new_files(
    spark, feed, new_table, tmp_path
):
    raw_log = new_table("raw_log")
    runner = Runner(str(feed.checkpoint), interval="1 second")
    stream = ingest_exports(str(feed.landing), raw_log, new_table("refused"), runner)
    try:
        stream.processAllAvailable()
        assert raw_log.read().isEmpty()
        os.rename(write_csv(tmp_path / "a.csv", export_line(1)), feed.landing / "a.csv")
        # The first call may return after a trigger that listed the directory before the file arrived.
        stream.processAllAvailable()
        stream.processAllAvailable()
        assert to_multiset(raw_log.read(), ID) == {(1,): 1}
    finally:
        stream.stop()
