"""Tests for stored tables: atomic writes, schema validation, and partition-scoped updates."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import to_multiset, with_task_failure, make_df
from tillhouse.plans.tables import compact, reload_partitions, replace_keys, upsert_into
from tillhouse.sales import ID, ID_RANGE, ID_RANGE_BITS, id_range
from tillhouse.sources.schemas import SchemaMismatch
from tillhouse.sources.table import MissingTable, Table

SCHEMA = "id bigint, label string"
NUM_RANGES = 5


@pytest.fixture
def rows(spark):
    return make_df(spark, [(1, "a"), (1, "a"), (None, None)], SCHEMA)


def make_id_ranges(spark):
    """Build a DataFrame with ten IDs in each of `NUM_RANGES` ranges, including the offline ID 0."""
    ids = [
        (index << ID_RANGE_BITS) + offset
        for offset in range(10)
        for index in range(NUM_RANGES)
    ]
    return make_labelled_df(spark, ids, "old")


def make_labelled_df(spark, ids, label):
    return make_df(spark, [(key, label) for key in ids], f"{ID} bigint, label string")


def get_input_files(table):
    return set(table.read().inputFiles())


def test_empty_directory_is_not_a_table(new_table, tmp_path):
    (tmp_path / "table").mkdir()
    assert not new_table().exists()
    with pytest.raises(MissingTable):
        new_table().read()


def test_create_is_noop_if_table_exists(new_table, rows):
    assert new_table().create(rows)
    assert not new_table().create(with_task_failure(rows))
    assert to_multiset(new_table().read()) == to_multiset(rows)


def test_empty_table_preserves_schema(new_table, rows):
    table = new_table(partition_by=("label",))
    table.create(rows.limit(0))
    assert table.read().isEmpty() and table.read().dtypes == rows.dtypes


def test_failed_write_leaves_data_and_metadata_unchanged(new_table, rows):
    table = new_table()
    with pytest.raises(PySparkException):
        table.create(with_task_failure(rows))
    assert not table.exists()

    table.create(rows, notes={"step": 1})
    for write in (table.overwrite, table.append):
        with pytest.raises(PySparkException):
            write(with_task_failure(rows), notes={"step": 2})
    assert (new_table().version(), new_table().note("step")) == (1, 1)
    assert to_multiset(new_table().read()) == to_multiset(rows)


def test_self_overwrite_preserves_previous_versions(new_table, rows):
    table = new_table()
    table.create(rows, notes={"origin": "test"})
    for step in range(5):
        table.overwrite(
            table.read().withColumn("id", F.col("id") + 1), notes={"step": step}
        )
    reopened = new_table()
    assert to_multiset(reopened.read(), "id") == {(6,): 2, (None,): 1}
    assert to_multiset(reopened.read(version=1)) == to_multiset(rows)
    assert [reopened.note("origin"), reopened.note("step", version=3)] == ["test", 1]


def test_schema_mismatch_reports_all_incompatible_columns(spark, new_table, rows):
    table = new_table()
    mismatched_df = make_df(spark, [("1", True)], "id string, extra boolean")
    table.create(rows)
    with pytest.raises(SchemaMismatch) as exc_info:
        table.overwrite(mismatched_df)
    assert exc_info.value.problems == {
        "label": "is missing",
        "extra": "is not in the table",
        "id": "is string, not bigint",
    }
    table.overwrite(rows.select("label", "id"))
    assert to_multiset(table.read()) == to_multiset(rows)
    table.overwrite(mismatched_df, replace_schema=True)
    assert table.read().dtypes == mismatched_df.dtypes


def test_append_allows_new_columns_but_rejects_type_changes(spark, new_table):
    table = new_table()
    table.append(make_df(spark, [(1, "a")], SCHEMA))
    table.append(make_df(spark, [(2, 9)], "id bigint, extra int"))
    with pytest.raises(SchemaMismatch):
        table.append(make_df(spark, [("3",)], "id string"))
    assert to_multiset(table.read()) == Counter([(1, "a", None), (2, None, 9)])


def test_upsert_does_not_modify_adopted_files(spark, new_table, rows, tmp_path):
    source_path = str(tmp_path / "source")
    rows.write.parquet(source_path)
    table = new_table().adopt(source_path)
    upsert_into(table, make_df(spark, [(1, "b")], SCHEMA), ["id"])
    assert to_multiset(table.read()) == {(1, "b"): 2, (None, None): 1}
    assert to_multiset(spark.read.parquet(source_path)) == to_multiset(rows)


def test_concurrent_write_conflict_fails_later_commit(new_table, rows):
    new_table().create(rows)

    def transform_with_concurrent_append(existing_df):
        new_table().append(rows)
        return existing_df.limit(1)

    with pytest.raises(FileExistsError):
        new_table().rewrite(transform_with_concurrent_append)
    assert new_table().read().count() == 6


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, new_table, tmp_path):
    name = "sales [é] 100% + more"
    table = new_table(name, partition_by=(ID_RANGE,))
    table.create(make_id_ranges(spark))
    original_files = get_input_files(table)
    assert len(original_files) == NUM_RANGES + 1

    # Corrupt a file in an unaffected partition so that any job that reads it fails.
    (unaffected_file,) = (tmp_path / name).glob(f"*/{ID_RANGE}=3/part-*")
    content = unaffected_file.read_bytes()
    unaffected_file.write_bytes(content[::-1])
    upsert_into(
        table,
        make_labelled_df(spark, [(1 << ID_RANGE_BITS) + 5, -1, None], "new"),
        [ID],
    )
    assert len(original_files - get_input_files(table)) == 1
    upsert_into(table, make_labelled_df(spark, [-2, 0], "new"), [ID])
    assert len(original_files - get_input_files(table)) == 2
    unaffected_file.write_bytes(content)

    moved = Table(spark, str((tmp_path / name).rename(tmp_path / "moved")))
    assert to_multiset(moved.read(), "label") == {
        ("old",): NUM_RANGES * 10 - 2,
        ("new",): 5,
    }
    assert all(
        ".parquet" not in manifest.read_text() for manifest in tmp_path.rglob("*.json")
    )


def test_upsert_into_many_partitions_writes_one_file_per_partition(spark, new_table):
    table = new_table(partition_by=(ID_RANGE,))
    table.create(make_id_ranges(spark))
    ids_df = spark.range(1, 401).select(
        F.expr(f"shiftleft(id % 20, {ID_RANGE_BITS}) + id").alias(ID)
    )
    upsert_into(table, ids_df.repartition(8).withColumn("label", F.lit("new")), [ID])
    assert len(get_input_files(table)) == 20 + 1


def test_write_preserves_row_order_within_partitions(spark, new_table):
    for num_ranges in (3, 12):
        table = new_table(f"ranges_{num_ranges}", [ID_RANGE])
        interleaved_id = F.shiftleft(F.col("id") % num_ranges, ID_RANGE_BITS) + F.col(
            "id"
        )
        table.overwrite(
            spark.range(1, 241, numPartitions=1).select(interleaved_id.alias(ID))
        )
        stored_ids = [row[ID] for row in table.read().collect()]
        assert len(stored_ids) == 240 and len(table.read().inputFiles()) == num_ranges
        assert sorted(stored_ids, key=lambda x: x >> ID_RANGE_BITS) == sorted(
            stored_ids
        )


def test_partition_count_is_bounded_for_arbitrary_ids(spark):
    hashed_ids_df = spark.range(100_000).select(F.xxhash64("id").alias(ID))
    assert hashed_ids_df.select(id_range()).distinct().count() <= 4096


def test_adopted_data_is_partitioned_on_first_update(spark, new_table, tmp_path):
    make_id_ranges(spark).write.parquet(source_path := str(tmp_path / "source"))
    table = new_table(partition_by=(ID_RANGE,)).adopt(source_path)
    replace_keys(
        table,
        make_labelled_df(spark, [1, 2], "gone"),
        make_labelled_df(spark, [], "new"),
        [ID],
    )
    assert table.read().count() == NUM_RANGES * 10 - 2
    assert table.read_partitions(make_labelled_df(spark, [3], "any")).count() == 7


def test_compaction_leaves_one_directory_per_partition(spark, new_table):
    table = new_table(partition_by=(ID_RANGE,))
    for _ in range(3):
        table.append(make_id_ranges(spark))
    compact(table, [ID])
    assert to_multiset(table.read()) == {
        row: 3 for row in to_multiset(make_id_ranges(spark))
    }
    assert (
        len({path.rpartition("/")[0] for path in get_input_files(table)})
        == NUM_RANGES + 1
    )


def test_reload_partitions_preserves_files_in_other_partitions(spark, new_table):
    may, june, july = (date(2023, month, 1) for month in (5, 6, 7))
    schema = "month date, label string"
    table = new_table(partition_by=("month",))
    table.create(
        make_df(spark, [(month, "old") for month in (may, june, july, None)], schema)
    )
    other_files = {
        path
        for path in get_input_files(table)
        if "2023-06" not in path and "2023-07" not in path
    }
    source_df = make_df(spark, [(may, "new"), (june, "new"), (None, "new")], schema)
    for _ in range(2):
        reload_partitions(table, source_df, "month", [june, july])
        assert to_multiset(table.read()) == Counter(
            [(may, "old"), (june, "new"), (None, "old")]
        )
    assert len(other_files) == 2 and other_files < get_input_files(table)
