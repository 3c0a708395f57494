"""Tests for scratch storage and related Spark session helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tillhouse.session import run_concurrently, temporary_settings
from tillhouse.sources.scratch import materialize, scratch_folder, scratch_scope


def make_scratch_folder(spark) -> Path:
    return Path(scratch_folder(spark, "test").removeprefix("file:"))


def test_materialize_computes_once_and_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.range(5).select(F.current_timestamp().alias("now"))
    )
    assert to_multiset(materialized_df) == to_multiset(materialized_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "test")


def test_scratch_scope_cleans_up_only_its_own_folders_on_error(spark):
    unscoped_folder = make_scratch_folder(spark)
    with pytest.raises(KeyError), scratch_scope():
        scoped_folders = [
            make_scratch_folder(spark),
            *run_concurrently(spark, lambda: make_scratch_folder(spark)),
        ]
        assert all(folder.exists() for folder in scoped_folders)
        raise KeyError
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_temporary_settings_restores_original_values(spark):
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    original_values = [spark.conf.get(key) for key in conf_keys]
    with temporary_settings(spark, dict.fromkeys(conf_keys, "3")):
        assert [spark.conf.get(key) for key in conf_keys] == ["3", "3"]
    assert [spark.conf.get(key) for key in conf_keys] == original_values
