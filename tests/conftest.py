"""Fixtures: one Spark session, and the folders of the sample datasets."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_data import write_dataset
from tests.helpers import LARGE_DATA_CONF, get_physical_plan
from tillhouse.session import build_session, temporary_settings
from tillhouse.sources.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Use only the C1 JIT compiler, which is best suited to thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for `Table` objects that do not exist on disk yet."""

    def make_table(name: str = "table", partition_by: tuple[str, ...] = ()) -> Table:
        return Table(spark, str(tmp_path / name), partition_by)

    return make_table


@pytest.fixture
def dataset_of(spark, tmp_path):
    """Return a function that writes a dataset from the given table rows and returns its path."""
    return partial(write_dataset, tmp_path)


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


def sample_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return sample_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_dataset_path("sf0.01")
