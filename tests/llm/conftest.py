import pytest

from tillhouse.session import temporary_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use 3 shuffle partitions instead of 8 to test partition boundaries with fewer workers."""
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
