"""Map rows to a table's partition directories without scanning the table."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sales import ID, ID_RANGE, id_range

# A full or partial partition spec, as (column name, value) pairs.
Partition = frozenset[tuple[str, str]]

# Spark's directory name for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_WRITERS_PER_PARTITION = 8


def with_id_range(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Add `ID_RANGE` if it is a partition column and `df` has the id column."""
    needs_id_range = ID_RANGE in partition_by and ID in df.columns
    return df.withColumn(ID_RANGE, id_range()) if needs_id_range else df


def get_partitions(
    df: DataFrame | None, partition_by: list[str]
) -> set[Partition] | None:
    """Return the distinct specs for the partition columns available in `df`, or None if none are."""
    df = None if df is None else with_id_range(df, partition_by)
    if df is None or not (
        columns := [name for name in partition_by if name in df.columns]
    ):
        return None
    rows = (
        df.select(*(F.col(name).cast("string") for name in columns))
        .distinct()
        .collect()
    )
    return {
        frozenset(zip(columns, (value or _NULL_PARTITION_VALUE for value in row)))
        for row in rows
    }


def filter_partition_folders(
    partitions: set[Partition] | None, paths: list[str], depth: int
) -> list[str]:
    """Return the `paths` whose last `depth` segments match any of `partitions`."""
    if partitions is None or not depth:
        return paths
    columns = {name for partition in partitions for name, _ in partition}

    def parse_partition(path: str) -> Partition:
        pairs = (segment.split("=") for segment in path.split("/")[-depth:])
        return frozenset(
            (name, unquote(value)) for name, value in pairs if name in columns
        )

    return [path for path in paths if parse_partition(path) in partitions]


def rebalance_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Shuffle each partition's rows to a few tasks, so not every task writes to every directory.

    Spark then coalesces small shuffle partitions and splits large ones.
    """
    salt = F.pmod(F.spark_partition_id(), _WRITERS_PER_PARTITION)
    return (
        df.withColumn("_writer", salt)
        .hint("rebalance", *partition_by, "_writer")
        .drop("_writer")
    )
