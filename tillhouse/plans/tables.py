"""Generic table write and maintenance operations."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join
from tillhouse.operators.merge import upsert
from tillhouse.operators.ordering import range_partition_and_sort
from tillhouse.sales import ID_RANGE
from tillhouse.sources.schemas import SchemaMismatch
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import CommitMetadata, Table

log = logging.getLogger(__name__)

COMPACTIONS = "compactions"


def ranged_table(spark: SparkSession, path: str) -> Table:
    """Return a sales table partitioned by id range.

    Ids increase over time and corrections mostly affect recent sales, so an update touches few
    partitions.
    """
    return Table(spark, path, partition_by=[ID_RANGE])


def try_overwrite(table: Table, df: DataFrame, replace_schema: bool = False) -> bool:
    """Overwrite a table and return True, or log a warning and return False on a schema mismatch."""
    try:
        table.overwrite(df, replace_schema=replace_schema)
    except SchemaMismatch as error:
        log.warning("%s was left as it is. %s", table.path, error)
        return False
    return True


@scratch_scope()
def upsert_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    notes: CommitMetadata | None = None,
) -> None:
    """Upsert `source`, which must have unique keys, into a table, creating the table if needed."""
    if table.create(source, notes):
        return
    source = materialize(source)
    table.rewrite(
        lambda target_df: upsert(target_df, source, keys), source.select(*keys), notes
    )


@scratch_scope()
def replace_keys(
    table: Table,
    outdated: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    notes: CommitMetadata | None = None,
) -> None:
    """Delete the rows whose keys are in `outdated` and insert `fresh`, in a single write.

    Key matching is null-safe. `outdated` is read twice and must have unique keys.
    """
    table.rewrite(
        lambda target_df: anti_join(
            target_df, outdated, keys, null_safe=True
        ).unionByName(fresh),
        touching=outdated.select(*keys),
        notes=notes,
    )


def compact(table: Table, order_by: Sequence[str]) -> None:
    """Rewrite the table in sorted order, compacting each partition into a single directory.

    Parquet statistics then let a filter on `order_by` skip most of the files.
    """
    notes = {COMPACTIONS: table.note(COMPACTIONS, 0) + 1}
    table.overwrite(range_partition_and_sort(table.read(), order_by), notes=notes)


def reload_partitions(
    table: Table, df: DataFrame, column: str, values: Sequence
) -> None:
    """Overwrite the partitions where `column` is in `values` with the matching rows of `df`.

    Unlike Spark's dynamic partition overwrite, this empties a listed partition that receives no
    rows, and replaces all partitions atomically.
    """
    is_reloaded = F.col(column).isin(*values)
    incoming_df = df.filter(is_reloaded)
    table.rewrite(
        lambda target_df: target_df.filter(~is_reloaded | F.isnull(column)).unionByName(
            incoming_df
        ),
        touching=table.spark.range(1).select(
            F.explode(F.lit(list(values))).alias(column)
        ),
    )
