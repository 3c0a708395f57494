"""Move sales past their retention period into archive tables, never splitting a transaction.

The expired ids are persisted before any row is moved, because they cannot be recomputed once some
tables have been purged. Each table and archive records the last expiry list it applied, so the next
run can complete an interrupted one.

The expiry list is comparable in size to the tables, so joining on it shuffles them. However, a
row's own date determines whether it is archived unless its transaction is mixed, i.e. has both old
rows and recent or undated ones. Rows are therefore joined only to the mixed ids. The full list is
used when resuming an interrupted run, because the tables may have been modified since.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_if
from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import lookup
from tillhouse.plans.silver import converted
from tillhouse.plans.star import DATE
from tillhouse.sales import ID
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Table, Transform

_CUTOFF = "cutoff"
_APPLIED_EXPIRY_LIST = "applied_expiry_list"
_SOURCE_VERSION = "taken_from_version"
_VERSION_BEFORE_LIST = "version_before_list"


@dataclass(frozen=True)
class Layer:
    """A table, its archive, and a function that adds each row's sale `_day` and `_amount`."""

    table: Table
    archive: Table
    dated: Callable[[DataFrame], DataFrame]


def dated_raw(rows: DataFrame) -> DataFrame:
    """Add `_day` and `_amount` to raw sales, including invalid ones, using silver's parsers."""
    return rows.withColumns(
        {"_day": converted("sale_date"), "_amount": converted("total_amount")}
    )


def dated_typed(rows: DataFrame) -> DataFrame:
    """Add `_day` and `_amount` to cleaned sales or their history rows."""
    return rows.withColumns(
        {"_day": F.col("sale_date"), "_amount": F.col("total_amount")}
    )


def dated_facts(dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `_day` and `_amount` to facts, looking up the sale date in the date dimension."""
    dates_df = dim_date.select(DATE.key, "sale_date")
    return dated_typed(lookup(facts, dates_df, [DATE.key])).drop("sale_date")


@scratch_scope()
def archive_expired(layers: Mapping[str, Layer], expired: Table, cutoff: date) -> None:
    """Archive all rows of the ids whose latest sale date across all layers is before `cutoff`.

    Ids with no sale date are retained. A row with a null id is archived if its own date is before
    `cutoff`. The `expired` table persists the expiry list between runs.
    """
    _apply_expiry_list(layers, expired, partial(_flag_expired_by_list, expired))
    status_df = materialize(_get_expiry_status(layers, cutoff))
    mixed = materialize(status_df.filter("_mixed").select(ID, "_expires"))
    expired.overwrite(
        status_df.filter("_expires").select(ID), notes={_CUTOFF: cutoff.isoformat()}
    )
    _apply_expiry_list(layers, expired, partial(_flag_expired_by_date, mixed, cutoff))


def compute_retention_metrics(layers: Mapping[str, Layer]) -> DataFrame:
    """Return retained and archived row counts and revenue per layer and sale month."""
    table_dfs = [
        layer.dated(table.read()).select(
            F.lit(name).alias("table_name"),
            month_start("_day").alias("sale_month"),
            F.lit(table is layer.table).alias("kept"),
            "_amount",
        )
        for name, layer in layers.items()
        for table in (layer.table, layer.archive)
        if table.exists()
    ]
    is_retained = F.col("kept")
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", "sale_month")
        .agg(
            F.count_if(is_retained).alias("kept_rows"),
            F.count_if(~is_retained).alias("archived_rows"),
            sum_if(is_retained, "_amount").alias("kept_revenue"),
            sum_if(~is_retained, "_amount").alias("archived_revenue"),
        )
    )


def _is_before_cutoff(cutoff: date) -> Column:
    return F.coalesce(F.col("_day") < cutoff, F.lit(False))


def _get_expiry_status(layers: Mapping[str, Layer], cutoff: date) -> DataFrame:
    """Return the `_expires` and `_mixed` flags for each id with a row dated before `cutoff`."""
    date_dfs = [
        layer.dated(layer.table.read()).select(ID, "_day") for layer in layers.values()
    ]
    status_df = (
        reduce(DataFrame.union, date_dfs)
        .filter(F.isnotnull(ID))
        .groupBy(ID)
        .agg(
            F.bool_or(_is_before_cutoff(cutoff)).alias("_has_old"),
            F.bool_and(F.col("_day") < cutoff).alias("_expires"),
            F.bool_or(~_is_before_cutoff(cutoff)).alias("_mixed"),
        )
    )
    return status_df.filter("_has_old").drop("_has_old")


def _flag_expired_by_date(
    mixed: DataFrame, cutoff: date, dated: DataFrame
) -> DataFrame:
    """Add the `_moves` flag by date. Valid only for the rows that `mixed` was computed from."""
    return lookup(dated, mixed, [ID]).withColumn(
        "_moves", F.coalesce("_expires", _is_before_cutoff(cutoff))
    )


def _flag_expired_by_list(expired: Table, dated: DataFrame) -> DataFrame:
    """Add the `_moves` flag from the expiry list. Also valid for rows written after the list."""
    joined_df = lookup(dated, expired.read().withColumn("_listed", F.lit(True)), [ID])
    is_old = _is_before_cutoff(date.fromisoformat(expired.note(_CUTOFF)))
    return joined_df.withColumn("_moves", F.coalesce("_listed", F.isnull(ID) & is_old))


def _apply_expiry_list(
    layers: Mapping[str, Layer], expired: Table, judged: Transform
) -> None:
    pending = [
        layer
        for layer in layers.values()
        if layer.table.note(_APPLIED_EXPIRY_LIST, 0) < expired.version()
    ]
    if pending:
        run_concurrently(
            expired.spark,
            *(partial(_archive_rows, layer, expired, judged) for layer in pending)
        )


def _archive_rows(layer: Layer, expired: Table, judged: Transform) -> None:
    """Copy the expired rows to the archive before deleting them from the table."""
    table = layer.table
    archive = layer.archive
    ids_df = expired.read()
    expiry_version = expired.version()
    affected_ids_df = ids_df.union(table.spark.range(1).select(F.lit(None)))

    def filter_by_expiry(df: DataFrame, is_expired: bool) -> DataFrame:
        flagged_df = judged(layer.dated(df))
        return flagged_df.filter(F.col("_moves") == is_expired).select(*df.columns)

    expired_df = filter_by_expiry(
        table.read_partitions(affected_ids_df), is_expired=True
    )
    metadata = {_APPLIED_EXPIRY_LIST: expiry_version, _SOURCE_VERSION: table.version()}
    archive.declare(expired_df.schema.toDDL())
    if archive.note(_APPLIED_EXPIRY_LIST, 0) < expiry_version:
        archive.append(
            expired_df, {**metadata, _VERSION_BEFORE_LIST: archive.version()}
        )
    elif archive.note(_SOURCE_VERSION) != table.version():
        # The table changed after an interrupted run copied from it, so replace the stale copy.
        previous_df = archive.read(archive.note(_VERSION_BEFORE_LIST))
        combined_df = previous_df.unionByName(expired_df, allowMissingColumns=True)
        archive.overwrite(combined_df, replace_schema=True, notes=metadata)
    table.rewrite(
        partial(filter_by_expiry, is_expired=False),
        affected_ids_df,
        {_APPLIED_EXPIRY_LIST: expiry_version},
    )
