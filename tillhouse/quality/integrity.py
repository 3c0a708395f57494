"""Gold table audits: SCD Type 2 history integrity, snapshot drift and referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_of, sum_if, sum_columns
from tillhouse.functions.conditions import (
    any_field_changed,
    changed_fields,
    first_matching_label,
    matching_labels,
)
from tillhouse.operators.dimensions import Dimension
from tillhouse.operators.joins import semi_join
from tillhouse.operators.periods import version_events
from tillhouse.operators.versions import active_versions, compare_with_active
from tillhouse.plans.star import DIMENSIONS, FACT
from tillhouse.sales import ID, SALE_FIELDS, TRACKED_COLUMNS
from tillhouse.sources.scratch import materialize


def check_history_integrity(history: DataFrame) -> DataFrame:
    """Return one row per transaction and integrity violation, omitting valid transactions.

    Overlaps and gaps are detected from a running count of the versions valid on each day, which
    avoids comparing versions pairwise.
    """

    def count_versions_if(condition: Column) -> Column:
        return F.count_if(F.col("opens") & condition)

    daily_counts = (
        version_events(history)
        .groupBy(ID, "day")
        .agg(
            F.sum("step").alias("step"),
            F.count_if("opens").alias("versions"),
            count_versions_if(F.col("is_active")).alias("active"),
            count_versions_if(F.col("is_active") == F.isnotnull("end_date")).alias(
                "misflagged"
            ),
            count_versions_if(F.col("end_date") < F.col("start_date")).alias(
                "reversed"
            ),
        )
        .withColumn("cover", F.sum("step").over(Window.partitionBy(ID).orderBy("day")))
    )
    valid_count = F.col("cover")
    stats_by_id = daily_counts.groupBy(ID).agg(
        *sum_columns("versions", "active", "misflagged", "reversed"),
        F.max(valid_count).alias("deepest"),
        F.count_if((valid_count > 0) & (valid_count == F.col("step"))).alias(
            "stretches"
        ),
    )
    version_violations = matching_labels(
        {
            "no_active": F.col("active") == 0,
            "many_active": F.col("active") > 1,
            "wrong_flag": F.col("misflagged") > 0,
            "negative_length": F.col("reversed") > 0,
            "overlap": F.col("deepest") > 1,
            "gap": F.col("stretches") > 1,
        }
    )
    violations = F.when(F.isnull(ID), F.lit(["null_id"])).otherwise(version_violations)
    return stats_by_id.select(ID, F.explode(violations).alias("problem"), "versions")


def snapshot_drift(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the ids that differ between the snapshot and the active versions, with a status.

    A 'missed_change' is a change that the history job would not detect.
    """
    old, new = F.col("active"), F.col("snapshot")
    status = first_matching_label(
        {
            "ambiguous": F.greatest("snapshot_rows", "active_rows") > 1,
            "new": F.col("active_rows") == 0,
            "vanished": F.col("snapshot_rows") == 0,
            "tracked_change": any_field_changed(
                old, new, TRACKED_COLUMNS, null_safe=False
            ),
        },
        "missed_change",
    )
    is_one_to_one = F.expr("snapshot_rows = 1 AND active_rows = 1")
    columns = F.when(is_one_to_one, changed_fields(old, new, SALE_FIELDS)).otherwise(
        F.array()
    )
    compared = compare_with_active(history, snapshot, [ID], SALE_FIELDS)
    mismatches = materialize(
        compared.filter(F.isnotnull(ID) & ~(is_one_to_one & F.col("alike")))
    )

    def select_mismatched_sales(df: DataFrame, alias: str) -> DataFrame:
        fields = df.select(ID, F.struct(*SALE_FIELDS).alias(alias))
        return semi_join(fields, mismatches.filter(is_one_to_one), [ID])

    return (
        mismatches.join(select_mismatched_sales(snapshot, "snapshot"), ID, "left")
        .join(select_mismatched_sales(active_versions(history), "active"), ID, "left")
        .select(ID, status.alias("status"), columns.alias("differing_columns"))
    )


def check_referential_integrity(star: Mapping[str, DataFrame]) -> DataFrame:
    """Count total and unused members, and linked, orphaned and null-key facts, per dimension."""
    checks = [
        _check_dimension_references(dim, star[dim.table_name], star[FACT])
        for dim in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, checks)


def compute_table_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, plus distinct ids, active versions and revenue if present."""

    def compute_metrics(name: str, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        null_metric = F.lit(None).cast("bigint")
        has_amounts = dtypes.get("total_amount") == "int"
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.count_distinct(ID) if ID in dtypes else null_metric).alias(
                "distinct_ids"
            ),
            (F.count_if("is_active") if "is_active" in dtypes else null_metric).alias(
                "active_rows"
            ),
            (sum_of("total_amount") if has_amounts else null_metric).alias("revenue"),
        )

    return reduce(
        DataFrame.unionByName,
        (compute_metrics(name, df) for name, df in tables.items()),
    )


def _check_dimension_references(
    dimension: Dimension, members: DataFrame, facts: DataFrame
) -> DataFrame:
    key = dimension.key
    fact_totals = facts.groupBy(key).agg(
        F.count("*").alias("facts"), *sum_columns("total_amount")
    )
    is_member = F.isnotnull("member")
    is_null_key = F.isnull(key)
    return fact_totals.join(
        members.select(key, F.lit(True).alias("member")), key, "full"
    ).agg(
        F.lit(dimension.name).alias("dimension"),
        F.count("member").alias("members"),
        F.count_if(F.isnull("facts")).alias("unused_members"),
        sum_if(is_member, "facts").alias("linked_facts"),
        sum_if(~is_member & ~is_null_key, "facts").alias("orphan_facts"),
        sum_if(is_null_key, "facts").alias("unkeyed_facts"),
        sum_if(is_null_key, "total_amount").alias("unkeyed_revenue"),
    )
