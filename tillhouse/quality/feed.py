"""Data quality checks for the change feed: bad files, late rows and missing transactions."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROS_PER_HOUR, micros_between
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.operators.ordering import last_before, with_window_columns
from tillhouse.operators.skew import materialize_unless_tiny
from tillhouse.plans.silver import converted
from tillhouse.sales import BATCH, ID, MAX_DELAY_HOURS, OFFLINE_ID, SOURCE, is_valid
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table


def check_file_quality(changes: DataFrame, max_invalid_percent: int) -> DataFrame:
    """Count invalid, undated and unkeyed rows per source file and flag whether it `passed`."""
    passed = F.col("invalid_rows") * 100 <= F.col("row_count") * max_invalid_percent
    return (
        changes.groupBy(BATCH, SOURCE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid(converted)).alias("invalid_rows"),
            F.count_if(converted("sale_date").isNull()).alias("undated_rows"),
            F.count_if(F.isnull(ID) | (F.col(ID) == OFFLINE_ID)).alias("unkeyed_rows"),
        )
        .withColumn("passed", passed)
    )


def route_files_by_quality(
    changes: DataFrame, ready: Table, quarantine: Table, max_invalid_percent: int = 10
) -> DataFrame:
    """Overwrite `ready` with passing files and `quarantine` with the rest; return check results."""
    quality_results = materialize(check_file_quality(changes, max_invalid_percent))
    passed = semi_join(changes, quality_results.filter("passed"), [BATCH, SOURCE])
    failed = semi_join(changes, quality_results.filter("NOT passed"), [BATCH, SOURCE])
    writes = partial(ready.overwrite, passed), partial(quarantine.overwrite, failed)
    run_concurrently(changes.sparkSession, *writes)
    return quality_results


def arrival_delays(
    changes: DataFrame, max_delay_hours: int = MAX_DELAY_HOURS
) -> DataFrame:
    """Compute arrival delay metrics and count out-of-order rows for each batch."""
    prior_batches = (
        Window.partitionBy(ID).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order = (
        changes.filter(F.col(ID) != OFFLINE_ID)
        .groupBy(ID, BATCH)
        .agg(F.min("exported_at").alias("oldest"), F.max("exported_at").alias("newest"))
        .withColumn("newest_before", F.max("newest").over(prior_batches))
        .filter("newest_before > oldest")
        .select(ID, BATCH, "newest_before")
    )
    delay = micros_between("exported_at", BATCH)
    return (
        lookup(changes, materialize_unless_tiny(out_of_order), [ID, BATCH])
        .groupBy(BATCH)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay.isNull()).alias("untimed_rows"),
            F.count_if(delay < 0).alias("early_rows"),
            F.count_if(delay > max_delay_hours * MICROS_PER_HOUR).alias("late_rows"),
            F.floor(F.max(F.when(delay >= 0, delay)) / MICROS_PER_HOUR).alias(
                "max_delay_hours"
            ),
            F.count_if(F.col("newest_before") > F.col("exported_at")).alias(
                "stale_rows"
            ),
        )
    )


def find_id_gaps(df: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between the positive transaction ids in `df`.

    Ids are packed into 64-bit bitmaps before the shuffle, which deduplicates them and leaves
    only a small fraction of the rows to sort.
    """
    bitmaps = (
        df.filter(F.col(ID) > 0)
        .selectExpr(f"{ID} & -64 AS base", f"shiftleft(1L, int({ID} & 63)) AS bit")
        .groupBy("base")
        .agg(F.bit_or("bit").alias("bitmap"))
    )

    def get_max_id(bitmap: Column) -> Column:
        return F.when(bitmap != 0, F.col("base") + (F.length(F.bin(bitmap)) - 1))

    lower_bits = F.expr("bitmap & ~shiftleft(-1L, place)")
    previous_id = F.col("low")
    current_id = F.col("base") + F.col("place")
    return (
        with_window_columns(
            bitmaps, ["base"], {"id_before": last_before(get_max_id(F.col("bitmap")))}
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        # Only an id that does not directly follow another can end a gap.
        .filter("bit_get(bitmap & ~shiftleft(bitmap, 1), place) = 1")
        .withColumn("low", F.coalesce(get_max_id(lower_bits), "id_before"))
        .filter(current_id - previous_id > 1)
        .select(
            (previous_id + 1).alias("first_missing"),
            (current_id - 1).alias("last_missing"),
            (current_id - previous_id - 1).alias("missing_count"),
        )
    )
