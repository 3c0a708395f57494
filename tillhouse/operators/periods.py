"""Operators on validity periods and calendars.

A version is valid over the half-open interval [`start_date`, `end_date`); a null `end_date` means
it is open-ended. Rows are aggregated by date first, so window partition sizes are bounded by the
calendar rather than by the number of rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_not_null, differs
from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import materialize_unless_tiny

# Sentinel day number for an open-ended period; it is later than any date.
_OPEN_END_DAY = 2**31 - 1


def valid_on(day: Column) -> Column:
    """Return a predicate matching versions that are valid on `day`."""
    return (F.col("start_date") <= day) & (
        F.isnull("end_date") | (F.col("end_date") > day)
    )


def has_nonempty_period() -> Column:
    """Return a predicate matching versions that are valid for at least one day."""
    return F.isnull("end_date") | (F.col("end_date") > F.col("start_date"))


def version_events(versions: DataFrame) -> DataFrame:
    """Explode each version into a start event and, if it has ended, an end event.

    `day` is the event date and `opens` flags start events. `step` is the change in the number of
    valid versions: 1, -1, or 0 for an empty period.
    """
    boundaries = F.posexplode(F.array("start_date", "end_date")).alias("_side", "day")
    is_start = F.col("_side") == 0
    step = F.when(~has_nonempty_period(), 0).when(is_start, 1).otherwise(-1)
    events = versions.select("*", boundaries).filter("day IS NOT NULL")
    return events.withColumns({"opens": is_start, "step": step}).drop("_side")


def coalesce_periods(versions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Transitively merge overlapping or adjacent periods per group, dropping empty periods."""
    by_start = Window.partitionBy(*group_cols).orderBy("start_date")
    max_previous_end = F.max("_end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (F.unix_date("start_date") <= max_previous_end).eqNullSafe(True)
    running_window = by_start.rowsBetween(Window.unboundedPreceding, 0)
    last_end = F.date_from_unix_date(
        F.when(F.max("_end") < _OPEN_END_DAY, F.max("_end"))
    )
    return (
        versions.filter(has_nonempty_period())
        .groupBy(*group_cols, "start_date")
        .agg(F.max(_end_day()).alias("_end"))
        .withColumn("_begins", F.when(~is_continuation, F.col("start_date")))
        .select(
            *group_cols,
            F.max("_begins").over(running_window).alias("start_date"),
            "_end",
        )
        .groupBy(*group_cols, "start_date")
        .agg(last_end.alias("end_date"))
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], day: str, value: Column
) -> DataFrame:
    """Add `version_start` and `version_value` from the version of each row's key valid on `day`.

    Overlaps are resolved by latest start, then largest `value`. Versions are split into disjoint
    periods before the join, so each row matches at most one.
    """
    periods = _disjoint_periods(versions, keys, value).select(
        *keys,
        "_from",
        "_until",
        F.date_from_unix_date("start").alias("version_start"),
        F.col("value").alias("version_value"),
    )
    in_period = (F.col("_from") <= F.unix_date(day)) & (
        F.unix_date(day) < F.col("_until")
    )
    return lookup(df, periods, keys, where=in_period).drop("_from", "_until")


def resolve_overlaps(
    versions: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return disjoint periods covering the same days, each with its winning version's `value`.

    As in `join_as_of`, overlaps are resolved by latest start, then largest `value`. An interrupted
    version resumes after the overlap. Null keys are excluded.
    """
    end = F.when(F.col("_until") < _OPEN_END_DAY, F.date_from_unix_date("_until"))
    return _disjoint_periods(versions, keys, value).select(
        *keys,
        "value",
        F.date_from_unix_date("_from").alias("start_date"),
        end.alias("end_date"),
    )


def fill_missing_dates(daily_df: DataFrame, day: str) -> DataFrame:
    """Add a zero-filled row for each missing date between a daily table's first and last dates."""
    next_day = F.lead(day).over(Window.orderBy(day))
    spans = daily_df.withColumn("_last", F.coalesce(F.date_sub(next_day, 1), day))
    days = spans.withColumn("_day", F.explode(F.sequence(day, "_last")))
    is_present = F.col("_day") == F.col(day)
    measure_cols = [name for name in daily_df.columns if name != day]
    return days.select(
        F.col("_day").alias(day),
        *(
            F.when(is_present, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def _end_day() -> Column:
    return F.coalesce(F.unix_date("end_date"), F.lit(_OPEN_END_DAY))


def _disjoint_periods(
    versions: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return disjoint [`_from`, `_until`) periods per key, with the winning `start` and `value`."""
    by_start = Window.partitionBy(*keys).orderBy("start", F.desc("end"))
    overlaps_next = (F.lead("start").over(by_start) < F.col("end")).eqNullSafe(True)
    periods = materialize_unless_tiny(
        versions.filter(all_not_null(keys) & has_nonempty_period())
        .groupBy(
            *keys, F.unix_date("start_date").alias("start"), _end_day().alias("end")
        )
        .agg(F.max(value).alias("value"))
        .withColumn("overlaps", overlaps_next)
        .withColumn("tangled", F.bool_or("overlaps").over(Window.partitionBy(*keys)))
    )
    disjoint = periods.filter("NOT tangled").select(
        *keys,
        F.col("start").alias("_from"),
        F.col("end").alias("_until"),
        "start",
        "value",
    )
    return disjoint.unionByName(
        _split_overlapping_periods(periods.filter("tangled"), keys)
    )


def _split_overlapping_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's timeline at every boundary and pick the winning period per covered segment.

    Boundaries are numbered and grouped into power-of-two blocks, as in a segment tree. Each period
    is assigned to the first and last block of each size that it fully covers, and each boundary is
    joined to the blocks containing it. This is O(n log n), whereas joining boundaries directly to
    periods would be quadratic.
    """
    by_day = Window.partitionBy(*keys).orderBy("_from")
    by_key = Window.partitionBy(*keys)
    period = F.struct("start", "value", "end").alias("period")
    endpoints = materialize_unless_tiny(
        periods.select(*keys, period, F.explode(F.array("start", "end")).alias("_from"))
        .withColumn("cut", F.dense_rank().over(by_day) - 1)
        .withColumn(
            "levels",
            F.sequence(F.lit(0), F.log2(F.max("cut").over(by_key) + 1).cast("int")),
        )
    )
    first = F.expr("shiftright(low - 1, level) + 1")
    last = F.expr("shiftright(high, level) - 1")
    block_winners = (
        endpoints.groupBy(*keys, "period", "levels")
        .agg(F.min("cut").alias("low"), F.max("cut").alias("high"))
        .withColumn("level", F.explode("levels"))
        .filter(first <= last)
        .withColumn("block", F.explode(F.array(first, last)))
        .groupBy(*keys, "level", "block")
        .agg(F.max("period").alias("period"))
    )
    boundaries = endpoints.select(
        *keys, "_from", "cut", F.explode("levels").alias("level")
    ).distinct()
    return (
        boundaries.withColumn("block", F.expr("shiftright(cut, level)"))
        .join(block_winners, [*keys, "level", "block"], "left")
        .groupBy(*keys, "_from")
        .agg(F.max("period").alias("winner"))
        .withColumn(
            "takes_over", differs(F.lag("winner").over(by_day), F.col("winner"))
        )
        .filter("takes_over")
        .withColumn("_until", F.lead("_from").over(by_day))
        .filter("winner IS NOT NULL")
        .select(*keys, "_from", "_until", "winner.start", "winner.value")
    )
