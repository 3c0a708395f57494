"""Slowly changing dimension (SCD) Type 2 history using `start_date`, `end_date` and `is_active`."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import (
    all_of,
    all_not_null,
    any_field_changed,
    differs,
)
from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import lookup, prefilter
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class TrackingConfig:
    """Change-tracking settings for applying a snapshot to history.

    Attributes:
        keys: The columns that identify a record.
        columns: The tracked columns. A change in any of them closes the active version.
        null_safe: Whether a transition to or from null counts as a change.
        close_missing: Whether to close the versions of keys missing from the snapshot.
        open_unkeyed: Whether null-key rows, which never match, open new versions on every run.
            Otherwise they are quarantined.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    null_safe: bool = False
    close_missing: bool = False
    open_unkeyed: bool = True


def open_versions(df: DataFrame, as_of: date) -> DataFrame:
    """Turn rows into active versions that start on `as_of`."""
    return df.withColumns(
        {
            "start_date": F.lit(as_of),
            "end_date": F.lit(None).cast("date"),
            "is_active": F.lit(True),
        }
    )


def close_versions(
    history: DataFrame, condition: Column, as_of: date | Column
) -> DataFrame:
    """Close the active versions matching `condition`, setting their end date to `as_of`."""
    should_close = (F.col("is_active") & condition).eqNullSafe(True)
    return history.withColumns(
        {
            "end_date": F.when(should_close, F.lit(as_of)).otherwise(F.col("end_date")),
            "is_active": F.col("is_active") & ~should_close,
        }
    )


def active_versions(history: DataFrame) -> DataFrame:
    """Return the active versions."""
    return history.filter("is_active")


def compare_with_active(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare a snapshot with active versions, returning one row per distinct key on either side.

    `snapshot_rows` and `active_rows` count the key's rows, and `alike` is true if they all agree on
    `columns`. Null keys never match. Values are compared by a 128-bit digest, so this needs only
    one hash aggregation over narrow rows.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    digest = {
        f"_half_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2)
    }

    def hash_rows(df: DataFrame, is_snapshot: bool) -> DataFrame:
        return df.withColumns(digest).select(
            *keys, *digest, F.lit(is_snapshot).alias("_offered")
        )

    active = active_versions(history).filter(all_not_null(keys))
    hashed = hash_rows(snapshot, is_snapshot=True).unionByName(
        hash_rows(active, is_snapshot=False)
    )
    return hashed.groupBy(*keys).agg(
        F.count_if("_offered").alias("snapshot_rows"),
        F.count_if(~F.col("_offered")).alias("active_rows"),
        all_of(F.min(hash_col) == F.max(hash_col) for hash_col in digest).alias(
            "alike"
        ),
    )


class SnapshotChanges:
    """The change set between a snapshot and a history table.

    Keys and digests are compared once. Full rows are fetched only for keys that may have changed
    or are duplicated, which are few in a typical daily run.
    """

    def __init__(
        self, history: DataFrame, snapshot: DataFrame, tracking: TrackingConfig
    ):
        self._tracking = tracking
        keys = tracking.keys
        if not tracking.close_missing:
            history = prefilter(history, snapshot, keys)
        comparison = compare_with_active(history, snapshot, keys, tracking.columns)
        if not tracking.close_missing:
            comparison = comparison.filter("snapshot_rows > 0")
        mismatches = comparison.filter(
            "NOT (snapshot_rows = 1 AND active_rows > 0 AND alike)"
        )
        affected_keys = materialize(mismatches.select(*keys, "snapshot_rows"))
        incoming = materialize(
            lookup(snapshot, affected_keys, keys, "inner", null_safe=True)
        )

        keyed = incoming.filter(all_not_null(keys))
        self._unkeyed = incoming.filter(~all_not_null(keys)).select(*snapshot.columns)
        self._repeated = keyed.filter("snapshot_rows > 1").select(*snapshot.columns)
        self._candidates = keyed.filter("snapshot_rows = 1").select(*snapshot.columns)
        values = F.struct(*tracking.columns).alias("_offer")
        self._challenges = self._candidates.select(
            *keys, values, F.lit(False).alias("_missing")
        )
        if tracking.close_missing:
            missing = affected_keys.filter("snapshot_rows = 0").select(
                *keys, F.lit(None), F.lit(True)
            )
            self._challenges = self._challenges.union(missing)

    def set_aside(self) -> DataFrame:
        """Return the rows to quarantine: duplicate keys, plus null keys unless `open_unkeyed`."""
        if self._tracking.open_unkeyed:
            return self._repeated
        return self._repeated.unionByName(self._unkeyed)

    def keys(self) -> DataFrame:
        """Return the keys whose active versions must be passed to `apply`."""
        return self._challenges.select(*self._tracking.keys)

    def apply(self, history: DataFrame, as_of: date) -> DataFrame:
        """Close outdated versions and open one for each incoming key left with none active."""
        config = self._tracking
        keys = list(self._tracking.keys)
        current_values = F.struct(*config.columns)
        has_changed = any_field_changed(
            current_values, F.col("_offer"), config.columns, null_safe=config.null_safe
        )
        is_outdated = F.col("_missing") | (F.isnotnull("_offer") & has_changed)
        joined = lookup(history, self._challenges, keys)

        unchanged = active_versions(joined).filter(F.isnotnull("_offer") & ~has_changed)
        inserts = self._candidates.join(
            unchanged.select(*keys).distinct(), keys, "left_anti"
        )
        if config.open_unkeyed:
            inserts = inserts.unionByName(self._unkeyed)
        updated = close_versions(joined, is_outdated, as_of).select(*history.columns)
        return updated.unionByName(
            open_versions(inserts, as_of), allowMissingColumns=True
        )


def apply_snapshot(
    history: DataFrame, snapshot: DataFrame, tracking: TrackingConfig, as_of: date
) -> DataFrame:
    """Apply a snapshot taken on `as_of` and return the full history, adding any new columns."""
    return SnapshotChanges(history, snapshot, tracking).apply(history, as_of)


def replay_versions(
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measure_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Build versions by replaying `states` in timestamp order, in a single pass.

    Requires one state per key and timestamp. A state opens a version if it differs from the active
    version in any of `measure_cols`, which must be non-null, or in `label_col`, where a comparison
    with null never counts as a change.

    Window functions are sufficient: in a run of consecutive states with equal measures, the first
    always opens a version. If its label is null, no later state in the run can differ from it.
    Otherwise the active label is the last non-null one.
    """
    by_time = Window.partitionBy(*keys).orderBy(time_col)
    running_window = by_time.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = by_time.rowsBetween(Window.unboundedPreceding, -1)
    measures = F.struct(*measure_cols)
    run_has_label = F.last(F.when(F.col("_new"), F.isnotnull(label_col)), True).over(
        running_window
    )
    label_changed = differs(
        F.last(label_col, True).over(preceding_window),
        F.col(label_col),
        null_safe=False,
    )
    return (
        states.withColumn("_new", differs(F.lag(measures).over(by_time), measures))
        .withColumn("_opens", F.col("_new") | (run_has_label & label_changed))
        .filter("_opens")
        .select(*states.columns, utc_date(time_col).alias("start_date"))
        .withColumn("end_date", F.lead("start_date").over(by_time))
        .withColumn("is_active", F.isnull("end_date"))
    )
