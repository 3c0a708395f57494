"""Joins on named key columns.

`lookup`, `semi_join` and `anti_join` handle skewed join keys in `rows`.
They expect the keys in `other` to be unique, or to have a bounded number of duplicates.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.functions.conditions import all_of
from tillhouse.operators.skew import (
    SALT,
    estimate_size_bytes,
    fits_broadcast,
    sample_hot_key_hashes,
    is_estimated_small,
    salt_hot_keys,
)
from tillhouse.sources.scratch import materialize

# Minimum size ratio of `rows` to `other` at which a prefilter is worth the broadcast.
_PREFILTER_RATIO = 4

# Integer keys too numerous to broadcast are bucketed into ranges of 2**20 values.
_RANGE_BITS = 20


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join on `keys` without skew handling, keeping the key columns of `left`.

    Null keys match if `null_safe` is set. `where` is an additional join condition.
    """
    equal = F.equal_null if null_safe else operator.eq
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = all_of(
        equal(F.col(key), F.col(alias)) for key, alias in aliases.items()
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    where: Column | None = None,
    origin: DataFrame | None = None,
    hot: list[int] | None = None,
) -> DataFrame:
    """Enrich each row with the non-key columns of its match in `other`.

    `other` is broadcast if it is small enough. Otherwise `rows` is sampled, which triggers a job,
    and its hot keys are salted. When chaining lookups, pass the initial DataFrame as `origin` to
    sample it instead and avoid recomputing earlier joins. To skip sampling, pass the hot key
    hashes as `hot`, or an empty list if the keys are unique.
    """
    if fits_broadcast(other):
        return join_on(
            rows, F.broadcast(other), keys, how, null_safe=null_safe, where=where
        )
    if how == "left_semi":
        rows = _filter_by_key_ranges(rows, other, keys[0])
    if is_estimated_small(other):
        # Without the hint, Spark would still broadcast it based on its size estimate.
        other = other.hint("shuffle_hash")
    if hot is None:
        hot = sample_hot_key_hashes(rows if origin is None else origin, keys)
    if hot:
        rows, other = salt_hot_keys(rows, other, keys, hot)
        keys = [*keys, SALT]
    return join_on(rows, other, keys, how, null_safe=null_safe, where=where).drop(SALT)


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    hot: list[int] | None = None,
) -> DataFrame:
    """Return the rows whose key is in `other`."""
    return lookup(
        rows, other.select(*keys), keys, "left_semi", null_safe=null_safe, hot=hot
    )


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    hot: list[int] | None = None,
) -> DataFrame:
    """Return the rows whose key is not in `other`."""
    return lookup(
        rows, other.select(*keys), keys, "left_anti", null_safe=null_safe, hot=hot
    )


def prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Before a shuffle, cheaply drop rows whose key is not in a much smaller `other`.

    Broadcasts the distinct keys of `other` if they fit, or else the range buckets of its first key.
    If neither fits, no rows are dropped, so callers must not rely on this filter for correctness.
    """
    if estimate_size_bytes(rows) < estimate_size_bytes(other) * _PREFILTER_RATIO:
        return rows
    distinct_keys = other.select(*keys).distinct()
    if fits_broadcast(distinct_keys):
        return join_on(
            rows, F.broadcast(distinct_keys), keys, "left_semi", null_safe=null_safe
        )
    return _filter_by_key_ranges(rows, other, keys[0])


def _filter_by_key_ranges(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose `key` is in `other`, without shuffling `rows`."""
    if not all(
        isinstance(df.schema[key].dataType, IntegralType) for df in (rows, other)
    ):
        return rows
    key_range = F.shiftright(key, _RANGE_BITS)
    ranges = materialize(other.select(key_range.alias("_range")).distinct())
    if not fits_broadcast(ranges):
        return rows
    return rows.join(
        F.broadcast(ranges), key_range.eqNullSafe(F.col("_range")), "left_semi"
    )
