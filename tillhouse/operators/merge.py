"""Upsert rows into a DataFrame by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, prefilter, anti_join
from tillhouse.operators.skew import (
    hot_key_hashes_from_counts,
    is_estimated_small,
    repeat_rows,
)
from tillhouse.sources.scratch import materialize


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False
) -> DataFrame:
    """Overwrite matched target rows, including with nulls, and insert unmatched source rows.

    Source keys must be unique. Unless `null_safe` is set, null keys never match and may repeat.
    Duplicate keys in the target keep their row count. Columns missing from either side become null.

    The target is joined only to the source keys. As long as those can be broadcast, target rows
    are not shuffled and keep their storage order.
    """
    candidates = prefilter(target, source, keys, null_safe=null_safe)
    key_counts = candidates.groupBy(*keys).agg(F.count("*").alias("_copies"))
    duplicate_keys = materialize(key_counts.filter("_copies > 1"))
    hot_hashes = None
    if candidates is target and not is_estimated_small(source.select(*keys)):
        # The join will shuffle. All keys were just counted, so reuse the counts to skip sampling.
        hot_hashes = hot_key_hashes_from_counts(duplicate_keys, keys, "_copies")
    unchanged = anti_join(target, source, keys, null_safe=null_safe, hot=hot_hashes)
    updates = lookup(source, duplicate_keys, keys, null_safe=null_safe).fillna(
        1, "_copies"
    )
    return unchanged.unionByName(
        repeat_rows(updates, "_copies"), allowMissingColumns=True
    )
