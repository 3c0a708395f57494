"""Build bitemporal history per key, tracking both valid time and system time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import (
    LARGE_GROUP_ROWS,
    last_before,
    with_window_columns,
)
from tillhouse.sources.scratch import materialize


def build_bitemporal_periods(
    versions: DataFrame, keys: Sequence[str], large_group: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Return every validity period each version has had, as revised by later-arriving records.

    `versions` has one row per key and `valid_from`, with its arrival time in `known_from`, and no
    nulls. Returns the keys with `valid_from`, `valid_to`, `known_from` and `known_to`.
    A new version is valid until the next one known on arrival, and truncates its predecessor.
    """
    neighbours = _neighbours_on_arrival(versions, keys, large_group)
    periods = F.array(
        F.struct("valid_from", F.col("later").alias("valid_to")),
        F.struct(
            F.col("earlier").alias("valid_from"), F.col("valid_from").alias("valid_to")
        ),
    )
    revisions = neighbours.select(*keys, F.inline(periods), "known_from").dropna(
        subset="valid_from"
    )
    revision_window = Window.partitionBy(*keys, "valid_from").orderBy("known_from")
    return revisions.distinct().withColumn(
        "known_to", F.lead("known_from").over(revision_window)
    )


def _neighbours_on_arrival(
    versions: DataFrame, keys: Sequence[str], large_group: int
) -> DataFrame:
    """Add the previous (`earlier`) and next (`later`) `valid_from` as of each version's arrival.

    Replicating all versions for every later batch would be quadratic. Instead, a key's batches are
    numbered and recursively bisected: in each block, the second half searches the first. Each
    earlier batch is searched at exactly one level, and the version's own batch at level 0.
    """
    key_window = Window.partitionBy(*keys)
    batches = (
        versions.select(*keys, "known_from")
        .distinct()
        .withColumn("turn", F.row_number().over(key_window.orderBy("known_from")) - 1)
        .withColumn("last_turn", F.max("turn").over(key_window))
    )
    max_level = F.expr("if(last_turn = 0, 0, length(bin(last_turn)))")
    in_second_half = F.expr("shiftright(turn, level - 1) % 2 = 1")
    is_leaf_level = F.col("level") == 0
    exploded = (
        materialize(lookup(versions, materialize(batches), [*keys, "known_from"]))
        .withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .withColumn("block", F.expr("shiftright(turn, level)"))
        .withColumn("direction", F.explode(F.lit([1, -1])))
    )
    window_funcs = {
        "nearest": last_before(
            F.when(is_leaf_level | ~in_second_half, F.col("valid_from"))
        )
    }
    candidates = with_window_columns(
        exploded,
        [F.unix_micros("valid_from") * F.col("direction")],
        window_funcs,
        within=[*keys, "level", "block", "direction"],
        large_group=large_group,
    )
    return (
        candidates.filter(is_leaf_level | in_second_half)
        .groupBy(*keys, "valid_from", "known_from")
        .agg(
            F.max(F.when(F.col("direction") > 0, F.col("nearest"))).alias("earlier"),
            F.min(F.when(F.col("direction") < 0, F.col("nearest"))).alias("later"),
        )
    )
