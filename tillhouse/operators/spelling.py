"""Group labels that are transitively connected by single-character edits.

Two labels are one edit apart if they have the same prefix and suffix around a masked span of at
most one character. All labels sharing a mask are one edit from each other, so linking each to the
first of them is sufficient and avoids pairwise comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import component_roots
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

# Mask width for the coarse first pass. A long label is masked character by character only within
# a wide mask that it shares with another label.
_WIDE_MASK_WIDTH = 64


def group_spelling_variants(
    counts: DataFrame, label_col: str, weight_col: str, min_length: int = 4
) -> DataFrame:
    """Add `canonical` and `group_size` columns to a DataFrame of distinct labels.

    `canonical` is the group's highest-weighted label, with ties broken by label order. Labels
    shorter than `min_length` are never linked.
    """
    ranked = materialize(
        with_row_number(counts, [F.desc(weight_col), label_col], "node")
    )
    segments = ranked.filter(F.length(label_col) >= min_length).select(
        "node", F.lit("").alias("surroundings"), F.col(label_col).alias("text")
    )
    for width in (_WIDE_MASK_WIDTH, 1):
        segments = _find_shared_masks(segments, width)
    roots = component_roots(segments.select("node", "first_node"))

    members = ranked.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = members.groupBy("root").agg(
        F.min_by(label_col, "node").alias("canonical"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["root"]).select(
        *counts.columns, "canonical", "group_size"
    )


def _find_shared_masks(segments: DataFrame, width: int) -> DataFrame:
    """Mask spans of each `text` and keep those whose `surroundings` hash multiple nodes share.

    Masks start at every multiple of `width` and come in two sizes: full width, and one character
    narrower to match a text with an insertion. `text` is replaced by the masked substring.
    """
    text = F.col("text")
    start = F.col("start")
    size = F.col("size")
    prefix = F.left(text, start)
    suffix = F.substr(text, start + size + 1)
    digest = F.md5(F.concat_ws(":", "surroundings", start, prefix, suffix))
    masks = materialize(
        segments.repartition(shuffle_partitions(segments.sparkSession), "node")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length(text), F.lit(width)))
        )
        .withColumn("size", F.explode(F.lit([width - 1, width])))
        .select(
            "node",
            digest.alias("surroundings"),
            text.substr(start + 1, size).alias("text"),
        )
        .distinct()
    )
    shared_masks = (
        masks.groupBy("surroundings")
        .agg(F.min("node").alias("first_node"), F.max("node").alias("last_node"))
        .filter("first_node < last_node")
    )
    return lookup(masks, shared_masks, ["surroundings"], "inner")
