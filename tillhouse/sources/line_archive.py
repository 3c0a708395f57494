"""Exports archived as a table with one row per line: `file_name`, `line_no`, `line_text`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sales import SOURCE
from tillhouse.session import shuffle_partitions

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
LINES_PER_PART = 250_000


def unpack_archive(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write archived exports as CSV for `read_delivery` to a new `output_dir`, and return its path.

    Large exports are split into parts that each repeat the header, so no single task has to write
    an entire export. An export missing line 1 gets a blank header.
    """
    parts_df = lines_df.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    headers_df = lines_df.filter("line_no = 1").select("file_name", "line_text")
    part_headers_df = (
        parts_df.select("file_name", "part")
        .distinct()
        .join(headers_df, "file_name", "left")
    )
    (
        parts_df.filter("line_no > 1")
        .unionByName(
            part_headers_df.withColumn("line_no", F.lit(1)).fillna({"line_text": ""})
        )
        .withColumnRenamed("file_name", SOURCE)
        .repartition(shuffle_partitions(lines_df.sparkSession), SOURCE, "part")
        .sortWithinPartitions(SOURCE, "part", "line_no")
        .select(SOURCE, "part", "line_text")
        .write.partitionBy(SOURCE, "part")
        .text(output_dir)
    )
    return output_dir
