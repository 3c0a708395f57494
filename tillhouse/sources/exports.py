"""Read the stores' CSV exports, parsing each file according to its own header.

Spark's CSV reader applies one header to all files, but exports differ in column order and
spelling. Headers are therefore fetched during file listing, and data lines are split as text, with
fields selected by their position in each file's header. The data is scanned once, large files are
split across tasks, and the query plan is independent of the number of layouts.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import header_names, is_blank, split_fields
from tillhouse.functions.parsing import to_id
from tillhouse.operators.joins import lookup
from tillhouse.sales import ID, SALE_FIELDS, SOURCE
from tillhouse.sources.files import Location
from tillhouse.sources.text_files import read_first_lines, read_data_lines

log = logging.getLogger(__name__)

# Each must appear exactly once in a header: the id and sale fields, with `date` for the sale date.
REQUIRED_HEADERS = (ID, "date", *SALE_FIELDS[1:])

MAX_REPORTED_FILES = 100


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV files delivered together.

    `files` holds each file's validation result: whether it is `accepted`, its missing and duplicate
    columns, and the rejection `reason`. `texts` holds the id, sale fields and source file as strings
    for each data line of the accepted files.
    """

    files: DataFrame
    texts: DataFrame

    @property
    def rows(self) -> DataFrame:
        """`texts` with the id parsed as a number."""
        return self.texts.withColumn(ID, to_id(F.col(ID)))

    @property
    def refused(self) -> DataFrame:
        """One row per rejected file."""
        return _get_rejected_files(self.files)


def report_rejected_files(rejected_files: DataFrame) -> list[Row]:
    """Log and return up to `MAX_REPORTED_FILES` rejected files, ordered by name.

    Also logs the total count if the limit is reached.
    """
    files = rejected_files.orderBy(SOURCE).take(MAX_REPORTED_FILES)
    for file in files:
        log.warning("Refused %s: missing columns %s, repeated columns %s (%s)", *file)
    if len(files) == MAX_REPORTED_FILES:
        log.warning("In all, %d files were refused", rejected_files.count())
    return files


def first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first of `paths` that exists."""
    for path in paths:
        if Location(spark, path).exists():
            return path
    raise FileNotFoundError(f"None of the inputs exists: {', '.join(paths)}")


def validate_header(names: Column) -> dict[str, Column]:
    """Validate an array of header names against `REQUIRED_HEADERS`; return result columns by name."""
    required = F.lit(list(REQUIRED_HEADERS))
    missing = F.array_except(required, names)
    duplicates = F.filter(
        required, lambda name: F.size(F.filter(names, name.eqNullSafe)) > 1
    )
    return {
        "missing_columns": missing,
        "repeated_columns": duplicates,
        "extra_columns": F.filter(names, lambda name: ~name.isin(*REQUIRED_HEADERS)),
        "accepted": F.size(missing) + F.size(duplicates) == 0,
    }


def read_delivery(
    spark: SparkSession, path: str, files: Sequence[str] = ()
) -> Delivery:
    """Read a single export, all exports under a directory, or only the given `files` under it.

    Blank lines are skipped, missing and empty fields are null, and extra fields are ignored.
    `source_file` is the path relative to the directory. A large export may be delivered as a
    `source_file=<name>` directory of part files that each begin with the header.
    """
    paths = files or [path]
    validated_files = _validate_file_headers(read_first_lines(spark, paths), path)
    layouts = validated_files.filter("accepted").select("uri", SOURCE, "positions")
    line = F.col("line")
    split_lines = (
        read_data_lines(spark, paths)
        .filter(~is_blank(line))
        .withColumn("line", split_fields(line))
    )
    field_exprs = [
        f"nullif(try_element_at(line, positions[{index}]), '') AS {name}"
        for index, name in enumerate((ID, *SALE_FIELDS))
    ]
    raw_records = lookup(split_lines, layouts, ["uri"], "inner").selectExpr(
        *field_exprs, SOURCE
    )
    return Delivery(validated_files.drop("uri", "positions"), raw_records)


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """Return rejection records for the empty and hidden files under `path`, which Spark skips."""
    return _get_rejected_files(
        _validate_file_headers(
            read_first_lines(spark, [path], only_unreadable=True), path
        )
    )


def _validate_file_headers(headers: DataFrame, path: str) -> DataFrame:
    """Return one row per file with its name, validation result and required field positions."""
    names = F.col("names")
    root = Location(headers.sparkSession, path).absolute()
    positions = F.array(*(F.array_position(names, name) for name in REQUIRED_HEADERS))
    parsed_headers = headers.withColumn("names", header_names(F.col("line")))
    return parsed_headers.withColumns(validate_header(names)).select(
        _source_name(F.col("uri"), root).alias(SOURCE),
        *("uri", "accepted", "missing_columns", "repeated_columns"),
        F.coalesce("obstacle", F.when(~F.col("accepted"), "bad header")).alias(
            "reason"
        ),
        positions.cast("array<int>").alias("positions"),
    )


def _get_rejected_files(files: DataFrame) -> DataFrame:
    error_columns = ["missing_columns", "repeated_columns", "reason"]
    return files.filter("NOT accepted").select(SOURCE, *error_columns).distinct()


def _source_name(uri: Column, root: str) -> Column:
    path = _percent_decode(uri)
    relative_path = path.substr(F.lit(len(root) + 2), F.length(path))
    partition_value = F.regexp_extract(relative_path, f"(?:^|/){SOURCE}=([^/]+)/", 1)
    return (
        F.when(partition_value != "", _percent_decode(partition_value))
        .when(relative_path != "", relative_path)
        .otherwise(F.substring_index(path, "/", -1))
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs that `url_decode` would turn into spaces."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
