"""Data quality checks for the CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.quality.exports import (
    check_headers,
    infer_column_types,
    find_malformed_lines,
)
from tillhouse.queries import sql_parts as sql
from tillhouse.queries.dataset import (
    INCREMENT_LINES,
    INITIAL_LINES,
    read,
    write_and_read_back,
)

_FILE = ["delivery", "file_name"]
_ALL_LINES = """(SELECT 'initial' AS delivery, * FROM txn_initial_csv
    UNION ALL SELECT 'increment', * FROM txn_increment_csv)"""


def _read_all_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    initial = read(spark, data_dir, INITIAL_LINES).withColumn(
        "delivery", F.lit("initial")
    )
    increment = read(spark, data_dir, INCREMENT_LINES).withColumn(
        "delivery", F.lit("increment")
    )
    return initial.unionByName(increment)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header, reporting missing and extra columns and whether it would load.

    Returns one row per file, so a new export can be requested before the load skips an invalid one.
    """
    return check_headers(_read_all_export_lines(spark, data_dir), _FILE)


CSV_HEADER_CHECK_SQL = f"""
WITH files AS (
    SELECT delivery, file_name, max(line_text) FILTER (line_no = 1) AS line_text,
        count(*) FILTER (line_no > 1 AND {sql.IS_NONBLANK_LINE}) AS data_lines
    FROM {_ALL_LINES} GROUP BY ALL
)
SELECT delivery, file_name, names AS column_names,
    [n FOR n IN {sql.REQUIRED_COLUMNS} IF NOT list_contains(names, n)] AS missing_columns,
    [n FOR n IN names IF NOT list_contains({sql.REQUIRED_COLUMNS}, n)] AS extra_columns,
    {sql.HAS_VALID_HEADER} AS accepted, data_lines
FROM (SELECT *, if({sql.IS_NONBLANK_LINE}, {sql.HEADER_NAMES}, []) AS names FROM files)
"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines that a permissive load would silently accept.

    Returns one row per line that repeats the header or has too few or too many fields, with its
    location and text so the sender can trace it.
    """
    return write_and_read_back(
        find_malformed_lines(_read_all_export_lines(spark, data_dir), _FILE),
        "malformed_lines",
    )


CSV_MALFORMED_LINES_SQL = f"""
WITH lines AS (SELECT *, len({sql.CELLS})::INT AS fields FROM {_ALL_LINES})
SELECT delivery, file_name, l.line_no, CASE WHEN l.line_text = h.line_text THEN 'repeated_header'
        WHEN l.fields < h.fields THEN 'too_few_fields'
        WHEN l.fields > h.fields THEN 'too_many_fields' END AS problem,
    l.fields AS field_count, h.fields AS expected_fields, l.line_text
FROM (FROM lines WHERE line_no > 1 AND {sql.IS_NONBLANK_LINE}) l
JOIN (FROM lines WHERE line_no = 1) h USING (delivery, file_name)
WHERE problem IS NOT NULL
"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each file in the initial export to expose type mismatches across files.

    Returns one row per file and column, inferred from all values. A single invalid value makes a
    column a string, which is why the load reads strings and defers casting to the cleaning step.
    """
    return infer_column_types(read(spark, data_dir, INITIAL_LINES), ["file_name"])


CSV_SCHEMA_INFERENCE_SQL = rf"""
WITH header AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM (SELECT *, {sql.HEADER_NAMES} AS names FROM txn_initial_csv)
    WHERE line_no = 1 AND {sql.IS_NONBLANK_LINE}
), fields AS (
    SELECT file_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS v
    FROM (SELECT *, {sql.CELLS} AS cells FROM txn_initial_csv)
    WHERE line_no > 1 AND {sql.IS_NONBLANK_LINE}
), filled AS (
    SELECT *, regexp_full_match(v, '[+-]?\d+') AS whole FROM fields WHERE v <> ''
)
SELECT file_name, column_no, column_name, CASE WHEN count(v) = 0 THEN 'string'
        WHEN bool_and(whole AND try_cast(v AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(whole AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN'))
            THEN 'double'
        WHEN bool_and({sql.parse_iso_date("v")} IS NOT NULL) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(v) AS filled_values
FROM header LEFT JOIN filled USING (file_name, column_no) GROUP BY 1, 2, 3
"""
