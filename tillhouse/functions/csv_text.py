"""Expressions that inspect raw CSV lines for details a CSV reader does not expose."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a double-quoted string. An unterminated quote extends to the end of the line.
_QUOTED_PATTERN = r'"[^"]*+(?:"|\z)'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside double quotes."""
    stripped = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_PATTERN, "")
    ).otherwise(line)
    return F.size(F.split(stripped, ","))


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, preserving whitespace and empty fields."""
    field_pattern = rf',((?:{_QUOTED_PATTERN}|[^",]++)*+)'
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field_pattern))
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def header_names(line: Column) -> Column:
    """Return the column names in a header line, or an empty array if it is null or blank.

    Names are stripped and lowercased, and each space or slash becomes an underscore.
    """
    names = F.transform(split_fields(line), _normalize_column_name)
    return F.when(~is_blank(line), names).otherwise(F.array().cast("array<string>"))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _normalize_column_name(field: Column) -> Column:
    return F.translate(
        F.lower(F.regexp_replace(field, r"(?U)\A\s+|\s+\z", "")), " /", "__"
    )
