"""Parsers for raw text that return null for invalid input, even in ANSI mode.

Spark's casts accept formats that are invalid in the exports (tabs, exponents, trailing times), so
each parser validates the format first and relies on the cast only for the range check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in strict dd-MM-yyyy format."""
    iso = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        is_full_match(text, rf"\d\d-\d\d-{_YEAR_PATTERN}"), iso.try_cast("date")
    )


def parse_month_first_date(text: Column) -> Column:
    """Parse a date in M/d/yyyy format, with one or two digits for month and day."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso = F.concat_ws("-", text.substr(-4, 4), month_and_day)
    return F.when(
        is_full_match(text, rf"\d\d?/\d\d?/{_YEAR_PATTERN}"), iso.try_cast("date")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(
        is_full_match(text, rf"{_YEAR_PATTERN}-\d\d-\d\d"), text.try_cast("date")
    )


def parse_mixed_date(text: Column) -> Column:
    """Parse a point-of-sale date as dd-MM-yyyy or M/d/yyyy, depending on its separator."""
    return F.when(text.contains("-"), parse_day_first_date(text)).otherwise(
        parse_month_first_date(text)
    )


def to_int(text: Column) -> Column:
    """Parse a plain decimal string as a 32-bit integer, truncating toward zero.

    A sign and surrounding spaces are allowed. Out-of-range values become null.
    """
    int_part = F.substring_index(text, ".", 1).try_cast("int")
    # This check runs on every number, so use possessive quantifiers to avoid backtracking.
    has_int_part = is_full_match(text, r" *+[+-]?+\d++\.?+\d*+ *+")
    return F.when(has_int_part, int_part).when(
        is_full_match(text, r" *[+-]?\.\d+ *"), 0
    )


def to_id(text: Column) -> Column:
    """Parse a 64-bit integer ID. A sign, surrounding spaces and leading zeros are allowed."""
    return F.when(is_full_match(text, r" *[+-]?\d+ *"), text.try_cast("bigint"))


def standardize_text(text: Column) -> Column:
    """Trim spaces and convert to uppercase. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(text))
