"""Aggregate expressions. Sums return 0 instead of null for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_of(value: Column | str) -> Column:
    """Sum `value`, defaulting to 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, name: str) -> Column:
    """Sum column `name` over the rows that match `condition`."""
    return sum_of(F.when(condition, F.col(name)))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and preserve its name, for rolling up partial aggregates."""
    return [sum_of(name).alias(name) for name in names]


def unique_value_or_null(value: Column | str) -> Column:
    """Return the group's distinct non-null value if there is exactly one, otherwise null."""
    return F.when(F.min(value) == F.max(value), F.min(value))
