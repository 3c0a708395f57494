"""Multi-column predicates and conditional labeling expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Check whether all named columns are non-null."""
    return all_of(F.isnotnull(name) for name in names)


def differs(old: Column, new: Column, *, null_safe: bool = True) -> Column:
    """Check whether two values differ. The result is never null.

    With `null_safe`, null differs from any non-null value. Otherwise, comparisons with null
    return false.
    """
    return ~old.eqNullSafe(new) if null_safe else (old != new).eqNullSafe(True)


def any_field_changed(
    old: Column, new: Column, fields: Iterable[str], *, null_safe: bool
) -> Column:
    """Check whether two structs differ in any of `fields`. The result is never null."""
    return any_of(differs(old[name], new[name], null_safe=null_safe) for name in fields)


def changed_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return the names of `fields` that differ between two structs, using null-safe equality."""
    return matching_labels({name: differs(old[name], new[name]) for name in fields})


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `default` if none match."""
    (label, cond), *remaining = conditions.items()
    case_expr = F.when(cond, label)
    for label, cond in remaining:
        case_expr = case_expr.when(cond, label)
    return case_expr.otherwise(default)


def bucketize(value: Column, lower_bounds: Mapping[str, float], default: str) -> Column:
    """Return the label with the highest lower bound at or below `value`, or `default` if none."""
    sorted_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_matching_label(
        {label: value >= lower_bounds[label] for label in sorted_labels}, default
    )
