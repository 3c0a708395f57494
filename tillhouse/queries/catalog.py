"""Registry of this package's queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    audits,
    bronze,
    corrections,
    estimates,
    exports,
    history,
    medallion,
    reports,
    silver,
    star,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(medallion, exports, bronze, silver, history, star, storage),
    *(streams, audits, corrections, reports, estimates),
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def equivalent_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
