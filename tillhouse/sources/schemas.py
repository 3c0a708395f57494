"""Validate incoming schemas against existing ones. Nullability is ignored."""

from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when schemas do not match. `problems` maps each offending column to its error."""

    def __init__(self, problems: dict[str, str]):
        details = "; ".join(f"{name} {problem}" for name, problem in problems.items())
        super().__init__(f"Columns do not fit: {details}")
        self.problems = problems


def check_same_columns(existing: StructType, incoming: StructType) -> None:
    """Raise `SchemaMismatch` unless column names and types match, ignoring order."""
    missing = {
        name: "is missing" for name in existing.names if name not in incoming.names
    }
    extra = {
        name: "is not in the table"
        for name in incoming.names
        if name not in existing.names
    }
    _raise_on_mismatch(missing | extra | _find_type_conflicts(existing, incoming))


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the existing columns followed by new ones. Raise `SchemaMismatch` on type conflicts."""
    _raise_on_mismatch(_find_type_conflicts(existing, incoming))
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )


def _find_type_conflicts(existing: StructType, incoming: StructType) -> dict[str, str]:
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    incoming_types = {field.name: field.dataType.simpleString() for field in incoming}
    return {
        name: f"is {incoming_types[name]}, not {existing_types[name]}"
        for name in existing_types
        if name in incoming_types and incoming_types[name] != existing_types[name]
    }


def _raise_on_mismatch(problems: dict[str, str]) -> None:
    if problems:
        raise SchemaMismatch(problems)
