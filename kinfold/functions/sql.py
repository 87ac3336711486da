"""Helpers for safely rendering Python values as SQL."""

from collections.abc import Iterable, Mapping
from datetime import datetime

type Value = str | bool | int | float | datetime | None

# Spark expands ``${name}`` even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Value) -> str:
    """Render a value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
        case float():
            return f"{value!r}D"
        case _:
            return str(value)


def literal_list(values: Iterable[Value]) -> str:
    """Render values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def case_when(branches: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression from SQL conditions mapped to SQL results, evaluated in order."""
    clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {clauses} ELSE {default} END" if branches else default


def map_column_values(
    column: str, mapping: Mapping[Value, Value], default: Value = None
) -> str:
    """Map column values through a small constant lookup, avoiding a join."""
    branches = {
        f"{column} = {literal(key)}": literal(value) for key, value in mapping.items()
    }
    return case_when(branches, literal(default))


def total(terms: Iterable[str]) -> str:
    """Sum the given expressions, defaulting to zero if there are none."""
    return f"({' + '.join(terms) or '0L'})"
