"""Shared helpers for building column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, when

ColumnOrName = Column | str
Key = str | Sequence[str]


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def names(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Build a select list with each column aliased to its key."""
    return [column(value).alias(name) for name, value in columns.items()]


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def translate(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the value in ``mapping``, returning null if it is missing."""
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))[
        column(value)
    ]


def null_safe_isin(value: ColumnOrName, choices: Sequence) -> Column:
    """Like ``isin``, but return false for null so the result can be safely negated."""
    return column(value).isin(*choices).eqNullSafe(True)
