"""Column expression helpers used throughout the library."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def column_or_default(df: DataFrame, name: str, default: Any) -> Column:
    """Return the named column, or the literal ``default`` if it is missing from ``df``."""
    return col(name) if name in df.columns else lit(default)


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    first_case, *remaining_cases = cases
    expr = when(*first_case)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def map_lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a small mapping using a CASE WHEN expression."""
    key = column(key)
    return case_when(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )
