"""SQL identifier and literal helpers. Logger headers contain spaces, dots and parentheses, so all names are quoted."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names as SQL identifiers for use in ``select`` or ``groupBy``."""
    return [quote_identifier(name) for name in names]


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quote_identifier(name))


def double_literal(value: float) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")
