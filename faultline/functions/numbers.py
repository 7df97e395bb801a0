"""Parse numeric values from logger text and check for missing or non-finite values.

Parsed values have at most six decimal places and an absolute value below 1e9. Each is therefore an integer
multiple of 1e-6 that maps to a unique double, which makes exact means and comparisons cheap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.quoting import quote_identifier

# An ASCII decimal number with optional sign, decimal point, exponent and surrounding spaces.
_ANY_NUMBER = r"r'^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z'"
# Fast path for the common format, which needs neither rounding nor a range check.
_PLAIN_NUMBER = r"r'^-?+\d{1,9}+(?:\.\d{1,6}+)?+\z'"


def _fallback_parse_sql(text: str) -> str:
    # Detect tiny values as doubles first: rescaling '1e-999999999' as a decimal would hang.
    return f"""CASE WHEN {text} RLIKE {_ANY_NUMBER} THEN
        if(abs(double({text})) < 1e-7, 0D, double(try_cast({text} AS decimal(15, 6)))) END"""


def parsed_numbers(names: Sequence[str]) -> Column:
    """Parse text columns into an array of doubles rounded to six decimals (HALF_UP), with null for invalid values.

    All columns share one lambda. Repeating it per column generates a method too large to compile efficiently.
    """
    parse_sql = f"if(text RLIKE {_PLAIN_NUMBER}, double(text) + 0D, {_fallback_parse_sql('text')})"
    return F.expr(f"transform({_string_array_sql(names)}, text -> {parse_sql})")


def is_numeric(name: str) -> Column:
    """Check whether `parsed_numbers` would return a value. Never null, and cheaper than parsing."""
    text = quote_identifier(name)
    return F.expr(
        f"if({text} RLIKE {_PLAIN_NUMBER}, true, {_fallback_parse_sql(text)} IS NOT NULL)"
    )


def parse_unrounded_numbers(names: Sequence[str], limit: float = 1e15) -> Column:
    """Parse text columns into an array of unrounded doubles, with null if invalid or ``abs(value) >= limit``."""
    numbers = f"transform({_string_array_sql(names)}, text -> CASE WHEN text RLIKE {_ANY_NUMBER} THEN double(text) END)"
    return F.expr(
        f"transform({numbers}, number -> CASE WHEN abs(number) < {limit:e} THEN number END)"
    )


def _string_array_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(f'string({quote_identifier(name)})' for name in names)})"


def _is_finite(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quote_identifier(name)})) < double('inf')"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"CASE WHEN {_is_finite(name)} THEN {quote_identifier(name)} END")


def finite_double(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"CASE WHEN {_is_finite(name)} THEN double({quote_identifier(name)}) END"
    )


def all_finite(names: Sequence[str]) -> Column:
    """Check whether all the given columns are finite. Never null."""
    return F.expr(f"coalesce({' AND '.join(map(_is_finite, names))}, false)")


def all_elements_finite(vector: Column) -> Column:
    """Return true if every array element is finite, and false or null otherwise."""
    return F.forall(vector, lambda element: F.abs(element) < math.inf)


def midpoint(first: str, second: str) -> Column:
    """Average two parsed columns, summing in integer millionths so that equal means yield identical doubles."""
    return F.expr(
        f"(rint({quote_identifier(first)} * 1e6) + rint({quote_identifier(second)} * 1e6)) / 2e6"
    )
