"""Exact means of parsed numbers.

A floating-point sum depends on row order, which flips roundings such as that of (10.1 + 10.2) / 2. Whole
units and millionths are therefore summed apart as integers: exact, mergeable, and much faster than decimals.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.quoting import quote_identifier, quote_identifiers


class MeanPolicy(Enum):
    """The precision a mean is reported at. Halves go away from zero and truncation goes toward it."""

    UNROUNDED = "({units} * 1e6 + {millionths}) / ({count} * 1e6)"
    ONE_DECIMAL = "round({mean_millionths}, -5) / 1e6"
    TWO_DECIMALS = "round({mean_millionths}, -4) / 1e6"
    TRUNCATED = "int({mean_millionths} div 1000000)"
    TWO_DECIMALS_THEN_TRUNCATED = "int(round({mean_millionths}, -4) div 1000000)"

    @property
    def sql_type(self) -> str:
        """The type of the mean."""
        return (
            "int"
            if self in (MeanPolicy.TRUNCATED, MeanPolicy.TWO_DECIMALS_THEN_TRUNCATED)
            else "double"
        )


def total_column_names(name: str) -> tuple[str, str, str]:
    """The columns that hold a measure's summed units, summed millionths and count."""
    return f"units_{name}", f"millionths_{name}", f"count_{name}"


def total_aggregates(name: str) -> list[Column]:
    """Aggregates for the three totals. Totals of small groups add up to those of a larger one."""
    value = quote_identifier(name)
    units, millionths, count = quote_identifiers(total_column_names(name))
    scaled = f"bigint(rint({value} * 1e6))"
    return [
        F.expr(f"sum({scaled} div 1000000) AS {units}"),
        F.expr(f"sum(mod({scaled}, 1000000)) AS {millionths}"),
        F.expr(f"count({value}) AS {count}"),
    ]


def mean_from_totals(name: str, policy: MeanPolicy) -> Column:
    """The measure's mean from its three totals; null for a group without values."""
    units, millionths, count = quote_identifiers(total_column_names(name))
    mean_millionths = f"""CASE WHEN abs({units}) < 4000000000000
        THEN ({units} * 1000000 + {millionths}) div {count}
        ELSE (cast({units} AS decimal(19, 0)) * 1000000 + {millionths}) div {count} END"""
    mean = policy.value.format(
        units=units, millionths=millionths, count=count, mean_millionths=mean_millionths
    )
    return F.expr(f"CASE WHEN {count} > 0 THEN {mean} END")
