"""Scalable exact quantiles.

Spark's exact ``percentile`` collects a group's distinct values in one task. This module counts values map-side,
ranks them with `with_running_totals`, and selects the target ranks with a regular aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import finite_double
from faultline.functions.quoting import quote_identifiers
from faultline.operators.ordering import with_running_totals
from faultline.operators.reshape import aggregate_columns, melt
from faultline.sources.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SKETCH_RANK_ERROR = 0.0005


def value_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return a materialized table with the count ``n`` of each finite ``value`` per group and ``feature``."""
    values = melt(df, by, cols).filter("value IS NOT NULL")
    return materialize(
        values.groupBy(*quote_identifiers(by), "feature", "value").agg(
            F.count("*").alias("n")
        )
    )


def quantile(probability: float, weight_col: str = "n") -> Column:
    """Aggregate ranked value counts to the linearly interpolated value at position ``probability * (n - 1)``."""
    position = f"{probability}D * ({weight_col}_total - 1)"
    lower = f"max(if({weight_col} > 0 AND {weight_col}_before <= floor({position}), value, NULL))"
    upper = f"max(if({weight_col} > 0 AND {weight_col}_before <= ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def exact_quartiles(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``q1``, ``median`` and ``q3`` per group and feature from `value_counts` output."""
    keys = [*by, "feature"]
    ranked = with_running_totals(counts, ["n"], order_by=["value"], partition_by=keys)
    quartile_cols = (
        quantile(probability).alias(name) for name, probability in QUARTILES.items()
    )
    return ranked.groupBy(quote_identifiers(keys)).agg(
        F.sum("n").alias("n"), *quartile_cols
    )


def approx_quartiles(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate quartiles within `SKETCH_RANK_ERROR` in rank, with exact ``n``, min and max, in a single pass."""
    probabilities = list(QUARTILES.values())

    def build_aggs(name: str) -> dict[str, Column]:
        value = finite_double(name)
        quartiles = F.percentile_approx(
            value, probabilities, int(1 / SKETCH_RANK_ERROR)
        )
        return {
            "n": F.count(value),
            "min_value": F.min(value),
            "quartiles": quartiles,
            "max_value": F.max(value),
        }

    quartile_cols = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    stats = aggregate_columns(df, cols, build_aggs, "feature", by).filter("n > 0")
    return stats.select(
        *quote_identifiers(by), "feature", "n", "min_value", *quartile_cols, "max_value"
    )
