"""Robust scaling: centring on the median and dividing by the interquartile range.

MLlib's RobustScaler neither interpolates its quartiles nor computes them exactly at scale.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faultline.functions.quoting import double_literal, quote_identifier
from faultline.operators.quantiles import (
    approx_quartiles,
    exact_quartiles,
    value_counts,
)
from faultline.operators.reshape import fill_missing_names


def iqr_scale(q1: Column, q3: Column) -> Column:
    """Return the interquartile range, or 1 if it is zero."""
    return F.when(q3 == q1, 1.0).otherwise(q3 - q1)


def with_scale(quartiles: DataFrame) -> DataFrame:
    """Add ``scale`` to a table of quartiles."""
    return quartiles.withColumn("scale", iqr_scale(F.col("q1"), F.col("q3")))


def fit_robust_scaler(
    train_df: DataFrame, cols: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Compute ``n``, ``q1``, ``median``, ``q3`` and ``scale`` per ``feature``. Statistics are null if ``n`` is 0."""
    quartiles = (
        approx_quartiles(train_df, cols)
        if approximate
        else exact_quartiles(value_counts(train_df, cols))
    )
    return fill_missing_names(
        with_scale(quartiles.drop("min_value", "max_value")), "feature", cols
    )


def robust_scale(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Scale the features listed in ``stats``, a `fit_robust_scaler` result that may be loaded from storage."""
    rows = stats.collect()
    return RobustScaler.from_rows(rows, [row.feature for row in rows]).transform(df)


@dataclass(frozen=True)
class RobustScaler:
    """A scaler that embeds fitted statistics as literals, so it needs no join and supports streaming."""

    features: Sequence[str]
    medians: Sequence[float | None]
    scales: Sequence[float | None]

    @classmethod
    def from_rows(cls, stats: Iterable[Row], features: Sequence[str]) -> RobustScaler:
        """Build the scaler from at most one row of statistics per feature."""
        stats_by_feature = {row.feature: (row.median, row.scale) for row in stats}
        medians, scales = zip(
            *(stats_by_feature.get(name, (None, None)) for name in features)
        )
        return cls(list(features), list(medians), list(scales))

    def columns(self) -> list[Column]:
        """Return the scaled feature expressions in order. Features with no training values are null."""
        return [
            F.expr(
                "double(NULL)"
                if median is None
                else f"({quote_identifier(name)} - {double_literal(median)}) / {double_literal(scale)}"
            )
            for name, median, scale in zip(self.features, self.medians, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features with their scaled values."""
        return df.withColumns(dict(zip(self.features, self.columns())))
