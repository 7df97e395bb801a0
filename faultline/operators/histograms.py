"""Equal-width histograms and fitted normal density curves.

A feature's range runs from its minimum to its maximum. For a constant feature it is widened by 0.5 on each side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.reshape import melt

# Ensures that a value on an interior bin edge falls in the upper bin despite floating-point error.
_EDGE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-300


@dataclass(frozen=True)
class _BinGrid:
    """A grid of equal-width bins from ``low`` to ``high``, padded on each side by the fraction ``pad`` of the range."""

    bins: int
    pad: float = 0.0

    @property
    def _inner_bins(self) -> float:
        return float(self.bins / (1 + 2 * Fraction(str(self.pad))))

    @property
    def _margin_bins(self) -> float:
        return (self.bins - self._inner_bins) / 2

    def edge(self, index: Column) -> Column:
        return (
            F.col("low")
            + (index - self._margin_bins) * F.expr("high - low") / self._inner_bins
        )

    def bin_of(self, value: Column) -> Column:
        bin_offset = (
            F.try_divide(
                self._inner_bins * (value - F.col("low")), F.expr("high - low")
            )
            + _EDGE_TOLERANCE
        )
        return F.least(
            F.floor(bin_offset + self._margin_bins), F.lit(self.bins - 1)
        ).cast("int")


def _finite_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return melt(df, [], cols).filter("value IS NOT NULL")


def _compute_feature_stats(values: DataFrame) -> DataFrame:
    """Compute each feature's range (``low``, ``high``), ``mean`` and population ``stddev``."""
    is_constant = "min(value) = max(value)"
    return values.groupBy("feature").agg(
        F.expr(f"min(value) - if({is_constant}, 0.5D, 0D) AS low"),
        F.expr(f"max(value) + if({is_constant}, 0.5D, 0D) AS high"),
        F.expr("avg(value) AS mean"),
        F.expr(f"if({is_constant}, 0D, stddev_pop(value)) AS stddev"),
    )


def _compute_bin_counts(
    df: DataFrame, cols: Sequence[str], grid: _BinGrid, stat_cols: Sequence[str] = ()
) -> DataFrame:
    """Count values per feature and bin, including empty bins. The broadcast table has one row per feature."""
    values = _finite_values(df, cols)
    stat_aggs = [F.max(name).alias(name) for name in ("low", "high", *stat_cols)]
    bin_counts = (
        values.join(F.broadcast(_compute_feature_stats(values)), "feature")
        .groupBy("feature", grid.bin_of(F.col("value")).alias("bin"))
        .agg(F.count("*").alias("n"), *stat_aggs)
        .groupBy("feature")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin, n))) AS counts"),
            *stat_aggs,
        )
    )
    index = F.col("bin")
    return bin_counts.withColumn(
        "bin", F.expr(f"explode(sequence(0, {grid.bins - 1}))")
    ).select(
        "feature",
        "bin",
        grid.edge(index).alias("lo"),
        grid.edge(index + 1).alias("hi"),
        F.expr("coalesce(try_element_at(counts, bin), 0) AS n"),
        *stat_cols,
    )


def _normal_density(x: Column) -> Column:
    """Return the normal density at ``x`` for the row's ``mean`` and ``stddev``, or null for a constant feature."""
    z = F.try_divide(x - F.col("mean"), "stddev")
    density = F.try_divide(F.exp(-z * z / 2), F.expr("stddev * sqrt(2 * pi())"))
    return F.when(density < _MIN_DENSITY, 0.0).otherwise(density)


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 24) -> DataFrame:
    """Return ``feature``, ``bin``, ``lo``, ``hi`` and ``n`` over each feature's range. The last bin includes ``hi``."""
    return _compute_bin_counts(df, cols, _BinGrid(bins))


def padded_histogram(
    df: DataFrame, cols: Sequence[str], pad: float = 0.2, edges: int = 50
) -> DataFrame:
    """Compute a histogram of ``edges - 1`` bins, widening the range by ``pad`` on each side to fit a curve's tails."""
    return _compute_bin_counts(df, cols, _BinGrid(edges - 1, pad))


def normal_fit(
    df: DataFrame, cols: Sequence[str], pad: float = 0.2, edges: int = 50
) -> DataFrame:
    """Evaluate each feature's fitted normal density at the bin edges of its `padded_histogram`."""
    x = _BinGrid(edges - 1, pad).edge(F.col("edge"))
    return (
        _compute_feature_stats(_finite_values(df, cols))
        .withColumn("edge", F.expr(f"explode(sequence(0, {edges - 1}))"))
        .select("feature", "edge", x.alias("x"), "mean", "stddev")
        .withColumn("density", _normal_density(F.col("x")))
    )


def compare_distributions(
    before: DataFrame,
    after: DataFrame,
    cols: Sequence[str],
    pad: float = 0.2,
    edges: int = 50,
) -> DataFrame:
    """Return padded histograms for two versions of a table, by ``stage``, with the normal density at both bin edges."""
    grid = _BinGrid(edges - 1, pad)
    stat_cols = ["mean", "stddev"]
    before_hist, after_hist = (
        _compute_bin_counts(df, cols, grid, stat_cols).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, df in (("before", before), ("after", after))
    )
    densities = {
        f"density_{edge}": _normal_density(F.col(edge)) for edge in ("lo", "hi")
    }
    return before_hist.unionByName(after_hist).withColumns(densities).drop(*stat_cols)
