"""Box plot statistics and IQR outlier detection. Outliers are reported, never removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import finite_double
from faultline.functions.quoting import (
    quote_identifier,
    quote_identifiers,
    string_array_literal,
)
from faultline.operators.joins import attach_group_stats
from faultline.operators.quantiles import (
    approx_quartiles,
    exact_quartiles,
    value_counts,
)
from faultline.operators.reshape import melt

# Values within this tolerance of a fence count as inliers, so floating-point error does not create outliers.
FENCE_TOLERANCE = 1e-9


def _outlier_side(value: Column, q1: Column, q3: Column, whis: float) -> Column:
    """Return 'low' or 'high' for a value outside the IQR fences, otherwise null."""
    margin = whis * (q3 - q1)
    return F.when(value < q1 - margin - FENCE_TOLERANCE, "low").when(
        value > q3 + margin + FENCE_TOLERANCE, "high"
    )


def _with_outlier_side(
    values: DataFrame, quartiles: DataFrame, by: Sequence[str], whis: float
) -> DataFrame:
    side = _outlier_side(F.col("value"), F.col("q1"), F.col("q3"), whis)
    return attach_group_stats(
        values, quartiles, [*by, "feature"], match_null_keys=True
    ).withColumn("side", side)


def box_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], whis: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per group and feature in one table scan."""
    counts = value_counts(df, cols, by)
    inlier_sql = "if(side IS NULL, value, NULL)"
    return (
        _with_outlier_side(counts, exact_quartiles(counts, by).drop("n"), by, whis)
        .groupBy(*quote_identifiers(by), "feature")
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            F.expr(f"min(least({inlier_sql}, q1)) AS whisker_low"),
            F.expr(f"max(greatest({inlier_sql}, q3)) AS whisker_high"),
            F.expr("sum(if(side IS NULL, 0, n)) AS n_outliers"),
        )
    )


def sketched_box_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], whis: float = 1.5
) -> DataFrame:
    """Return `approx_quartiles` with an exact count of the values outside the resulting fences."""
    quartiles = approx_quartiles(df, cols, by)
    values = _with_outlier_side(
        melt(df, by, cols).filter("value IS NOT NULL"), quartiles, by, whis
    )
    stats = (
        F.max(name).alias(name)
        for name in ("n", "min_value", "q1", "median", "q3", "max_value")
    )
    return values.groupBy(*quote_identifiers(by), "feature").agg(
        *stats, F.count("side").alias("n_outliers")
    )


def find_iqr_outliers(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    id_col: str,
    whis: float = 1.5,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Return values outside their group's fences, with their ``side``. Accepts precomputed `box_stats`."""
    if quartiles is None:
        quartiles = exact_quartiles(value_counts(df, cols, by), by)
    fences = quartiles.select(*quote_identifiers(by), "feature", "q1", "q3")
    values = _with_outlier_side(melt(df, [id_col, *by], cols), fences, by, whis)
    return values.filter("side IS NOT NULL").select(
        quote_identifier(id_col), "feature", *quote_identifiers(by), "value", "side"
    )


def outlier_rates(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    unit_col: str,
    whis: float = 1.5,
) -> DataFrame:
    """Return each unit's count and rate of rows with a within-group outlier, and its most often flagged feature."""
    features = sorted(cols)
    quartiles = exact_quartiles(value_counts(df, cols, by), by)
    # Pivot to one row per group so all features can be checked without melting and regrouping the table.
    fences = quartiles.groupBy(quote_identifiers(by)).agg(
        *(
            F.array(
                *(
                    F.max(F.when(F.col("feature") == name, F.col(quartile)))
                    for name in features
                )
            ).alias(f"_{quartile}")
            for quartile in ("q1", "q3")
        )
    )
    q1, q3 = F.col("_q1"), F.col("_q3")
    flags = [
        _outlier_side(finite_double(name), q1[i], q3[i], whis).isNotNull()
        for i, name in enumerate(features)
    ]
    counts = (
        attach_group_stats(df, fences, by, match_null_keys=True)
        .select(quote_identifier(unit_col), F.array(*flags).alias("_flags"))
        .groupBy(quote_identifier(unit_col))
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(F.array_contains("_flags", True)).alias("n_flagged"),
            F.array(
                *(F.expr(f"count_if(_flags[{i}])") for i in range(len(features)))
            ).alias("_per_feature"),
        )
    )
    top_feature = string_array_literal(features)[
        F.expr("int(array_position(_per_feature, array_max(_per_feature))) - 1")
    ]
    return counts.withColumns(
        {
            "outlier_rate": F.expr("n_flagged / n_samples"),
            "top_feature": F.when(F.col("n_flagged") > 0, top_feature),
        }
    ).drop("_per_feature")
