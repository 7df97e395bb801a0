"""Pearson correlation between columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.numbers import finite_double
from faultline.functions.quoting import string_array_literal


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for each (``feature_x``, ``feature_y``) pair, using pairwise-complete rows.

    ``r`` is null where either column is constant over those rows. A single map-side aggregation groups by
    upper-triangle cell, so each task shuffles one row per cell. This is several times faster than one very
    wide aggregate, whose generated code is too large to compile efficiently.
    """
    n_cols = len(cols)
    upper_cells = [
        row * n_cols + col for row in range(n_cols) for col in range(row, n_cols)
    ]
    vectors = df.select(F.array(*map(finite_double, cols)).alias("vector"))
    # A null row does not affect the aggregates, but keeps every cell in the result when the input is empty.
    null_row = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "cast(NULL AS array<double>) AS vector"
    )
    not_null_filter = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({axis}) {not_null_filter} < max({axis}) {not_null_filter}"
        for axis in "xy"
    )
    pearson = "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))"
    cells = (
        vectors.union(null_row)
        .selectExpr(
            "vector", f"explode(array({', '.join(map(str, upper_cells))})) AS cell"
        )
        .selectExpr(
            "cell",
            f"vector[int(cell div {n_cols})] AS x",
            f"vector[mod(cell, {n_cols})] AS y",
        )
        .groupBy("cell")
        .agg(
            F.expr("count(x, y) AS n"),
            F.expr(f"if({has_variance}, {pearson}, NULL) AS r"),
        )
        .selectExpr(
            f"int(cell div {n_cols}) AS i", f"mod(cell, {n_cols}) AS j", "n", "r"
        )
    )
    names = string_array_literal(cols)
    x_index = F.col("mirror")
    return cells.withColumn(
        "mirror", F.expr("explode(array_distinct(array(i, j)))")
    ).select(
        names[x_index].alias("feature_x"),
        names[F.expr("i + j") - x_index].alias("feature_y"),
        "n",
        F.expr("if(i = j OR abs(r) > 1, sign(r), r) AS r"),
    )
