"""Profile the feature table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.correlation import correlation_matrix
from faultline.operators.histograms import histogram
from faultline.operators.outliers import box_stats, find_iqr_outliers
from faultline.operators.reshape import melt
from faultline.sources.storage import materialize
from faultline.sources.tables import write_tables
from faultline.vehicles import FEATURES, LABEL

# Interpolating between opposite values may not give exactly zero because of floating-point error.
_ZERO_TOLERANCE = 1e-9


def write_profile(
    features: DataFrame, id_col: str, output_uri: str
) -> dict[str, DataFrame]:
    """Write correlations, histograms, box plot statistics and outliers for a materialized feature table."""
    box_stats_df = materialize(box_stats(features, FEATURES, [LABEL]))
    return write_tables(
        output_uri,
        correlations=correlation_matrix(features, FEATURES),
        histograms=histogram(features, FEATURES),
        box_stats=box_stats_df,
        outliers=find_iqr_outliers(
            features, FEATURES, [LABEL], id_col, quartiles=box_stats_df
        ),
    )


def summarise_profile(
    features: DataFrame, profile: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarise a saved profile per feature: range, modal bin, maximum absolute correlation and outlier count."""
    ranges = (
        melt(features, [], FEATURES)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min(F.abs("value")).alias("smallest"),
        )
    )
    stats = ranges
    for profile_df in (
        profile["histograms"].selectExpr("feature", "bin", "n AS in_bin"),
        profile["correlations"].selectExpr(
            "feature_x AS feature", "if(feature_x = feature_y, NULL, r) AS r"
        ),
        profile["box_stats"].select("feature", "n_outliers"),
    ):
        stats = stats.unionByName(profile_df, allowMissingColumns=True)
    return stats.groupBy("feature").agg(
        F.expr("coalesce(max(n), 0) AS n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.expr(
            "-max(named_struct('n', in_bin, 'earliness', -bin)).earliness AS mode_bin"
        ),
        F.max("in_bin").alias("mode_count"),
        F.max(F.abs("r")).alias("max_abs_r"),
        F.expr("coalesce(sum(n_outliers), 0) AS n_outliers"),
        F.coalesce(F.min("smallest") > _ZERO_TOLERANCE, F.lit(True)).alias(
            "all_nonzero"
        ),
    )
