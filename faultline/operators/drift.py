"""Measure feature drift between a model's training samples and its prediction requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.ordering import with_running_totals
from faultline.operators.quantiles import quantile
from faultline.operators.reshape import melt, fill_missing_names
from faultline.operators.scaling import iqr_scale
from faultline.sources.storage import materialize


def compute_feature_drift(
    samples: DataFrame, requests: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Compute exact per-feature drift metrics for the requests relative to the training samples.

    ``median_shift`` is in units of the samples' interquartile range, ``outside_share`` is the fraction of requests
    outside the samples' min-max range, and ``max_cdf_gap`` is the two-sample Kolmogorov-Smirnov statistic.
    """
    combined = (
        melt(samples, [], cols)
        .selectExpr("*", "1L AS old", "0L AS new")
        .union(melt(requests, [], cols).selectExpr("*", "0L", "1L"))
        .filter("value IS NOT NULL")
    )
    counts = materialize(
        combined.groupBy("feature", "value").agg(
            F.sum("old").alias("old"), F.sum("new").alias("new")
        )
    )
    sample_median = quantile(0.5, "old")
    request_median = quantile(0.5, "new")
    sample_scale = iqr_scale(quantile(0.25, "old"), quantile(0.75, "old"))
    out_of_range_sql = "sum(if(old = 0 AND old_before IN (0, old_total), new, 0))"
    cdf_gap_sql = "try_divide(old_before + old, old_total) - try_divide(new_before + new, new_total)"
    drift = (
        with_running_totals(
            counts, ["old", "new"], order_by=["value"], partition_by=["feature"]
        )
        .groupBy("feature")
        .agg(
            F.sum("old").alias("n_samples"),
            F.sum("new").alias("n_requests"),
            sample_median.alias("sample_median"),
            request_median.alias("request_median"),
            ((request_median - sample_median) / sample_scale).alias("median_shift"),
            F.expr(
                f"if(sum(old) > 0, try_divide({out_of_range_sql}, sum(new)), NULL) AS outside_share"
            ),
            F.expr(f"max(abs({cdf_gap_sql})) AS max_cdf_gap"),
        )
    )
    return fill_missing_names(drift, "feature", cols)
