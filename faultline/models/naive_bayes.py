"""Gaussian naive Bayes. Fitting is one aggregation and scoring is a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from faultline.functions.matrices import double_array
from faultline.functions.numbers import all_elements_finite
from faultline.functions.quoting import (
    double_literal,
    quote_identifier,
    quote_identifiers,
    string_array_literal,
)
from faultline.models.base import ProbabilisticClassifier
from faultline.models.training import TrainingSet
from faultline.operators.scaling import RobustScaler

# Fraction of the largest overall feature variance added to every variance to keep it non-zero.
VARIANCE_SMOOTHING = 1e-9


def class_moments(melted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and population ``variance`` per key and feature of a melted table or stream."""
    is_constant = "min(value) = max(value)"
    return melted_df.groupBy(*quote_identifiers(keys), "feature").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"if({is_constant}, min(value), avg(value)) AS mean"),
        F.expr(f"if({is_constant}, 0D, var_pop(value)) AS variance"),
    )


def pool_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``pooled_rows``, ``pooled_mean`` and ``pooled_variance``: the combined moments for each key."""
    window = Window.partitionBy(*quote_identifiers(keys))
    n, mean = F.col("n_rows"), F.col("mean")
    total = F.sum(n).over(window)
    min_mean = F.min(mean).over(window)
    pooled_mean = F.when(min_mean == F.max(mean).over(window), min_mean).otherwise(
        F.sum(n * mean).over(window) / total
    )
    sum_of_squares = F.expr("n_rows * (variance + pow(mean - pooled_mean, 2))")
    pooled_df = moments.withColumns({"pooled_rows": total, "pooled_mean": pooled_mean})
    return pooled_df.withColumn(
        "pooled_variance", F.sum(sum_of_squares).over(window) / F.col("pooled_rows")
    )


def smoothed_parameters(
    moments: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute priors and smoothed variances from `class_moments` output (one row per class and feature)."""
    max_variance = F.max("pooled_variance").over(
        Window.partitionBy(*quote_identifiers(group_cols))
    )
    epsilon = VARIANCE_SMOOTHING * F.when(max_variance > 0, max_variance).otherwise(1.0)
    return pool_moments(moments, [*group_cols, "feature"]).select(
        *quote_identifiers(group_cols),
        quote_identifier(label_col),
        "feature",
        "n_rows",
        F.expr("n_rows / pooled_rows AS prior"),
        "mean",
        (F.col("variance") + epsilon).alias("variance"),
    )


def parameter_table(train: TrainingSet, label_col: str = "code") -> DataFrame:
    """Return the class size, prior, and scaled mean and variance for each class and feature."""
    melted_df = train.points().select(
        "label", F.posexplode_outer("point").alias("feature", "value")
    )
    return smoothed_parameters(class_moments(melted_df, ["label"]), "label").select(
        string_array_literal(train.classes)[F.col("label")].alias(label_col),
        string_array_literal(train.features)[F.col("feature")].alias("feature"),
        "n_rows",
        "prior",
        "mean",
        "variance",
    )


def gaussian_nb(train: TrainingSet) -> NaiveBayesModel:
    """Fit Gaussian naive Bayes with the empirical class frequencies as priors."""
    return NaiveBayesModel.from_rows(parameter_table(train).collect(), train.scaler)


class NaiveBayesModel(ProbabilisticClassifier):
    """Outputs the class with the highest posterior and its ``probability``. Ties go to the lowest class index."""

    kind = "naive_bayes"
    stored = ("priors", "means", "variances")

    def __init__(
        self,
        scaler: RobustScaler,
        classes: Sequence[str],
        priors: list[float],
        means: list[list[float]],
        variances: list[list[float]],
    ) -> None:
        super().__init__(scaler, classes)
        self.priors = priors
        self.means = means
        self.variances = variances

    @classmethod
    def from_rows(
        cls,
        parameter_rows: Iterable[Row],
        scaler: RobustScaler,
        label_col: str = "code",
    ) -> NaiveBayesModel:
        """Build the model from the rows of a `parameter_table`."""
        rows_by_key = {(row[label_col], row.feature): row for row in parameter_rows}
        classes = sorted({code for code, _ in rows_by_key})
        priors, means, variances = (
            [
                [rows_by_key[code, name][field] for name in scaler.features]
                for code in classes
            ]
            for field in ("prior", "mean", "variance")
        )
        return cls(
            scaler,
            classes,
            [prior_per_feature[0] for prior_per_feature in priors],
            means,
            variances,
        )

    def _with_odds(self, df: DataFrame) -> DataFrame:
        scaled_features = {
            f"_x{index}": value for index, value in enumerate(self.scaler.columns())
        }
        # The lambda in this predicate also makes Spark codegen compile each class's score as a separate small method.
        is_complete = all_elements_finite(double_array(self.features))
        scores = F.when(
            is_complete,
            F.array(*map(_log_score, self.priors, self.means, self.variances)),
        )
        scored = df.withColumns(scaled_features).withColumn("_scores", scores)
        shifted_exp_sql = "(score, best) -> if(score = best, 1D, exp(score - best))"
        max_scores_sql = "array_repeat(array_max(_scores), size(_scores))"
        return scored.withColumn(
            "_odds", F.expr(f"zip_with(_scores, {max_scores_sql}, {shifted_exp_sql})")
        )


def _log_score(
    prior: float, means: Sequence[float], variances: Sequence[float]
) -> Column:
    """Return a class's joint log-likelihood: its log prior plus the Gaussian log densities of the scaled features."""
    constant = math.log(prior) - 0.5 * sum(
        math.log(2 * math.pi * variance) for variance in variances
    )
    terms = (
        f"pow(_x{index} - {double_literal(mean)}, 2) * {double_literal(0.5 / variance)}"
        for index, (mean, variance) in enumerate(zip(means, variances))
    )
    return F.expr(f"{double_literal(constant)} - ({' + '.join(terms)})")
