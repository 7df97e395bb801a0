"""Group k-fold cross-validation for naive Bayes, for example grouped by vehicle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.hashing import seeded_bucket
from faultline.functions.numbers import all_finite
from faultline.functions.quoting import column, quote_identifiers
from faultline.models.base import PREDICTION
from faultline.models.naive_bayes import (
    NaiveBayesModel,
    class_moments,
    pool_moments,
    smoothed_parameters,
)
from faultline.operators.columns import all_not_null
from faultline.operators.quantiles import exact_quartiles, value_counts
from faultline.operators.reshape import melt
from faultline.operators.scaling import RobustScaler, with_scale
from faultline.operators.splitting import SEED
from faultline.sources.storage import materialize


def cross_validate_by_group(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    group_col: str,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return each held-out fold's accuracy, using a scaler and naive Bayes model fitted on the other folds."""
    valid_df = materialize(
        df.filter(all_finite(features) & all_not_null([label_col, group_col])).select(
            seeded_bucket(group_col, seed, n_folds).alias("fold"),
            column(group_col).alias("member"),
            column(label_col).alias("code"),
            *quote_identifiers(features),
        )
    )
    models = _fit_all_folds(valid_df, features, n_folds)
    scored = reduce(
        DataFrame.union,
        (
            m.transform(valid_df.filter(f"fold = {fold}"))
            for fold, m in enumerate(models)
        ),
    )
    group_counts = scored.groupBy("fold", "member").agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("code") == F.col(PREDICTION)).alias("n_correct"),
    )
    all_folds = df.sparkSession.range(0, n_folds, 1, 1).selectExpr(
        "int(id) AS fold", "0L AS n_test", "0L AS n_correct"
    )
    return (
        group_counts.unionByName(all_folds, allowMissingColumns=True)
        .groupBy("fold")
        .agg(
            (F.lit(valid_df.count()) - F.sum("n_test")).alias("n_train"),
            F.sum("n_test").alias("n_test"),
            F.count("member").alias("n_test_groups"),
            F.sum("n_correct").alias("n_correct"),
        )
        .withColumn(
            "accuracy", F.expr("if(n_train > 0, try_divide(n_correct, n_test), NULL)")
        )
    )


def _fit_all_folds(
    df: DataFrame, features: Sequence[str], n_folds: int
) -> list[NaiveBayesModel]:
    """Aggregate each fold once, then fit each fold's model by pooling the other folds' statistics."""
    other_folds = F.expr(f"explode(array_remove(sequence(0, {n_folds - 1}), fold))")
    counts = value_counts(df, features, ["fold"]).withColumn("fold", other_folds)
    counts = materialize(
        counts.groupBy("fold", "feature", "value").agg(F.sum("n").alias("n"))
    )
    scaler_stats = materialize(with_scale(exact_quartiles(counts, ["fold"])))

    keys = ["fold", "code", "feature"]
    moments = class_moments(
        melt(df, ["fold", "code"], features), ["fold", "code"]
    ).withColumn("fold", other_folds)
    scaled_moments = (
        pool_moments(moments, keys)
        .dropDuplicates(keys)
        .join(F.broadcast(scaler_stats), ["fold", "feature"])
        .selectExpr(
            *keys,
            "pooled_rows AS n_rows",
            "(pooled_mean - median) / scale AS mean",
            "pooled_variance / scale / scale AS variance",
        )
    )
    parameter_rows = smoothed_parameters(scaled_moments, "code", ["fold"]).collect()
    scaler_rows = scaler_stats.collect()
    return [
        NaiveBayesModel.from_rows(
            (row for row in parameter_rows if row.fold == fold),
            RobustScaler.from_rows(
                (row for row in scaler_rows if row.fold == fold), features
            ),
        )
        for fold in range(n_folds)
    ]
