"""Queries that train the classifiers on the shared split, and apply or explain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.jobs.backtest import backtest_models
from faultline.jobs.score import diagnose_raw_readings, rank_vehicles, score_requests
from faultline.jobs.train import train_and_publish
from faultline.models.base import PREDICTION, Classifier
from faultline.models.cross_validation import cross_validate_by_group
from faultline.models.knn import APPROXIMATE_RADIUS_FACTOR, knn
from faultline.models.naive_bayes import gaussian_nb, parameter_table
from faultline.models.suite import compare_models, fit_models, predict_with_all
from faultline.models.svm import linear_svm
from faultline.models.tree_reports import depth_sweep, feature_importance, tree_nodes
from faultline.models.trees import fit_decision_tree, fit_random_forest
from faultline.operators.evaluation import alarm_tradeoff
from faultline.plans.inputs import (
    fit_and_publish_model,
    load_raw_readings,
    build_training_set,
    load_valid_requests,
    load_validation_rows,
)
from faultline.sources.storage import scratch_folder
from faultline.sources.tables import REQUESTS, SAMPLES
from faultline.vehicles import FEATURES, LABEL, NO_FAULT

SWEEP_DEPTHS = (1, 2, 4, 8, 16, 30)


def _predict_holdout(
    spark: SparkSession, data_dir: str, model: Classifier, *extra_cols: str
) -> DataFrame:
    return model.transform(load_validation_rows(spark, data_dir)).select(
        "sample_id", LABEL, PREDICTION, *extra_cols
    )


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sample's trouble code with the unpruned decision tree."""
    return _predict_holdout(
        spark, data_dir, fit_decision_tree(build_training_set(spark, data_dir))
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's decision rules in unscaled sensor units, so that a mechanic can interpret predictions."""
    return tree_nodes(fit_decision_tree(build_training_set(spark, data_dir)))


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tree's size and accuracy at several maximum depths, to detect overfitting."""
    tree = fit_decision_tree(build_training_set(spark, data_dir), max(SWEEP_DEPTHS))
    return depth_sweep(tree, load_validation_rows(spark, data_dir), LABEL, SWEEP_DEPTHS)


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sample's trouble code and its probability with the 100-tree random forest."""
    return _predict_holdout(
        spark,
        data_dir,
        fit_random_forest(build_training_set(spark, data_dir)),
        "probability",
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sensors by random forest feature importance."""
    return feature_importance(fit_random_forest(build_training_set(spark, data_dir)))


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sample's trouble code by a vote of its five exact nearest neighbours in the training set."""
    return _predict_holdout(
        spark, data_dir, knn(build_training_set(spark, data_dir)), "votes"
    )


def _find_nearest_samples(
    spark: SparkSession, data_dir: str, reach: float
) -> DataFrame:
    neighbours = knn(build_training_set(spark, data_dir)).nearest(
        load_valid_requests(spark, data_dir), "request_id", reach
    )
    return neighbours.withColumnsRenamed({"neighbour_id": "sample_id", "code": LABEL})


def nearest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest labelled samples for each valid request, to help explain its diagnosis."""
    return _find_nearest_samples(spark, data_dir, reach=1.0)


def approx_nearest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per valid request, probing far fewer cells than the exact search."""
    return _find_nearest_samples(spark, data_dir, APPROXIMATE_RADIUS_FACTOR)


def linear_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sample's trouble code with the one-vs-one linear SVM."""
    return _predict_holdout(
        spark, data_dir, linear_svm(build_training_set(spark, data_dir))
    )


def linear_svm_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the separating hyperplane and final objective value for each pair of trouble codes."""
    return linear_svm(build_training_set(spark, data_dir)).pair_table(spark)


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes parameters per trouble code: the prior and each scaled feature's mean and variance."""
    return parameter_table(build_training_set(spark, data_dir), LABEL)


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout sample's trouble code and its posterior probability with naive Bayes."""
    return _predict_holdout(
        spark, data_dir, gaussian_nb(build_training_set(spark, data_dir)), "probability"
    )


def vehicle_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate naive Bayes accuracy on unseen vehicles with five-fold cross-validation grouped by vehicle."""
    folds = cross_validate_by_group(
        SAMPLES.load(spark, data_dir), FEATURES, LABEL, "vehicle_id"
    )
    return folds.withColumnRenamed("n_test_groups", "n_test_vehicles")


def train_and_publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish all five models, and return the published models' holdout predictions."""
    models = train_and_publish(
        build_training_set(spark, data_dir), scratch_folder(spark, "published")
    )
    predictions = predict_with_all(load_validation_rows(spark, data_dir), models)
    return predictions.select("model_name", "sample_id", LABEL, PREDICTION)


def compare_five_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five models' holdout metrics per trouble code."""
    return compare_models(
        load_validation_rows(spark, data_dir),
        fit_models(build_training_set(spark, data_dir)),
        LABEL,
    )


def backtest_published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the published models on each month of later raw readings, to detect degradation from holdout metrics."""
    folder = scratch_folder(spark, "backtest")
    train_and_publish(build_training_set(spark, data_dir), folder)
    return backtest_models(
        load_raw_readings(spark, data_dir), f"{folder}/models", folder
    )


def fault_alarm_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout true and false positives at each risk threshold for the random forest and naive Bayes."""
    validation_df = load_validation_rows(spark, data_dir)
    models = fit_models(build_training_set(spark, data_dir), ["rf", "nb"])
    rf_scores, nb_scores = (
        models[name]
        .with_risk(validation_df, NO_FAULT)
        .withColumn("model_name", F.lit(name))
        for name in models
    )
    return alarm_tradeoff(
        rf_scores.union(nb_scores), "risk", F.col(LABEL) != NO_FAULT, ["model_name"]
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the decision tree, load it, and batch score all requests."""
    model_uri = fit_and_publish_model(spark, data_dir, "dt")
    scored = score_requests(
        REQUESTS.load(spark, data_dir), model_uri, scratch_folder(spark, "scored")
    )
    return scored.select("request_id", "vehicle_id", "status", PREDICTION)


def score_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw reading's trouble code with naive Bayes and flag whether it matches the recorded code."""
    return diagnose_raw_readings(
        load_raw_readings(spark, data_dir),
        gaussian_nb(build_training_set(spark, data_dir)),
    )


def vehicle_fault_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by the faults that naive Bayes predicts for their requests."""
    return rank_vehicles(
        gaussian_nb(build_training_set(spark, data_dir)).transform(
            load_valid_requests(spark, data_dir)
        )
    )
