"""Tests for behaviour shared by all five classifiers, plus SVM and nearest-neighbour search checks."""

import math
from itertools import combinations

import numpy as np
import pytest
from faultline.models.knn import knn
from faultline.models.naive_bayes import parameter_table
from faultline.models.training import TrainingSet
from faultline.plans import modelling, modelling_sql
from tests.brute_force import load_split_rows, verify_svm_lower_bound
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    query_duckdb,
    make_df,
    session_with_limits,
)

MIN_ACCURACY_BY_MODEL = {"dt": 0.80, "rf": 0.87, "svm": 0.87, "knn": 0.85, "nb": 0.75}
PREDICTION_QUERIES = {
    "dt": modelling.decision_tree_predictions,
    "rf": modelling.random_forest_predictions,
    "knn": modelling.knn_predictions,
    "svm": modelling.linear_svm_predictions,
    "nb": modelling.naive_bayes_predictions,
}


def make_single_feature_training_set(spark, values, codes):
    df = make_df(
        spark,
        "id bigint, x double, code string",
        list(zip(range(len(codes)), values, codes)),
    )
    return TrainingSet(df, ["x"], "code", "id")


@pytest.fixture(scope="module")
def published(spark, fleet_dir):
    return modelling.train_and_publish_models(spark, fleet_dir).collect()


@pytest.mark.parametrize(
    "query",
    [
        modelling.decision_tree_nodes,
        modelling.tree_depth_sweep,
        modelling.linear_svm_pair_weights,
        modelling.approx_nearest_samples,
        modelling.compare_five_models,
        modelling.backtest_published_models,
        modelling.fault_alarm_tradeoff,
    ],
)
def test_empty_training_set_produces_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_published_models_meet_accuracy_thresholds_in_backtest(spark, fleet_dir):
    scores = modelling.backtest_published_models(spark, fleet_dir)
    nb_scores = scores.filter("model_name = 'nb'").drop("model_name")
    assert_matches_sql(nb_scores, modelling_sql.BAYES_MONTHLY_SCORES, fleet_dir)
    min_acc = dict(
        scores.filter("n_scored >= 2000")
        .groupBy("model_name")
        .min("accuracy")
        .collect()
    )
    assert (
        min_acc["dt"] >= 0.78
        and min(min_acc["rf"], min_acc["svm"]) >= 0.85
        and min_acc["knn"] >= 0.8
    )


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_alarm_thresholds_trade_off_detection_and_false_alarm_rates(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    curves = modelling.fault_alarm_tradeoff(spark, data_dir)
    assert_matches_sql(
        curves.filter("model_name = 'nb'").drop("model_name"),
        modelling_sql.BAYES_ALARM_COUNTS,
        data_dir,
    )
    rf_roc = sorted(curves.filter("model_name = 'rf'").collect())
    assert (
        len(rf_roc) == 101
        and rf_roc[0].detection_rate == rf_roc[0].false_alarm_rate == 1
    )
    assert (
        tables == "awkward_dir"
        or rf_roc[50].detection_rate >= 0.85
        and rf_roc[50].false_alarm_rate <= 0.07
    )


def test_empty_training_set_produces_zero_feature_importance(spark, empty_dir):
    importance = modelling.forest_feature_importance(spark, empty_dir)
    assert_rows(importance.drop("feature"), [(0, rank) for rank in range(1, 10)])


def test_knn_breaks_vote_ties_by_lowest_code(spark):
    model = knn(make_single_feature_training_set(spark, [1, 2, 3, 4, 5, 100], "110022"))
    assert_rows(model.transform(make_df(spark, "x double", [0])), [(0, "0", 2)])


def test_naive_bayes_smooths_variance_of_single_row_class(spark):
    epsilon = 1e-9 * np.var([1, 2, 3, 10]) / 9
    expected = [
        ("0", "x", 3, 0.75, -0.5 / 3, 2 / 27 + epsilon),
        ("1", "x", 1, 0.25, 2.5, epsilon),
    ]
    assert_rows(
        parameter_table(make_single_feature_training_set(spark, [1, 2, 3, 10], "0001")),
        expected,
    )


def test_partitioned_search_is_exact_on_fleet_data(spark, fleet_dir):
    actual = modelling.nearest_samples(
        session_with_limits(spark, task_rows=200), fleet_dir
    )
    assert_matches_sql(actual, modelling_sql.NEAREST_SAMPLES, fleet_dir)


def test_approximate_search_has_high_recall_and_is_independent_of_partitioning(
    spark, fleet_dir
):
    kth_distance = {
        row[0]: row[4]
        for row in query_duckdb(modelling_sql.NEAREST_SAMPLES, fleet_dir).fetchall()
        if row[1] == 5
    }
    matches = sorted(modelling.approx_nearest_samples(spark, fleet_dir).collect())
    other_session = session_with_limits(spark, task_rows=100)
    other_session.conf.set("spark.sql.shuffle.partitions", 23)
    assert (
        sorted(modelling.approx_nearest_samples(other_session, fleet_dir).collect())
        == matches
    )
    assert [row[:2] for row in matches] == [
        (key, rank) for key in sorted(kth_distance) for rank in range(1, 6)
    ]
    assert len({(row.request_id, row.sample_id) for row in matches}) == len(matches)
    assert all(
        a.distance <= b.distance + 1e-9
        for a, b in zip(matches, matches[1:])
        if b.place > 1
    )
    assert (
        np.mean(
            [row.distance <= kth_distance[row.request_id] + 1e-9 for row in matches]
        )
        >= 0.95
    )


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_pairwise_svm_objectives_are_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = load_split_rows(data_dir, "train", "scaled")
    pairs = sorted(modelling.linear_svm_pair_weights(spark, data_dir).collect())
    assert [pair[:2] for pair in pairs] == list(
        combinations(sorted(set(train.codes)), 2)
    )
    for pair in pairs:
        signs = (train.codes == pair.code_a).astype(float) - (
            train.codes == pair.code_b
        )
        points = train.points[signs != 0]
        signs = signs[signs != 0]
        weights = np.array(pair.weights)
        hinge_loss = np.maximum(
            0, 1 - signs * (points @ weights + pair.intercept)
        ).sum()
        assert (pair.n_rows, pair.objective) == (
            len(points),
            pytest.approx(weights @ weights / 2 + hinge_loss),
        )
        assert verify_svm_lower_bound(
            points, signs, (pair.objective - 0.001 * pair.n_rows) / 1.05
        )
