"""Test the decision tree and random forest against exact brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from faultline.functions.gini import find_best_splits
from faultline.limits import MODEL_BYTES, TRUNK_BYTES
from faultline.models.fragments import TRUNK
from faultline.models.training import TrainingSet
from faultline.models.trees import TreeModel, fit_decision_tree, fit_random_forest
from faultline.plans import inputs, modelling
from faultline.session import clone_session
from faultline.vehicles import FEATURES
from tests.brute_force import (
    ExactTree,
    find_best_split,
    forest_importance,
    load_split_rows,
    load_valid_request_rows,
)
from tests.comparison import assert_rows, make_df, session_with_limits


@pytest.fixture(scope="module")
def train(fleet_dir):
    return load_split_rows(fleet_dir, "train")


@pytest.fixture(scope="module")
def exact_tree(train):
    return ExactTree(train.points, train.codes)


def assert_tree_matches_rows(nodes, rows, min_gain_fraction):
    """Route the rows through the tree and check each node's statistics, stopping condition and split gain."""
    nodes_by_path = {node.node_path: node for node in nodes}
    queue = [("", np.arange(len(rows.ids)))]
    one_hot = (rows.codes[:, None] == np.unique(rows.codes)).astype(float)
    for path, indices in queue:
        node, counts = nodes_by_path[path], Counter(rows.codes[indices])
        assert node.n_rows == len(indices) > 0
        assert node.gini == pytest.approx(
            1 - sum((n / len(indices)) ** 2 for n in counts.values())
        )
        assert node.majority_code == min(counts, key=lambda code: (-counts[code], code))
        best_split = (
            len(counts) > 1
            and len(path) < 30
            and find_best_split(rows.points[indices], one_hot[indices], range(9))
        )
        assert (node.feature is not None) == bool(best_split)
        if best_split:
            gain = node.n_rows * node.gini - sum(
                nodes_by_path[path + s].n_rows * nodes_by_path[path + s].gini
                for s in "LR"
            )
            assert gain >= min_gain_fraction(path) * best_split[0] - 1e-9
            left_mask = (
                rows.points[indices, FEATURES.index(node.feature)] <= node.threshold
            )
            queue += [
                (path + "L", indices[left_mask]),
                (path + "R", indices[~left_mask]),
            ]
    assert len(queue) == len(nodes)


def test_tree_nodes_match_training_data(spark, fleet_dir, train):
    nodes = modelling.decision_tree_nodes(spark, fleet_dir).collect()
    assert_tree_matches_rows(nodes, train, lambda path: 0.99 if len(path) < 3 else 0)


def test_splits_are_optimal_in_trunk_and_subtrees(any_spark, awkward_dir):
    nodes = modelling.decision_tree_nodes(any_spark, awkward_dir).collect()
    assert_tree_matches_rows(
        nodes, load_split_rows(awkward_dir, "train"), lambda path: 1
    )


def test_depth_sweep_accuracy_is_close_to_exact_tree(
    spark, fleet_dir, train, exact_tree
):
    validation = load_split_rows(fleet_dir, "validation")
    sweep = sorted(modelling.tree_depth_sweep(spark, fleet_dir).collect())
    assert [row.max_depth for row in sweep] == [1, 2, 4, 8, 16, 30]
    for row in sweep:
        assert (row.n_train, row.n_validation) == (len(train.ids), len(validation.ids))
        assert 1 <= row.n_leaves <= min(2**row.max_depth, row.n_train)
        for accuracy, rows in (
            (row.train_accuracy, train),
            (row.validation_accuracy, validation),
        ):
            expected = np.mean(
                exact_tree.predict(rows.points, row.max_depth) == rows.codes
            )
            assert accuracy == pytest.approx(expected, abs=0.02)


def test_request_predictions_mostly_match_exact_tree(spark, fleet_dir, exact_tree):
    requests = load_valid_request_rows(fleet_dir)
    scored = {
        row.request_id: row
        for row in modelling.score_requests_batch(spark, fleet_dir).collect()
    }
    assert {
        request_id for request_id, row in scored.items() if row.status == "ok"
    } == set(requests.ids)
    assert all(
        (row.predicted_code is None) == (row.status != "ok") for row in scored.values()
    )
    assert (
        np.mean(
            [scored[request_id].predicted_code for request_id in requests.ids]
            == exact_tree.predict(requests.points)
        )
        > 0.85
    )


def test_feature_importances_are_close_to_exact_forest(spark, fleet_dir, train):
    ranked = sorted(
        modelling.forest_feature_importance(spark, fleet_dir).collect(),
        key=lambda row: -row.importance,
    )
    expected = dict(
        zip(FEATURES, forest_importance(train.points, train.codes, trees=30))
    )
    assert {row.feature: row.importance for row in ranked} == pytest.approx(
        expected, abs=0.02
    )
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert [row.place for row in ranked] == list(range(1, 10))


def test_forest_is_independent_of_partitioning(spark, awkward_dir):
    session = session_with_limits(spark, task_rows=150)
    train_df = inputs.load_training_rows(session, awkward_dir)
    first, second = (
        fit_random_forest(
            TrainingSet(df, FEATURES, "trouble_codes", "sample_id"), trees=5
        )
        for df in (train_df, train_df.repartition(5))
    )
    assert first.fragments.filter(f"anchor = {TRUNK}").count() == 5
    assert_rows(first.splits(), second.splits().collect())
    assert_rows(first.leaves(), second.leaves().collect())


def test_tree_training_is_distributed_and_independent_of_task_size(spark, fleet_dir):
    results = []
    for task_rows in (60, 1_500, 200_000):
        session = session_with_limits(spark, task_rows=task_rows)
        tree = fit_decision_tree(inputs.build_training_set(session, fleet_dir))
        assert tree.fragments.filter(f"anchor != {TRUNK}").count() >= 4
        predictions_df = tree.transform(
            inputs.load_validation_rows(session, fleet_dir)
        ).select("sample_id", "predicted_code")
        results.append(
            [
                sorted(df.collect())
                for df in (tree.splits(), tree.leaves(), predictions_df)
            ]
        )
    assert results[0] == results[1] == results[2]


def test_forest_is_independent_of_tree_grouping_and_trunk_size_limit(
    spark, awkward_dir
):
    small_task_session = session_with_limits(spark, task_rows=5)
    results = []
    for session in (
        spark,
        small_task_session,
        clone_session(small_task_session, {TRUNK_BYTES.setting: 700}),
    ):
        forest = fit_random_forest(
            inputs.build_training_set(session, awkward_dir), trees=4, max_depth=6
        )
        results.append(
            [sorted(df.collect()) for df in (forest.splits(), forest.leaves())]
        )
    assert results[0] == results[1] == results[2]
    assert forest.fragments.filter(
        f"anchor = {TRUNK} AND size(split_path) > 10"
    ).isEmpty()


def test_split_is_unaffected_by_high_weight_nodes_at_same_depth():
    label = np.array([0, 1, 0, 1])
    bins = np.arange(4)
    weight = np.array([3, 1, 2, 5])
    single_node = find_best_splits(np.zeros(4, dtype=int), 1, label, bins, weight)
    two_nodes = find_best_splits(
        np.arange(8) // 4,
        1,
        np.tile(label, 2),
        np.tile(bins, 2),
        np.append(weight * 10**12, weight),
    )
    assert (
        two_nodes.last_left.tolist() == [single_node.last_left[0]] * 2
        and two_nodes.gain[1] == single_node.gain[0]
    )


def test_forest_predicts_map_side_in_groups_when_each_tree_fits_size_limit(
    spark, awkward_dir, monkeypatch
):
    full_model = fit_random_forest(
        inputs.build_training_set(spark, awkward_dir), trees=7
    )
    session = clone_session(spark, {MODEL_BYTES.setting: 12_000})
    grouped_model = TreeModel(
        full_model.scaler,
        full_model.classes,
        7,
        session.createDataFrame(full_model.fragments.toArrow()),
    )
    for disabled_attr in ("leaf_visits", "_whole_model"):
        monkeypatch.setitem(vars(grouped_model), disabled_attr, None)
    expected = full_model.transform(
        inputs.load_validation_rows(spark, awkward_dir)
    ).collect()
    assert_rows(
        grouped_model.transform(inputs.load_validation_rows(session, awkward_dir)),
        expected,
    )


def test_forest_too_large_to_broadcast_matches_broadcast_predictions(
    spark, cramped_spark, awkward_dir
):
    join_model = fit_random_forest(
        inputs.build_training_set(cramped_spark, awkward_dir), trees=7
    )
    broadcast_model = TreeModel(
        join_model.scaler,
        join_model.classes,
        7,
        spark.createDataFrame(join_model.fragments.toArrow()),
    )
    actual_df, expected_df = (
        model.transform(
            session.read.parquet(f"{awkward_dir}/fault_samples.parquet")
        ).drop(*FEATURES)
        for model, session in ((join_model, cramped_spark), (broadcast_model, spark))
    )
    assert_rows(actual_df, expected_df.collect())


def test_node_falls_back_to_other_features_when_sampled_features_are_constant(
    any_spark,
):
    rows = [(i, str(i // 80), i, 0, 0) for i in range(160)]
    df = make_df(any_spark, "id bigint, code string, x int, k int, m int", rows)
    forest = fit_random_forest(TrainingSet(df, ["k", "x", "m"], "code", "id"), trees=8)
    assert_rows(
        forest.splits().select("tree", "path", "feature"),
        [(tree, 1, 1) for tree in range(8)],
    )
