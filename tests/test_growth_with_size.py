"""Scalability tests: compute and memory stay bounded relative to input size, and results remain correct."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from faultline.functions import gini
from faultline.functions.kd_tree import PointIndex
from faultline.functions.matrices import unpack_records
from faultline.functions.voting import quantize_votes, count_votes, pack_tree
from faultline.limits import MODEL_BYTES
from faultline.models import tree_growth, trees
from faultline.models.training import TrainingSet
from faultline.operators import interpolation, neighbours
from faultline.operators.joins import filter_by_keys
from faultline.plans import inputs
from faultline.session import clone_session
from faultline.sources.tables import SAMPLES
from faultline.vehicles import FEATURES
from tests.comparison import assert_rows, make_df, session_with_limits


def spy_on_first_argument(monkeypatch, module, name):
    """Patch a module's function and return a list that records the first argument of each call."""
    captured, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda first, *args: captured.append(first) or original(first, *args),
    )
    return captured


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_partitioned_search_batches_queries_and_returns_exact_neighbours(
    spark, monkeypatch
):
    session = session_with_limits(spark, task_rows=500)
    cogroup_inputs = spy_on_first_argument(monkeypatch, neighbours, "cogroup_in_blocks")
    search = neighbours.NeighbourSearch(
        session.range(2001).selectExpr("id", "0 label", "array(double(id)) point"), 2
    )
    actual = search.attach(
        session.range(0, 20_000, 1, 2), F.array(F.expr("id / 10 + 0.01D"))
    )
    expected = [
        (i, [i // 10 + (i % 10 >= 5), i // 10 + (i % 10 < 5)]) for i in range(20_000)
    ]
    assert_rows(actual.selectExpr("id", "neighbours.id AS nearest"), expected)
    assert sum(query_batches.count() for query_batches in cogroup_inputs) < 200


def test_scoring_materializes_input_once_across_tree_groups(
    spark, awkward_dir, monkeypatch
):
    baseline = trees.fit_random_forest(
        inputs.build_training_set(spark, awkward_dir), trees=4
    )
    session = clone_session(spark, {MODEL_BYTES.setting: 12_000})
    grouped = trees.TreeModel(
        baseline.scaler,
        baseline.classes,
        4,
        session.createDataFrame(baseline.fragments.toArrow()),
    )
    materialized = spy_on_first_argument(monkeypatch, trees, "materialize")
    expected = (
        baseline.with_risk(SAMPLES.load(spark, awkward_dir), "NIL")
        .drop(*FEATURES)
        .collect()
    )
    assert_rows(
        grouped.with_risk(SAMPLES.load(session, awkward_dir), "NIL").drop(*FEATURES),
        expected,
    )
    assert (
        len(materialized) > 2
        and sum("sample_id" in df.columns for df in materialized) == 1
    )


def grow_tree_on_noisy_rows(n_rows):
    rng = np.random.default_rng(0)
    bins = rng.integers(100, size=(4, n_rows), dtype=np.uint16)
    labels = (bins[0] + bins[1] + rng.integers(10, size=n_rows, dtype=np.uint16)) // 70
    binned = gini.BinnedRows(
        bins * 3 + labels, rng.integers(1, 4, n_rows, dtype=np.int8), 3
    )
    return gini.grow_subtree(
        binned,
        gini.ROOT,
        gini.BinEdges(*np.tile(np.arange(100.0), (2, 4, 1))),
        12,
        2,
        np.uint64(1),
    )


def test_large_nodes_use_counting_instead_of_sorting_and_produce_same_tree(monkeypatch):
    sorted_keys = spy_on_first_argument(monkeypatch, gini, "sum_by_key")
    count_based_tree = grow_tree_on_noisy_rows(100_000)
    n_sorted = sum(map(len, sorted_keys))
    monkeypatch.setattr(gini, "_COUNTED_ROWS_PER_CLASS", 10**9)
    sort_based_tree = grow_tree_on_noisy_rows(100_000)
    assert 3 * n_sorted < sum(map(len, sorted_keys)) - n_sorted
    for fields in (slice(4), slice(4, None)):
        assert sorted(zip(*count_based_tree[fields])) == sorted(
            zip(*sort_based_tree[fields])
        )


def test_distributed_levels_bootstrap_once_and_support_multistage_aggregation(
    spark, awkward_dir, monkeypatch
):
    baseline = trees.fit_random_forest(
        inputs.build_training_set(spark, awkward_dir), trees=4, max_depth=4, seed=1
    )
    bag_calls = spark.sparkContext.accumulator(0)
    original_bag = tree_growth.GrowthConfig.bag

    class SpyGrowthConfig(tree_growth.GrowthConfig):
        def bag(self, *args):
            bag_calls.add(1)
            return original_bag(self, *args)

    monkeypatch.setattr(tree_growth, "_BLOCKS_PER_SUM", 4)
    train = inputs.build_training_set(
        session_with_limits(spark, task_rows=5), awkward_dir
    )
    fragments = tree_growth.grow_trees(
        train, SpyGrowthConfig(4, 4, tried=3, bootstrap=True, seed=1)
    )
    distributed = trees.TreeModel(train.scaler, train.classes, 4, fragments)
    assert_rows(distributed.splits(), baseline.splits().collect())
    assert_rows(distributed.leaves(), baseline.leaves().collect())
    assert 0 < bag_calls.value <= 4 * 16


def test_growing_large_subtree_uses_bounded_memory():
    assert measure_peak_memory_mb(lambda: grow_tree_on_noisy_rows(500_000)) < 50


def test_filter_by_large_key_set_scans_once_and_is_null_safe(
    cramped_spark, tmp_path, capsys
):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, None, "a"),
        (3, None, None),
        (4, "a", "b"),
    ]
    make_df(cramped_spark, "id int, x string, y string", rows).write.parquet(
        str(tmp_path / "rows")
    )
    keys_df = make_df(
        cramped_spark,
        "x string, y string",
        [("a", None), ("a", None), (None, None), ("b", "a")],
    )
    filtered = filter_by_keys(
        cramped_spark.read.parquet(str(tmp_path / "rows")), keys_df, ["x", "y"]
    )
    filtered.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert_rows(filtered, [rows[0], rows[1], rows[3]])


def test_search_with_many_queries_uses_bounded_memory():
    rng = np.random.default_rng(0)
    index = PointIndex(rng.normal(size=(380, 3)), np.arange(380), 5)
    queries = rng.normal(size=(60_000, 3))
    assert measure_peak_memory_mb(lambda: index.nearest(queries)) < 60


def test_candidate_pruning_is_exact_for_ties_and_extreme_coordinates():
    rng = np.random.default_rng(0)
    for scale, shift in ((1, 0), (0.01, 1e4), (1e-12, 0), (2.0**70, 0)):
        points, queries = (
            rng.integers(9, size=(n, 3)) * float(scale) + shift for n in (2000, 200)
        )
        distances = np.sqrt(((queries[:, None] - points) ** 2).sum(axis=2)).round(9)
        expected = np.argsort(distances, axis=1, kind="stable")[:, :5]
        assert (
            PointIndex(points, np.arange(2000), 5).nearest(queries).position.tolist()
            == expected.ravel().tolist()
        )


def test_interpolation_limits_anchor_search_to_rows_near_nulls(spark, monkeypatch):
    search_inputs = spy_on_first_argument(
        monkeypatch, interpolation, "_with_nearest_anchors"
    )
    is_gap = "id < 3 OR id BETWEEN 5000 AND 6000 OR id % 997 = 0 OR id > 19990"
    df = (
        session_with_limits(spark, window_rows=500)
        .range(20_000)
        .selectExpr("id", f"if({is_gap}, NULL, 2 * id) AS x")
    )
    interpolated = interpolation.interpolate_linear(df, ["x"], ["id"])
    assert_rows(
        interpolated,
        [(i, None if i < 3 else 2 * min(i, 19_990)) for i in range(20_000)],
    )
    assert search_inputs[0].count() < 2000


def test_distributed_split_passes_are_shared_across_subtree_shuffles(
    spark, monkeypatch
):
    def fit_forest(session):
        df = session.range(10 * spark.sparkContext.defaultParallelism)
        df = df.selectExpr(
            "id", "string(id % 3) AS code", "hash(id) AS x", "hash(id, 1) AS y"
        )
        return trees.fit_random_forest(
            TrainingSet(df, ["x", "y"], "code", "id"), trees=30, max_depth=3
        )

    baseline = fit_forest(spark)
    passes = spy_on_first_argument(monkeypatch, tree_growth, "_choose_splits")
    shuffles = spy_on_first_argument(monkeypatch, tree_growth, "_grow_subtrees")
    distributed = fit_forest(session_with_limits(spark, task_rows=1))
    assert (len(passes), len(shuffles)) == (3, 4)
    assert_rows(distributed.splits(), baseline.splits().collect())
    assert_rows(distributed.leaves(), baseline.leaves().collect())


def test_largest_subtree_peak_memory_is_below_input_size():
    rng = np.random.default_rng(0)
    bins = rng.integers(100, size=(9, 1_000_000), dtype=np.uint16)
    binned = gini.BinnedRows(
        bins * 3 + (bins[0] + bins[1]) // 70, np.ones(bins.shape[1], dtype=np.int8), 3
    )
    edges = gini.BinEdges(*np.tile(np.arange(100.0), (2, 9, 1)))
    assert (
        measure_peak_memory_mb(
            lambda: gini.grow_subtree(binned, gini.ROOT, edges, 6, 3, np.uint64(1))
        )
        < binned.codes.nbytes / 2**20
    )


def test_chunked_histogram_has_exact_weights_and_row_counts():
    rng = np.random.default_rng(0)
    for n_codes, weight_limit in ((1, 3), (50, 3), (1, 60_000), (50, 10**10)):
        codes = rng.integers(n_codes, size=(1, 150_000), dtype=np.uint16)
        weights = rng.integers(1, weight_limit, 150_000)
        expected = [
            [code, weights[codes[0] == code].sum(), (codes == code).sum()]
            for code in range(n_codes)
        ]
        assert (
            gini.BinnedRows(codes, weights, 2)
            .histogram(np.arange(150_000), [0], True)
            .T.tolist()
            == expected
        )


def test_search_with_many_features_uses_bounded_memory():
    rng = np.random.default_rng(0)
    index = PointIndex(rng.normal(size=(3000, 9)), np.arange(3000), 5)
    queries = rng.normal(size=(24_000, 9))
    assert measure_peak_memory_mb(lambda: index.nearest(queries)) < 35


def test_batched_cell_search_uses_bounded_memory_and_matches_direct_search():
    rng = np.random.default_rng(0)
    query_dtype = np.dtype([("id", "<i8"), ("radius", "<f8"), ("point", "<f8", (9,))])
    points = rng.normal(size=(300, 9))
    queries = np.empty(200_000, query_dtype)
    queries["id"], queries["radius"], queries["point"] = (
        np.arange(200_000),
        np.inf,
        rng.normal(size=(200_000, 9)),
    )
    batches = [
        neighbours._pack_query_batches(chunk, np.zeros(len(chunk), dtype=np.int64))
        for chunk in np.split(queries, 40)
    ]
    targets = pa.table(
        {"id": np.arange(300), "label": np.arange(300) % 3, "point": points.tolist()}
    )

    def search():
        return neighbours._search_cell(
            pa.Table.from_batches(batches[::-1]), targets, query_dtype, 5, False
        )

    assert measure_peak_memory_mb(search) < 60
    matches = unpack_records(search()["matches"], neighbours._MATCH_DTYPE)
    expected = PointIndex(points, np.arange(300), 5).nearest(queries["point"])
    assert np.array_equal(matches["query"], expected.row) and np.array_equal(
        matches["id"], expected.position
    )


def test_packed_tree_uses_under_seven_bytes_per_node():
    paths = np.arange(1, 1 << 14)
    leaves = np.arange(1 << 14, 1 << 15)
    tree = gini.TreeFragment(
        paths,
        paths % 3,
        paths % 100 / 100,
        paths * 0.0,
        leaves,
        leaves % 4,
        leaves % 7 + 1,
    )
    assert sum(map(len, pack_tree(tree).values())) < 7 * (len(paths) + len(leaves))


def test_packed_tree_votes_match_leaf_probabilities_across_tree_sizes():
    rng = np.random.default_rng(0)
    points = rng.random((500, 3))
    for depth in (0, 4, 10, 17):
        paths = rng.permutation(np.arange(1, 1 << depth))
        leaves = np.arange(1 << depth, 2 << depth)
        labels = np.append(rng.integers(1, 4, len(leaves)), np.zeros_like(leaves[::3]))
        splits = paths, paths % 3, rng.random(len(paths)), paths * 0.0
        tree = gini.TreeFragment(
            *splits,
            np.append(leaves, leaves[::3]),
            labels,
            rng.integers(1, 9, len(labels)),
        )
        row, label, probability = gini.leaf_class_probabilities(
            tree, gini.SplitRouter.of(tree).descend(points)
        )
        expected = np.zeros((len(points), 4), dtype=np.int64)
        expected[row, label] = quantize_votes(probability)
        assert (
            count_votes([pack_tree(tree).values()], points, 4).tolist()
            == expected.tolist()
        )
