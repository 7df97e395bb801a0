"""Two-phase distributed training of unpruned trees (based on PLANET; Panda et al., 2009).

Nodes that exceed the per-task row limit form a tree's trunk. They are split level by level using histograms
that Spark aggregates over all rows. Each node directly below the trunk is a subtree root (anchor): its rows are
shuffled to one task, which grows the subtree locally. Subtree size scales with the data, so subtrees stay in a
table. Both phases choose the same split for a node, so the trunk depth does not affect the resulting tree.

MLlib runs a Spark job for every group of nodes and keeps the whole forest in one process. That is slow at
depth 30 and limits the size of an unpruned forest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from faultline.functions.gini import (
    BIN_BITS,
    ROOT,
    BinEdges,
    BinnedRows,
    TreeFragment,
    feature_permutations,
    grow_subtree,
    find_histogram_splits,
    record_type,
    sum_by_key,
)
from faultline.functions.matrices import to_matrix
from faultline.functions.quoting import string_array_literal
from faultline.limits import TASK_ROWS, TRUNK_BYTES
from faultline.models.fragments import FRAGMENT_SCHEMA, TRUNK, fragment_table
from faultline.models.training import TrainingSet
from faultline.operators.ordering import with_running_totals
from faultline.operators.partitioning import get_cpu_bound_partition_count
from faultline.sources.storage import materialize, settled

MAX_DEPTH = 61

# Even on small datasets, trunks grow deep enough to produce about this many subtrees.
_MIN_SUBTREES = 4
# Number of trees whose trunks share each pass over the data, regardless of row count.
_TREES_PER_PASS = 100
# Minimum number of trees that share one copy of the rows.
_TREES_PER_BAG = 20
# Each subtree shuffle is sized to give a task about this many full-size subtrees.
_SUBTREES_PER_TASK = 8
# Each trunk level costs a full scan, so subtrees of a large table may hold up to this multiple of `TASK_ROWS`.
_MAX_SUBTREE_FACTOR = 5
# Upper bound on the broadcast size of one trunk node.
_TRUNK_NODE_BYTES = 64
_ROWS_PER_BLOCK = 65_536
_MIN_BLOCKS = 16
_BLOCKS_PER_BATCH = 16
# Maximum number of blocks whose histograms one task sums for a node.
_BLOCKS_PER_SUM = 1024
_BAG_SCHEMA = "block bigint, codes binary, weights binary"
_SUBTREE_INPUT_SCHEMA = "tree bigint, anchor bigint, codes binary, weights binary"
_HISTOGRAM_SCHEMA = "tree bigint, path bigint, block bigint, cells binary"
_BEST_SPLIT_SCHEMA = "tree bigint, path bigint, mixed boolean, feature bigint, threshold double, gain double, records array<bigint>"


@dataclass(frozen=True)
class GrowthConfig:
    """Tree hyperparameters: number of trees, maximum depth, candidate features per split, bootstrap flag and seed."""

    trees: int
    max_depth: int
    tried: int
    bootstrap: bool
    seed: int

    def bag(self, counts: np.ndarray, tree: int, block: int) -> np.ndarray:
        """Return a block's sample weights for one tree. Poisson weights are the distributed form of a bootstrap."""
        weight = (
            np.random.default_rng([self.seed, 0, tree, block]).poisson(counts)
            if self.bootstrap
            else counts
        )
        return weight.astype(np.min_scalar_type(-1 - weight.max()))

    def tree_key(self, tree: int) -> np.uint64:
        """Return the key that seeds the feature permutations of a tree's nodes."""
        return np.random.SeedSequence([self.seed, 1, tree]).generate_state(
            1, np.uint64
        )[0]

    def feature_order(self, tree: int, path: int, n_features: int) -> np.ndarray:
        """Return the order in which a node evaluates features, which is also its tie-breaking order."""
        return feature_permutations(self.tree_key(tree), np.array([path]), n_features)[
            0
        ]


@dataclass(frozen=True)
class _Bags:
    """Samples for a group of trees: a table of each block's `BinnedRows` codes, with one weight vector per tree."""

    trees: Sequence[int]
    table: DataFrame


def grow_trees(train: TrainingSet, config: GrowthConfig) -> DataFrame:
    """Return the fragments of all trees. They depend on the rows and seed, not on limits, partitioning or retries."""
    if not 0 <= config.max_depth <= MAX_DEPTH:
        raise ValueError(f"max_depth must lie between 0 and {MAX_DEPTH}")
    edges = _fit_bins(train)
    blocks = _pack_blocks(train, edges)
    groups = batched(range(config.trees), _TREES_PER_PASS)
    return reduce(
        DataFrame.union,
        [_grow_group(train, blocks, config, edges, trees) for trees in groups],
    )


def _trees_per_shuffle(train: TrainingSet) -> int:
    shuffled_rows = _SUBTREES_PER_TASK * max(
        TASK_ROWS.of(train.spark) * get_cpu_bound_partition_count(train.spark),
        _subtree_rows(train) * 2 * train.spark.sparkContext.defaultParallelism,
    )
    return max(1, shuffled_rows // max(train.n_rows, 1))


def _subtree_rows(train: TrainingSet) -> int:
    limit = TASK_ROWS.of(train.spark)
    return min(max(train.n_rows // _MIN_SUBTREES, limit), _MAX_SUBTREE_FACTOR * limit)


def _block_count(train: TrainingSet) -> int:
    return max(math.ceil(train.n_rows / _ROWS_PER_BLOCK), _MIN_BLOCKS)


def _grow_group(
    train: TrainingSet,
    blocks: DataFrame,
    config: GrowthConfig,
    edges: BinEdges,
    trees: Sequence[int],
) -> DataFrame:
    """Grow all trunks in shared passes, then grow the subtrees in batches of trees that fit in one shuffle."""
    trunks = _Trunks(train, config, trees)
    sc = train.spark.sparkContext
    trees_per_shuffle = _trees_per_shuffle(train)
    trees_per_bag = trees_per_shuffle * math.ceil(_TREES_PER_BAG / trees_per_shuffle)
    all_bags = [
        _sample_bags(train, blocks, config, tree_batch)
        for tree_batch in batched(trees, trees_per_bag)
    ]
    try:
        if trunks.open_nodes:
            for bags in all_bags:
                bags.table.persist(StorageLevel.DISK_ONLY)
        while active_trees := {tree for tree, _ in trunks.open_nodes}:
            level_bc = sc.broadcast(trunks.snapshot(edges))
            histograms = [
                _node_histograms(train, bags, level_bc)
                for bags in all_bags
                if active_trees.intersection(bags.trees)
            ]
            trunks.apply(
                _choose_splits(
                    reduce(DataFrame.union, histograms),
                    edges,
                    len(train.classes),
                    level_bc,
                )
            )
            level_bc.destroy()
        trunks_bc = sc.broadcast(trunks.snapshot(edges))
        fragments = [
            _grow_subtrees(train, bags, tree_batch, config, edges, trunks_bc)
            for bags in all_bags
            for tree_batch in batched(bags.trees, trees_per_shuffle)
        ]
        if trunks.splits:
            fragments[-1] = fragments[-1].union(
                train.spark.createDataFrame(trunks.table(), FRAGMENT_SCHEMA)
            )
        return reduce(DataFrame.union, map(settled, fragments))
    finally:
        for bags in all_bags:
            bags.table.unpersist()


def _fit_bins(train: TrainingSet) -> BinEdges:
    """Fit bins with equal numbers of distinct values. Low-cardinality features keep exact thresholds."""
    n_bins = 1 << BIN_BITS
    ranked = with_running_totals(
        train.value_counts.withColumn("rank", F.lit(1)),
        ["rank"],
        ["value"],
        ["feature"],
    )
    bounds = ranked.groupBy(
        F.array_position(string_array_literal(train.features), F.col("feature")) - 1,
        F.expr(f"rank_before * least(rank_total, {n_bins}) div rank_total"),
    ).agg(F.min("value"), F.max("value"))
    feature, bin_index, bin_min, bin_max = (
        values.to_numpy() for values in bounds.toArrow().columns
    )
    edges = BinEdges(*np.full((2, len(train.features), n_bins), np.inf))
    edges.low[feature, bin_index], edges.high[feature, bin_index] = bin_min, bin_max
    return edges


def _pack_blocks(train: TrainingSet, edges: BinEdges) -> DataFrame:
    """Bin the distinct rows and pack them, with their counts, into blocks that depend only on the data."""
    n_features = len(train.features)
    n_blocks = _block_count(train)
    n_cores = train.spark.sparkContext.defaultParallelism
    n_tasks = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * _BLOCKS_PER_BATCH))
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        points = to_matrix(rows["point"], n_features)
        records = np.empty(len(rows), record_type(n_features))
        records["bins"] = np.column_stack(
            [np.searchsorted(high, x) for high, x in zip(edges.high, points.T)]
        )
        records["label"], records["weight"] = (
            rows["label"].to_numpy(),
            rows["count"].to_numpy(),
        )
        sorted_records = np.sort(records.view(f"S{records.itemsize}"))
        return pa.table(
            {"block": rows["block"][:1], "records": [sorted_records.tobytes()]}
        )

    return materialize(
        train.points(scaled=False)
        .groupBy(
            "label", *(F.col("point")[i].alias(f"x{i}") for i in range(n_features))
        )
        .count()
        .select(
            "label",
            "count",
            F.array(*(f"x{i}" for i in range(n_features))).alias("point"),
        )
        .withColumn("block", F.pmod(F.xxhash64("point"), F.lit(n_blocks)))
        .repartition(min(n_blocks, get_cpu_bound_partition_count(train.spark)), "block")
        .groupBy("block")
        .applyInArrow(pack_block, "block bigint, records binary")
        .repartitionById(n_tasks, F.col("block").cast("int"))
    )


class _Trunks:
    """Driver-side state of a group of trunks during training. The node count is capped to fit in `TRUNK_BYTES`.

    Attributes:
        splits: Per tree, the path, feature, threshold and gain of each split so far.
        open_nodes: The nodes still to be split, each with its remaining sets of candidate features.
        large_leaves: Per tree, the trunk nodes that cannot or need not be split.
    """

    def __init__(
        self, train: TrainingSet, config: GrowthConfig, trees: Sequence[int]
    ) -> None:
        self._growth = config
        self._trees = trees
        self._width = len(train.features)
        self._nodes_left = max(TRUNK_BYTES.of(train.spark) // _TRUNK_NODE_BYTES, 1)
        # Unbalanced splits need a few nodes per full-size subtree. Raise the row limit if that exceeds the node budget.
        self._task_rows = max(
            _subtree_rows(train), 4 * train.n_rows * len(trees) // self._nodes_left
        )
        self.splits: dict[int, list[tuple]] = defaultdict(list)
        self.open_nodes: dict[tuple[int, int], list[list[int]]] = {}
        self.large_leaves: dict[int, set[int]] = defaultdict(set)
        for tree in trees:
            self._place(tree, ROOT, train.n_rows)

    def apply(self, choices: list[Row]) -> None:
        """Apply one pass's split decisions to the open nodes."""
        previous_nodes, self.open_nodes = self.open_nodes, {}
        for tree, path, is_impure, feature, threshold, gain, child_counts in choices:
            if feature >= 0:
                self.splits[tree].append((path, feature, threshold, gain))
                for side, n_records in enumerate(child_counts):
                    self._place(tree, 2 * path + side, n_records)
            elif is_impure and (remaining_sets := previous_nodes[tree, path][1:]):
                self.open_nodes[tree, path] = remaining_sets
            else:
                self.large_leaves[tree].add(path)

    def _place(self, tree: int, path: int, n_records: int) -> None:
        needs_more_subtrees = path * self._growth.trees < _MIN_SUBTREES
        if n_records <= (1 if needs_more_subtrees else self._task_rows):
            return
        if path >> self._growth.max_depth:
            self.large_leaves[tree].add(path)
        elif self._nodes_left:
            self._nodes_left -= 1
            feature_sets = np.split(
                self._growth.feature_order(tree, path, self._width),
                [self._growth.tried],
            )
            self.open_nodes[tree, path] = [
                features.tolist() for features in feature_sets if len(features)
            ]

    def snapshot(self, edges: BinEdges) -> dict[int, tuple]:
        """Return each tree's binned splits, open-node features and large leaves as plain containers to broadcast."""
        bin_splits = defaultdict(dict)
        candidates = defaultdict(dict)
        for tree, splits in self.splits.items():
            for path, feature, threshold, _ in splits:
                bin_splits[tree][path] = feature, int(
                    edges.high[feature].searchsorted(threshold, "right")
                )
        for (tree, path), feature_sets in sorted(self.open_nodes.items()):
            candidates[tree][path] = feature_sets[0]
        return {
            tree: (bin_splits[tree], candidates[tree], self.large_leaves[tree])
            for tree in self._trees
        }

    def table(self) -> pa.Table:
        """Return the trunks as rows of the fragment table."""
        return pa.concat_tables(
            fragment_table(tree, TRUNK, self._fragment(tree)) for tree in self.splits
        )

    def _fragment(self, tree: int) -> TreeFragment:
        splits = np.array(self.splits.get(tree, []), dtype="i8, i8, f8, f8")
        return TreeFragment(
            *(splits[name].copy() for name in splits.dtype.names),
            *np.empty((3, 0), dtype=np.int64),
        )


def _sample_bags(
    train: TrainingSet, blocks: DataFrame, config: GrowthConfig, trees: Sequence[int]
) -> _Bags:
    """Encode the rows and sample their weights for the given trees. All passes use the same samples."""
    record_dtype = record_type(len(train.features))
    n_classes = len(train.classes)

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["records"]):
                records = np.frombuffer(packed.as_buffer(), record_dtype)
                codes = (
                    records["bins"].T.astype(np.int64) * n_classes + records["label"]
                )
                codes = codes.astype(BinnedRows.code_type(n_classes))
                weights = np.array(
                    [config.bag(records["weight"], tree, block) for tree in trees]
                )
                yield pa.record_batch(
                    {
                        "block": [block],
                        "codes": [codes.tobytes()],
                        "weights": [weights.tobytes()],
                    }
                )

    return _Bags(trees, blocks.mapInArrow(sample_blocks, _BAG_SCHEMA))


def _unpack(
    rows: pa.Table | pa.RecordBatch, n_features: int, n_classes: int, n_trees: int = 1
) -> Iterator[BinnedRows]:
    """Deserialize and concatenate packed bags or subtree inputs into one `BinnedRows` per tree."""
    codes = [
        np.frombuffer(part.as_buffer(), BinnedRows.code_type(n_classes)).reshape(
            n_features, -1
        )
        for part in rows["codes"]
    ]
    weights = [
        np.frombuffer(
            part.as_buffer(),
            f"i{len(part.as_buffer()) // n_trees // part_codes.shape[1]}",
        ).reshape(n_trees, -1)
        for part, part_codes in zip(rows["weights"], codes)
    ]
    codes = np.concatenate(codes, axis=1)
    return (
        BinnedRows(codes, np.concatenate(parts), n_classes) for parts in zip(*weights)
    )


def _bags_by_tree(
    batches: Iterator[pa.RecordBatch],
    trees: Sequence[int],
    n_features: int,
    n_classes: int,
) -> Iterator[tuple[int, int, BinnedRows]]:
    """Yield (first block id, tree, binned rows) for each chunk of blocks and each tree."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCKS_PER_BATCH):
            chunk = batch.slice(start, _BLOCKS_PER_BATCH)
            for tree, binned in zip(
                trees, _unpack(chunk, n_features, n_classes, len(trees))
            ):
                yield chunk["block"][0].as_py(), tree, binned


def _sum_histograms(histograms: pa.Table) -> np.ndarray:
    parts = [
        np.frombuffer(part.as_buffer(), np.int64).reshape(3, -1)
        for part in histograms["cells"]
    ]
    return np.array(sum_by_key(*np.concatenate(parts, axis=1)))


def _node_histograms(
    train: TrainingSet, bags: _Bags, trunks_bc: Broadcast
) -> DataFrame:
    """Compute a bounded number of packed partial class histograms per open node in a single pass."""
    n_features = len(train.features)
    n_classes = len(train.classes)
    bag_trees = bags.trees

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, tree, binned in _bags_by_tree(
            batches, bag_trees, n_features, n_classes
        ):
            bin_splits, candidates, _ = trunks_bc.value[tree]
            paths_to_visit = {
                path >> shift
                for path in candidates
                for shift in range(path.bit_length())
            }
            partials = [
                dict(
                    tree=tree,
                    path=path,
                    block=block,
                    cells=binned.histogram(rows, candidates[path], True).tobytes(),
                )
                for path, rows in binned.ends(bin_splits, paths_to_visit)
                if path in candidates
            ]
            if partials:
                yield pa.RecordBatch.from_pylist(partials)

    def merge_histograms(rows: pa.Table) -> pa.Table:
        return rows.select(["tree", "path", "block"])[:1].append_column(
            "cells", [[_sum_histograms(rows).tobytes()]]
        )

    histograms = bags.table.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)
    n_blocks = _block_count(train)
    while n_blocks > _BLOCKS_PER_SUM:
        rekeyed = histograms.withColumn("block", F.expr(f"block div {_BLOCKS_PER_SUM}"))
        histograms = rekeyed.groupBy("tree", "path", "block").applyInArrow(
            merge_histograms, _HISTOGRAM_SCHEMA
        )
        n_blocks = math.ceil(n_blocks / _BLOCKS_PER_SUM)
    return histograms


def _choose_splits(
    histograms: DataFrame, edges: BinEdges, n_classes: int, trunks_bc: Broadcast
) -> list[Row]:
    """Choose the best split for each open node from its histograms."""

    def choose_split(key: tuple, rows: pa.Table) -> pa.Table:
        tree, path = (part.as_py() for part in key)
        histogram = _sum_histograms(rows)
        candidates = np.array(trunks_bc.value[tree][1][path])
        slot, bin_index, label = np.unravel_index(
            histogram[0], (len(candidates), 1 << BIN_BITS, n_classes)
        )
        best = find_histogram_splits([histogram], len(candidates), n_classes)
        choice = {"tree": tree, "path": path, "mixed": bool(label.min() < label.max())}
        if not (choice["mixed"] and len(best.node)):
            return pa.Table.from_pylist(
                [
                    choice
                    | {"feature": -1, "threshold": 0.0, "gain": 0.0, "records": [0]}
                ]
            )
        feature = candidates[best.slot]
        counts = histogram[2]
        child_counts = np.bincount(
            bin_index[slot == best.slot] > best.last_left, counts[slot == best.slot]
        ).astype(np.int64)
        threshold = edges.threshold(feature, best.last_left, best.first_right)
        split = {
            "feature": feature[0],
            "threshold": threshold[0],
            "gain": best.gain[0],
            "records": child_counts,
        }
        return pa.Table.from_pylist([choice | split])

    return (
        histograms.groupBy("tree", "path")
        .applyInArrow(choose_split, _BEST_SPLIT_SCHEMA)
        .collect()
    )


def _grow_subtrees(
    train: TrainingSet,
    bags: _Bags,
    trees: Sequence[int],
    config: GrowthConfig,
    edges: BinEdges,
    trunks_bc: Broadcast,
) -> DataFrame:
    """Grow the subtrees of the given trees by packing each anchor's rows and shuffling them to a single task."""
    n_features = len(train.features)
    n_classes = len(train.classes)
    bag_trees = bags.trees

    def pack_subtree_inputs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tree, binned in _bags_by_tree(batches, bag_trees, n_features, n_classes):
            if tree not in trees:
                continue
            (bin_splits, _, large_leaves), packed = trunks_bc.value[tree], []
            for anchor, rows in binned.ends(
                bin_splits, {2 * path + side for path in bin_splits for side in (0, 1)}
            ):
                codes, weight, _ = (
                    binned.take(rows).class_totals()
                    if anchor in large_leaves
                    else binned.take(rows)
                )
                packed.append(
                    {
                        "tree": tree,
                        "anchor": anchor,
                        "codes": codes.tobytes(),
                        "weights": weight.tobytes(),
                    }
                )
            if packed:
                yield pa.RecordBatch.from_pylist(packed)

    def fit_subtree(key: tuple, rows: pa.Table) -> pa.Table:
        tree, anchor = (part.as_py() for part in key)
        (binned,) = _unpack(rows, n_features, n_classes)
        subtree = grow_subtree(
            binned, anchor, edges, config.max_depth, config.tried, config.tree_key(tree)
        )
        return fragment_table(tree, anchor, subtree)

    n_full_subtrees = (
        train.n_rows * len(trees) // max(_subtree_rows(train), _ROWS_PER_BLOCK)
    )
    return (
        bags.table.mapInArrow(pack_subtree_inputs, _SUBTREE_INPUT_SCHEMA)
        .repartition(
            max(
                get_cpu_bound_partition_count(train.spark),
                n_full_subtrees // _MIN_SUBTREES,
            ),
            "tree",
            "anchor",
        )
        .groupBy("tree", "anchor")
        .applyInArrow(fit_subtree, FRAGMENT_SCHEMA)
    )
