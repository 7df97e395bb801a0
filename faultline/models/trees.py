"""Decision tree and random forest classifiers.

Splits are invariant to feature scaling, so trees use the original sensor units and their rules are directly readable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.gini import ROOT, SplitRouter, leaf_class_probabilities
from faultline.functions.matrices import (
    double_array,
    restore_nulls,
    to_lists,
    to_matrix,
)
from faultline.functions.numbers import all_finite
from faultline.functions.voting import (
    PACKED_TREE,
    quantize_votes,
    count_votes,
    pack_tree,
)
from faultline.limits import MODEL_BYTES, TRUNK_BYTES
from faultline.models.base import ProbabilisticClassifier
from faultline.models.fragments import TRUNK, fragments_by_tree, merge_fragments
from faultline.models.training import TrainingSet
from faultline.models.tree_growth import GrowthConfig, grow_trees
from faultline.operators.joins import cogroup_in_blocks
from faultline.operators.partitioning import get_cpu_bound_partition_count
from faultline.operators.scaling import RobustScaler
from faultline.operators.splitting import SEED
from faultline.sources.storage import materialize, scratch_folder, settled
from faultline.sources.tables import write_table

# Maximum number of oversized trees whose subtrees rows are shuffled to at a time.
_MAX_ROUTED_TREES = 8
_VOTES_SCHEMA = "block bigint, ids binary, cells binary, votes binary"


def fit_decision_tree(
    train: TrainingSet, max_depth: int = 30, seed: int = SEED
) -> TreeModel:
    """Fit one unpruned Gini tree to all training rows."""
    config = GrowthConfig(
        trees=1,
        max_depth=max_depth,
        tried=len(train.features),
        bootstrap=False,
        seed=seed,
    )
    return TreeModel(
        train.scaler, train.classes, config.trees, grow_trees(train, config)
    )


def fit_random_forest(
    train: TrainingSet, trees: int = 100, max_depth: int = 30, seed: int = SEED
) -> TreeModel:
    """Fit unpruned Gini trees to bootstrap samples, with sqrt(n_features) candidate features per split."""
    config = GrowthConfig(
        trees,
        max_depth,
        tried=math.isqrt(len(train.features)),
        bootstrap=True,
        seed=seed,
    )
    return TreeModel(train.scaler, train.classes, trees, grow_trees(train, config))


class TreeModel(ProbabilisticClassifier):
    """Predicts the class with the highest mean leaf probability across trees and reports it as ``probability``.

    Trees are broadcast in groups that fit in `MODEL_BYTES`, and each group computes its votes map-side. If a single
    tree exceeds that limit, only its trunk is broadcast and the rows are shuffled to its subtrees.
    """

    kind = "trees"
    stored = ("n_trees", "fragments")

    def __init__(
        self,
        scaler: RobustScaler,
        classes: Sequence[str],
        n_trees: int,
        fragments: DataFrame,
    ) -> None:
        super().__init__(scaler, classes)
        self.n_trees, self.fragments = n_trees, fragments

    def splits(self) -> DataFrame:
        """Return one row per internal node: ``tree``, ``path``, ``feature`` index, ``threshold`` and ``gain``."""
        inline_expr = "inline(arrays_zip(split_path, feature, threshold, gain)) AS (path, feature, threshold, gain)"
        return self.fragments.selectExpr("tree", inline_expr)

    def leaves(self) -> DataFrame:
        """Return one row per class in each leaf: ``tree``, ``path``, ``label`` (class index) and ``weight``."""
        inline_expr = (
            "inline(arrays_zip(leaf_path, label, weight)) AS (path, label, weight)"
        )
        return self.fragments.selectExpr("tree", inline_expr)

    def leaf_visits(
        self, df: DataFrame, id_col: str, trees: Sequence[int] = (0,)
    ) -> DataFrame:
        """Return ``id``, ``path``, ``label`` and ``votes`` per complete row, given tree and class in the leaf reached.

        This scoring method supports trees of any size. ``df`` must be stored or materialized.
        """
        n_features = len(self.features)
        fragments = self._fragments_of(trees)
        trunks_bc = _broadcast_trees(fragments.filter(F.col("anchor") == TRUNK))

        def route_to_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            routers = {
                tree: SplitRouter.of(trunk)
                for tree, trunk in fragments_by_tree(trunks_bc.value).items()
            }
            for batch in batches:
                points = to_matrix(batch["point"], n_features)
                for tree in trees:
                    anchors = (
                        routers[tree].descend(points)
                        if tree in routers
                        else np.full(len(points), ROOT)
                    )
                    columns = [*batch.columns, np.full(len(points), tree), anchors]
                    yield pa.record_batch(columns, ["id", "point", "tree", "anchor"])

        def route_to_leaves(rows: pa.Table, subtrees: pa.Table) -> pa.Table:
            subtree = merge_fragments(subtrees)
            paths = SplitRouter.of(subtree).descend(
                to_matrix(rows["point"], n_features), subtrees["anchor"][0].as_py()
            )
            row_index, label, probability = leaf_class_probabilities(subtree, paths)
            ids = rows["id"].take(row_index)
            return pa.table(
                {
                    "id": ids,
                    "path": paths[row_index],
                    "label": label,
                    "votes": quantize_votes(probability),
                }
            )

        points = df.select(
            F.col(id_col).alias("id"), self._point().alias("point")
        ).filter("point IS NOT NULL")
        routed = points.mapInArrow(
            route_to_anchors,
            "id bigint, point array<double>, tree bigint, anchor bigint",
        )
        subtrees = fragments.filter(F.col("anchor") != TRUNK).withColumn(
            "id", F.col("anchor")
        )
        schema = "id bigint, path bigint, label bigint, votes bigint"
        return cogroup_in_blocks(
            materialize(routed), subtrees, ["tree", "anchor"], route_to_leaves, schema
        )

    def _point(self) -> Column:
        return F.when(all_finite(self.features), double_array(self.features))

    def _fragments_of(self, trees: Sequence[int]) -> DataFrame:
        return self.fragments.filter(F.col("tree").isin(list(trees)))

    @cached_property
    def _groups(self) -> tuple[list[list[int]], list[list[int]]]:
        """The tree groups that are broadcast in full, and the groups for which only the trunks are broadcast."""
        spark = self.fragments.sparkSession
        size_expr = "24L * (size(split_path) + size(leaf_path) + 2)"
        size_aggs = F.expr(f"sum({size_expr})"), F.expr(
            f"sum(if(anchor = {TRUNK}, {size_expr}, 0))"
        )
        sizes = sorted(self.fragments.groupBy("tree").agg(*size_aggs).collect())
        limit = MODEL_BYTES.of(spark)
        broadcastable = {
            tree: total_bytes for tree, total_bytes, _ in sizes if total_bytes <= limit
        }
        oversized = {
            tree: trunk_bytes
            for tree, total_bytes, trunk_bytes in sizes
            if total_bytes > limit
        }
        # Use half the limit, since a worker may still hold one group while it loads the next.
        broadcast_groups = _group_trees(broadcastable, limit // 2, self.n_trees)
        return broadcast_groups, _group_trees(
            oversized, TRUNK_BYTES.of(spark), _MAX_ROUTED_TREES
        )

    @cached_property
    def _whole_model(self) -> Broadcast:
        return _broadcast_packed_trees(_pack_trees(self.fragments))

    @cached_property
    def _stored_trees(self) -> DataFrame:
        """The broadcastable trees, stored partitioned by tree so that each group reads only its own partitions."""
        fragments = self._fragments_of(
            [tree for trees in self._groups[0] for tree in trees]
        )
        return write_table(
            _pack_trees(fragments),
            scratch_folder(fragments.sparkSession, "trees"),
            "tree",
        )

    def _with_odds(self, df: DataFrame) -> DataFrame:
        broadcast_groups, routed_groups = self._groups
        if len(broadcast_groups) <= 1 and not routed_groups:
            return df.withColumn("_odds", self._votes_of(self._whole_model))

        indexed = materialize(
            df.withColumn("_row", F.monotonically_increasing_id()).drop("_odds")
        )
        zero_votes = F.when(
            all_finite(self.features),
            F.array_repeat(F.lit(0).cast("bigint"), len(self.classes)),
        )
        scored = (
            self._add_group_votes(indexed, broadcast_groups)
            if broadcast_groups
            else indexed.withColumn("_odds", zero_votes)
        )
        return (
            self._add_routed_votes(
                materialize(scored) if broadcast_groups else scored, routed_groups
            )
            if routed_groups
            else scored
        )

    def _add_group_votes(self, df: DataFrame, groups: list[list[int]]) -> DataFrame:
        """Add the votes of the broadcast groups. Points are packed once, and each group stores only nonzero votes."""
        n_classes = len(self.classes)
        n_features = len(self.features)

        def pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ids = batch["_row"].to_numpy()
                points = to_matrix(batch["point"], n_features)
                yield pa.record_batch(
                    {
                        "block": ids[:1],
                        "ids": [ids.tobytes()],
                        "points": [points.tobytes()],
                    }
                )

        def score_group(trees: list[int]) -> DataFrame:
            trees_bc = _broadcast_packed_trees(
                self._stored_trees.filter(F.col("tree").isin(trees))
            )

            def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for block in (
                    batch.slice(i, 1) for batch in batches for i in range(len(batch))
                ):
                    points = np.frombuffer(block["points"][0].as_py()).reshape(
                        -1, n_features
                    )
                    votes = count_votes(trees_bc.value, points, n_classes).ravel()
                    indices = np.flatnonzero(votes)
                    ids = block["ids"] if trees == groups[0] else [b""]
                    columns = [
                        block["block"],
                        ids,
                        [indices.tobytes()],
                        [votes[indices].tobytes()],
                    ]
                    yield pa.record_batch(columns, ["block", "ids", "cells", "votes"])

            group_votes = materialize(blocks.mapInArrow(vote, _VOTES_SCHEMA))
            trees_bc.destroy()
            return group_votes

        def sum_votes(block_votes: pa.Table) -> pa.Table:
            ids = np.frombuffer(b"".join(block_votes["ids"].to_pylist()), np.int64)
            totals = np.zeros(len(ids) * n_classes, dtype=np.int64)
            for indices, votes in zip(block_votes["cells"], block_votes["votes"]):
                totals[np.frombuffer(indices.as_buffer(), np.int64)] += np.frombuffer(
                    votes.as_buffer(), np.int64
                )
            return pa.table({"_row": ids, "_odds": to_lists(totals, len(ids))})

        complete = df.filter(all_finite(self.features)).select(
            "_row", double_array(self.features).alias("point")
        )
        blocks = materialize(
            complete.mapInArrow(pack_points, "block bigint, ids binary, points binary")
        )
        all_votes = reduce(DataFrame.union, map(score_group, groups))
        return df.join(
            all_votes.groupBy("block").applyInArrow(
                sum_votes, "_row bigint, _odds array<bigint>"
            ),
            "_row",
            "left",
        )

    def _add_routed_votes(self, df: DataFrame, groups: list[list[int]]) -> DataFrame:
        def sum_by_class(votes: DataFrame) -> DataFrame:
            return votes.groupBy("id", "label").agg(F.sum("votes").alias("votes"))

        partials = [
            settled(sum_by_class(self.leaf_visits(df, "_row", trees)))
            for trees in groups
        ]
        vote_map = F.expr(
            "map_from_entries(collect_list(struct(label, votes))) AS _more"
        )
        votes = (
            sum_by_class(reduce(DataFrame.union, partials))
            .groupBy(F.col("id").alias("_row"))
            .agg(vote_map)
        )
        total_votes = F.expr(
            "transform(_odds, (earlier, class) -> earlier + coalesce(_more[class], 0))"
        )
        return df.join(votes, "_row", "left").withColumn("_odds", total_votes)

    def _votes_of(self, trees_bc: Broadcast) -> Column:
        """Return a column of per-class votes from the broadcast trees."""
        n_classes = len(self.classes)
        n_features = len(self.features)

        @F.arrow_udf("array<bigint>")
        def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                votes = count_votes(
                    trees_bc.value, to_matrix(batch, n_features), n_classes
                )
                yield restore_nulls(to_lists(votes.ravel(), len(votes)), batch)

        return vote(self._point())


def _group_trees(
    sizes: Mapping[int, int], max_bytes: int, max_trees: int
) -> list[list[int]]:
    """Batch consecutive trees into groups limited by ``max_bytes`` and ``max_trees``."""
    groups, remaining_bytes = [], -1
    for tree, size in sizes.items():
        if size > remaining_bytes or len(groups[-1]) == max_trees:
            groups.append([])
            remaining_bytes = max_bytes
        groups[-1].append(tree)
        remaining_bytes -= size
    return groups


def _broadcast_trees(fragments: DataFrame) -> Broadcast:
    """Broadcast fragments without their gains, which scoring does not need. The caller must check their size."""
    return fragments.sparkSession.sparkContext.broadcast(
        fragments.withColumn("gain", F.slice("gain", 1, 0)).toArrow()
    )


def _pack_trees(fragments: DataFrame) -> DataFrame:
    """Pack fragments into one row per ``tree`` for scoring. The caller must check the tree sizes."""

    def pack_fragments(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [{"tree": rows["tree"][0].as_py(), **pack_tree(merge_fragments(rows))}]
        )

    schema = ", ".join(["tree bigint", *(f"`{name}` binary" for name in PACKED_TREE)])
    stripped = fragments.withColumn("gain", F.slice("gain", 1, 0))
    return (
        stripped.repartition(
            get_cpu_bound_partition_count(stripped.sparkSession), "tree"
        )
        .groupBy("tree")
        .applyInArrow(pack_fragments, schema)
    )


def _broadcast_packed_trees(trees: DataFrame) -> Broadcast:
    """Broadcast packed trees for zero-copy use by workers. The caller must check their size."""
    return trees.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in trees.select(*PACKED_TREE).collect()]
    )
