"""A k-nearest-neighbour join on Euclidean distance that avoids a cross join of queries and targets.

Targets that fit in one task are broadcast and searched map-side. Otherwise the space is partitioned into cells:
each query first searches its home cell (the one containing it) to bound its radius, then only the cells within it.
Cells are stored as table partitions, so a search reads only the partitions its queries need.
Queries and matches are shuffled in packed binary batches, so Spark handles one row per query only at input and output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.kd_tree import (
    KdTree,
    PointIndex,
    top_k_indices,
    squared_search_radius,
)
from faultline.functions.matrices import (
    unpack_records,
    restore_nulls,
    run_starts,
    to_lists,
    to_matrix,
    pack_records,
)
from faultline.limits import TASK_ROWS
from faultline.operators.joins import cogroup_in_blocks
from faultline.sources.storage import materialize, scratch_folder, settled
from faultline.sources.tables import write_table

MIN_CELLS, MAX_CELLS = 16, 1 << 16
_TARGETS_PER_CELL = 100_000
_SAMPLE_POINTS_PER_CELL = 32
_NEIGHBOURS_TYPE = "array<struct<id: bigint, label: int, distance: double>>"
# A part covers this many consecutive query ids. A packed batch holds queries or matches from a single part.
_QUERIES_PER_PART = 8192
# Approximate number of queries unpacked at a time when searching a cell.
_QUERIES_PER_CHUNK = 3 * _QUERIES_PER_PART
_QUERY_BATCH_SCHEMA = "id bigint, cell bigint, n bigint, queries binary"
_SEARCH_RESULT_SCHEMA = "part bigint, queries binary, matches binary"
_MATCH_DTYPE = np.dtype(
    [("query", "<i8"), ("id", "<i8"), ("label", "<i4"), ("distance", "<f8")]
)


def drop_excess_duplicates(targets: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids at each point. Ties go to the lower id, so the rest can never be neighbours.

    Spark applies the window limit in each partition before the shuffle, so heavily duplicated points do not cause skew.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("point"), "point").orderBy("id")
    )
    return (
        targets.withColumn("_copy", duplicate_rank)
        .filter(F.col("_copy") <= k)
        .drop("_copy")
    )


class NeighbourSearch:
    """Finds the ``k`` nearest rows in ``targets``, a stored table with a unique ``id``, a ``label`` and a ``point``.

    The targets are prepared on first use and reused for later searches, such as streaming micro-batches.
    """

    def __init__(self, targets: DataFrame, k: int) -> None:
        self._targets = targets
        self._k = k
        self._spark = targets.sparkSession

    def attach(self, df: DataFrame, point: Column, reach: float = 1.0) -> DataFrame:
        """Add a ``neighbours`` array of ``id``, ``label`` and ``distance``, nearest first, or null for a null point.

        The search is exact when ``reach`` is 1. A lower value skips cells that intersect only the outer part of the
        search radius, and each neighbour is then at most ``1 / reach`` times as far as the true one. Results are
        deterministic in both cases.
        """
        if self._n_targets == 0:
            return df.withColumn("neighbours", F.lit(None).cast(_NEIGHBOURS_TYPE))
        if reach == 1 and self._n_targets <= TASK_ROWS.of(self._spark):
            return df.withColumn(
                "neighbours", _search_broadcast(point, self._shared_targets, self._k)
            )

        rows = materialize(df.withColumn("_query", F.monotonically_increasing_id()))
        queries = rows.select(F.col("_query").alias("id"), point.alias("point")).filter(
            "point IS NOT NULL"
        )
        neighbours = _search_by_cell(queries, *self._cells, self._k, reach)
        return rows.join(neighbours, "_query", "left").drop("_query")

    @cached_property
    def _n_targets(self) -> int:
        return self._targets.count()

    @cached_property
    def _shared_targets(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(self._targets.toArrow())

    @cached_property
    def _cells(self) -> tuple[DataFrame, Broadcast]:
        """The targets partitioned by ``cell``, and a broadcast k-d tree with the bounding box of each cell's targets.

        Cell boundaries come from a bounded sample selected by id hash, so they are the same on any cluster.
        """
        n_cells = min(
            max(math.ceil(self._n_targets / _TARGETS_PER_CELL), MIN_CELLS), MAX_CELLS
        )
        samples_per_cell = max(_SAMPLE_POINTS_PER_CELL, 2 * self._k)
        is_sampled = (
            F.pmod(F.xxhash64("id"), F.lit(self._n_targets))
            < n_cells * samples_per_cell
        )
        sample_points = (
            self._targets.filter(is_sampled).toArrow().sort_by("id")["point"]
        )
        n_dims = len(sample_points[0])
        sc = self._spark.sparkContext
        tree = KdTree.build(
            to_matrix(sample_points, n_dims), samples_per_cell * 3 // 2, self._k
        )

        with_cells = self._targets.withColumn(
            "cell", _assign_cell(sc.broadcast(tuple(tree)))
        )
        targets = write_table(
            with_cells.hint("rebalance", "cell"),
            scratch_folder(self._spark, "cells"),
            "cell",
        )
        bounds = (
            F.array(*(agg_func(F.col("point")[axis]) for axis in range(n_dims)))
            for agg_func in (F.min, F.max)
        )
        cell, low, high = targets.groupBy("cell").agg(*bounds).toArrow().columns
        tree = tree.enclosing(
            cell.to_numpy(), to_matrix(low, n_dims), to_matrix(high, n_dims)
        )
        return targets, sc.broadcast(tuple(tree))


def _to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["point"], len(rows["point"][0]))


def _search_broadcast(point: Column, targets: Broadcast, k: int) -> Column:
    @F.arrow_udf(_NEIGHBOURS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, labels = (targets.value[name].to_numpy() for name in ("id", "label"))
        index = PointIndex(_to_point_matrix(targets.value), ids, k)
        for points in batches:
            queries = to_matrix(points, index.points.shape[1])
            nearest = index.nearest(queries)
            fields = [ids[nearest.position], labels[nearest.position], nearest.distance]
            structs = pa.StructArray.from_arrays(fields, ["id", "label", "distance"])
            yield restore_nulls(to_lists(structs, len(queries)), points)

    return search(point)


def _assign_cell(cells: Broadcast) -> Column:
    @F.arrow_udf("bigint")
    def find_home_cell(points: pa.Array) -> pa.Array:
        tree = KdTree(*cells.value)
        return pa.array(tree.home(to_matrix(points, tree.low.shape[1])))

    return find_home_cell("point")


def _search_by_cell(
    queries: DataFrame, targets: DataFrame, cells: Broadcast, k: int, reach: float
) -> DataFrame:
    """Return the ``neighbours`` of each ``_query``, searching its home cell first and then nearby cells."""
    query_dtype = np.dtype(
        [
            ("id", "<i8"),
            ("radius", "<f8"),
            ("point", "<f8", KdTree(*cells.value).low.shape[1:]),
        ]
    )

    def route_to_home_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = np.empty(len(batch), query_dtype)
            records["id"], records["radius"], records["point"] = (
                batch["id"].to_numpy(),
                np.inf,
                _to_point_matrix(batch),
            )
            home_cells = KdTree(*cells.value).home(records["point"])
            order = np.argsort(home_cells, kind="stable")
            yield _pack_query_batches(records.take(order), home_cells[order])

    def route_to_nearby_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree = KdTree(*cells.value)
        for part in (
            np.frombuffer(packed.as_buffer(), query_dtype)
            for batch in batches
            for packed in batch["queries"]
        ):
            home_cells = tree.home(part["point"])
            for cell, rows in tree.within(
                part["point"], squared_search_radius(part["radius"] * reach)
            ):
                if len(rows := rows[home_cells[rows] != cell]):
                    yield _pack_query_batches(part.take(rows), np.full(len(rows), cell))

    def search_cells(batches_df: DataFrame, keep_queries: bool) -> DataFrame:
        def search(query_batches: pa.Table, cell_targets: pa.Table) -> pa.Table:
            return _search_cell(
                query_batches, cell_targets, query_dtype, k, keep_queries
            )

        cell_ids = [row.cell for row in batches_df.select("cell").distinct().collect()]
        return cogroup_in_blocks(
            batches_df,
            targets.filter(F.col("cell").isin(cell_ids)),
            ["cell"],
            search,
            _SEARCH_RESULT_SCHEMA,
            "n",
        )

    def select_top_k(results: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        matches = unpack_records(results["matches"], _MATCH_DTYPE)
        matches = matches.take(
            top_k_indices(matches["query"], matches["id"], matches["distance"], k)
        )
        return matches, run_starts(matches["query"])

    def update_search_radii(results: pa.Table) -> pa.Table:
        (matches, starts), records = select_top_k(results), unpack_records(
            results["queries"], query_dtype
        )
        records = records.take(np.unique(records["id"], return_index=True)[1])
        matched = np.searchsorted(records["id"], matches["query"][starts])
        records["radius"][matched] = np.maximum.reduceat(matches["distance"], starts)
        return pa.table(
            {
                "part": results["part"][:1],
                "queries": [records.tobytes()],
                "matches": [matches.tobytes()],
            }
        )

    def unpack_neighbours(results: pa.Table) -> pa.Table:
        (matches, starts), names = select_top_k(results), ["id", "label", "distance"]
        structs = pa.StructArray.from_arrays(
            [matches[name].copy() for name in names], names
        )
        neighbours = pa.ListArray.from_arrays(
            np.append(starts, len(matches)).astype(np.int32), structs
        )
        return pa.table({"_query": matches["query"][starts], "neighbours": neighbours})

    home_batches = materialize(
        queries.mapInArrow(route_to_home_cells, _QUERY_BATCH_SCHEMA)
    )
    home_results = settled(
        search_cells(home_batches, keep_queries=True)
        .groupBy("part")
        .applyInArrow(update_search_radii, _SEARCH_RESULT_SCHEMA)
    )
    nearby_results = search_cells(
        home_results.select("queries").mapInArrow(
            route_to_nearby_cells, _QUERY_BATCH_SCHEMA
        ),
        keep_queries=False,
    )
    results = home_results.union(nearby_results).drop("queries")
    return results.groupBy("part").applyInArrow(
        unpack_neighbours, f"_query bigint, neighbours {_NEIGHBOURS_TYPE}"
    )


def _search_cell(
    query_batches: pa.Table,
    cell_targets: pa.Table,
    query_dtype: np.dtype,
    k: int,
    keep_queries: bool,
) -> pa.Table:
    """Find each query's nearest targets in one cell, unpacking a few batches at a time to limit memory use."""
    ids = cell_targets["id"].to_numpy()
    labels = cell_targets["label"].to_numpy()
    index = PointIndex(_to_point_matrix(cell_targets), ids, k)
    order = np.argsort(query_batches["id"].to_numpy())
    results = []
    chunk_ids = np.cumsum(query_batches["n"].to_numpy()[order]) // _QUERIES_PER_CHUNK
    packed_queries = query_batches["queries"]
    for batch_indices in np.split(order, run_starts(chunk_ids)[1:]):
        records = unpack_records(
            [packed_queries[i] for i in batch_indices], query_dtype
        )
        nearest = index.nearest(records["point"], records["radius"])
        parts = records["id"] // _QUERIES_PER_PART
        fields = [
            records["id"][nearest.row],
            ids[nearest.position],
            labels[nearest.position],
            nearest.distance,
        ]
        starts = run_starts(parts)
        matches = pack_records(
            np.rec.fromarrays(fields, _MATCH_DTYPE),
            np.searchsorted(nearest.row, starts),
        )
        output_queries = (
            pack_records(records, starts) if keep_queries else [b""] * len(starts)
        )
        results.append(
            pa.table(
                {"part": parts[starts], "queries": output_queries, "matches": matches}
            )
        )
    return pa.concat_tables(results)


def _pack_query_batches(records: np.ndarray, cell_ids: np.ndarray) -> pa.RecordBatch:
    """Pack queries, already sorted by cell and id, into one batch per cell and part, keyed by its first query id."""
    starts = np.union1d(
        run_starts(cell_ids), run_starts(records["id"] // _QUERIES_PER_PART)
    )
    columns = [
        records["id"][starts],
        cell_ids[starts],
        np.diff(starts, append=len(cell_ids)),
        pack_records(records, starts),
    ]
    return pa.record_batch(columns, ["id", "cell", "n", "queries"])
