"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.stages import checkpoint_and_compact, stored
from faultline.operators.joins import compute_salt, salted_join, salt_bitmask


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of a two-column edge list with its ``component``, the smallest reachable node.

    Each node picks its smallest neighbour as its parent. Parent edges are then redirected to the grandparent, and
    other edges to their endpoints' parents, until only stars remain (Liu and Tarjan, 2019). Path lengths halve each
    iteration. Adjacency lists are never collected and the joins are salted, so nodes of any degree are supported.
    """
    edges = _canonical_edges(edge_list, *map(F.col, edge_list.columns))
    salt = compute_salt("high", "low")
    while True:
        endpoints = edges.select(
            F.explode(F.array("high", "low")).alias("node"), "high", "low"
        )
        nodes = checkpoint_and_compact(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"),
                F.count("*").alias("degree"),
                salt_bitmask(salt),
            )
        )
        if not nodes.filter("parent < node AND degree > 1").count():
            return nodes.selectExpr("node", "parent AS component")
        for end in ("high", "low"):
            edges = salted_join(
                edges,
                nodes.selectExpr(f"node {end}", f"parent {end}_parent", "_salts"),
                [end],
                salt,
            )
        edges = _canonical_edges(
            edges,
            F.expr("if(low = high_parent, high, high_parent)"),
            F.col("low_parent"),
        )


def _canonical_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    ordered = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return stored(ordered.filter("high > low").distinct(), "links")
