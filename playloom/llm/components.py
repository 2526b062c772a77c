"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from playloom.operators.joins import lookup
from playloom.operators.staging import Staged, stage, workspace


def connected_components(edge_list: DataFrame) -> Staged:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for every node except the component roots.

    ``edge_list`` has two id columns. In each iteration every node takes its smallest neighbour as its parent; the edge
    to the parent is redirected to the grandparent, and any other edge to its endpoints' parents (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019). The edge count never grows, and a path of
    ``n`` nodes converges in about ``log n`` iterations.
    """
    # Stage the edges as tables, because a checkpoint keeps Spark's size estimate, which each iteration would cube.
    with workspace(edge_list.sparkSession, "components") as store:
        edges = store(_orient_edges(edge_list.toDF("a", "b")))
        while True:
            parents = stage(
                edges.frame.groupBy("node").agg(F.min("neighbour").alias("parent"))
            )
            neighbour_parents = replace(
                parents, frame=parents.frame.toDF("neighbour", "beyond")
            )
            joined = lookup(
                lookup(edges, parents, "node"),
                neighbour_parents,
                "neighbour",
                "left",
                keys_from=edges,
            )
            is_parent_edge, observation = (
                col("neighbour") == col("parent"),
                Observation(),
            )
            changed_count = count_if(~is_parent_edge | col("beyond").isNotNull()).alias(
                "moved"
            )
            updated_edges = joined.observe(observation, changed_count).select(
                when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
                coalesce("beyond", "neighbour").alias("b"),
            )
            edges = store(_orient_edges(updated_edges))
            if not observation.get["moved"]:
                return replace(
                    parents, frame=parents.frame.toDF("doc_id", "component_id")
                )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
