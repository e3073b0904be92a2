"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with the ID of its connected ``component``.

    ``edges`` has two columns, ``a`` and ``b``, both strings or both integers. Edge direction,
    duplicate edges and self-loops are ignored.

    Each iteration hashes the edges on both endpoints into partitions of bounded size, so high-degree
    nodes cause no skew. Each task runs union-find on its partition, every node is relabeled to the
    lowest-priority node it was merged with, and the resulting self-loops are dropped. Priorities are
    rehashed each time, which contracts even a long chain by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings: list[DataFrame] = []
    remaining_edges = stash(_deduplicate_edges(edges))
    while num_edges := remaining_edges.count():
        priorities = {
            f"{end}_priority": xxhash64(lit(len(mappings)), end) for end in "ab"
        }
        num_partitions = math.ceil(num_edges / edges_per_task)
        mapping = stash(
            remaining_edges.repartition(num_partitions, "a", "b")
            .withColumns(priorities)
            .mapInPandas(
                _make_partition_merger(),
                f"node {node_type}, component {node_type}, priority bigint",
            )
            .groupBy("node")
            .agg(F.min(struct("priority", "component"))["component"].alias("component"))
        )
        mappings.append(mapping)
        if num_partitions == 1:
            break
        remaining_edges = stash(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges, "a", mapping), "b", mapping
                )
            )
        )

    labels = mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = stash(_relabel_nodes(mapping, "component", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where(col("a") != col("b")).select(
        least("a", "b"), greatest("a", "b")
    )
    return canonical_edges.toDF("a", "b").distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined_df = skew_aware_join(df, mapping.toDF(column, "_moved"), [column])
    return joined_df.withColumn(column, coalesce("_moved", column)).drop("_moved")


def _make_partition_merger():
    """Build the per-partition union-find step as a closure, so executors do not need this package installed."""

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        edges = pd.concat(edge_batches)
        endpoints = pd.DataFrame(
            {
                "node": np.r_[edges["a"], edges["b"]],
                "priority": np.r_[edges["a_priority"], edges["b_priority"]],
            }
        )
        nodes = endpoints.drop_duplicates("node").sort_values(
            ["priority", "node"], ignore_index=True
        )
        a, b = np.split(pd.Index(nodes["node"]).get_indexer(endpoints["node"]), 2)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        roots = nodes.iloc[parent].reset_index(drop=True)
        yield pd.DataFrame(
            {
                "node": nodes["node"],
                "component": roots["node"],
                "priority": roots["priority"],
            }
        )

    return merge_partition
