"""Find connected components and tree roots in a logarithmic number of iterations."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.workspace import checkpoint, materialize_and_count

# Serialize this module's code with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCHES_IN_MEMORY = 50


def find_local_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component, using an in-memory edge list."""
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_local_components(
    seed: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Within each chunk of edges, map every node to the node with the lowest random rank in its component."""
    while chunk := list(islice(batches, _MAX_BATCHES_IN_MEMORY)):
        edges = pd.concat(chunk)
        codes, nodes = pd.factorize(np.concatenate([edges["left"], edges["right"]]))
        rank = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
            np.int64
        )
        rank_order = np.argsort(rank)
        left, right = np.split(np.argsort(rank_order)[codes], 2)
        centre_indices = rank_order[find_local_components(left, right, len(nodes))]
        yield pd.DataFrame(
            {
                "node": nodes[rank_order],
                "centre": nodes[centre_indices],
                "rank": rank[centre_indices],
            }
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        skew_safe_join(df, label_lookup, column)
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected edges between ``left`` and ``right``, both strings or both integers.

    Each iteration merges every node into its lowest-ranked neighbour under a new random ranking, which shrinks both
    chains and stars by a constant factor (randomised contraction; Bögeholz, Brand and Todor, 2020). Each task first
    contracts its local edges. A component is labelled with an arbitrary one of its nodes.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    star_schema = f"node {node_type}, centre {node_type}, rank bigint"
    mappings: list[DataFrame] = []
    while True:
        stars = checkpoint(
            edges.mapInPandas(
                partial(_contract_local_components, len(mappings)), star_schema
            )
        )
        mapping = stars.groupBy("node").agg(
            F.min(struct("rank", "centre"))["centre"].alias("component")
        )
        mappings.append(mapping)
        star_edges = stars.where(col("node") != col("centre")).selectExpr(
            "node AS left", "centre AS right"
        )
        contracted = _relabel(_relabel(star_edges, "left", mapping), "right", mapping)
        edges, n_edges = materialize_and_count(
            contracted.where(col("left") != col("right")).distinct()
        )
        if n_edges == 0:
            break
    labels = mappings.pop()
    while mappings:
        labels, _ = materialize_and_count(_relabel(mappings.pop(), "component", labels))
    return labels


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Return ``(node, parent, root, depth)`` for a forest of ``(node, parent)`` rows, using pointer doubling.

    Roots must have a null parent, every other parent must itself be a node, and there must be no cycles.
    """
    is_root = col("parent").isNull()
    state = nodes.select(
        "node",
        "parent",
        coalesce("parent", "node").alias("root"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )
    while True:
        state, n_unresolved = materialize_and_count(state, counting=~col("settled"))
        if n_unresolved == 0:
            return state.drop("settled")
        ancestors = state.select(
            col("node").alias("root"), struct("root", "depth", "settled").alias("jump")
        )
        updated = skew_safe_join(
            state.where(~col("settled")), ancestors, "root", "inner"
        ).select(
            "node",
            "parent",
            "jump.root",
            (col("depth") + col("jump.depth")).alias("depth"),
            "jump.settled",
        )
        state = state.where("settled").unionByName(updated)
