"""Blocked pairwise comparison for groups of any size, summarizing links without materializing every pair."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, xxhash64

from fleetsnap.operators.graphs import connected_components, find_local_components
from fleetsnap.operators.keyed import skew_safe_join

LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"


def assign_blocks(
    df: DataFrame, group_column: str, member_column: str, block_fraction: Column
) -> DataFrame:
    """Add each group's ``n_blocks`` and a ``block`` in ``[0, n_blocks)``, assigned by hashing ``member_column``.

    ``block_fraction`` is the fraction of a block's capacity that each row uses.
    """
    block_counts_df = df.groupBy(group_column).agg(
        ceil(F.sum(block_fraction.cast("decimal(18, 9)"))).cast("int").alias("n_blocks")
    )
    with_counts_df = skew_safe_join(
        df, block_counts_df.filter(col("n_blocks") > 1), group_column
    ).fillna({"n_blocks": 1})
    return with_counts_df.withColumn(
        "block", pmod(xxhash64(member_column, group_column), "n_blocks").cast("int")
    )


def summarize_links(
    nodes: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Sequence:
    """Convert a tile's linked row index pairs to ``LINKS_SCHEMA``: one row per linked node, with its local root."""
    n_links = np.bincount(left, weights[right], len(nodes)) + np.bincount(
        right, weights[left], len(nodes)
    )
    is_linked = n_links > 0
    return (
        nodes[is_linked],
        nodes[find_local_components(left, right, len(nodes))][is_linked],
        n_links[is_linked].astype(np.int64),
    )


def find_link_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the nodes in ``links_df``."""
    return connected_components(
        links_df.select(col("node").alias("left"), col("root").alias("right"))
    )


def with_components(
    members_df: DataFrame, id_column: str, links_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members_df``, where each row is one of ``weight`` copies of a ``node``."""
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_df = skew_safe_join(
        members_df, find_link_components(links_df).join(degrees_df, "node"), "node"
    ).withColumns(
        {
            "component": coalesce("component", "node"),
            "n_links": coalesce("n_links", lit(0)) + col("weight") - 1,
        }
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return skew_safe_join(labelled_df, component_ids_df, "component").drop(
        "component", "node", "weight"
    )
