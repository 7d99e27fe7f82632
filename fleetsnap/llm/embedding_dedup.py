"""Embedding deduplication: cluster with spherical k-means, compare by cosine similarity, keep one vector per component.

Each vector is assigned to several nearest cells (clusters), so pairs that straddle a cell boundary are still compared.
A pair is counted only in the lowest-numbered cell it shares. Exact duplicates are merged first, and oversized cells are
compared exhaustively, one tile (pair of blocks) at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from fleetsnap.llm.documents import extend_schema, map_batches, map_groups
from fleetsnap.llm.tiles import (
    LINKS_SCHEMA,
    assign_blocks,
    summarize_links,
    with_components,
)
from fleetsnap.llm.vectors import (
    to_matrix,
    find_nearest_centroids,
    is_valid_vector,
    fit_kmeans,
    sample_by_hash,
    normalize_rows,
)
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.workspace import materialize_and_count, materialize

_SAMPLE_PER_CELL = 32


@dataclass(frozen=True)
class CellConfig:
    """Clustering settings. Each cell targets ``size`` vectors per label; fitting samples at most ``32 * max_count``."""

    size: int = 512
    per_vector: int = 4
    max_count: int = 8192
    block_rows: int = 1024


def _fit_centroids(nodes_df: DataFrame, n_nodes: int, cells: CellConfig) -> np.ndarray:
    if not n_nodes:
        return np.ones((1, 1))
    group_sizes_df = nodes_df.groupBy("label", F.size("vector").alias("width")).count()
    max_size, dim = group_sizes_df.agg(F.max(struct("count", "width"))).first()[0]
    n_cells = (
        1
        if max_size <= cells.size
        else min(cells.max_count, math.ceil(max_size * cells.per_vector / cells.size))
    )
    sample = sample_by_hash(
        nodes_df.select("label", "vector"), n_nodes, _SAMPLE_PER_CELL * n_cells
    )
    return fit_kmeans(
        normalize_rows(to_matrix(sample["vector"], dim)), n_cells, spherical=True
    )


def _assign_cells(
    centroids: np.ndarray, cells_per_vector: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        vectors = normalize_rows(to_matrix(batch["vector"], centroids.shape[1]))
        yield [
            *batch.columns,
            list(
                find_nearest_centroids(
                    vectors, centroids, min(cells_per_vector, len(centroids))
                )
            ),
        ]


def _compare_tile(threshold: float, tile: pa.Table) -> Iterator[Sequence]:
    block_ids = tile["block"].to_numpy()
    vectors = normalize_rows(to_matrix(tile["vector"]))
    left_idx, right_idx = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    is_similar = vectors[left_idx] @ vectors[right_idx].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if np.array_equal(left_idx, right_idx) else is_similar
    )
    src, dst = left_idx[src], right_idx[dst]
    cell_ids = to_matrix(tile["cells"]).astype(np.int32)
    earlier_cell_ids = np.where(
        cell_ids < tile["group"][0]["cell"].as_py(), cell_ids, -1
    )
    is_new = ~(earlier_cell_ids[src, :, None] == cell_ids[dst, None, :]).any(
        axis=(1, 2)
    )
    yield summarize_links(
        tile["node"].to_numpy(), tile["weight"].to_numpy(), src[is_new], dst[is_new]
    )


def _find_links(
    nodes_df: DataFrame, centroids: np.ndarray, threshold: float, cells: CellConfig
) -> DataFrame:
    assign_fn = partial(_assign_cells, centroids, cells.per_vector)
    assigned_df = materialize(
        map_batches(nodes_df, assign_fn, extend_schema(nodes_df, "cells array<int>"))
    )
    group_key = struct("label", F.size("vector").alias("width"), "cell")
    members_df = assigned_df.withColumn("cell", explode("cells")).withColumn(
        "group", group_key
    )
    blocks_df = assign_blocks(members_df, "group", "node", lit(1 / cells.block_rows))
    tiles_df = blocks_df.withColumn(
        "partner", explode(sequence(lit(0), col("n_blocks") - 1))
    ).select(
        "group",
        least("block", "partner").alias("left"),
        greatest("block", "partner").alias("right"),
        *("block", "node", "weight", "vector", "cells"),
    )
    return materialize(
        map_groups(
            tiles_df.groupBy("group", "left", "right"),
            partial(_compare_tile, threshold),
            LINKS_SCHEMA,
        )
    )


def group_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    label_col: str | None = "label",
    cells: CellConfig = CellConfig(),
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id`` and ``embedding``.

    Two vectors are linked if they have the same label, share a cell, and have a double-precision cosine similarity of
    at least ``threshold``. ``n_links`` counts direct links, ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags the vector with that id. With ``label_col=None``, labels are ignored.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other and get the same result.
    A row with a null id is linked as usual but never supplies the component id. Other columns are ignored.
    """
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint"),
        (col(label_col) if label_col else lit(0)).alias("label"),
        col("embedding").alias("vector"),
    )
    is_valid = col("label").isNotNull() & is_valid_vector(col("vector"))
    distinct_df = (
        vectors_df.filter(is_valid)
        .groupBy("label", "vector")
        .agg(count("*").alias("weight"))
    )
    nodes_df, n_nodes = materialize_and_count(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    links_df = _find_links(
        nodes_df, _fit_centroids(nodes_df, n_nodes, cells), threshold, cells
    )
    members_df = skew_safe_join(
        vectors_df.filter(is_valid), nodes_df, ["label", "vector"]
    ).select("vec_id", "node", "weight")
    invalid_df = vectors_df.filter(~is_valid).select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    components_df = with_components(members_df, "vec_id", links_df).unionByName(
        invalid_df
    )
    return components_df.withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )
