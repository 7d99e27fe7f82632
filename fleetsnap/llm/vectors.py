"""Vector validation, bounded deterministic sampling, and k-means clustering on a sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, pmod, xxhash64

from fleetsnap.llm.documents import concat_ranges

_KMEANS_ITERATIONS = 10
_MAX_SCORES_PER_CHUNK = 1 << 22


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null, non-zero and has no null or non-finite components."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as float64 rows, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    width = width or sizes.max(initial=1)
    if (sizes == width).all():
        return values.reshape(-1, width).astype(np.float64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = concat_ranges(0 * sizes, sizes)
    matrix = np.zeros((len(sizes), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row; zero rows stay zero. Rows are scaled first so that squaring cannot overflow."""
    scaled = matrix / np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).smallest_subnormal
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def sample_by_hash(df: DataFrame, n_rows: int, limit: int) -> pa.Table:
    """Sample at most ``limit`` of the ``n_rows`` rows by content hash, so that the result is deterministic."""
    hash_fraction = pmod(xxhash64(*df.columns), lit(1 << 53)) / (1 << 53)
    return (
        df.filter(hash_fraction < (2 * limit + 50) / n_rows)
        .orderBy(hash_fraction)
        .limit(limit)
        .toArrow()
    )


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centroids, in no particular order.

    For unit-length centroids, this is equivalent to ranking by cosine similarity.
    """
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    indices = np.zeros((len(points), count), np.int32)
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(centroids))
    for start in range(0, len(points), chunk_size):
        distances = (
            half_squared_norms - points[start : start + chunk_size] @ centroids.T
        )
        nearest = (
            distances.argmin(axis=1, keepdims=True)
            if count == 1
            else distances.argpartition(count - 1, axis=1)
        )
        indices[start : start + chunk_size] = nearest[:, :count]
    return indices


def fit_kmeans(sample: np.ndarray, k: int, spherical: bool = False) -> np.ndarray:
    """Fit up to ``k`` centroids to a shuffled sample with Lloyd's algorithm. Spherical centroids have unit length."""
    centroids = sample[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = find_nearest_centroids(sample, centroids)[:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, sample)
        centroids[sizes > 0] = (
            normalize_rows(sums[sizes > 0])
            if spherical
            else sums[sizes > 0] / sizes[sizes > 0, None]
        )
    return centroids
