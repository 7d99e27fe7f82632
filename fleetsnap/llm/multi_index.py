"""Approximate nearest neighbour search by inner product with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell. A
query uses a heap to probe cells in order of their summed distances until it has enough candidates, which are then
reranked on the original vectors. The candidate budget depends on the data, so it is calibrated against a brute-force
search on a sample of the queries.

Entries are partitioned into shards of bounded size, in cell order. Queries are routed in blocks to the shards that
contain their cells.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    row_number,
    size,
    struct,
)

from fleetsnap.llm.documents import (
    extend_schema,
    map_batches,
    map_groups,
    offsets,
    concat_ranges,
)
from fleetsnap.llm.hashing import differs_from_previous
from fleetsnap.llm.tiles import assign_blocks
from fleetsnap.llm.vectors import (
    to_matrix,
    find_nearest_centroids,
    is_valid_vector,
    fit_kmeans,
    sample_by_hash,
)
from fleetsnap.workspace import materialize_and_count, materialize

_ENTRIES_PER_CELL = 32
_SAMPLE_PER_CENTROID = 64
_QUERY_BLOCK_SIZE = 256
_CALIBRATION_QUERIES = 256
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, cell int, score double"


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        head, tail = np.hsplit(vectors, [self.first.shape[1]])
        return (
            find_nearest_centroids(head, self.first) * len(self.second)
            + find_nearest_centroids(tail, self.second)
        )[:, 0]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells, nearest first, using the negated inner product as the distance for each half."""
        head, tail = np.hsplit(query, [self.first.shape[1]])
        rows = sorted(zip((-self.first @ head).tolist(), range(len(self.first))))
        columns = sorted(zip((-self.second @ tail).tolist(), range(len(self.second))))
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` has ``vec_id, vector, cell, shard``; ``sizes`` counts entries per cell."""

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray
    shard_entries: int


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def build_index(
    embeddings: DataFrame, max_centroids: int = 1024, shard_entries: int = 16_384
) -> MultiIndex:
    """Build a multi-index from the valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns.

    Each codebook has at most ``max_centroids`` centroids and is fitted on at most 64 vectors per centroid. Rows are
    dropped if the id is null or the vector is null, is zero, contains a null or non-finite value, or does not have the
    most common dimension. Rows are deduplicated by id, keeping the maximum vector. Large cells are split across as many
    shards as needed.
    """
    spark = embeddings.sparkSession
    vectors = materialize(_prepare_vectors(embeddings))
    dim_counts = vectors.groupBy(size("vector").alias("width")).count()
    n_entries, dim = dim_counts.agg(F.max(struct("count", "width"))).first()[0] or (
        0,
        1,
    )
    vectors = vectors.filter(size("vector") == dim)
    n_centroids = min(max_centroids, max(1, math.isqrt(n_entries // _ENTRIES_PER_CELL)))
    sample = np.ones((1, 1))
    if n_entries:
        sample = to_matrix(
            sample_by_hash(vectors, n_entries, _SAMPLE_PER_CENTROID * n_centroids)[
                "vector"
            ]
        )
    codebooks = Codebooks(
        *(fit_kmeans(half, n_centroids) for half in np.hsplit(sample, [dim // 2]))
    )

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            [*batch.columns, codebooks.cells_of(to_matrix(batch["vector"], dim))]
            for batch in batches
        )

    entries = materialize(
        map_batches(vectors, quantise, extend_schema(vectors, "cell int"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(n_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    # Safe to broadcast: at most max_centroids**2 rows, regardless of the number of entries.
    cell_layout = spark.createDataFrame(
        cell_counts.append_column(
            "first", pa.array(offsets(cell_sizes)[cell_counts["cell"].to_numpy()])
        )
    )
    shard = expr(f"(first + pmod(xxhash64(vec_id), count)) div {shard_entries}").alias(
        "shard"
    )
    sharded_df = entries.join(broadcast(cell_layout), "cell").select(
        "vec_id", "vector", "cell", shard
    )
    return MultiIndex(sharded_df, codebooks, cell_sizes, shard_entries)


def _rerank(
    scores: np.ndarray, queries: pa.Table, entries: pa.Table, k: int
) -> Sequence:
    """Return the top ``k`` entries per query as ``_SEARCH_RESULT_SCHEMA`` columns.

    ``scores`` is the matrix of inner products, with -inf for pairs that were not scored. Matrix multiplication can
    round identical vectors differently, so all entries near or above the cutoff are rescored by sequential summation.
    This gives each pair the same score regardless of where it is computed.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    query_matrix = to_matrix(queries["vector"])
    entry_matrix = to_matrix(entries["vector"])
    scores[query_ids[:, None] == vec_ids] = -np.inf
    kth = max(0, len(vec_ids) - k)
    tolerances = 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(entry_matrix).max()
    rows, columns, top_scores = [], [], []
    for row, (query, row_scores, tolerance) in enumerate(
        zip(query_matrix, scores, tolerances)
    ):
        candidates = np.flatnonzero(
            (row_scores >= np.partition(row_scores, kth)[kth] - tolerance)
            & (row_scores > -np.inf)
        )
        exact_scores = np.cumsum(entry_matrix[candidates] * query, axis=1)[:, -1]
        top_k = np.lexsort((vec_ids[candidates], -exact_scores))[:k]
        rows.append(np.full(len(top_k), row))
        columns.append(candidates[top_k])
        top_scores.append(exact_scores[top_k])
    rows = np.concatenate(rows)
    columns = np.concatenate(columns)
    return (
        query_ids[rows],
        vec_ids[columns],
        entries["cell"].to_numpy()[columns],
        np.concatenate(top_scores),
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _brute_force_search(
    queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    query_matrix = to_matrix(queries["vector"])
    for entries in batches:
        yield _rerank(
            query_matrix @ to_matrix(entries["vector"]).T, queries, entries, k
        )


def estimate_entries_for_recall(
    index: MultiIndex, sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many entries each query must scan to reach the target recall@k on the ``sample`` queries."""
    ground_truth = _select_top_k(
        map_batches(
            index.entries.drop("shard"),
            partial(_brute_force_search, sample, k),
            _SEARCH_RESULT_SCHEMA,
        ),
        k,
    ).toArrow()
    scan_depths = []
    for query_id, query in zip(sample["vec_id"], to_matrix(sample["vector"])):
        target_cells = ground_truth.filter(
            pc.equal(ground_truth["query_id"], query_id)
        )["cell"].to_pylist()
        remaining_cells, n_scanned, depth_by_cell = set(target_cells), 0, {}
        cells = index.codebooks.traverse(query)
        while remaining_cells:
            if (cell := next(cells)) in remaining_cells:
                remaining_cells.remove(cell)
                depth_by_cell[cell] = n_scanned
            n_scanned += index.sizes[cell]
        scan_depths += [depth_by_cell[cell] for cell in target_cells]
    return int(np.quantile(scan_depths or [0], recall, method="higher")) + 1


def _probe(
    codebooks: Codebooks,
    cell_sizes: list[int],
    shard_entries: int,
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    """Emit one row for each query and shard to probe, listing the cells to scan in that shard."""
    cell_offsets = offsets(np.array(cell_sizes))
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BLOCK_SIZE):
            queries = batch.slice(start, _QUERY_BLOCK_SIZE)
            rows = []
            shards = []
            cell_lists = []
            for row, query in enumerate(to_matrix(queries["vector"])):
                probed_cells, n_scanned = [], 0
                for cell in filter(cell_sizes.__getitem__, codebooks.traverse(query)):
                    probed_cells.append(cell)
                    if (n_scanned := n_scanned + cell_sizes[cell]) >= budget:
                        break
                cells = np.sort(probed_cells)
                first_shard = cell_offsets[cells] // shard_entries
                last_shard = (cell_offsets[cells + 1] - 1) // shard_entries
                query_shards, split_points = np.unique(
                    concat_ranges(first_shard, last_shard - first_shard + 1),
                    return_index=True,
                )
                rows += [row] * len(query_shards)
                shards += query_shards.tolist()
                cell_lists += np.split(
                    np.repeat(cells, last_shard - first_shard + 1).astype(np.int32),
                    split_points[1:],
                )
            yield [*queries.take(rows).columns, shards, cell_lists]


def _search_shard(k: int, queries: pa.Table, entries: pa.Table) -> Iterator[Sequence]:
    """Search one shard, scoring each cell's entries against only the queries that probe that cell."""
    if not len(queries) or not len(entries):
        return
    entries = entries.sort_by("cell")
    cell_lists = queries["cells"].combine_chunks()
    query_matrix = to_matrix(queries["vector"])
    entry_matrix = to_matrix(entries["vector"])
    cells = entries["cell"].to_numpy()
    cell_order = np.argsort(
        probed_cells := cell_lists.flatten().to_numpy(), kind="stable"
    )
    probed_cells = probed_cells[cell_order]
    query_indices = pc.list_parent_indices(cell_lists).to_numpy()[cell_order]
    scores = np.full((len(query_matrix), len(entry_matrix)), -np.inf)
    cell_starts = np.flatnonzero(differs_from_previous(cells))
    for start, stop in zip(cell_starts, [*cell_starts[1:], len(cells)]):
        rows = query_indices[
            slice(*np.searchsorted(probed_cells, [cells[start], cells[start] + 1]))
        ]
        scores[rows, start:stop] = query_matrix[rows] @ entry_matrix[start:stop].T
    yield _rerank(scores, queries, entries, k)


def search(
    index: MultiIndex, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return each query's approximate top ``k`` entries by inner product as ``query_id, rank, vec_id, score``.

    Queries need ``vec_id`` and ``embedding`` columns and are validated and deduplicated like the indexed rows; other
    columns are ignored. A query never matches the entry with its own id. Scores are exact, in double precision, and
    ties are broken by the smaller id. Each query returns ``k`` rows unless the index has fewer other entries. The
    result is empty if the index is empty or there are no queries. The search depth is calibrated to reach ``recall`` on
    a sample of up to 256 queries.
    """
    spark = queries.sparkSession
    valid_queries, n_queries = materialize_and_count(
        _prepare_vectors(queries).filter(size("vector") == index.codebooks.width)
    )
    if not n_queries or not index.sizes.any():
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    budget = max(
        k + 1,
        estimate_entries_for_recall(
            index,
            sample_by_hash(valid_queries, n_queries, _CALIBRATION_QUERIES),
            k,
            recall,
        ),
    )
    probe_fn = partial(
        _probe, index.codebooks, index.sizes.tolist(), index.shard_entries, budget
    )
    probes = materialize(
        map_batches(
            valid_queries,
            probe_fn,
            extend_schema(valid_queries, "shard bigint, cells array<int>"),
        )
    )
    probes = assign_blocks(probes, "shard", "vec_id", lit(1 / _QUERY_BLOCK_SIZE))
    entries = index.entries.join(probes.select("shard", "block").distinct(), "shard")
    cogrouped = probes.groupBy("shard", "block").cogroup(
        entries.toDF(*entries.columns).groupBy("shard", "block")
    )
    return _select_top_k(
        map_groups(cogrouped, partial(_search_shard, k), _SEARCH_RESULT_SCHEMA), k
    ).select("query_id", "rank", "vec_id", "score")
