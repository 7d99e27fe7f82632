from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetsnap.llm import queries
from fleetsnap.llm.embedding_dedup import CellConfig, group_near_duplicates
from fleetsnap.llm.multi_index import (
    Codebooks,
    build_index,
    estimate_entries_for_recall,
    search,
)
from fleetsnap.llm.vectors import fit_kmeans, normalize_rows
from tests.llm.corpora import (
    compute_component_ids,
    read_parquet_as_dict,
    make_vector_df,
)

INVALID_VECTORS = [None, [], [0, 0], [1, None], [1, float("nan")], [float("-inf"), 1]]


def find_cosine_neighbours(vectors: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    matrix = vectors.astype(np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= 0.93) & (
        labels[:, None] == labels
    )
    return [np.flatnonzero(row) for row in adjacency & ~np.eye(len(matrix), dtype=bool)]


def compute_recall(rows, vectors: np.ndarray, k: int) -> float:
    """Compute recall@k, asserting that every twentieth vector has ``k`` ranked neighbours with exact scores."""
    matrix = vectors.astype(np.float32).astype(float)
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(range(0, len(matrix), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]], rel=1e-12
        )
        hits += sum(row.score >= np.sort(scores)[-k] - 1e-9 for row in neighbours)
    return hits / (k * len(neighbours_by_query))


def test_spherical_kmeans_returns_unit_centroids_along_cluster_directions():
    points = normalize_rows(
        np.tile(np.eye(3), (50, 1)) + np.random.default_rng(0).normal(0, 0.05, (150, 3))
    )
    centroids = fit_kmeans(points, 3, spherical=True)
    assert np.linalg.norm(centroids, axis=1) == pytest.approx(
        1
    ) and centroids == pytest.approx(np.eye(3), abs=0.05)


def test_pairs_just_above_the_threshold_are_found_across_cells(spark):
    rng = np.random.default_rng(1)
    bases = normalize_rows(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [bases, bases + 0.39 * normalize_rows(rng.normal(size=bases.shape))]
    )
    labels = np.zeros(3000, int)
    true_neighbours = find_cosine_neighbours(vectors, labels)
    embeddings = make_vector_df(spark, zip(range(3000), vectors, labels))
    actual = group_near_duplicates(embeddings, cells=CellConfig(size=64)).collect()
    assert all(row.n_links <= len(true_neighbours[row.vec_id]) for row in actual)
    assert (
        sum(row.n_links for row in actual)
        >= 0.95 * sum(map(len, true_neighbours))
        > 1000
    )


def test_skewed_cell_compares_all_pairs_without_double_counting_links(spark):
    rng = np.random.default_rng(2)
    dense_cluster = 1 + rng.normal(0, 0.05, (300, 16))
    vectors = np.vstack(
        [
            rng.normal(size=(600, 16)),
            dense_cluster,
            dense_cluster[:40],
            4 * dense_cluster[:10],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    ids = list(range(len(vectors)))
    true_neighbours = find_cosine_neighbours(vectors, labels)
    expected = [
        (n, len(true_neighbours[n]), min_id, n == min_id)
        for n, min_id in zip(ids, compute_component_ids(ids, true_neighbours))
    ]
    actual = group_near_duplicates(
        make_vector_df(spark, zip(ids, vectors, labels)),
        cells=CellConfig(size=270, block_rows=32),
    )
    assert sorted(actual.collect()) == expected


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    rows = [(10 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (30, [1, 1], None),
        (31, [1, 1], None),
        (32, [1, 1], 2),
        (33, [1, 1, 0], 1),
    ]
    duplicates = [
        (1, [1, 1], 1),
        (1, [1, 1], 1),
        (2, [1e-30, 1e-30], 1),
        (None, [3e38, 3e38], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (row[0], 3, 1, row[0] == 1) for row in duplicates
    ]
    assert Counter(
        map(
            tuple,
            group_near_duplicates(make_vector_df(spark, rows + duplicates)).collect(),
        )
    ) == Counter(expected)


def test_near_duplicate_query_matches_brute_force(spark, data_dirs):
    table = read_parquet_as_dict(data_dirs["medium"], "embeddings")
    true_neighbours = find_cosine_neighbours(
        np.array(table["embedding"]), np.array(table["label"])
    )
    expected = zip(
        table["vec_id"],
        map(len, true_neighbours),
        compute_component_ids(table["vec_id"], true_neighbours),
    )
    actual = queries.near_duplicate_embeddings(spark, data_dirs["medium"]).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(3)
    first_codebook = rng.normal(size=(7, 2))
    second_codebook = rng.normal(size=(7, 3))
    query = rng.normal(size=5)
    distances = -np.add.outer(
        first_codebook @ query[:2], second_codebook @ query[2:]
    ).ravel()
    assert (
        list(Codebooks(first_codebook, second_codebook).traverse(query))
        == np.argsort(distances).tolist()
    )


@pytest.mark.parametrize("tables", ["medium", "large"])
def test_nearest_neighbour_query_has_high_recall(spark, data_dirs, tables):
    table = read_parquet_as_dict(data_dirs[tables], "embeddings")
    vectors = np.array(table["embedding"])[np.argsort(table["vec_id"])]
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, data_dirs[tables]).collect(), vectors, 20
        )
        >= 0.95
    )


def test_search_on_clustered_vectors_scans_fraction_of_index_despite_skew(spark):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.normal(size=(60, 15)))[
        rng.integers(60, size=9000)
    ] + rng.normal(0, 0.02, (9000, 15))
    vectors[6000:] = vectors[6000]
    embeddings = make_vector_df(
        spark, ((n, vector, None) for n, vector in enumerate(vectors))
    )
    index = build_index(embeddings, shard_entries=500)
    assert index.entries.groupBy("shard").count().agg({"count": "max"}).first()[0] < 650
    assert (
        estimate_entries_for_recall(
            index, index.entries.filter("vec_id < 100").toArrow(), 10, 0.9
        )
        < 9000 / 4
    )
    assert (
        compute_recall(
            search(index, embeddings.filter("vec_id % 20 = 0"), k=10).collect(),
            vectors,
            10,
        )
        >= 0.9
    )


def test_search_handles_few_candidates_ties_and_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [-1, 0]),
        (4, [9, 9, 9]),
        (None, [7, 7]),
    ]
    rows += [(20 * (n + 1), vector) for n, vector in enumerate(INVALID_VECTORS)]
    embeddings = make_vector_df(spark, rows)
    actual = search(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0")
    ).collect()
    assert sorted(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    embeddings = make_vector_df(spark, rows)
    assert search(build_index(embeddings), embeddings).count() == 0
    assert group_near_duplicates(embeddings).filter("kept").count() == len(rows)
