from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsnap.llm import jaccard
from fleetsnap.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_similar_pairs,
)
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    compute_component_ids,
)


def brute_force_jaccard(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets, size = [], similarity.shingle_words
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {
                words[start : start + size]
                for start in range(max(1, len(words) - size + 1))
            }
            if words
            else set()
        )

    def is_similar(left: set, right: set) -> bool:
        return (
            left is not right
            and 100 * len(left & right) >= similarity.percent * len(left | right) > 0
        )

    neighbours = [
        [n for n, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            compute_component_ids(ids, neighbours),
            map(len, neighbours),
        )
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Return near-duplicates on both sides of the threshold, a transitive chain, nested prefixes, boilerplate and short texts."""
    texts = [
        apply_random_edits(generate_words(n % 3, 150), n, n % 7) for n in range(90)
    ]
    texts += [generate_words(5, 400)[n * 6 : n * 6 + 100] for n in range(30)]
    texts += [
        generate_words(6, 300)[:n] for n in (20, 23, 24, 28, 88, 103, 104, 125, 300)
    ]
    texts += [generate_words(7, 90) + generate_words(100 + n, 4 + n) for n in range(25)]
    texts += [generate_words(200 + n, 4 + n % 9, vocabulary=2) for n in range(40)] + [
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    return [*enumerate(map(" ".join, texts)), *make_edge_case_rows(5000)]


@settings(deadline=None, max_examples=500)
@given(st.integers(1, 400), st.sampled_from([50, 80, 85, 100]), st.data())
def test_prefix_filter_never_prunes_a_matching_row(n_common, percent, data):
    n_different = n_common * 100 // percent - n_common
    n_left_only = data.draw(st.integers(0, n_different))
    groups = data.draw(
        st.permutations(
            [
                ["own"] * n_left_only,
                ["other"] * (n_different - n_left_only),
                ["both"] * n_common,
            ]
        )
    )
    membership = [side for group in groups for side in group]
    left, right = (
        [n for n, side in enumerate(membership) if side != excluded]
        for excluded in ("other", "own")
    )
    similarity = SimilarityConfig(4, percent)
    unmatched_shingles = set(left[: similarity.head_size(len(left))]) - set(
        right[: similarity.head_size(len(right))]
    )
    assert not similarity.is_isolated(len(left), len(unmatched_shingles))


def test_tile_accumulates_overlaps_across_column_blocks():
    rng = np.random.default_rng(0)
    rows = [
        np.flatnonzero(rng.random(9000) < density)
        for density in np.linspace(0.8, 1, 30)
    ] + [np.array([-5])]
    scores = np.array(
        [
            [len(np.intersect1d(x, y)) / len(np.union1d(x, y)) for y in rows]
            for x in rows
        ]
    )
    assert (
        find_similar_pairs(pa.array(rows), pa.array(rows[4:]), SimilarityConfig(4, 85))
        == (scores[:, 4:] >= 0.85)
    ).all()


@pytest.mark.parametrize(
    "similarity, count_links, block_rows",
    [
        (SimilarityConfig(4, 85), False, 256),
        (SimilarityConfig(5, 80), False, 4),
        (SimilarityConfig(4, 85), True, 8),
    ],
)
def test_components_and_links_match_brute_force(
    spark, similarity, count_links, block_rows
):
    rows = make_near_duplicate_rows()
    actual = jaccard_join(
        make_corpus_df(spark, rows), similarity, count_links, block_rows
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[: 3 + count_links] for row in brute_force_jaccard(rows, similarity)
    )


@pytest.fixture
def n_tiles(monkeypatch) -> list[int]:
    """Spy on ``jaccard._multiply`` and return a list that records the tile count of each call."""
    original_multiply, counts = jaccard._multiply, []

    def multiply_spy(nodes, assignments, tiles, similarity):
        counts.append(tiles.count())
        return original_multiply(nodes, assignments, tiles, similarity)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    return counts


def test_tile_count_is_linear_in_near_duplicate_group_size(spark, n_tiles):
    rows = [
        (n, " ".join(apply_random_edits(generate_words(1, 200), n, 1)))
        for n in range(800)
    ]
    assert {
        row.component_id
        for row in jaccard_join(make_corpus_df(spark, rows), block_rows=16).collect()
    } == {0}
    assert sum(n_tiles) <= 2 * 800 / 16


def test_shared_passages_do_not_cause_candidate_pair_explosion(spark, n_tiles):
    passages = [" ".join(generate_words(n, 60)) for n in range(16)]
    rows = list(enumerate(map(" ".join, combinations(passages, 3))))
    rows += [
        (1000 + n, " ".join(apply_random_edits(text.split(), n, 1)))
        for n, text in rows[::50]
    ]
    actual = jaccard_join(make_corpus_df(spark, rows)).collect()
    assert sorted(actual) == [
        row[:3] for row in brute_force_jaccard(rows, SimilarityConfig())
    ]
    assert sum(row.doc_id != row.component_id for row in actual) == 12
    assert sum(n_tiles) < len(rows)


def test_deduplication_keeps_one_document_per_group(spark):
    documents = make_corpus_df(
        spark, [*make_edge_case_rows(100), (1, "One"), (2, "one \n")]
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        1,
        900,
        901,
        902,
        904,
        905,
        906,
        906,
        908,
    ]


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(make_corpus_df(spark, [])).count() == 0
