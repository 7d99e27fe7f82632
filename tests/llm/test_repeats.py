from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsnap.llm import queries
from fleetsnap.llm.documents import slices_outside_spans
from fleetsnap.llm.prefix_free import PrefixFreeParse, TriggerConfig
from fleetsnap.llm.repeated_phrases import remove_repeated_passages
from fleetsnap.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    find_repeated_spans,
    read_parquet_as_dict,
)


def make_repetitive_rows() -> list[tuple]:
    """Build rows with near-duplicates, shared passages, periodic text, two-symbol text and edge cases."""
    rng = random.Random(0)
    passage = generate_words(1, 80)
    base_words = generate_words(2, 400)
    texts = [
        " ".join(
            [
                *generate_words(n, n % 9, 3),
                *passage[n % 5 : 80 - n % 7],
                *generate_words(-n, 30, 3),
            ]
        )
        for n in range(10, 50)
    ]
    texts += [
        rng.choice(" \n\t").join(apply_random_edits(base_words, n, n % 6))
        for n in range(20)
    ]
    texts += [
        " ".join(
            [
                *generate_words(n, 50),
                *generate_words(n // 2, n // 2 % 10 + 30),
                *generate_words(n + 99, 9),
            ]
        )
        for n in range(200, 220)
    ]
    texts += [f"{n}{'ab '[: n % 3 + 1] * 3}{n} " * (n * 3) for n in range(8, 20)] + [
        "x" * 400,
        "y" * 401,
        "z " * 36,
    ]
    texts += ["".join(rng.choices(["0 ", "1 "], k=300)) for _ in range(10)]
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"abcab", b"\x00", b"\xff"]),
            min_size=1,
            max_size=40,
        ),
        min_size=1,
    ),
    st.builds(TriggerConfig, st.integers(1, 8), st.integers(2, 6), st.integers(0, 3)),
)
def test_prefix_free_parse_computes_suffix_order_and_lcp(chunk_lists, trigger_config):
    texts = [b"".join(chunks) for chunks in chunk_lists]
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    parse = PrefixFreeParse(texts, trigger_config)
    order = parse.suffix_order(np.arange(len(suffixes)))
    assert [suffixes[pos] for pos in order] == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix([suffixes[left], suffixes[right]]))
        for left, right in zip(order, order[1:])
    ]
    assert parse.common_prefix(order[:-1], order[1:]).tolist() == expected_lcp


@pytest.mark.parametrize(
    "width, shard_bytes", [(400, 1 << 19), (400, 3000), (40, 1500), (3, 40_000)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, width, shard_bytes):
    rows = make_repetitive_rows()
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (*row, tuple(spans), b"".join(slices_outside_spans(text, spans)))
        for row, text, spans in zip(rows, texts, find_repeated_spans(texts, width))
    ]
    actual = remove_repeated_bytes(
        make_corpus_df(spark, rows), width, shard_bytes
    ).collect()
    assert Counter(
        (r.doc_id, r.text, tuple(r.removed), bytes(r.kept_bytes)) for r in actual
    ) == Counter(expected)
    assert all(
        row.spans == "extra" and (row.removed or row.kept_text == row.text)
        for row in actual
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    actual = remove_repeated_bytes(
        make_corpus_df(spark, [(1, "a-shared-é"), (2, "b-shared-è")]), width=8
    ).collect()
    assert sorted((row.kept_text, bytes(row.kept_bytes)) for row in actual) == [
        ("a", b"a\xa9"),
        ("b", b"b\xa8"),
    ]


@pytest.mark.parametrize("shared, n_removed", [(399, 0), (400, 400)])
def test_repeated_bytes_query_applies_byte_threshold_and_reports_input_size(
    spark, tmp_path, shared, n_removed
):
    passage = " ".join(f"w{i}" for i in range(200))[:shared]
    make_corpus_df(spark, [(1, f"A{passage}B"), (2, f"C{passage}D")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.repeated_bytes(spark, str(tmp_path)).collect()
    assert [(row.n_bytes, row.n_removed) for row in actual] == [
        (shared + 2, n_removed)
    ] * 2


def test_repeated_bytes_query_matches_brute_force(spark, data_dirs):
    documents = read_parquet_as_dict(data_dirs["small"], "documents")
    texts = [text.encode() for text in documents["text"]]
    expected = []
    for doc_id, text, spans in zip(
        documents["doc_id"], texts, find_repeated_spans(texts, 400)
    ):
        deduplicated = b"".join(slices_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(
        queries.repeated_bytes(spark, data_dirs["small"]).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("width, shard_bytes", [(35, 1 << 22), (9, 5000), (1, 50_000)])
def test_remove_repeated_passages_matches_brute_force(spark, width, shard_bytes):
    rows = make_repetitive_rows()
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    expected = [
        (
            *row,
            len(words),
            tuple(spans),
            b" ".join(
                word for part in slices_outside_spans(words, spans) for word in part
            ).decode(),
        )
        for row, words, spans in zip(rows, texts, find_repeated_spans(texts, width))
    ]
    actual = remove_repeated_passages(
        make_corpus_df(spark, rows), width, shard_bytes
    ).collect()
    assert Counter(
        (r.doc_id, r.text, r.n_words, tuple(r.removed), r.kept_text) for r in actual
    ) == Counter(expected)
    assert all(row.shard == "extra" for row in actual)


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_duplicate_exceeding_automaton_or_shard_size_is_fully_removed(spark, operator):
    text = " ".join(generate_words(3, 250_000))
    actual = operator(
        make_corpus_df(spark, [(1, f"A {text} B"), (2, f"C {text} D")])
    ).collect()
    assert sorted(row.kept_text.replace(" ", "") for row in actual) == ["AB", "CD"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table_or_null_text_has_no_removed_spans(spark, operator, rows):
    assert [row.removed for row in operator(make_corpus_df(spark, rows)).collect()] == [
        []
    ] * len(rows)
