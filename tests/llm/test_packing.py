from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetsnap.llm import queries
from fleetsnap.llm.packing import (
    BestFitPacker,
    PackingConfig,
    DocumentPiece,
    repack_open_windows,
    pack,
    assemble_sequences,
)
from fleetsnap.llm.token_ids import TokenEncoder
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, read_parquet_as_dict


def make_pieces(*sizes: int) -> list[DocumentPiece]:
    return [
        DocumentPiece(doc_id, 0, size, np.arange(size))
        for doc_id, size in enumerate(sizes)
    ]


def get_window_layout(windows) -> list[list[tuple[int, int]]]:
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def get_sequence_lengths(rows) -> list[int]:
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(PackingConfig(capacity=10, open_windows=2, max_gap=10))
    assert get_window_layout(packer.pack(make_pieces(5, 7, 2, 6))) == [[(1, 7), (2, 2)]]
    assert get_window_layout(packer.open) == [[(3, 6)], [(0, 5)]]


def test_packer_splits_piece_when_gap_exceeds_max_gap():
    packer = BestFitPacker(PackingConfig(capacity=10, open_windows=1, max_gap=1))
    assert get_window_layout(packer.pack(make_pieces(6, 6, 23))) == [
        [(0, 6), (1, 4)],
        [(2, 10)],
        [(2, 10)],
    ]
    assert get_window_layout(packer.open) == [[(1, 2), (2, 3)]]


@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 3))
def test_packer_preserves_tokens_and_bounds_open_and_underfilled_windows(
    sizes, open_windows, max_gap
):
    packer, closed_windows = BestFitPacker(PackingConfig(32, open_windows, max_gap)), []
    for piece in make_pieces(*sizes):
        closed_windows += packer.pack([piece])
        assert len(packer.open) <= open_windows
    closed_windows += repack_open_windows(
        [piece for window in packer.open for piece in window.pieces], packer.rule
    )
    pieces = [piece for window in closed_windows for piece in window.pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted((piece.doc_id, pos) for piece in pieces for pos in piece.ids)
    assert packed_tokens == [
        (doc_id, pos) for doc_id, size in enumerate(sizes) for pos in range(size)
    ]
    assert (
        all(window.free >= 0 for window in closed_windows)
        and sum(window.free > max_gap for window in closed_windows) <= 1
    )


def test_per_word_encoding_matches_tokenizer(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / queries.WORD_TOKENIZER).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TokenEncoder(tokenizer_json)
    rng = random.Random(0)
    symbols = [
        *map(chr, range(0x600)),
        *[" ", "a", "s", "'", ".", "'ll", "<|endoftext|>", "\u2003", "語"] * 100,
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(5000)]
    actual = [
        ids
        for _, batch_ids in encoder.encode([pa.record_batch({"text": texts})])
        for ids in batch_ids
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        encoder.by_word
        and [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_are_packed_without_token_loss(spark, tokenizer_dir, name):
    rows = [
        *make_edge_case_rows(5000),
        (1, "a<|endoftext|>b <|startoftext|> e \u0301 ΟΔΟΣ it 's"),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    packed_df = pack(
        make_corpus_df(spark, rows),
        str(tokenizer_dir / name),
        2,
        PackingConfig(64, 3, 2),
    )
    pieces = packed_df.collect()
    actual = Counter(
        (row.doc_id, row.doc_tokens, pos, token)
        for row in pieces
        for pos, token in enumerate(np.frombuffer(row.ids, "<u4").tolist(), row.start)
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert max(get_sequence_lengths(pieces)) == 64

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        )


def test_empty_table_produces_no_pieces(spark, tokenizer_dir):
    assert queries.packing_layout(make_corpus_df(spark, [])).count() == 0


def test_null_text_produces_only_eos_token(spark, tokenizer_dir):
    assert queries.packing_layout(make_corpus_df(spark, [(7, None)])).first()[:5] == (
        7,
        0,
        1,
        zlib.crc32(b"\2\0\0\0"),
        1,
    )


def test_pack_documents_has_correct_checksums_and_under_one_percent_padding(
    spark, data_dirs, tokenizer_dir
):
    documents = read_parquet_as_dict(data_dirs["medium"], "documents")
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(documents["text"], add_special_tokens=False)
    ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(documents["doc_id"], encodings)
    }
    rows = queries.pack_documents(spark, data_dirs["medium"]).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    lengths = get_sequence_lengths(rows)
    assert (
        sum(lengths) == sum(map(len, ids.values())) > 0.99 * 4096 * len(lengths)
        and max(lengths) == 4096
    )
