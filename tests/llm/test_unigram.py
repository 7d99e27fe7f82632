from __future__ import annotations

import struct
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fleetsnap.llm import queries
from fleetsnap.llm.double_array import DoubleArrayTrie
from fleetsnap.llm.unigram import UnigramModel, decode_documents, encode_documents
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, read_parquet_as_dict

# Appending this protobuf field to a serialized model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> UnigramModel:
    return UnigramModel.load(str(tokenizer_dir / queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=(tokenizer_dir / queries.PIECE_MODEL).read_bytes()
        + UNIGRAM_MODEL_TYPE_PROTO
    )


def encode_text(model: UnigramModel, text: str) -> list[int]:
    return np.frombuffer(
        b"".join(model.segment(model.words(pa.array([text]))[0].as_py())), np.int32
    ).tolist()


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.data())
def test_trie_finds_all_key_occurrences(keys, data):
    values = {key: index for index, key in enumerate(sorted(keys))}
    text = b"".join(
        data.draw(st.lists(st.sampled_from([*values, b"\x00", b"\xff"]), max_size=20))
    )
    matches = DoubleArrayTrie.build(values).matches(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    actual = {
        (start, length, value)
        for starts, length, matched_values in matches
        for start, value in zip(starts, matched_values)
    }
    assert actual == {
        (pos, len(key), values[key])
        for key in keys
        for pos in range(len(text))
        if text.startswith(key, pos)
    }


@settings(deadline=None)
@given(st.text("the rain.é", min_size=1, max_size=30))
def test_segmentation_maximizes_score(model, library, text):
    normalized = "▁" + text.replace(" ", "▁")
    best_scores = [0.0]
    for end in range(1, len(normalized) + 1):
        candidates = [
            (start, library.piece_to_id(normalized[start:end])) for start in range(end)
        ]
        best_scores.append(
            max(
                best_scores[start] + library.get_score(piece_id)
                for start, piece_id in candidates
                if piece_id != library.unk_id()
            )
        )
    assert model.scores[encode_text(model, text)].sum() == best_scores[-1]


def test_token_ids_match_sentencepiece_in_unigram_mode(
    tokenizer_dir, data_dirs, tmp_path
):
    # SentencePiece sums in float32, so the large penalty for a standalone whitespace marker would cause precision loss.
    original_penalty = struct.pack("<f", -1e9)
    reduced_penalty = struct.pack("<f", -32_000)
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        (tokenizer_dir / queries.PIECE_MODEL)
        .read_bytes()
        .replace(original_penalty, reduced_penalty)
        + UNIGRAM_MODEL_TYPE_PROTO
    )
    words = sorted(
        {
            word
            for text in read_parquet_as_dict(data_dirs["small"], "documents")["text"]
            for word in text.split()
        }
    )
    actual = UnigramModel.load(str(model_path)).segment(
        [f" {word}".encode() for word in words]
    )
    assert [
        np.frombuffer(ids, np.int32).tolist() for ids in actual
    ] == SentencePieceProcessor(str(model_path)).encode(words)


def test_out_of_vocabulary_characters_fall_back_to_bytes_or_unk_id(model, library):
    pieces = library.id_to_piece(encode_text(model, "a\n▁\U00010348"))
    assert pieces == ["▁a", *(f"<0x{byte:02X}>" for byte in "\n▁\U00010348".encode())]
    assert encode_text(replace(model, byte_ids=None), "a\U00010348") == [
        library.piece_to_id("▁a"),
        library.unk_id(),
    ]


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *make_edge_case_rows(),
        (1, "  two  spaces  "),
        (2, "<s> <0x41> ▁marker"),
        (3, "a" * 20_000),
        (4, "語x" * 100_000),
    ]
    actual = decode_documents(
        encode_documents(make_corpus_df(spark, rows), model), model
    ).collect()
    assert Counter((row.doc_id, row.decoded) for row in actual) == Counter(rows)
    assert {row.doc_id: row.ids for row in actual if not row.text} == {
        900: None,
        901: [],
    }
    assert all(library.decode(row.ids) == row.text for row in actual if row.text)


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    id_lists = [
        [1, library.piece_to_id("▁a"), 2],
        [0, None, -1, 10**6],
        [library.piece_to_id("<0xC3>")],
    ]
    actual = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "doc_id bigint, ids array<int>"),
        model,
    ).collect()
    assert [row.decoded for row in actual] == ["a", "⁇  ⁇  ⁇  ⁇ ", "�"]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_empty_table_or_text_produces_no_token_ids(spark, model, rows):
    actual = decode_documents(
        encode_documents(make_corpus_df(spark, rows), model), model
    ).collect()
    assert [(row.ids, row.decoded) for row in actual] == [([], "")] * len(rows)


def test_document_pieces_query_round_trips_all_documents(
    spark, data_dirs, tokenizer_dir
):
    rows = queries.document_pieces(spark, data_dirs["small"]).collect()
    assert len(rows) == len(
        read_parquet_as_dict(data_dirs["small"], "documents")["text"]
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
