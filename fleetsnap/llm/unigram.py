"""SentencePiece encoding and decoding under the unigram model (Kudo, 2018).

A double-array trie finds every piece at every position, and Viterbi search picks the segmentation with the highest sum
of log scores. Each task segments a distinct word only once, and processes a chunk's new words as a vectorized batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetsnap.llm.by_word import encode_by_word, in_chunks
from fleetsnap.llm.documents import (
    annotate,
    as_bytes,
    extend_schema,
    get_lengths,
    map_batches,
    offsets,
    concat_ranges,
    unwrap_documents,
    wrap_documents,
)
from fleetsnap.llm.double_array import DoubleArrayTrie
from fleetsnap.llm.hashing import differs_from_previous

SPACE_MARKER = "▁"

_UNKNOWN_TEXT = " ⁇ ".encode()
_UNKNOWN_PENALTY = 10.0
_NO_PIECE = -1


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model. The trie stores space markers as real spaces, so a literal marker in a text uses byte fallback."""

    trie: DoubleArrayTrie
    scores: (
        np.ndarray
    )  # indexed by id; the last entry is the score of an out-of-vocabulary character
    surfaces: pa.Array  # decoded bytes, indexed by id
    byte_ids: np.ndarray | None
    unknown_id: int
    dummy_prefix: bool
    splits_at_spaces: bool

    @classmethod
    def load(cls, model_file: str) -> UnigramModel:
        """Load the pieces and scores of a SentencePiece model. Its Unicode normalization, if any, is not applied."""
        model = SentencePieceProcessor(model_file=model_file)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                surfaces.append(_UNKNOWN_TEXT if model.is_unknown(piece_id) else b"")
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not model.is_unused(piece_id):
                    pieces[surfaces[-1]] = piece_id
        scores = np.array(
            [model.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        return cls(
            DoubleArrayTrie.build(pieces),
            np.append(scores, scores[list(pieces.values())].min() - _UNKNOWN_PENALTY),
            pa.array(surfaces, pa.binary()),
            (
                np.array([byte_ids[byte] for byte in range(256)], np.int32)
                if byte_ids
                else None
            ),
            model.unk_id(),
            dummy_prefix=model.normalize("a").startswith(SPACE_MARKER),
            splits_at_spaces=not any(b" " in piece.lstrip(b" ") for piece in pieces),
        )

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at boundaries that no piece can span. Consecutive spaces attach to the following word."""
        prefixed = [
            b" " * self.dummy_prefix + text if text else text
            for text in as_bytes(texts)
        ]
        data = b"".join(prefixed)
        bounds = offsets(get_lengths(prefixed))
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self.splits_at_spaces
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(np.searchsorted(word_offsets, bounds), words)

    def segment(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the ids of the highest-scoring segmentation of each non-empty word, packed as 32-bit integers."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = get_lengths(words)
        bounds = offsets(sizes)
        starts, ends, pieces = self._lattice(data, bounds)
        path = _find_viterbi_path(starts, ends, self.scores[pieces], len(data))
        starts = starts[path]
        ends = ends[path]
        pieces = pieces[path]
        if self.byte_ids is None:
            ids = np.where(pieces == _NO_PIECE, self.unknown_id, pieces)
        else:
            n_ids = np.where(pieces == _NO_PIECE, ends - starts, 1)
            starts = concat_ranges(starts, n_ids)
            pieces = np.repeat(pieces, n_ids)
            ids = np.where(pieces == _NO_PIECE, self.byte_ids[data[starts]], pieces)
        packed = ids.astype(np.int32).tobytes()
        byte_offsets = (4 * np.searchsorted(starts, bounds)).tolist()
        return [
            packed[start:stop] for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]

    def _lattice(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Return ``starts, ends, pieces`` for every piece within a word and every out-of-vocabulary character."""
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        is_char_boundary[bounds] = True
        char_offsets = np.flatnonzero(is_char_boundary).astype(np.int32)
        unknown_lengths = np.zeros(len(data), np.int32)
        unknown_lengths[char_offsets[:-1]] = np.diff(char_offsets)
        edges = []
        for starts, length, pieces in self.trie.matches(
            data, np.repeat(bounds[1:], np.diff(bounds))
        ):
            is_aligned = is_char_boundary[starts + length]
            edges.append(
                (starts[is_aligned], starts[is_aligned] + length, pieces[is_aligned])
            )
            unknown_lengths[starts[unknown_lengths[starts] == length]] = 0
        unknown_starts = np.flatnonzero(unknown_lengths).astype(np.int32)
        edges.append(
            (
                unknown_starts,
                unknown_starts + unknown_lengths[unknown_starts],
                np.full(len(unknown_starts), _NO_PIECE, np.int32),
            )
        )
        return [np.concatenate(column) for column in zip(*edges)]


def _find_viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edges of the highest-scoring path from 0 to ``size``, in order. Ties go to the later edge.

    Every path visits the cut points (positions that no edge spans), so the sections between them are independent and
    are solved in the same vectorized pass.
    """
    max_ends = np.zeros(size + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    is_cut_point = np.maximum.accumulate(max_ends) <= np.arange(size + 1)
    depth = (
        ends
        - np.maximum.accumulate(
            np.where(is_cut_point, np.arange(size + 1, dtype=np.int32), 0)
        )[starts]
    )
    edges_by_depth = np.argsort(
        depth.astype(np.min_scalar_type(depth.max())), kind="stable"
    )
    level_starts = np.flatnonzero(differs_from_previous(depth[edges_by_depth]))

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for start, stop in zip(
        level_starts, np.append(level_starts[1:], len(edges_by_depth))
    ):
        edges = edges_by_depth[start:stop]
        sources, targets = starts[edges], ends[edges]
        path_scores = (
            np.where(is_cut_point[sources], 0, best_scores[sources]) + scores[edges]
        )
        np.maximum.at(best_scores, targets, path_scores)
        is_best = path_scores == best_scores[targets]
        backpointers[targets[is_best]] = edges[is_best]

    on_path = np.zeros(size + 1, bool)
    positions = np.flatnonzero(is_cut_point)[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_cut_point[positions]]
    return backpointers[on_path]


def _encode(
    model: UnigramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk, encoded in encode_by_word(
        batches, model.words, partial(in_chunks, model.segment)
    ):
        packed = encoded.to_pylist()
        bounds = offsets(get_lengths(packed) // 4)
        ids = np.frombuffer(b"".join(packed), np.int32)
        yield [
            *chunk.columns,
            pa.ListArray.from_arrays(bounds, ids, mask=chunk["text"].is_null()),
        ]


def _decode(model: UnigramModel, id_lists: pa.Array) -> Sequence:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    surfaces = model.surfaces.take(
        np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    )
    bounds = pa.array(
        offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()), pa.int32()
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(bounds, surfaces, mask=id_lists.is_null()), b""
    ).to_pylist()
    prefix = b" " if model.dummy_prefix else b""
    return [
        [
            None if text is None else text.removeprefix(prefix).decode(errors="replace")
            for text in joined
        ]
    ]


def encode_documents(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``ids`` to ``documents``: the highest-scoring segmentation of each full text.

    An out-of-vocabulary character falls back to its UTF-8 bytes, or to the unknown id if the model has no byte pieces.
    Ties go to the path that ends in the longer piece. A null text gives null and an empty text gives no ids. Each row
    is encoded independently, even if its id is null or duplicated.
    """
    wrapped_df = wrap_documents(documents)
    encoded_df = map_batches(
        wrapped_df, partial(_encode, model), extend_schema(wrapped_df, "ids array<int>")
    )
    return unwrap_documents(encoded_df, documents.columns, ["ids"])


def decode_documents(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Add the ``decoded`` text to rows of ``doc_id`` and ``ids``. With byte pieces, the round trip is lossless.

    Space markers become spaces, and the dummy prefix added by encoding is stripped. Control ids decode to nothing;
    unknown, null and out-of-range ids decode to U+2047, and invalid UTF-8 to U+FFFD. A null list gives null.
    """
    return annotate(
        encoded_df, partial(_decode, model), "decoded string", payload="ids"
    )
