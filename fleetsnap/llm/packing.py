"""Pack tokenized documents into training sequences with online, bounded-space best-fit bin packing.

Each task keeps a fixed number of context windows open. A piece is placed in the best-fitting open window; if it fits
in none, the fullest window is emitted to make room for a new one (Csirik and Johnson, 2001). Only the windows still
open at the end of each task are shuffled, and they are merged in groups of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    repeat,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from fleetsnap.llm.documents import map_batches, map_groups
from fleetsnap.llm.token_ids import TokenEncoder
from fleetsnap.workspace import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint, open boolean"
_TASK_ID_SHIFT = 32
_MERGED_FLAG = 1 << 31
_TASKS_PER_MERGE = 8


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``max_gap`` is the padding allowed per sequence. A larger gap is filled by splitting the piece that did not fit.
    """

    capacity: int = 4096
    open_windows: int = 64
    max_gap: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and open_windows must be positive, and max_gap must not be negative"
            )


class DocumentPiece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, stop: int) -> DocumentPiece:
        return DocumentPiece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:stop]
        )


@dataclass
class ContextWindow:
    free: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def add(self, piece: DocumentPiece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids)


class BestFitPacker:
    """Online best-fit packer. ``open`` holds at most ``config.open_windows`` windows, sorted fullest first."""

    def __init__(self, config: PackingConfig):
        self.rule = config
        self.open: list[ContextWindow] = []

    def pack(self, pieces: Iterable[DocumentPiece]) -> Iterator[ContextWindow]:
        """Pack ``pieces``, splitting any that exceed the capacity, and yield each window as it is closed."""
        for piece in pieces:
            for start in range(0, len(piece.ids), self.rule.capacity):
                yield from self._place(piece.part(start, start + self.rule.capacity))

    def _place(self, piece: DocumentPiece) -> Iterator[ContextWindow]:
        needs_new_window = len(piece.ids) < self.rule.capacity and self._best_fit(
            piece
        ) == len(self.open)
        if needs_new_window and len(self.open) == self.rule.open_windows:
            fullest = self.open.pop(0)
            if (gap := fullest.free) > self.rule.max_gap:
                fullest.add(piece.part(0, gap))
                piece = piece.part(gap, len(piece.ids))
            yield fullest
        best_index = self._best_fit(piece)
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else ContextWindow(self.rule.capacity)
        )
        window.add(piece)
        if window.free:
            insort(self.open, window, key=attrgetter("free"))
        else:
            yield window

    def _best_fit(self, piece: DocumentPiece) -> int:
        return bisect_left(self.open, len(piece.ids), key=attrgetter("free"))


def _windows_to_columns(
    windows: Iterable[ContextWindow],
    sequence_ids: Iterator[int],
    still_open: bool = False,
) -> Iterator[Sequence]:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, start, doc_tokens, ids in window.pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    doc_tokens,
                    ids.tobytes(),
                    sequence_id,
                    offset,
                    still_open,
                )
            )
            offset += len(ids)
    if rows:
        yield list(zip(*rows))


def _pack_partition(
    tokenizer_json: str,
    eos_id: int,
    config: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    packer = BestFitPacker(config)
    sequence_ids = count(TaskContext.get().partitionId() << _TASK_ID_SHIFT)
    eos_bytes = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()
    for chunk, encoded in TokenEncoder(tokenizer_json).encode(batches):
        documents = zip(
            chunk["doc_id"].to_pylist(),
            (np.frombuffer(ids + eos_bytes, _TOKEN_ID_DTYPE) for ids in encoded),
        )
        yield from _windows_to_columns(
            packer.pack(
                DocumentPiece(doc_id, 0, len(ids), ids) for doc_id, ids in documents
            ),
            sequence_ids,
        )
    yield from _windows_to_columns(packer.open, sequence_ids, still_open=True)


def repack_open_windows(
    pieces: Iterable[DocumentPiece], config: PackingConfig
) -> Iterator[ContextWindow]:
    """Repack pieces longest first, then merge underfilled windows. Only the last window's gap can exceed ``max_gap``."""
    packer = BestFitPacker(config)
    yield from packer.pack(
        sorted(
            pieces, key=lambda piece: (-len(piece.ids), piece.doc_id or 0, piece.start)
        )
    )
    yield from (window for window in packer.open if window.free <= config.max_gap)
    final_packer = BestFitPacker(replace(config, open_windows=1))
    yield from final_packer.pack(
        piece
        for window in packer.open
        if window.free > config.max_gap
        for piece in window.pieces
    )
    yield from final_packer.open


def _merge_group(config: PackingConfig, open_pieces: pa.Table) -> Iterator[Sequence]:
    rows = zip(*(open_pieces[name].to_pylist() for name in DocumentPiece._fields))
    pieces = [
        DocumentPiece(doc_id, start, doc_tokens, np.frombuffer(ids, _TOKEN_ID_DTYPE))
        for doc_id, start, doc_tokens, ids in rows
    ]
    return _windows_to_columns(
        repack_open_windows(pieces, config),
        count(open_pieces["merge"][0].as_py() << _TASK_ID_SHIFT | _MERGED_FLAG),
    )


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    The output columns are ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``. Each document is encoded as
    its token ids followed by ``eos_id``, and every token belongs to exactly one piece. ``ids`` stores the tokens as
    little-endian unsigned 32-bit integers. ``start`` is the piece's position in the document and ``offset`` is its
    position in the sequence, which is filled contiguously from 0. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as ``eos_id`` alone. A long text is split into full sequences plus a remainder.
    Duplicate rows and rows with a null id are packed normally, and other columns are ignored. Pieces are materialized
    before merging so that a task retry cannot mix two different layouts. ``tokenizer_file`` is read on the driver.
    """
    pack_fn = partial(
        _pack_partition,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        eos_id,
        config,
    )
    pieces = materialize(
        map_batches(documents.select("doc_id", "text"), pack_fn, _PIECES_SCHEMA)
    )
    merge_key = floor(shiftright("sequence_id", _TASK_ID_SHIFT) / _TASKS_PER_MERGE)
    open_pieces = pieces.filter("open").withColumn("merge", merge_key)
    merged_pieces = map_groups(
        open_pieces.groupBy("merge"), partial(_merge_group, config), _PIECES_SCHEMA
    )
    length = (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("length")
    closed_pieces = pieces.filter(~col("open")).union(merged_pieces)
    return closed_pieces.select(
        "doc_id", "start", length, "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Assemble the output of ``pack`` into one row per sequence: ``sequence_id, n_tokens, boundaries, ids``.

    ``ids`` is padded to ``capacity`` unless its length is a power of two. ``boundaries`` lists each piece's offset.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    n_padding = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array([pad_id], _TOKEN_ID_DTYPE).tobytes().hex()), n_padding)
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    boundaries = col("pieces.offset").alias("boundaries")
    return sequences.select(
        "sequence_id", "n_tokens", boundaries, concat(ids, padding).alias("ids")
    )
