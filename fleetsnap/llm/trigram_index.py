"""A trigram inverted index, as a table that can be persisted and queried repeatedly.

The index is partitioned by document. Each row is a segment: up to 64 documents and, for every trigram in them, a
posting list stored as a 64-bit mask. Building it needs no shuffle, frequent trigrams do not create hot keys, and a
Boolean query is a bitwise column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, get, lit
from pyspark.sql.types import ArrayType, StructType

from fleetsnap.llm.documents import (
    as_bytes,
    chunks,
    get_lengths,
    map_batches,
    wrap_documents,
)
from fleetsnap.llm.hashing import differs_from_previous
from fleetsnap.llm.trigram_query import AllOf, TrigramQuery

_SLOT_BITS = 6
SEGMENT_SIZE = 1 << _SLOT_BITS


def _build_postings(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a segment's sorted distinct trigrams and, for each, the bitmask of the texts that contain it."""
    data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
    slots = np.repeat(np.arange(len(texts), dtype=np.int32), get_lengths(texts))
    entries = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) << _SLOT_BITS | slots[2:]
    entries = np.sort(entries[slots[:-2] == slots[2:]])
    entries = entries[differs_from_previous(entries)]
    group_starts = np.flatnonzero(differs_from_previous(entries >> _SLOT_BITS))
    bits = np.int64(1) << (entries & (SEGMENT_SIZE - 1)).astype(np.int64)
    return entries[group_starts] >> _SLOT_BITS, np.bitwise_or.reduceat(
        bits, group_starts
    )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        bounds = [*range(0, len(chunk), SEGMENT_SIZE), len(chunk)]
        texts = as_bytes(chunk["text"])
        trigrams, postings = zip(
            *(
                _build_postings(texts[start : start + SEGMENT_SIZE])
                for start in bounds[:-1]
            )
        )
        yield pa.ListArray.from_arrays(
            bounds, chunk.to_struct_array()
        ), trigrams, postings


def build_index(documents: DataFrame) -> DataFrame:
    """Return one row per segment: its wrapped ``documents``, sorted ``trigrams`` and their ``postings`` bitmasks."""
    wrapped_df = wrap_documents(documents)
    postings_schema = StructType.fromDDL("trigrams array<int>, postings array<bigint>")
    schema = StructType(
        StructType().add("documents", ArrayType(wrapped_df.schema)).fields
        + postings_schema.fields
    )
    return map_batches(wrapped_df, _build_segments, schema)


def candidates(query: TrigramQuery) -> Column:
    """Return the bitmask of a segment's documents that satisfy ``query``. A query with no trigrams selects them all."""
    if isinstance(query, bytes):
        position = array_position("trigrams", int.from_bytes(query, "big")).cast("int")
        return coalesce(get("postings", position - 1), lit(0))
    masks = map(candidates, query.parts)
    if isinstance(query, AllOf):
        return reduce(
            lambda acc, mask: acc.bitwiseAND(mask), masks, lit(-1).cast("bigint")
        )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
