"""Word-level encoding that deduplicates each large batch so every distinct word is encoded only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

from fleetsnap.llm.documents import as_bytes, chunks

_BATCH_BYTES = 40 << 20
_WORD_BATCH_BYTES = 1 << 19


def in_chunks(
    encode: Callable[[list[bytes]], Iterable[bytes]], words: pa.Array
) -> pa.BinaryArray:
    """Encode ``words`` in chunks to limit how many are materialized as Python objects at once."""
    word_chunks = chunks([pa.record_batch({"text": words})], size=_WORD_BATCH_BYTES)
    return pa.chunked_array(
        [list(encode(as_bytes(chunk["text"]))) for chunk in word_chunks], pa.binary()
    ).combine_chunks()


def encode_by_word(
    batches: Iterator[pa.RecordBatch],
    split: Callable[[pa.Array], pa.ListArray],
    encode: Callable[[pa.BinaryArray], pa.BinaryArray],
) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
    """Yield each chunk of documents with, per document, the concatenated encodings of the words from ``split``."""
    for batch in chunks(batches, size=_BATCH_BYTES):
        doc_chunks = list(chunks([batch]))
        words = [split(chunk["text"].fill_null("")) for chunk in doc_chunks]
        offsets_by_chunk = [chunk_words.offsets for chunk_words in words]
        words = (
            pa.chunked_array(
                [chunk_words.values.cast(pa.binary()) for chunk_words in words]
            )
            .dictionary_encode()
            .combine_chunks()
        )
        encodings, position = encode(words.dictionary), 0
        for chunk, doc_offsets in zip(doc_chunks, offsets_by_chunk):
            word_indices = words.indices.slice(position, doc_offsets[-1].as_py())
            position += len(word_indices)
            yield chunk, pc.binary_join(
                pa.ListArray.from_arrays(doc_offsets, encodings.take(word_indices)), b""
            )
