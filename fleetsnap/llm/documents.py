"""Helpers for passing documents to Arrow UDFs and joining the results back.

A documents table has an integer ``doc_id`` and a ``text`` column. Passthrough columns are packed into one struct under
positional names to avoid collisions with intermediate columns. A result column replaces an input column of that name.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsnap.workspace import settings

# Composite join key for documents, since different texts may share an id. Neither column is ever null.
DOC_KEY = ["key_id", "key_crc"]
DOC_KEY_SCHEMA = "key_id bigint, key_crc bigint"

CHUNK_BYTES = 1 << 20
SMALL_BATCH_BYTES = 4 * CHUNK_BYTES
_ROW_OVERHEAD_BYTES = 64
_NULL_ID_SENTINEL = -(2**63)

# Takes a partition's input batches and yields output batches, each as one sequence of values per result column.
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def select_with_key(documents: DataFrame, *columns: str) -> DataFrame:
    """Select the ``DOC_KEY`` columns of each document, followed by ``columns``."""
    key_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    key_crc = coalesce(crc32(col("text").cast("binary")), lit(0))
    return documents.select(key_id.alias("key_id"), key_crc.alias("key_crc"), *columns)


def wrap_documents(documents: DataFrame, payload: str = "text") -> DataFrame:
    """Select ``doc_id`` and the ``payload`` column, and pack all non-payload columns into the struct ``carried``."""
    names = [name.lower() for name in documents.columns]
    aliases = [f"c{index}" for index in range(len(names))]
    payload_alias = aliases[names.index(payload)]
    return documents.toDF(*aliases).select(
        col(aliases[names.index("doc_id")]).alias("doc_id"),
        (
            col(payload_alias).cast("string")
            if payload == "text"
            else col(payload_alias)
        ).alias(payload),
        struct(*(alias for alias in aliases if alias != payload_alias)).alias(
            "carried"
        ),
    )


def unwrap_documents(
    df: DataFrame,
    columns: Sequence[str],
    added_cols: Sequence[str],
    payload: str = "text",
) -> DataFrame:
    """Reverse ``wrap_documents``, restoring the original ``columns`` and appending ``added_cols``."""
    restored_cols = [
        col(payload if name.lower() == payload else f"carried.c{index}").alias(name)
        for index, name in enumerate(columns)
        if name.lower() not in added_cols
    ]
    return df.select(*restored_cols, *added_cols)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def extend_schema(df: DataFrame, added_schema: str) -> StructType:
    """Return the schema of ``df`` followed by the fields in the DDL string ``added_schema``."""
    return StructType(df.schema.fields + StructType.fromDDL(added_schema).fields)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at a few MB, as each batch has several off-heap copies."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    )


def _release_memory() -> None:
    """Return freed memory to the OS. The Arrow memory pool and glibc would otherwise both retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, func: BatchTransform, schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields sequences of columns instead of record batches."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, arrow_schema)
            for columns in func(batches)
            if len(columns[0])
        )
        # The Python worker outlives the task and could otherwise hold memory while idle that other workers need.
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData | PandasCogroupedOps,
    func: Callable[..., Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``applyInArrow`` with a ``func`` that yields sequences of columns. The caller must bound group sizes."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(columns, arrow_schema) for columns in func(*tables)],
            arrow_schema,
        )

    if isinstance(groups, GroupedData):
        return groups.applyInArrow(lambda table: process_group(table), schema)
    return groups.applyInArrow(lambda left, right: process_group(left, right), schema)


def annotate(
    documents: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    added_schema: str,
    payload: str = "text",
) -> DataFrame:
    """Append the ``added_schema`` columns to ``documents`` by applying ``compute`` to chunks of ``payload``."""

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            [*chunk.columns, *compute(chunk[payload])]
            for chunk in chunks(batches, payload)
        )

    wrapped = wrap_documents(documents, payload)
    annotated = map_batches(
        wrapped, annotate_batches, extend_schema(wrapped, added_schema)
    )
    return unwrap_documents(
        annotated, documents.columns, annotated.columns[len(wrapped.columns) :], payload
    )


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into index ranges whose ``sizes`` sum to at most ``limit`` plus the size of one item."""
    start_offsets = np.cumsum(sizes) - sizes
    return list(
        pairwise(
            [
                *np.flatnonzero(np.diff(start_offsets // limit, prepend=-1)).tolist(),
                len(sizes),
            ]
        )
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes or list items in ``column``, to keep intermediate arrays small."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = (
            length_func(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        yield from (
            batch.slice(start, stop - start)
            for start, stop in split_by_size(sizes, size)
        )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, with nulls as empty. ``bytes.split`` then splits on ASCII whitespace only."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, with nulls as empty and invalid UTF-8 replaced by U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def get_lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint ``(start, end)`` spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[is_run_start].tolist(),
            [*ends[:-1][is_run_start[1:]].tolist(), *ends[-1:].tolist()],
        )
    )


def slices_outside_spans(
    items: Sequence, spans: Sequence[tuple[int, int]]
) -> list[Sequence]:
    """Return the slices of ``items`` before, between and after the sorted ``spans``."""
    return [
        items[start:end]
        for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(items), 0)])
    ]


def repeat_keys(
    chunk: pa.RecordBatch, counts: np.ndarray, key_cols: Sequence[str] = DOC_KEY
) -> list[np.ndarray]:
    """Return the ``key_cols`` of ``chunk``, with row ``i`` repeated ``counts[i]`` times."""
    return [np.repeat(chunk[name].to_numpy(), counts) for name in key_cols]
