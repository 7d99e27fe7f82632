"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

1. Parse. Split all texts into phrases and count each phrase across the corpus. A window that contains a unique phrase
   cannot be a duplicate. The remaining text is highly repetitive, which suits prefix-free parsing.
2. Shard. Equal windows have the same anchor (their minimizer). Segments of consecutive windows that share an anchor
   are sorted by anchor into shards of bounded size.
3. Sort. Each shard combines the suffix arrays of its dictionary and its parse to sort its windows, so that equal
   windows are adjacent.
4. Merge. A very common anchor spans several shards. For these anchors, each group of equal windows is also counted
   globally by digest, which finds windows that are unique within their shard but duplicated in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, xxhash64

from fleetsnap.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    as_bytes,
    chunks,
    extend_schema,
    select_with_key,
    get_lengths,
    map_batches,
    merge_spans,
    offsets,
    slices_outside_spans,
    concat_ranges,
    repeat_keys,
    unwrap_documents,
    wrap_documents,
)
from fleetsnap.llm.hashing import (
    differs_from_previous,
    digests,
    compute_fingerprints,
    rolling_hashes,
    rolling_min,
)
from fleetsnap.llm.lone import build_unique_position_bitmaps, decode_position_bitmaps
from fleetsnap.llm.prefix_free import PrefixFreeParse, TriggerConfig
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.workspace import materialize

_MAX_SEGMENT_WINDOWS = 1 << 14
_MATCHES_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, end bigint, high bigint, low bigint"
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"


def _emit_phrase_fingerprints(
    triggers: TriggerConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Fingerprint each phrase with a trigger at both ends. Such phrases parse identically wherever they occur."""
    for chunk in chunks(batches):
        fingerprints = []
        for text in as_bytes(chunk["text"]):
            trigger_starts = triggers.starts(text).tolist()
            fingerprints.append(
                compute_fingerprints(
                    [
                        text[first : last + triggers.width]
                        for first, last in pairwise(trigger_starts)
                    ]
                )
            )
        counts = get_lengths(fingerprints)
        yield [
            *repeat_keys(chunk, counts),
            concat_ranges(0 * counts, counts),
            np.concatenate(fingerprints).view(np.int64),
        ]


def _iter_candidate_segments(
    text: bytes, unique_positions: np.ndarray, triggers: TriggerConfig, width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(start, anchor, bytes)`` for each run of windows that share an anchor and contain no unique phrase."""
    trigger_starts = triggers.starts(text)
    run_starts = np.concatenate([[0], trigger_starts[unique_positions] + 1])
    # If a unique phrase is longer than a window, the windows inside it belong to the run after the phrase's start.
    run_stops = np.append(
        np.minimum(
            trigger_starts[unique_positions + 1] + triggers.width - width,
            run_starts[1:],
        ),
        len(text) + 1 - width,
    )
    ngram_size = max(1, width // 8)
    for run_start, run_stop in zip(
        run_starts[run_starts < run_stops].tolist(),
        run_stops[run_starts < run_stops].tolist(),
    ):
        for start in range(run_start, run_stop, _MAX_SEGMENT_WINDOWS):
            region = text[
                start : min(run_stop, start + _MAX_SEGMENT_WINDOWS) + width - 1
            ]
            hashes = rolling_hashes(np.frombuffer(region, np.uint8), ngram_size).view(
                np.int64
            )
            anchors = rolling_min(hashes, width - ngram_size + 1)
            for begin, end in pairwise(
                [*np.flatnonzero(differs_from_previous(anchors)).tolist(), len(anchors)]
            ):
                yield start + begin, int(anchors[begin]), region[
                    begin : end + width - 1
                ]


def _emit_candidate_segments(
    triggers: TriggerConfig, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        keys = zip(*(chunk[name].to_pylist() for name in DOC_KEY))
        documents = zip(
            keys, as_bytes(chunk["text"]), decode_position_bitmaps(chunk["lone"])
        )
        if rows := [
            (*key, *row)
            for key, text, unique_positions in documents
            for row in _iter_candidate_segments(text, unique_positions, triggers, width)
        ]:
            yield list(zip(*rows))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Split a partition's sorted segments into shards, between anchors where possible.

    Each shard is yielded with its split anchors: those that may also occur in another shard.
    """
    pending, split_anchor = [], None
    for chunk in chunks(batches, "stretch", shard_bytes):
        rows = pa.concat_batches([*pending, chunk])
        anchors = rows["anchor"].to_numpy()
        split_anchor = anchors[0] if split_anchor is None else split_anchor
        if last_group_start := int(np.searchsorted(anchors, anchors[-1])):
            yield rows.slice(0, last_group_start), [split_anchor]
            pending = [rows.slice(last_group_start)]
        else:
            pending, split_anchor = [], anchors[-1]
            yield rows, [split_anchor]
    yield from ((rows, [rows["anchor"][0].as_py()]) for rows in pending)


def _search_shard(
    rows: pa.RecordBatch, split_anchors: list[int], triggers: TriggerConfig, width: int
) -> Iterator[Sequence]:
    """Yield spans duplicated within the shard (null digest), then a digest per distinct window with a split anchor."""
    encoded = rows["stretch"].dictionary_encode()
    texts = encoded.dictionary.to_pylist()
    row_to_text = encoded.indices.to_numpy()
    _, text_to_row, n_copies = np.unique(
        row_to_text, return_index=True, return_counts=True
    )
    sizes = get_lengths(texts)
    bounds = offsets(sizes)
    position_to_text = np.repeat(np.arange(len(texts)), sizes)
    doc_offsets = rows["start"].to_numpy() - bounds[row_to_text]

    parse = PrefixFreeParse(texts, triggers)
    order = parse.suffix_order(concat_ranges(bounds[:-1], sizes - width + 1))
    equals_previous = np.append(
        False, parse.common_prefix(order[:-1], order[1:]) >= width
    )
    is_duplicate = np.zeros(bounds[-1], bool)
    is_duplicate[order] = (
        equals_previous
        | np.append(equals_previous[1:], False)
        | (n_copies[position_to_text[order]] > 1)
    )

    duplicate_positions = np.flatnonzero(is_duplicate)
    is_span_start = differs_from_previous(
        duplicate_positions - np.arange(len(duplicate_positions))
    ) | differs_from_previous(position_to_text[duplicate_positions])
    starts = duplicate_positions[is_span_start]
    ends = duplicate_positions[np.roll(is_span_start, -1)] + width
    span_offsets = np.searchsorted(starts, bounds)
    counts = np.diff(span_offsets)[row_to_text]
    span_indices = concat_ranges(span_offsets[row_to_text], counts)
    shift = np.repeat(doc_offsets, counts)
    yield [
        *repeat_keys(rows, counts),
        starts[span_indices] + shift,
        ends[span_indices] + shift,
        *[pa.nulls(len(span_indices))] * 2,
    ]

    has_split_anchor = np.isin(rows["anchor"].to_numpy()[text_to_row], split_anchors)
    representatives = order[
        ~equals_previous & has_split_anchor[position_to_text[order]]
    ]
    source_rows = text_to_row[position_to_text[representatives]]
    starts = representatives + doc_offsets[source_rows]
    span_columns = [
        *(rows[name].to_numpy()[source_rows] for name in DOC_KEY),
        starts,
        starts + width,
    ]
    unresolved_columns = [
        pa.array(column, mask=is_duplicate[representatives]) for column in span_columns
    ]
    yield [
        *unresolved_columns,
        *digests(b"".join(texts), representatives, representatives + width).T,
    ]


def _search_partition(
    triggers: TriggerConfig,
    width: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    for rows, split_anchors in _split_into_shards(batches, shard_bytes):
        # If an anchor has only duplicates of a single segment, every window is a duplicate and no sort is needed.
        anchors = rows["anchor"].to_numpy()
        content_ids = rows["stretch"].dictionary_encode().indices.to_numpy()
        group_ids = np.cumsum(differs_from_previous(anchors))
        has_only_duplicates = (
            np.bincount(group_ids, differs_from_previous(content_ids)) == 1
        ) & (np.bincount(group_ids) > 1)
        is_duplicate = has_only_duplicates[group_ids] & ~np.isin(anchors, split_anchors)
        duplicates = rows.filter(is_duplicate)
        ends = pc.add(duplicates["start"], pc.binary_length(duplicates["stretch"]))
        yield [
            *duplicates.select([*DOC_KEY, "start"]).columns,
            ends,
            *[pa.nulls(len(duplicates))] * 2,
        ]
        if not is_duplicate.all():
            yield from _search_shard(
                rows.filter(~is_duplicate), split_anchors, triggers, width
            )


def _find_duplicate_spans(
    texts_df: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping ``DOC_KEY, start, end`` spans that cover exactly the bytes of duplicate windows."""
    triggers = TriggerConfig.for_matches_of(width)
    phrases_df = map_batches(
        texts_df,
        partial(_emit_phrase_fingerprints, triggers),
        f"{DOC_KEY_SCHEMA}, position int, phrase bigint",
    )
    with_bitmaps_df = texts_df.join(
        build_unique_position_bitmaps(phrases_df, DOC_KEY, ["phrase"]), DOC_KEY, "left"
    )
    segment_schema = f"{DOC_KEY_SCHEMA}, start bigint, anchor bigint, stretch binary"
    segments_df = materialize(
        map_batches(
            with_bitmaps_df,
            partial(_emit_candidate_segments, triggers, width),
            segment_schema,
        )
    )
    sort_columns = ["anchor", "content", *DOC_KEY, "start"]
    partitioned_df = segments_df.withColumn(
        "content", xxhash64("stretch")
    ).repartitionByRange(*sort_columns)
    search = partial(_search_partition, triggers, width, shard_bytes)
    matches_df = materialize(
        map_batches(
            partitioned_df.sortWithinPartitions(*sort_columns), search, _MATCHES_SCHEMA
        )
    )

    digests_df = matches_df.filter(col("high").isNotNull())
    shared_digests_df = (
        digests_df.groupBy("high", "low").count().filter(col("count") > 1)
    )
    cross_shard_matches_df = skew_safe_join(
        digests_df.filter(col("start").isNotNull()),
        shared_digests_df,
        ["high", "low"],
        "semi",
    )
    return (
        matches_df.filter(col("high").isNull())
        .unionByName(cross_shard_matches_df)
        .drop("high", "low")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Remove each document's spans. ``kept_bytes`` and ``kept_text`` are null if nothing is removed."""
    for chunk in chunks(batches):
        removed = [[]] * len(chunk)
        kept_bytes = [None] * len(chunk)
        kept_text = [None] * len(chunk)
        texts, spans = chunk["text"].cast(pa.binary()), chunk["spans"]
        for row in np.flatnonzero(spans.is_valid()):
            removed[row] = merge_spans(
                *(field.to_numpy() for field in spans[row].values.flatten())
            )
            parts = slices_outside_spans(texts[row].as_py(), removed[row])
            kept_bytes[row], kept_text[row] = b"".join(parts), "".join(
                part.decode(errors="ignore") for part in parts
            )
        yield chunk["text"], chunk["carried"], removed, kept_bytes, kept_text


def remove_repeated_bytes(
    documents: DataFrame, width: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Return ``documents`` with the ``removed`` byte ranges ``(start, end)``, ``kept_bytes`` and ``kept_text``.

    A UTF-8 byte is removed if it lies in a ``width``-byte substring that also starts anywhere else in the input, in the
    same document or another, overlapping or not. All occurrences are removed, including the first. Matches never cross
    document boundaries. ``kept_text`` also drops the leftover bytes of partially removed characters.

    A null text has no bytes and stays null; a text shorter than ``width`` is unchanged. Long texts are not truncated.
    Repeated rows count as duplicates of each other and each gets its own result, as do rows with a null or shared id.
    """
    if width < 1:
        raise ValueError("width must be positive")
    wrapped_df = select_with_key(wrap_documents(documents), "text", "carried")
    spans_df = _find_duplicate_spans(wrapped_df.drop("carried"), width, shard_bytes)
    doc_spans_df = (
        spans_df.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    with_spans_df = wrapped_df.join(doc_spans_df, DOC_KEY, "left").drop(*DOC_KEY)
    deduplicated_df = map_batches(
        with_spans_df,
        _remove_spans,
        extend_schema(with_spans_df.drop("spans"), _RESULT_SCHEMA),
    ).withColumns(
        {
            "kept_bytes": coalesce("kept_bytes", col("text").cast("binary"), lit(b"")),
            "kept_text": coalesce("kept_text", "text"),
        }
    )
    return unwrap_documents(
        deduplicated_df, documents.columns, ["removed", "kept_bytes", "kept_text"]
    )
