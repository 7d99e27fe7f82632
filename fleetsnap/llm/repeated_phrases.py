"""Remove passages of a given word count that occur more than once, using Aho-Corasick automata of repeated phrases.

1. Generate candidates. Identical windows share an anchor: their minimizer, the short n-gram with the smallest hash.
   Only about one n-gram in ten is an anchor. Windows whose anchor is unique in the corpus are pruned, and the rest
   form candidate passages.
2. Verify. Candidate passages are deduplicated, and all windows of the distinct passages are counted. Each run of
   repeated windows is covered with phrases one window long.
3. Locate. Documents are hash-partitioned into shards. Each shard compiles the phrases that can occur in it into
   automata and scans all its documents with them, so neither automaton size nor per-document work grows with the
   corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from fleetsnap.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    as_bytes,
    chunks,
    extend_schema,
    select_with_key,
    get_lengths,
    map_batches,
    map_groups,
    merge_spans,
    slices_outside_spans,
    unwrap_documents,
    wrap_documents,
)
from fleetsnap.llm.hashing import (
    differs_from_previous,
    digests,
    rolling_hashes,
    rolling_min,
)
from fleetsnap.llm.lone import build_unique_position_bitmaps, decode_position_bitmaps
from fleetsnap.llm.words import WordIndex
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.workspace import materialize

# An automaton uses one node of about 80 bytes per phrase word, and scans a node's edges linearly.
_MAX_AUTOMATON_WORDS = 1 << 17
_SYMBOL_BITS = 5
_RESULT_SCHEMA = "n_words bigint, removed array<struct<start: bigint, end: bigint>>, kept_text binary"


class _AnchorRuns:
    """Runs of consecutive word windows that belong to the same text and share an anchor."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = WordIndex(as_bytes(texts))
        ngram_size = max(1, width // 2)
        self.grams = rolling_hashes(self.words.sketches(), ngram_size).view(np.int64)
        texts, windows = self.words.windows(width)
        anchors = rolling_min(self.grams, width - ngram_size + 1)[windows]
        is_run_start = differs_from_previous(anchors) | differs_from_previous(texts)
        self.text = texts[is_run_start]
        self.anchor = anchors[is_run_start]
        self.first = windows[is_run_start]
        self.last = windows[np.roll(is_run_start, -1)]
        self.first_run = np.searchsorted(
            self.text, np.arange(len(self.words.bounds) - 1)
        )


def _emit_anchor_fingerprints(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        runs = _AnchorRuns(chunk["text"], width)
        positions = np.arange(len(runs.text)) - runs.first_run[runs.text]
        yield [*chunk.select(DOC_KEY).take(runs.text).columns, positions, runs.anchor]


def _emit_candidate_passages(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        runs = _AnchorRuns(chunk["text"], width)
        unique_positions = decode_position_bitmaps(chunk["lone"])
        # A periodic text can repeat a window within a single run, even though that run's anchor was counted only once.
        sorted_ngrams = np.sort(runs.grams)
        may_self_repeat = np.isin(
            runs.anchor, sorted_ngrams[~differs_from_previous(sorted_ngrams)]
        )
        is_shared = np.ones(len(runs.text), bool)
        is_shared[
            np.concatenate(unique_positions)
            + np.repeat(runs.first_run, get_lengths(unique_positions))
        ] = False
        candidate_runs = np.flatnonzero(is_shared | may_self_repeat)
        is_passage_start = differs_from_previous(
            candidate_runs - np.arange(len(candidate_runs))
        ) | differs_from_previous(runs.text[candidate_runs])
        passages = map(
            runs.words.joined,
            runs.first[candidate_runs[is_passage_start]],
            runs.last[candidate_runs[np.roll(is_passage_start, -1)]] + width,
        )
        yield chunk["shard"].take(runs.text[candidate_runs[is_passage_start]]), list(
            passages
        )


def _emit_window_digests(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches, "passage"):
        words = WordIndex(as_bytes(chunk["passage"]))
        passage_indices, windows = words.windows(width)
        window_digests = digests(
            words.spaced, words.starts[windows], words.starts[windows + width]
        )
        yield [
            chunk["passage_id"].take(passage_indices),
            windows - words.bounds[passage_indices],
            *window_digests.T,
        ]


def _emit_covering_phrases(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for chunk in chunks(batches, "passage"):
        words, phrases = WordIndex(as_bytes(chunk["passage"])), []
        for (begin, end), unique_positions in zip(
            pairwise(words.bounds.tolist()), decode_position_bitmaps(chunk["lone"])
        ):
            gaps = pairwise(
                [begin - 1, *(begin + unique_positions).tolist(), end - width + 1]
            )
            runs = ((left + 1, right) for left, right in gaps if left + 1 < right)
            covering_windows = {
                window
                for start, stop in runs
                for window in (*range(start, stop, width), stop - 1)
            }
            phrases.append(
                sorted(
                    {
                        words.joined(window, window + width)
                        for window in covering_windows
                    }
                )
            )
        yield chunk["route"], phrases


def _find_candidate_passages(sharded_df: DataFrame, width: int) -> DataFrame:
    """Return ``(shard, passage)`` for every run of windows that may be repeated."""
    fingerprint_schema = f"{DOC_KEY_SCHEMA}, position int, anchor bigint"
    fingerprints = map_batches(
        sharded_df.select(*DOC_KEY, "text"),
        partial(_emit_anchor_fingerprints, width),
        fingerprint_schema,
    )
    with_bitmaps_df = sharded_df.select(*DOC_KEY, "shard", "text").join(
        build_unique_position_bitmaps(fingerprints, DOC_KEY, ["anchor"]),
        DOC_KEY,
        "left",
    )
    return materialize(
        map_batches(
            with_bitmaps_df,
            partial(_emit_candidate_passages, width),
            "shard bigint, passage binary",
        )
    )


def _find_confirmed_phrases(candidates: DataFrame, width: int) -> DataFrame:
    """Return ``(shard, phrases)``: a covering set of each passage's repeated windows, for each shard it came from."""
    join_key = xxhash64("passage").alias("route")
    passages = materialize(
        candidates.groupBy("passage")
        .count()
        .withColumn("passage_id", monotonically_increasing_id())
    )
    fingerprint_schema = "passage_id bigint, position int, high bigint, low bigint"
    fingerprints = map_batches(
        passages, partial(_emit_window_digests, width), fingerprint_schema
    )
    with_bitmaps_df = passages.join(
        build_unique_position_bitmaps(fingerprints, ["passage_id"], ["high", "low"]),
        "passage_id",
        "left",
    )
    verified_df = with_bitmaps_df.select(
        join_key, "passage", when(col("count") == 1, col("lone")).alias("lone")
    )
    phrases = map_batches(
        verified_df,
        partial(_emit_covering_phrases, width),
        "route bigint, phrases array<binary>",
    )
    shard_keys = candidates.select("shard", join_key).distinct()
    return materialize(
        skew_safe_join(
            shard_keys, phrases.filter(size("phrases") > 0), "route", "inner"
        ).drop("route")
    )


def _encode_symbols(words: WordIndex) -> str:
    return (
        (words.sketches() >> np.uint64(64 - _SYMBOL_BITS) | np.uint64(64))
        .astype(np.uint8)
        .tobytes()
        .decode()
    )


def _find_occurrences(
    phrases: Sequence[bytes], words: WordIndex, symbols: str, width: int
) -> list[int]:
    """Return the index of the first word of every phrase occurrence.

    The automaton reads one hashed symbol per word, so each hit is verified against the full phrase.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    phrase_symbols = _encode_symbols(WordIndex(phrases))
    phrase_set = set(phrases)
    for start in range(0, len(phrase_symbols), width):
        automaton.add_word(phrase_symbols[start : start + width])
    automaton.make_automaton()
    hits = (last + 1 - width for last, _ in automaton.iter(symbols))
    return [start for start in hits if words.joined(start, start + width) in phrase_set]


def _locate(width: int, shard: pa.Table, shard_phrases: pa.Table) -> Iterator[Sequence]:
    words = WordIndex(as_bytes(shard["text"]))
    phrases = sorted(set(chain.from_iterable(shard_phrases["phrases"].to_pylist())))
    symbols = _encode_symbols(words)
    phrases_per_automaton = math.ceil(_MAX_AUTOMATON_WORDS / width)
    is_match_start = np.zeros(len(symbols), bool)
    for offset in range(0, len(phrases), phrases_per_automaton):
        is_match_start[
            _find_occurrences(
                phrases[offset : offset + phrases_per_automaton], words, symbols, width
            )
        ] = True
    removed_spans, kept_texts = [], []
    for begin, end in pairwise(words.bounds.tolist()):
        # Ignore matches that cross a document boundary.
        starts = np.flatnonzero(is_match_start[begin : max(begin, end - width + 1)])
        removed_spans.append(merge_spans(starts, starts + width) if len(starts) else [])
        parts = slices_outside_spans(range(begin, end), removed_spans[-1])
        kept_texts.append(
            b" ".join(words.joined(part.start, part.stop) for part in parts if part)
        )
    yield [
        *(column.combine_chunks() for column in shard.columns),
        np.diff(words.bounds),
        removed_spans,
        kept_texts,
    ]


def remove_repeated_passages(
    documents: DataFrame, width: int = 35, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``documents`` with ``n_words``, the ``removed`` word ranges ``(start, end)`` and the ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it belongs to a window
    of ``width`` words that also occurs at another position in the input, in the same document or a different one. All
    occurrences are removed, including the first. The remaining words are joined with single spaces.

    A null or empty text has no words, and no words are removed from a text shorter than one window. Long texts are not
    truncated. Duplicate rows count as repeats of each other. Every input row produces an output row, including
    duplicates and rows with a null or non-unique id.
    """
    if width < 1:
        raise ValueError("width must be positive")
    wrapped_df = select_with_key(wrap_documents(documents), "text", "carried")
    n_shards = math.ceil(
        (wrapped_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    sharded_df = wrapped_df.withColumn("shard", pmod(xxhash64(*DOC_KEY), lit(n_shards)))
    phrases = _find_confirmed_phrases(
        _find_candidate_passages(sharded_df, width), width
    )
    texts = sharded_df.drop(*DOC_KEY)
    cogrouped = texts.groupBy("shard").cogroup(phrases.groupBy("shard"))
    result_df = map_groups(
        cogrouped, partial(_locate, width), extend_schema(texts, _RESULT_SCHEMA)
    )
    result_df = result_df.withColumn("kept_text", col("kept_text").cast("string"))
    return unwrap_documents(
        result_df, documents.columns, ["n_words", "removed", "kept_text"]
    )
