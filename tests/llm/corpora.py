"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Intermediate and output column names used by the operators, added to their input to test for name collisions.
CONFLICTING_COLUMNS = (
    "key_id",
    "carried",
    "shard",
    "lone",
    "count",
    "spans",
    "removed",
    "score",
    "ids",
    "node",
    "c0",
    "a.b",
)


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        f"{'wé'[word_id % 2]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=n_words)
    ]


def apply_random_edits(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"edit{seed}x{edit}"] * rng.randrange(
            1, 3
        )
    return words


def make_edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    """Return rows covering null, blank and very long texts, exact duplicates, an id shared by two texts, and a null id."""
    duplicate_row = (905, " ".join(generate_words(905, 120)))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "one"),
        (904, " ".join(generate_words(904, long_doc_words))),
        duplicate_row,
        duplicate_row,
        (906, " ".join(generate_words(906, 120))),
        (906, " ".join(generate_words(907, 120))),
        (None, " ".join(generate_words(906, 120))),
        (908, "日本語\xa0\U0001f600 nul\x00 \x1c\x85 İΣ"),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows and add ``CONFLICTING_COLUMNS``."""
    documents = spark.createDataFrame(
        list(rows), "doc_id bigint, text string"
    ).repartition(n_partitions)
    return documents.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_vector_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, "vector", "cell")
        ),
    )


def read_parquet_as_dict(data_dir: str, table_name: str) -> dict[str, list]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()


def find_repeated_spans(
    sequences: Sequence[Sequence], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each sequence's maximal spans covered by windows that occur more than once across all sequences."""
    windows = [
        [
            seq[start : start + window_size]
            for start in range(len(seq) - window_size + 1)
        ]
        for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    spans = []
    for seq, seq_windows in zip(sequences, windows):
        covered = [False] * len(seq)
        for start, window in enumerate(seq_windows):
            if counts[window] > 1:
                covered[start : start + window_size] = [True] * window_size
        groups = (
            list(group)
            for is_covered, group in groupby(range(len(seq)), covered.__getitem__)
            if is_covered
        )
        spans.append([(group[0], group[-1] + 1) for group in groups])
    return spans


def compute_component_ids(
    ids: Sequence[int | None], neighbours: Sequence[Iterable[int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, given the adjacency list ``neighbours``."""
    component_ids = {}
    for row in range(len(ids)):
        if row not in component_ids:
            visited, frontier = {row}, {row}
            while (
                frontier := {
                    neighbour for node in frontier for neighbour in neighbours[node]
                }
                - visited
            ):
                visited |= frontier
            component_ids |= dict.fromkeys(
                visited,
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
            )
    return [component_ids[row] for row in range(len(ids))]
