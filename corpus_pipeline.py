"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including extra ones, and an empty input produces an empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from fleetsnap.llm.documents import use_small_batches, unwrap_documents, wrap_documents
from fleetsnap.llm.jaccard import SimilarityConfig, drop_near_duplicates
from fleetsnap.llm.language import fit_language_model, identify_languages
from fleetsnap.llm.queries import packing_layout, read_table
from fleetsnap.llm.secret_scan import scan_secrets
from fleetsnap.llm.suffix_dedup import remove_repeated_bytes
from fleetsnap.workspace import materialize

# Roughly 40 words, so that a repeated 50-word passage is removed even if its words are short.
MIN_DUPLICATE_BYTES = 240


def _replace_text(df: DataFrame, text_column: str, columns: list[str]) -> DataFrame:
    """Unwrap ``df`` into documents, taking ``text`` from ``text_column`` and recomputing ``n_chars`` if present."""
    updated = unwrap_documents(df.withColumn("text", col(text_column)), columns, [])
    return (
        updated.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in columns
        else updated
    )


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, have no letters, or tie between two languages. The model is trained on ``lang``."""
    with use_small_batches(spark):
        predictions = identify_languages(wrap_documents(docs), fit_language_model(docs))
    return unwrap_documents(predictions.filter(~col("rejected")), docs.columns, [])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Group near-duplicates (80% Jaccard similarity on 5-word shingles) and keep one row per group, the lowest id."""
    with use_small_batches(spark):
        return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage. Documents left blank as a result are dropped; unmodified ones are always kept."""
    with use_small_batches(spark):
        cleaned = remove_repeated_bytes(wrap_documents(docs), MIN_DUPLICATE_BYTES)
    should_keep = (size("removed") == 0) | col("kept_text").rlike(r"\S")
    return _replace_text(cleaned.filter(should_keep), "kept_text", docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    # Each task feeds two Python workers at once, so materialize here to avoid scanning with the caller's batch size.
    with use_small_batches(spark):
        return materialize(
            _replace_text(scan_secrets(wrap_documents(docs)), "redacted", docs.columns)
        )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per document chunk."""
    with use_small_batches(spark):
        return packing_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_clear_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each result is written as Parquet and read back for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with use_small_batches(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
