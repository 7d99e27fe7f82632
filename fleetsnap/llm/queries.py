"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from fleetsnap.llm import multi_index
from fleetsnap.llm.chat import rotate_perspectives
from fleetsnap.llm.embedding_dedup import group_near_duplicates
from fleetsnap.llm.jaccard import SimilarityConfig, jaccard_join
from fleetsnap.llm.language import fit_language_model, identify_languages
from fleetsnap.llm.packing import pack
from fleetsnap.llm.repeated_phrases import remove_repeated_passages
from fleetsnap.llm.secret_scan import BASE_RULES, scan_secrets
from fleetsnap.llm.suffix_dedup import remove_repeated_bytes
from fleetsnap.llm.unigram import UnigramModel, decode_documents, encode_documents

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning by its first column if it has fewer partitions than there are cores."""
    df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _sum_span_lengths(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` into 4096-token sequences and return each piece's position and a checksum of its ids."""
    pieces = pack(
        documents, _resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece."""
    return packing_layout(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them and holding out the rest for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        fit_language_model(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""
    scanned_df = scan_secrets(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def rotated_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation once with each participant as the assistant, along with the spans to train on."""
    return rotate_perspectives(read_table(spark, sf_dir, "conversations"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and return word counts and a digest per document."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), width=35
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_words", _sum_span_lengths("removed").alias("n_removed"), digest
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components of pairs with at least 85% Jaccard similarity on 4-word shingles."""
    return jaccard_join(
        read_table(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group same-label vectors into connected components at cosine similarity >= 0.93 and pick one to keep in each."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the top 20 neighbours by inner product of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return multi_index.search(
        multi_index.build_index(embeddings),
        embeddings.filter(col("vec_id") % 20 == 0),
        k=20,
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and return counts and a digest per document."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), width=400
    )
    return deduplicated_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        _sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids with the unigram model and report whether the text round-trips."""
    model = UnigramModel.load(_resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_documents(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), model
    )
    round_trip = col("decoded").eqNullSafe(col("text")).alias("round_trip")
    return decode_documents(encoded_df, model).select(
        "doc_id", array_size("ids").alias("n_tokens"), round_trip, "ids"
    )
