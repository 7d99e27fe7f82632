"""Language identification with error-correcting output codes.

Each language is assigned a codeword. Each bit splits the languages into two classes and has its own binary classifier
over byte n-grams: naive Bayes, calibrated by logistic regression. The prediction is the language with the nearest
codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which weights bits by per-language accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, row_number, xxhash64

from fleetsnap.llm.documents import (
    CHUNK_BYTES,
    annotate,
    as_strings,
    chunks,
    map_batches,
)
from fleetsnap.workspace import materialize

UNDETERMINED_LANGUAGE = "und"

_MAX_NGRAM_SIZE = 3
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 1e-6
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SPACE_BYTE = ord(" ")
# ASCII digits, punctuation and control characters carry no language signal, so map them to spaces.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # (n_languages, n_bits); +1 or -1
    weights: np.ndarray  # (n_features, n_bits)
    intercepts: np.ndarray  # (n_bits,)
    trust: np.ndarray  # (n_languages, n_bits) decoding weights; each row sums to 1

    def margins(self, texts: Sequence[str]) -> np.ndarray:
        """Return, for each text, every binary classifier's log-odds that its bit is +1."""
        return _compute_mean_weights(texts, self.weights) + self.intercepts

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to normalized language scores, inversely proportional to the weighted logistic loss."""
        loss = np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        loss += np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        inverse_loss = 1 / (loss + 1e-12)
        return inverse_loss / inverse_loss.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for a few languages, else the random balanced code with the largest minimum distance."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1, -1)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _extract_features(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed byte n-grams of the full text in bounded-size arrays."""
    normalized = b" " + text.lower().encode().translate(_LETTERS_ONLY_TABLE) + b" "
    data = np.frombuffer(normalized, np.uint8)
    data = data[
        np.concatenate([[True], (data[1:] != _SPACE_BYTE) | (data[:-1] != _SPACE_BYTE)])
    ]
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start : start + CHUNK_BYTES + _MAX_NGRAM_SIZE - 1]
        ngrams = [chunk.astype(np.uint32)]
        for offset in range(1, _MAX_NGRAM_SIZE):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[offset:])
        yield np.concatenate(
            [ngram[:CHUNK_BYTES] for ngram in ngrams]
        ) * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)


def _compute_mean_weights(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    means = np.zeros((len(texts), weights.shape[1]))
    for mean, text in zip(means, texts):
        n_ngrams = 0
        for features in _extract_features(text):
            if len(features) > _N_FEATURES:
                mean += (
                    np.bincount(features, minlength=_N_FEATURES).astype(np.float32)
                    @ weights
                )
            else:
                mean += np.ones(len(features), np.float32) @ weights.take(
                    features, axis=0
                )
            n_ngrams += len(features)
        mean /= n_ngrams
    return means


def _count_features(
    n_languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    counts = np.zeros((n_languages, _N_FEATURES), np.int64)
    for chunk in chunks(batches):
        for language, text in zip(
            chunk["language"].to_pylist(), as_strings(chunk["text"])
        ):
            for features in _extract_features(text):
                np.add.at(counts[language], features, 1)
    yield [*np.nonzero(counts), counts[counts > 0]]


def _sample_training_data(
    labelled_df: DataFrame, per_language: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified ``(language, text)`` sample that is independent of partitioning."""
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").isNotNull())
    valid_df = valid_df.select(
        "doc_id", "text", col("lang").cast("string").alias("lang")
    )
    lang_counts = sorted(
        valid_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    languages = [lang for lang, _ in lang_counts]
    fractions = [(2 * per_language + 50) / count for _, count in lang_counts]
    # Use an Arrow table: a Python list would start a second pool of Python workers that every executor keeps alive.
    rates = pa.table(
        {"lang": languages, "language": range(len(lang_counts)), "rate": fractions}
    )
    rates = broadcast(
        labelled_df.sparkSession.createDataFrame(
            rates, "lang string, language int, rate double"
        )
    )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53)
    downsampled_df = (
        valid_df.join(rates, "lang")
        .filter(sample_key < col("rate"))
        .select("language", "text", sample_key.alias("draw"))
    )
    row_num = row_number().over(Window.partitionBy("language").orderBy("draw"))
    sample_df = (
        downsampled_df.distinct()
        .withColumn("turn", row_num)
        .filter(col("turn") <= per_language)
    )
    return languages, materialize(sample_df.select("language", "text"))


def _fit_naive_bayes(sample_df: DataFrame, code_matrix: np.ndarray) -> np.ndarray:
    """Return, for each feature and bit, the log-likelihood ratio of the +1 languages to the -1 languages."""
    counts_df = map_batches(
        sample_df,
        partial(_count_features, len(code_matrix)),
        "language int, feature int, n bigint",
    )
    totals = (
        counts_df.groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    frequencies = np.zeros((_N_FEATURES, len(code_matrix)))
    frequencies[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    frequencies /= frequencies.sum(axis=0)
    pos_probs, neg_probs = (
        frequencies @ mask / np.maximum(mask.sum(axis=0), 1) + _SMOOTHING
        for mask in (code_matrix > 0, code_matrix < 0)
    )
    return np.log(pos_probs / neg_probs).astype(np.float32)


def _calibrate(
    scores: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map a classifier's scores to log-odds, by Newton's method with an L2 penalty."""
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coef = np.zeros(2)
    l2_penalty = 1e-3
    for _ in range(20):
        probs = 0.5 + 0.5 * np.tanh(inputs @ coef / 2)
        gradient = (
            inputs.T @ (sample_weights * (probs - is_positive)) + l2_penalty * coef
        )
        hessian = inputs.T * (
            sample_weights * probs * (1 - probs)
        ) @ inputs + l2_penalty * np.eye(2)
        coef -= np.linalg.solve(hessian, gradient)
    return coef


def fit_language_model(
    labelled_df: DataFrame, per_language: int = 2000, max_languages: int = 200
) -> LanguageModel | None:
    """Train a model on ``text`` and ``lang``, or return None if no row has both. ``doc_id`` is used only for sampling.

    Training uses at most ``per_language`` full texts from each of the ``max_languages`` most frequent languages. This
    bounds the data collected to the driver: one count per language and feature, and one score per sampled text and bit.
    Duplicate rows count once, and all languages are weighted equally regardless of row count.
    """
    languages, sample_df = _sample_training_data(
        labelled_df, per_language, max_languages
    )
    if not languages:
        return None
    code_matrix = codewords(len(languages))
    log_ratios = _fit_naive_bayes(sample_df, code_matrix)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in chunks(batches):
            yield chunk["language"], list(
                _compute_mean_weights(as_strings(chunk["text"]), log_ratios)
            )

    scores_table = map_batches(
        sample_df, score_batches, "language int, scores array<float>"
    ).toArrow()
    labels = scores_table["language"].to_numpy()
    scores = (
        scores_table["scores"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    sample_weights = 1 / (len(languages) * np.bincount(labels)[labels])
    coefs = [
        _calibrate(bit_scores, bits > 0, sample_weights)
        for bit_scores, bits in zip(scores.T, code_matrix[labels].T)
    ]
    slopes, intercepts = np.transpose(coefs)
    n_correct = np.ones(code_matrix.shape)
    np.add.at(
        n_correct, labels, (scores * slopes + intercepts) * code_matrix[labels] > 0
    )
    weights = (log_ratios * slopes).astype(np.float32)
    return LanguageModel(
        languages,
        code_matrix,
        weights,
        intercepts,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def _predict(
    model: LanguageModel | None, min_relative_gap: float, column: pa.Array
) -> Sequence:
    texts = as_strings(column)
    predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores = np.zeros(len(texts))
    is_ambiguous = np.zeros(len(texts), bool)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
    if model is not None:
        lang_scores = model.decode(
            model.margins([texts[i] for i in np.flatnonzero(has_letter)])
        )
        top_scores = lang_scores.max(axis=1, keepdims=True)
        predictions[has_letter] = np.array(model.languages, object)[
            lang_scores.argmax(axis=1)
        ]
        scores[has_letter] = top_scores[:, 0]
        is_ambiguous[has_letter] = (
            lang_scores * (1 + min_relative_gap) >= top_scores
        ).sum(axis=1) > 1
    return predictions, scores, is_ambiguous, is_ambiguous | ~has_letter


def identify_languages(
    documents: DataFrame, model: LanguageModel | None, min_relative_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1), ``ambiguous`` and ``rejected`` to ``documents``, using only the text.

    A text is ambiguous if the second-best codeword's loss is within the fraction ``min_relative_gap`` of the best;
    exact ties are broken by language name. A null text, or one without letters, is ``und`` with score 0. Both cases are
    rejected. Without a model every text is ``und``, but only those without letters are rejected. Texts are never
    truncated, and every row gets its own prediction, including duplicates.
    """
    added_schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return annotate(documents, partial(_predict, model, min_relative_gap), added_schema)
