from __future__ import annotations

import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fleetsnap.llm import queries
from fleetsnap.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, read_parquet_as_dict

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_synthetic_text(language_id: int, seed: int, n_words: int = 40) -> str:
    """Generate text in a synthetic language whose syllables are determined by ``language_id``."""
    language_rng = random.Random(language_id)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices(string.ascii_lowercase, k=2)) for _ in range(25)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.mark.parametrize(
    "n_languages, distance", [(2, 1), (4, 4), (6, 16), (20, 15), (200, 20)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    code = codewords(n_languages)
    distances = (code[:, None] != code).sum(axis=2)[np.triu_indices(n_languages, 1)]
    assert (
        distances.min() >= distance and (np.abs(code.sum(axis=0)) < n_languages).all()
    )


def test_decoding_corrects_bit_errors():
    code = codewords(6)
    model = LanguageModel(
        list("abcdef"),
        code,
        np.zeros(0),
        np.zeros(0),
        np.full(code.shape, 1 / code.shape[1]),
    )
    margins = 3.0 * code * np.where(np.arange(code.shape[1]) < 7, -1, 1)
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(6))


def test_decoding_downweights_unreliable_bits_per_language():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    for bit_weights, expected in (
        ([[0.5, 0.5], [0.5, 0.5]], 1),
        ([[0.9, 0.1], [0.5, 0.5]], 0),
    ):
        model = LanguageModel(
            ["a", "b"], code, np.zeros(0), np.zeros(0), np.array(bit_weights)
        )
        assert model.decode(margins).argmax() == expected


def test_predicts_language_of_held_out_documents(spark, data_dirs):
    documents = read_parquet_as_dict(data_dirs["medium"], "documents")
    true_labels = dict(zip(documents["doc_id"], documents["lang"]))
    predictions = queries.document_languages(spark, data_dirs["medium"]).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_synthetic_text(0, n),
            "hidden" if zlib.crc32(str(n).encode()) % 3 == 1 else "seen",
        )
        for n in range(30)
    ]
    spark.createDataFrame(rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("seen", 1.0)}


def test_classifies_many_languages_from_a_bounded_training_sample(spark):
    rows = [(n, generate_synthetic_text(n % 12, n), f"l{n % 12}") for n in range(600)]
    model = fit_language_model(
        spark.createDataFrame(rows[:480], LABELLED_SCHEMA), per_language=10
    )
    predictions = identify_languages(
        spark.createDataFrame(rows[480:], LABELLED_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_tie_is_flagged_ambiguous_and_resolves_to_first_language(spark):
    labelled_df = spark.createDataFrame(
        [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    predictions = identify_languages(
        labelled_df, fit_language_model(labelled_df)
    ).collect()
    assert {
        (row.lang_pred, row.score, row.ambiguous, row.rejected) for row in predictions
    } == {("a", 0.5, True, True)}


def test_returns_a_prediction_for_every_edge_case_row(spark):
    rows = [*make_edge_case_rows(300_000), (1, "12 + 34 — \U0001f600")]
    documents = make_corpus_df(spark, rows).withColumn(
        "lang", expr("IF(doc_id = 903, NULL, string(doc_id % 2))")
    )
    predictions = identify_languages(documents, fit_language_model(documents)).collect()
    assert len(predictions) == len(rows) and all(
        row["a.b"] == "extra" and 0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score, row.rejected)
        for row in predictions
        if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0, True) for doc_id in (1, 900, 901, 902)}


def test_empty_training_set_yields_no_model_and_text_is_not_rejected(spark):
    assert fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA)) is None
    assert identify_languages(make_corpus_df(spark, []), None).count() == 0
    prediction = identify_languages(make_corpus_df(spark, [(1, "words")]), None).first()
    assert (prediction.lang_pred, prediction.rejected) == ("und", False)
