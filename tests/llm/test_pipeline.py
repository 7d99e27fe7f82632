from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from fleetsnap.llm import jaccard
from fleetsnap.llm.documents import map_batches
from fleetsnap.workspace import materialize
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tokenizer_dir
):
    clean_text = " ".join(generate_words(1, 200))
    passage = " ".join(generate_words(2, 51))
    rows = [
        (1, clean_text),
        (2, " ".join(apply_random_edits(clean_text.split(), 0, 2))),
        (3, f"{' '.join(generate_words(3, 90))} A{passage}B"),
        (4, f"C{passage}D {' '.join(generate_words(4, 90))}"),
        (5, passage),
        # Fake credential for testing.
        (6, "sign in with password=madeupvalue today"),
        (7, "12 34"),
        *make_edge_case_rows(3000),
    ]
    docs_df = make_corpus_df(spark, rows).withColumns(
        {"lang": lit("xx"), "n_chars": length("text").cast("bigint")}
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs_df.collect())
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 5, 6, 903, 904, 905, 905, 906, 906, 908],
        "jaccard_join": [1, 3, 4, 5, 6, 903, 904, 905, 906, 906, 908],
        "suffix_array_dedup": [1, 3, 4, 6, 903, 904, 905, 906, 906, 908],
        "secret_scan": [1, 3, 4, 6, 903, 904, 905, 906, 906, 908],
    }
    output_rows = docs_df.collect()
    texts = {row.doc_id: row.text for row in output_rows}
    assert (
        texts[1] == clean_text
        and texts[3].endswith(" AB")
        and texts[4].startswith("CD ")
    )
    assert texts[6] == "sign in with [SECRET] today"
    assert all(
        row.n_chars == len(row.text) and row.removed == row.score == "extra"
        for row in output_rows
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert (
        sorted(row.doc_id for row in pieces_df.filter("start = 0").collect())
        == doc_ids_by_stage["secret_scan"]
    )


def test_near_duplicate_removal_limits_arrow_batch_size(spark, monkeypatch):
    n_bytes = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def track_batch_sizes(batches):
        for batch in batches:
            n_bytes.add(batch.nbytes)
            n_oversized.add(int(batch.nbytes > 5 << 20))
            yield batch

    def map_batches_with_metrics(df, func, schema):
        return map_batches(df, lambda batches: func(track_batch_sizes(batches)), schema)

    monkeypatch.setattr(jaccard, "map_batches", map_batches_with_metrics)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    docs_df = spark.range(0, 120, 1, 1).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 3200) AS text"
    )
    assert corpus_pipeline.keep_one_of_each_group(spark, docs_df, "").count() == 120
    assert n_bytes.value > 12_000_000 and n_oversized.value == 0
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("n_rows", [0, 200])
def test_run_retains_and_packs_most_documents(
    spark, data_dirs, tokenizer_dir, tmp_path, n_rows
):
    docs_df = spark.read.parquet(f"{data_dirs['small']}/documents.parquet").limit(
        n_rows
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        0.75 * n_rows
        <= corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").count()
        <= 0.95 * n_rows
    )
