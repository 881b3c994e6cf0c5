"""End-to-end tests for the corpus pipeline. The secret token in these documents is fake."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crawlframe.llm.tokenization import decode_documents, load_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, write_corpus
from tests.support import assert_same_rows


def test_pipeline_applies_all_stages_and_resumes_on_rerun(spark, tmp_path):
    question = random_text("question", 12)
    texts = {
        1: random_text(1, 100).upper(),
        2: random_text(1, 100),
        3: random_text(1, 100) + " one more",
        4: f"{random_text(4, 40)} {question} {random_text(-4, 40)}",
        5: f'{random_text(5, 60)} token = "madeup-value-123"',
        6: "too short",
        7: None,
        None: random_text(8, 30),
    }
    documents = [
        (doc_id, text, "aa", None, len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents * 2, benchmark=[(1, question)]
    )
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "work"))

    # Deduplication keeps document 2 because its duplicate with a lower ID was filtered out by the previous stage.
    expected = [
        (2, texts[2]),
        (5, f'{random_text(5, 60)} token = "[REDACTED]"'),
        (None, texts[None]),
    ]
    assert_same_rows(decode_documents(result, load_tokenizer()), expected)
    redacted_df = spark.read.parquet(str(tmp_path / "work/secret_scan/attempt-1"))
    assert_same_rows(
        redacted_df,
        [(doc_id, text, "aa", None, len(text)) for doc_id, text in expected],
    )

    quality_ledger_df = spark.read.parquet(
        str(tmp_path / "work/quality_ledger/attempt-1")
    )
    assert_same_rows(
        quality_ledger_df.selectExpr("doc_id", "failed_bits <> 0"),
        [(n, n in (1, 6, 7)) for n in texts] * 2,
    )
    secret_ledger_df = spark.read.parquet(str(tmp_path / "work/secret_ledger"))
    assert_same_rows(secret_ledger_df.select(F.size("findings")), [[0], [0], [1]])

    (tmp_path / "work/sentencepiece/attempt-1/_SUCCESS").unlink()
    completed_stages = [
        (name, mock.Mock(side_effect=AssertionError))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    with mock.patch.object(
        corpus_pipeline, "STAGES", [*completed_stages, corpus_pipeline.STAGES[-1]]
    ):
        assert_same_rows(
            corpus_pipeline.run(spark, data_dir, str(tmp_path / "work")),
            result.collect(),
        )
    assert (tmp_path / "work/sentencepiece/attempt-2/_SUCCESS").exists()


def test_reused_work_dir_rejects_changed_input_or_settings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("unchanged", lambda spark, docs, sf_dir: docs)]
    )
    data_dir = write_corpus(tmp_path, documents=[(1, "first", None, None, 5)])
    work_dir = str(tmp_path / "work")
    corpus_pipeline.run(spark, data_dir, work_dir)
    with pytest.raises(ValueError, match="other percent"):
        corpus_pipeline.run(spark, data_dir, work_dir, percent=90)
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(
            spark,
            write_corpus(tmp_path, documents=[(1, "second", None, None, 6)]),
            work_dir,
        )


def test_all_stages_handle_edge_case_rows_long_texts_and_column_name_collisions(
    spark, odd_docs, tmp_path
):
    docs = odd_docs
    data_dir = write_corpus(tmp_path, benchmark=[(1, random_text("second", 30))])
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert_same_rows(
        decode_documents(docs, load_tokenizer()),
        [EDGE_CASE_ROWS[13], (None, random_text("no id", 30))],
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result.columns == ["doc_id", "ids", "n_tokens"] and result.isEmpty()
