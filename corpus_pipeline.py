"""Convert raw documents to training-ready token IDs: ``spark-submit corpus_pipeline.py <data_dir> <work_dir>``.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last stage
preserve their input columns, including arbitrary extra ones, and require only ``doc_id`` and ``text``. Every stage
processes text of any length without truncation and supports empty input.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.decontamination import remove_contaminated
from crawlframe.llm.near_duplicates import drop_near_duplicates
from crawlframe.llm.quality import WEB_POLICY, filter_by_quality
from crawlframe.llm.secret_scan import RULES, redact_secrets
from crawlframe.llm.shingles import SimilarityConfig
from crawlframe.llm.tables import fingerprint, read_table
from crawlframe.llm.tokenization import encode_documents, load_tokenizer
from crawlframe.session import build_session, eager_shuffle_cleanup
from crawlframe.sources.folders import (
    create_marker,
    list_folder,
    read_marker,
    scratch_folder,
)

SIMILARITY_PERCENT = 80


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Drop documents that fail the web text quality policy, optionally writing a ledger covering all documents.

    Null and empty texts are dropped. Each row is evaluated on its own text, so duplicate rows get the same result.
    """
    return filter_by_quality(docs, WEB_POLICY, ledger_path)


def deduplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents linked by ``percent`` similarity of five-word shingles.

    Duplicate rows collapse to one. Rows with null text, no words or a null ID are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its ID is duplicated or null.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``, if present, for modified rows.

    No rows are dropped. Rows without secrets are unchanged, including their null values.
    """
    return redact_secrets(
        docs, ledger_dir, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the SentencePiece token ``ids`` and the token count ``n_tokens`` for each row.

    Null or empty text produces no tokens.
    """
    return encode_documents(docs, load_tokenizer()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet and reloading it for the next stage.

    With ``work_dir``, results persist there in one directory per stage, next to ``quality_ledger`` and
    ``secret_ledger``. A rerun resumes after the last completed stage, or raises ``ValueError`` if the input files or
    settings have changed. Without ``work_dir``, results last only for the lifetime of the application.
    """
    if work_dir:
        _validate_work_dir(spark, work_dir, sf_dir, percent)
    base_dir = work_dir or scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Use one directory per attempt, so partial output from a failure is never read and can't block a retry.
        attempts = list_folder(spark, f"{base_dir}/{name}")
        attempt = next(
            (
                a
                for a in attempts
                if "_SUCCESS" in list_folder(spark, f"{base_dir}/{name}/{a}")
            ),
            None,
        )
        if attempt is None:
            attempt = f"attempt-{len(attempts) + 1}"
            options = {
                "quality_rules": {
                    "ledger_path": work_dir and f"{work_dir}/quality_ledger/{attempt}"
                },
                "near_duplicates": {"percent": percent},
                "secret_scan": {"ledger_dir": f"{base_dir}/secret_ledger"},
            }
            with eager_shuffle_cleanup(spark):
                stage(spark, docs, sf_dir, **options.get(name, {})).write.parquet(
                    f"{base_dir}/{name}/{attempt}"
                )
        docs = spark.read.parquet(f"{base_dir}/{name}/{attempt}")
    return docs


def _validate_work_dir(
    spark: SparkSession, work_dir: str, sf_dir: str, percent: int
) -> None:
    """Record input fingerprints and settings in a new work directory, or validate them against the saved manifest."""
    manifest = {
        name: fingerprint(read_table(spark, sf_dir, name))
        for name in ("documents", "benchmark")
    }
    manifest |= {
        "policy": WEB_POLICY.version,
        "percent": percent,
        "secret rules": [rule.version for rule in RULES],
    }
    entries = list_folder(spark, work_dir)
    if "origin.json" not in entries and STAGES[0][0] not in entries:
        create_marker(spark, f"{work_dir}/origin.json", json.dumps(manifest))
        return
    saved_manifest = (
        json.loads(read_marker(spark, f"{work_dir}/origin.json"))
        if "origin.json" in entries
        else {}
    )
    if changed := [
        name for name in manifest if saved_manifest.get(name) != manifest[name]
    ]:
        raise ValueError(
            f"{work_dir} holds results for other {', '.join(changed)}. Give this run a folder of its own."
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate, redact and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work_dir", help="the folder that the stages write into")
    parser.add_argument(
        "--percent",
        type=int,
        default=SIMILARITY_PERCENT,
        help="how similar near copies are",
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        arguments.data_dir,
        arguments.work_dir,
        arguments.percent,
    )
