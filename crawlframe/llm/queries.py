"""Queries that apply the corpus operators to full tables. Each takes a SparkSession and the data directory.

Large outputs, such as token ids, are reported as SHA-256 digests so that runs are cheap to store and compare.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.columns import assign_fold
from crawlframe.llm.decontamination import find_contamination, find_longest_matches
from crawlframe.llm.language import identify_languages, train_identifier
from crawlframe.llm.language_model import score_texts, train_language_model
from crawlframe.llm.lexical_search import RESULTS_PER_ITEM, rank_documents
from crawlframe.llm.licenses import scan_licenses
from crawlframe.llm.near_duplicates import find_near_duplicates
from crawlframe.llm.personal_data import find_personal_data
from crawlframe.llm.personal_kinds import BASE_ENTITY_TYPES
from crawlframe.llm.quality import (
    BASE_POLICY,
    apply_policy,
    build_quality_ledger,
    compute_rule_ablations,
)
from crawlframe.llm.secret_scan import BASE_RULES, find_secrets
from crawlframe.llm.shingles import SimilarityConfig
from crawlframe.llm.tables import read_table
from crawlframe.llm.tokenization import encode_documents, load_tokenizer
from crawlframe.llm.toxicity import score_toxicity, train_toxicity
from crawlframe.llm.whitening import (
    COMPONENTS,
    fit_whitening,
    is_finite,
    compute_moments,
    whiten,
)
from crawlframe.sources.checkpoints import checkpoint

__all__ = [
    "quality_verdicts",
    "quality_ablations",
    "document_languages",
    "near_duplicate_groups",
    "toxicity_scores",
    "secret_findings",
    "language_model_scores",
    "license_findings",
    "benchmark_contamination",
    "benchmark_leaks",
    "token_digests",
    "personal_data_findings",
    "benchmark_rankings",
    "whitened_embeddings",
]

# Scale and zero point for quantizing embeddings to integers, so that their sums are exact.
_GRID_STEPS, _GRID_ORIGIN = 1024, 100_000


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base rules, and whether it passes the web policy."""
    ledger = checkpoint(build_quality_ledger(read_table(spark, data_dir, "documents")))
    verdicts = apply_policy(ledger).withColumn(
        "base_failed", ~BASE_POLICY.accepts(F.col("failed_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(*leading_cols, *verdicts.drop(*leading_cols).columns)


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents kept by each quality policy, both as configured and with each individual rule toggled."""
    return compute_rule_ablations(
        build_quality_ledger(read_table(spark, data_dir, "documents"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. One of five folds is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and flag the representative kept for each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels in one of five folds are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    scored = score_toxicity(
        docs,
        train_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out)),
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``. A persistent ledger makes the scan incremental."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents"), ledger_dir=ledger_dir
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("findings")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    model = train_language_model(docs.filter(~held_out), model_dir)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias(
        "perplexity"
    )
    return score_texts(docs, model).select(*columns, perplexity)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses and license notices in each document as a comma-separated list of ids."""
    findings = scan_licenses(read_table(spark, data_dir, "documents"))
    count = F.size("licenses").cast("long")
    ids = F.array_join("licenses", ",")
    return findings.select(
        "doc_id",
        count.alias("n_licenses"),
        ids.alias("licenses"),
        "is_license",
        "text_digest",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest verbatim match for each leaked benchmark item, with its document and position."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_longest_matches(find_contamination(docs, benchmark))


def token_digests(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(model_path),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with per-type counts of those passing exact validation."""
    validated_spans = F.filter("spans", lambda span: span["is_checked"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(entity_type.name) for entity_type in BASE_ENTITY_TYPES),
        F.sha2(_format_spans(validated_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_rankings(
    spark: SparkSession, data_dir: str, *, depth: int = RESULTS_PER_ITEM
) -> DataFrame:
    """Return the top documents by BM25 score for each benchmark item, as candidates for paraphrased leaks."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        depth,
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, components: int = COMPONENTS
) -> DataFrame:
    """Return each valid embedding's whitened coordinate on each top principal component, with fit diagnostics.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared (null on int64 overflow). ``explained``
    is the explained variance ratio, and ``identity_error`` is how far the output covariance is from the identity.
    """
    finite = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    quantized = F.transform(
        "embedding", lambda x: F.floor(_GRID_STEPS * x.cast("double"))
    )
    shifted = F.transform(quantized, lambda x: F.try_add(x, F.lit(_GRID_ORIGIN)))
    vectors = finite.select("vec_id", shifted.alias("embedding"))
    whitening = fit_whitening(vectors, components=components)
    count = whitening.moments.count

    def scaled_squared_diff(value: Column, mean: Column) -> Column:
        diff = F.try_subtract(
            F.try_multiply(F.try_subtract(value, mean[0]), F.lit(count)), mean[1]
        )
        return F.try_multiply(diff, diff)

    # A sum may overflow 64 bits, so represent each mean as a quotient and a remainder, which both fit.
    means = F.lit(
        json.dumps([divmod(total, count) for total in whitening.moments.sums])
    )
    squares = F.zip_with(
        "embedding", F.from_json(means, "array<array<long>>"), scaled_squared_diff
    )
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias(
        "deviation"
    )
    projected = checkpoint(whiten(vectors, whitening, keep=("vec_id", deviation)))
    return projected.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(whitening.explained.tolist())
        .cast("array<double>")[F.col("index")]
        .alias("explained"),
        F.lit(compute_moments(projected, "whitened").identity_error).alias(
            "identity_error"
        ),
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
