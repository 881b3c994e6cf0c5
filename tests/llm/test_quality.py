from collections import Counter

import pytest

from crawlframe.llm.quality import (
    BASE_POLICY,
    POLICIES,
    PROSE_POLICY,
    RULES,
    QualityPolicy,
    apply_policy,
    filter_by_quality,
    build_quality_ledger,
    compute_rule_ablations,
)
from crawlframe.llm.queries import quality_verdicts
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_text
from tests.support import assert_same_rows, load, get_executed_plan

# Each case is (synthetic text, rules it fails under the strictest policy).
CASES = [
    (random_text(1, 20), ""),
    (random_text(1, 19), "too_few_words"),
    (f"{random_text(2, 15)} {random_text(3, 70)} {random_text(2, 15)}", ""),
    (
        f"{random_text(2, 15)} {random_text(3, 69)} {random_text(2, 15)}",
        "repeated_passages",
    ),
    (
        "\n".join(
            [
                random_text(4, 30),
                "read more now",
                random_text(5, 30),
                "read more now",
                "read more now",
            ]
        ),
        "repeated_lines",
    ),
    (random_text(6, 40).replace(" ", "# "), "many_symbols"),
    (
        " ".join(random_text(seed, 9).replace(" ", "") for seed in range(30)),
        "odd_word_length",
    ),
    (" ".join(map(str, range(1000, 1040))), "few_letters"),
    (random_text(7, 40).upper(), "mostly_capitals"),
    (
        random_text(8, 40, "ab cd ef gh ij kl mn op qr st uv wx").replace(" ", "\n"),
        "short_lines",
    ),
    (None, "too_few_words"),
]


def compute_quality_metrics(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return build_quality_ledger(
        create_df(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])
    )


def test_metrics_match_python_reference(odd_docs):
    assert_same_rows(
        [row[:7] for row in build_quality_ledger(odd_docs).collect()],
        [(i, *compute_quality_metrics(t)) for i, t in EDGE_CASE_ROWS],
    )


def test_each_rule_rejects_expected_case(ledger):
    verdicts_df = apply_policy(ledger, PROSE_POLICY).select(
        "doc_id", "failed_rules", "kept", "policy"
    )
    assert_same_rows(
        verdicts_df,
        [
            (doc_id, failed_rule, not failed_rule, "prose-1")
            for doc_id, (_, failed_rule) in enumerate(CASES)
        ],
    )


def test_policy_applies_only_configured_rules(ledger):
    assert_same_rows(
        apply_policy(ledger, BASE_POLICY).filter("NOT kept").select("doc_id"),
        [(1,), (3,), (10,)],
    )
    with pytest.raises(ValueError, match="no_such_rule"):
        QualityPolicy("typo-1", ("no_such_rule",))


def test_ablations_match_brute_force(ledger):
    def count_passing(rules):
        return sum(failed_rule not in rules for _, failed_rule in CASES)

    expected = [
        (
            p.version,
            r.name,
            r.name in p.rules,
            11,
            11 - count_passing({r.name}),
            count_passing(p.rules),
            count_passing({*p.rules} ^ {r.name}),
        )
        for p in POLICIES
        for r in RULES
    ]
    assert_same_rows(compute_rule_ablations(ledger), expected)


def test_filter_preserves_all_columns(odd_docs, no_docs):
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.schema == odd_docs.schema
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(13, "extra"), (4, "extra"), (None, "extra")],
    )
    assert (
        filter_by_quality(no_docs).isEmpty()
        and compute_rule_ablations(build_quality_ledger(no_docs)).isEmpty()
    )


def test_texts_are_tokenized_once_in_jvm_without_shuffle(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for result in (
        apply_policy(build_quality_ledger(docs)).filter("kept"),
        filter_by_quality(docs),
    ):
        optimized_plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert optimized_plan.count("regexp_extract_all") == 1
        assert not any(
            node in get_executed_plan(result)
            for node in ("Exchange", "Python", "Arrow")
        )


def test_verdicts_match_quality_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    labeled_verdicts = [
        (row["quality"], verdicts[row["doc_id"]]) for row in load(sample_dir, "labels")
    ]
    assert all(
        verdict.kept
        for is_high_quality, verdict in labeled_verdicts
        if is_high_quality and not verdict.base_failed
    )
    low_quality_kept_flags = [
        verdict.kept
        for is_high_quality, verdict in labeled_verdicts
        if not is_high_quality
    ]
    assert sum(low_quality_kept_flags) <= 0.05 * len(low_quality_kept_flags)
