"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic test data."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import personal_data, weak_supervision
from crawlframe.llm.personal_data import (
    PLACEHOLDER,
    find_personal_data,
    redact_personal_data,
    train_span_classifier,
)
from crawlframe.llm.personal_kinds import (
    ENTITY_TYPES,
    NAME_CUES,
    SENTENCE_OPENERS,
    TITLES,
)
from crawlframe.llm.queries import personal_data_findings
from crawlframe.llm.weak_supervision import Labeler, LabelModel
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_text, write_corpus
from tests.support import assert_same_rows, load, get_executed_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}

# Each case is (text, expected spans), with each span given as (entity type, matched text).
CASES = [
    (
        "\U0001f600 é jo.b@example.org, 10.0.0.256 8.8.008.8",
        [("email", "jo.b@example.org"), ("ip", "8.8.008.8")],
    ),
    ("4111 1111 1111 1111 or 9999000011112223", [("card", "4111 1111 1111 1111")]),
    ("Ring +1 (212) 555-0188.", [("phone", "+1 (212) 555-0188")]),
    ("Phone: (212) 555-0188", [("local_phone", "(212) 555-0188")]),
    (
        "Write to jo.b [at] example [dot] org now",
        [("spelled_email", "jo.b [at] example [dot] org")],
    ),
    ("SSN 219-09-9999, order 000-12-3456", [("national_id", "219-09-9999")]),
    (
        "IBAN DE89 3704 0044 0532 0130 00; serial QQ12 3456 7890 1234",
        [("iban", "DE89 3704 0044 0532 0130 00")],
    ),
    ("born on 3 March 1980, updated 2020-01-02", [("birth_date", "3 March 1980")]),
    ("They live at 12 Maple Tree Road.", [("address", "12 Maple Tree Road")]),
    (
        "Dear Maria Lopez, ask Dr. Quillfeather.",
        [("name", "Maria Lopez"), ("name", "Quillfeather")],
    ),
    ("The Apache License, Version 2.0. Privacy Policy | Read More | 2 + 2 in 1999", []),
]


def check_query(spark, data_dir):
    rows = personal_data_findings(spark, data_dir).collect()
    expected = []
    for document in load(data_dir, "documents"):
        matches = sorted(
            (match.start(), rank, entity_type, match.end())
            for rank, (entity_type, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, document["text"] or "")
            if is_valid(match[0])
        )
        serialized = ",".join(
            f"{entity_type}:{start}:{end}" for start, _, entity_type, end in matches
        )
        digest, counts = hashlib.sha256(serialized.encode()).hexdigest(), Counter(
            entity_type for _, _, entity_type, _ in matches
        )
        expected.append(
            (
                document["doc_id"],
                *(counts[entity_type] for entity_type in REFERENCE_RULES),
                digest,
                serialized,
            )
        )
    rule_based_spans = [
        [span for span in row.spans.split(",") if span.split(":")[0] in REFERENCE_RULES]
        for row in rows
    ]
    assert_same_rows(
        [(*row[:-1], ",".join(spans)) for row, spans in zip(rows, rule_based_spans)],
        expected,
    )
    return rows, expected


def extract_detected_spans(spark, texts, **options):
    rows = sorted(
        find_personal_data(
            create_df(spark, list(enumerate(texts))), **options
        ).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_sample_spans_exactly_match_reference_rules(spark, sample_dir):
    rows, expected = check_query(spark, sample_dir)
    assert_same_rows(rows, expected)
    assert all(
        any(row[f"n_{entity_type}"] for row in rows) for entity_type in REFERENCE_RULES
    )


def test_rule_based_spans_match_reference_on_random_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@...  -+_%()aZ019é\n\U0001f600",
        "255",
        "256",
        "a@b.c",
        "1.2.3",
        "4111111111111111",
        "+1 555 010",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 50))) for _ in range(3000)
    ] + ["a@b.c_d@e.f", None]
    check_query(
        spark,
        write_corpus(
            tmp_path,
            documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
        ),
    )


def test_detects_each_entity_type_without_false_positives(spark, distributed):
    assert extract_detected_spans(spark, [text for text, _ in CASES]) == [
        spans for _, spans in CASES
    ]


def test_entity_prefilter_skips_non_matching_texts(spark):
    texts = ["jo@example.org", "jo@test.example"]
    entity_type = replace(ENTITY_TYPES[0], clue="@exa")
    assert extract_detected_spans(spark, texts, kinds=[entity_type]) == [
        [("email", "jo@example.org")],
        [],
    ]
    assert [
        entity_type.name for entity_type in ENTITY_TYPES if not entity_type.clue
    ] == ["name"]


def test_prefilters_do_not_change_candidate_spans(spark):
    rng = random.Random(4)
    spans = [span for _, case_spans in CASES for _, span in case_spans]
    spans += [
        "x(AT)y.z",
        "GB29NWBK60161331",
        "FR14 200A B010",
        "NO93 8601 ABCD",
        "1.2.1980",
        "1980-03-02",
    ]
    spans += ["21.555.0188", "7 \U00010400\U00010428 Élan"]
    noise = [*" .-/+@([)]\n\r07AZaé\U0001f600", "", "    ", " and "]

    def make_noisy_span():
        return "".join(
            rng.choice(noise) if rng.random() < 0.08 else char
            for char in rng.choice(spans)
        )

    texts = [
        rng.choice(noise).join(make_noisy_span() for _ in range(rng.randint(1, 2)))
        for _ in range(4000)
    ]
    docs = create_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    expected = personal_data._generate_candidate_spans(
        docs,
        ["doc_id"],
        [replace(entity_type, clue=None) for entity_type in ENTITY_TYPES],
    ).collect()
    assert {row.kind for row in expected} == {
        None,
        *(entity_type.name for entity_type in ENTITY_TYPES),
    }
    assert (
        personal_data._generate_candidate_spans(
            docs, ["doc_id"], ENTITY_TYPES
        ).collect()
        == expected
    )


def test_candidate_names_match_reference_regex(spark):
    word_pattern = r"[A-ZÉ][a-zñ]++(?:[-']?[A-ZÉ][a-zñ]++)?+\b"
    excluded_words = "|".join(f"{TITLES} {NAME_CUES} {SENTENCE_OPENERS}".split())
    title_lookbehind = "|".join(
        rf"(?<=\b{title} )|(?<=\b{title}\. )" for title in TITLES.split()
    )
    reference_pattern = rf"\b(?!(?i:{excluded_words})\b)(?:{word_pattern}(?: {word_pattern}){{1,2}}|(?:{title_lookbehind}){word_pattern})"
    rng = random.Random(5)
    fragments = [
        *"      .-'1\n",
        ". ",
        "Dr",
        "Señora",
        "The",
        "Dear",
        "Ka",
        "Élo",
        "MI",
        "ne",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    matches_df = create_df(spark, list(enumerate(texts))).select(
        F.regexp_extract_all("text", F.lit(ENTITY_TYPES[-1].pattern), 0)
    )
    assert [row[0] for row in matches_df.collect()] == [
        re.findall(reference_pattern, text) for text in texts
    ]


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a@" + "b." * 100_000 + "c",
        "+1" + "(" * 300_000,
        "Ka" + " Lo" * 30_000,
    ]
    detected_spans = extract_detected_spans(spark, [*texts, "jo@example.org " * 20_000])
    assert detected_spans == [
        [],
        [],
        [("email", texts[2])],
        [],
        [],
        [("email", "jo@example.org")] * 20_000,
    ]


def test_redacts_pii_and_leaves_edge_case_rows_unchanged(spark, odd_docs):
    pii_rows = [
        (7, "\U0001f600 jo@example.org, 4111111111111111@example.org."),
        *[(None, "Dear Maria Lopez")] * 2,
    ]
    docs = odd_docs.unionByName(create_df(spark, pii_rows), allowMissingColumns=True)
    expected_counts = [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (7, 3),
        (None, 1),
        (None, 1),
    ]
    assert_same_rows(
        find_personal_data(docs).selectExpr("doc_id", "size(spans)"), expected_counts
    )
    redacted_df = redact_personal_data(docs)
    expected_redacted = [
        (7, f"\U0001f600 {PLACEHOLDER}, {PLACEHOLDER}.", None),
        *[(None, f"Dear {PLACEHOLDER}", None)] * 2,
    ]
    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text", "spans"),
        [*((*row, "extra") for row in EDGE_CASE_ROWS), *expected_redacted],
    )


def test_label_model_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(2)
    rates = np.array([(0.05, 0.9), (0.3, 0.7), (0.5, 0.5), (0.6, 0.1), (0.01, 0.4)])
    true_labels = (rng.random(50_000) < 0.4).astype(int)
    vote_masks = (rng.random((len(true_labels), 5)) < rates[:, true_labels].T) @ (
        1 << np.arange(5)
    )
    labelers = [
        Labeler(f"labeler {i}", vote, None, 0.4)
        for i, vote in enumerate((1, 1, 1, -1, 1))
    ]
    model = LabelModel.fit(labelers, Counter(vote_masks.tolist()))
    assert model.share == pytest.approx(0.4, abs=0.03) and np.allclose(
        model.rates, rates, atol=0.06
    )
    majority_preds = [
        (mask >> np.arange(5) & 1) @ (1, 1, 1, -1, 1) > 1 for mask in range(32)
    ]
    model_preds = [model.log_odds(mask) > 0 for mask in range(32)]
    assert (
        np.mean(np.take(model_preds, vote_masks) == true_labels)
        > np.mean(np.take(majority_preds, vote_masks) == true_labels) + 0.03
    )


def test_classifier_generalizes_to_names_missed_by_labelers(spark):
    rng = random.Random(3)

    def make_unknown_name():
        return random_text(rng.random(), 3).title().replace(" ", "").capitalize()

    def make_person_mention():
        first_name, last_name = (
            rng.choice([known_name, make_unknown_name()])
            for known_name in ("Maria", "Lopez")
        )
        return f"{rng.choice(['dear ', ''])}nominee {first_name} {last_name} spoke"

    texts = [make_person_mention() for _ in range(200)] + [
        f"see {make_unknown_name()} {make_unknown_name()} {random_text(n, 1)}"
        for n in range(600)
    ]
    train_df = create_df(spark, list(enumerate(texts)))
    unseen_texts = ["nominee Zorb Quux spoke", "see Zorb Quux here"]
    assert extract_detected_spans(
        spark, unseen_texts, classifier=train_span_classifier(train_df, passes=0)
    ) == [[], []]
    assert extract_detected_spans(
        spark, unseen_texts, classifier=train_span_classifier(train_df)
    ) == [[("name", "Zorb Quux")], []]


def test_plans_stay_in_jvm_and_do_not_shuffle_text(spark, sample_dir, monkeypatch):
    plans = []

    def capture_plans(checkpoint_fn):
        return lambda df, *args: plans.append(get_executed_plan(df)) or checkpoint_fn(
            df, *args
        )

    for module in (personal_data, weak_supervision):
        for name in ("checkpoint", "checkpoint_measuring"):
            monkeypatch.setattr(module, name, capture_plans(getattr(module, name)))
    plans.append(get_executed_plan(personal_data_findings(spark, sample_dir)))
    assert not re.search("Python|Arrow|Pandas|RDD", "".join(plans))
    assert ["Exchange" in plan for plan in plans if "text#" in plan] == [False]
