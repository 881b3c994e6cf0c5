import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlframe.llm.language import (
    DEFAULT_FTRL_PARAMS,
    CharacterNgrams,
    identify_languages,
    train_identifier,
)
from crawlframe.llm.linear import (
    FtrlParams,
    SparseRows,
    select_temperature,
    calibration_losses,
    softmax,
)
from crawlframe.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_text, write_corpus
from tests.support import load

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch ung ei ver ä", "cc": "жи до на ка ст"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, random_text(n, 3 + n % 20, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa"] * 200 + ["bb"] * 60 + ["cc"])
    ]
    return create_df(
        spark,
        [
            *rows,
            rows[0],
            (None, "ka lo", "aa"),
            (900, None, "dd"),
            (901, "123", "dd"),
            (902, "x", None),
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(examples):
    return train_identifier(examples, rows_per_language=50)


def dense_weights(identifier):
    """Return the model weights as a dense matrix indexed by language and feature."""
    offsets, features, values = identifier.weights.by_class
    weights = np.zeros((len(offsets) - 1, identifier.weights.width))
    weights[np.repeat(np.arange(len(weights)), np.diff(offsets)), features] = values
    return weights


def reference_ngrams(text):
    padded = f"   {text.lower()}      "
    counts = Counter()
    for start in range(len(padded) - 3):
        ngram_hash = 0
        for character in padded[start : start + 4]:
            ngram_hash = (ngram_hash + ord(character)) * 2654435761 % 2**32
            counts[ngram_hash >> 14] += 1
    return counts


def reference_weights(texts, epochs):
    """Compute weights with dictionary-based TF-IDF and FTRL-Proximal. Each epoch lists (text, language index) pairs."""
    doc_freqs, state = (
        Counter(feature for text in texts for feature in reference_ngrams(text)),
        {},
    )

    def compute_weight(z, n):
        thresholded = max(abs(z) - DEFAULT_FTRL_PARAMS.l1, 0)
        return -math.copysign(thresholded, z) / (
            (DEFAULT_FTRL_PARAMS.beta + math.sqrt(n)) / DEFAULT_FTRL_PARAMS.alpha
            + DEFAULT_FTRL_PARAMS.l2
        )

    for examples in epochs:
        accumulators = defaultdict(lambda: (0, 0), state)
        for text, label in examples:
            idf = {
                feature: 1 + math.log((1 + len(texts)) / (1 + doc_freqs[feature]))
                for feature in reference_ngrams(text)
            }
            tf_idf = {
                feature: (1 + math.log(count)) * idf[feature]
                for feature, count in reference_ngrams(text).items()
            }
            norm = math.hypot(*tf_idf.values())
            exp_logits = [
                math.exp(
                    sum(
                        compute_weight(*accumulators[class_id, f]) * x / norm
                        for f, x in tf_idf.items()
                    )
                )
                for class_id in range(3)
            ]
            for class_id in range(3):
                for feature, value in tf_idf.items():
                    (z, n), gradient = (
                        accumulators[class_id, feature],
                        (exp_logits[class_id] / sum(exp_logits) - (class_id == label))
                        * value
                        / norm,
                    )
                    sigma = (
                        math.sqrt(n + gradient**2) - math.sqrt(n)
                    ) / DEFAULT_FTRL_PARAMS.alpha
                    accumulators[class_id, feature] = (
                        z + gradient - sigma * compute_weight(z, n),
                        n + gradient**2,
                    )
        state = {
            key: sums for key, sums in accumulators.items() if compute_weight(*sums)
        }
    weights = np.zeros((3, 2**18))
    weights[tuple(zip(*state))] = [compute_weight(*sums) for sums in state.values()]
    return weights


def test_weights_match_reference_tf_idf_and_ftrl(spark):
    rows = [
        (n % 3, random_text(n, 6, f"{syllables} ta ti"), lang)
        for n, (lang, syllables) in enumerate([*SYLLABLES.items()] * 8)
    ]
    docs = create_df(spark, rows + rows[:5], LABELLED_SCHEMA)
    examples = docs.selectExpr("text", "int(doc_id) AS label").distinct()
    epochs = [
        examples.orderBy(F.xxhash64(F.lit(epoch), "text", "label")).collect()
        for epoch in range(2)
    ]
    expected = reference_weights([text for _, text, _ in rows + rows[:5]], epochs)
    assert np.allclose(
        dense_weights(
            train_identifier(docs, training=replace(DEFAULT_FTRL_PARAMS, epochs=2))
        ),
        expected,
        atol=1e-4,
    )


def test_model_stays_small_and_covers_100_languages_despite_duplicates(spark):
    rng = random.Random(6)
    syllables_by_lang = [
        " ".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiouäé") for _ in range(6))
        for _ in range(100)
    ]
    rows = [
        (lang, random_text(n, 20, syllables), f"{lang:02d}")
        for lang, syllables in enumerate(syllables_by_lang)
        for n in range(10 + lang)
    ]
    docs = create_df(spark, rows + rows[:10] * 2000, LABELLED_SCHEMA)
    four_task_params = replace(DEFAULT_FTRL_PARAMS, rows_per_task=300)
    identifier = train_identifier(
        docs, rows_per_language=12, training=four_task_params, weights_per_language=400
    )
    assert len(identifier.weights.by_class.values) <= 100 * 400
    unseen_docs = create_df(
        spark,
        [
            (lang, random_text("new", 30, syllables))
            for lang, syllables in enumerate(syllables_by_lang)
        ],
    )
    assert [
        int(row.lang_pred)
        for row in sorted(identify_languages(unseen_docs, identifier).collect())
    ] == list(range(100))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(-20, 20)
    }
    documents = [
        (n, random_text(n, 9), "leaked" if held_out else "aa", None, None)
        for n, held_out in is_held_out.items()
    ]
    rows = sorted(
        document_languages(spark, write_corpus(tmp_path, documents=documents)).collect()
    )
    assert [row[:3] for row in rows] == [
        (*entry, "aa") for entry in is_held_out.items()
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in load(sample_dir, "documents")}
    held_out = document_languages(spark, sample_dir).filter("held_out").collect()
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert (
        accuracy >= 0.98
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.06
    )


def test_identifies_language_of_unseen_texts(spark, identifier):
    assert identifier.languages == ("aa", "bb", "cc")
    docs = create_df(
        spark,
        [
            (n, random_text("new", 12, syllables).upper())
            for n, syllables in enumerate(SYLLABLES.values())
        ],
    )
    assert [
        row.lang_pred for row in sorted(identify_languages(docs, identifier).collect())
    ] == list(SYLLABLES)


def test_long_text_is_not_truncated(spark, identifier):
    docs = create_df(
        spark,
        [
            (
                1,
                random_text(1, 2000, SYLLABLES["aa"])
                + " "
                + random_text(2, 200_000, SYLLABLES["bb"]),
            )
        ],
    )
    assert identify_languages(docs, identifier).first().lang_pred == "bb"


def test_returns_prediction_for_every_edge_case_row(odd_docs, identifier):
    rows = identify_languages(odd_docs, identifier).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    for row, (_, text) in zip(rows, EDGE_CASE_ROWS):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1)
            if has_letter
            else row[1:] == ("und", 0.0)
        )


def test_handles_empty_training_set_and_empty_input(odd_docs, no_docs, identifier):
    untrained = train_identifier(no_docs.withColumn("lang", F.lit("aa")))
    assert {
        row.lang_pred for row in identify_languages(odd_docs, untrained).collect()
    } == {"und"}
    assert identify_languages(no_docs, identifier).isEmpty()


def test_training_is_independent_of_partitioning(examples, identifier):
    retrained = train_identifier(examples.repartition(5), rows_per_language=50)
    assert (
        np.allclose(dense_weights(retrained), dense_weights(identifier))
        and retrained.temperature == identifier.temperature
    )


def test_features_are_independent_of_other_texts_in_batch():
    ngrams = CharacterNgrams(idf=np.ones(2**18, np.float32))
    single = ngrams(pa.array(["Aab"]))
    batch = ngrams(pa.array(["zzz", "aab", "yyy"]))
    row_slice = slice(*batch.offsets[1:3])
    assert np.array_equal(single.features, batch.features[row_slice]) and np.allclose(
        single.values, batch.values[row_slice]
    )
    assert np.isclose(np.linalg.norm(single.values), 1)


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    rows = SparseRows(
        np.arange(0, 801, 2),
        np.stack([labels, rng.integers(2, 50, 400)], 1).ravel(),
        np.ones(800),
    )
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=1.5, l2=0.1)
    state = np.zeros((2, 50, 2))
    ftrl.learn(*state, rows, labels)
    weights = ftrl.weights(*state)
    assert not weights[2:].any() and np.array_equal(rows.dot(weights).argmax(1), labels)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(size=(4000, 3))
    labels = (softmax(logits).cumsum(1) < rng.random((4000, 1))).sum(1)
    assert select_temperature(
        calibration_losses(3 * logits, labels), 4000
    ) == pytest.approx(3, rel=0.12)
