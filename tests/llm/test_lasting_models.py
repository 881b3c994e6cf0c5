"""Tests for model persistence across Spark applications. All names and addresses are synthetic test data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from crawlframe.llm.moment_store import MomentStore
from crawlframe.llm.personal_data import find_personal_data, train_span_classifier
from crawlframe.llm.personal_kinds import ENTITY_TYPES
from crawlframe.llm.span_models import (
    get_labeler_reliabilities,
    load_span_classifier,
    save_span_classifier,
)
from crawlframe.llm.weak_supervision import LabelModel, SpanClassifier
from crawlframe.llm.whitening import EMPTY_MOMENTS, Moments, fit_whitening_from_moments
from tests.llm.corpus import create_df
from tests.support import assert_same_rows

EMAIL, *_, NAME = ENTITY_TYPES


def create_vectors_df(spark, matrix):
    return create_df(
        spark, list(enumerate(matrix.tolist())), "vec_id long, embedding array<long>"
    ).coalesce(2)


def reference_moments(matrix):
    return Moments(
        len(matrix),
        tuple(matrix.sum(0).tolist()),
        np.cov((matrix - matrix[0]).T, bias=True),
    )


def test_span_classifier_save_load_preserves_predictions(spark, tmp_path):
    entity_types = [EMAIL, NAME]
    model_dir = str(tmp_path)
    texts = [
        "Dear Maria Lopez spoke",
        "nominee Zorb Quux spoke",
        "see Privacy Policy",
        "jo@example.org",
        "",
        None,
    ]
    docs = create_df(spark, list(enumerate(texts))).coalesce(1)
    trained = train_span_classifier(docs, entity_types, passes=1)
    save_span_classifier(spark, trained, model_dir, entity_types)
    loaded = load_span_classifier(spark, model_dir, entity_types)
    assert trained.size > 0 and replace(loaded, weights=None) == replace(
        trained, weights=None
    )
    before, after = (
        find_personal_data(docs, kinds=entity_types, classifier=model).collect()
        for model in (trained, loaded)
    )
    assert_same_rows(after, before)

    with pytest.raises(AnalysisException, match="already exists"):
        save_span_classifier(spark, trained, model_dir, entity_types)
    for mismatched_type in (
        replace(NAME, labelers=NAME.labelers[::-1]),
        ENTITY_TYPES[1],
    ):
        with pytest.raises(ValueError, match=f"labelers for {mismatched_type.name}"):
            load_span_classifier(spark, model_dir, [mismatched_type])


def test_precision_is_derived_from_rates_and_model_without_weights_round_trips(
    spark, tmp_path
):
    entity_types = [replace(EMAIL, labelers=EMAIL.labelers[1:3])]
    classifier = SpanClassifier(
        {"email": LabelModel(0.25, ((0.1, 0.9), (0.3, 0.1)))}, width=4
    )
    precision_df = get_labeler_reliabilities(spark, classifier, entity_types).select(
        "labeler", "precision"
    )
    assert_same_rows(precision_df, [("top_level_domain", 0.75), ("role_mailbox", 0.9)])
    save_span_classifier(spark, classifier, str(tmp_path), entity_types)
    assert (
        replace(load_span_classifier(spark, str(tmp_path), entity_types), weights=None)
        == classifier
    )


@pytest.mark.parametrize("cut", [2, 50, 98])
@pytest.mark.parametrize("offset", [0.5, 10**15])
def test_merged_moments_match_full_dataset(cut, offset):
    matrix = offset + np.random.default_rng(cut).integers(0, 9, (100, 4)).cumsum(0)
    merged = (
        EMPTY_MOMENTS.merged(reference_moments(matrix[:cut]))
        .merged(EMPTY_MOMENTS)
        .merged(reference_moments(matrix[cut:]))
    )
    expected = reference_moments(matrix)
    assert (merged.count, merged.sums) == (expected.count, expected.sums)
    assert np.allclose(merged.covariance, expected.covariance, rtol=1e-12, atol=0)


def test_incremental_fit_matches_full_fit_after_interrupted_and_replayed_batches(
    spark, tmp_path
):
    matrix = 10**12 + np.random.default_rng(1).integers(-90, 99, (80, 3)).cumsum(0)
    store = MomentStore(spark, str(tmp_path))
    assert store.total().count == 0
    (tmp_path / "week-2" / "attempt-1" / "_temporary").mkdir(parents=True)
    for name, batch in [
        ("week-0", matrix[:0]),
        ("week-1", matrix[:30]),
        ("week-2", matrix[30:]),
        ("week-1", matrix),
    ]:
        store.add(name, create_vectors_df(spark, batch))
    with pytest.raises(ValueError, match="dimensions"):
        store.add("week-3", create_vectors_df(spark, matrix[:, :2]))
    with pytest.raises(ValueError, match="plain name"):
        store.add("../week-3", create_vectors_df(spark, matrix))

    whitening = fit_whitening_from_moments(store.total())
    expected = reference_moments(matrix)
    assert (whitening.moments.count, whitening.moments.sums) == (
        expected.count,
        expected.sums,
    )
    assert whitening.variances == pytest.approx(
        np.linalg.eigvalsh(expected.covariance)[::-1], rel=1e-9
    )
