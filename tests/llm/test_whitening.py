import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlframe.llm.eigen import leading_eigenpairs, sturm_counts, tridiagonalise
from crawlframe.llm.queries import whitened_embeddings
from crawlframe.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    compute_moments,
    whiten,
)
from tests.llm.corpus import create_df, write_corpus
from tests.support import load, get_executed_plan

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, math.inf, 0.0],
    [0.0, 0.0, -math.inf],
    [1.0, 2.0],
]


def make_matrix_with_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).normal(
            size=(len(eigenvalues), len(eigenvalues))
        )
    )
    return basis * eigenvalues @ basis.T


def assert_eigenpairs(matrix, count):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:count]).max()
        <= tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(count)).max() <= 1e-11


MATRICES = {
    "spread": make_matrix_with_spectrum(np.geomspace(1e6, 1e-3, 40)),
    "repeated": make_matrix_with_spectrum([5.0] * 6 + [2.0] * 6 + [0.0] * 3),
    "nearly repeated": make_matrix_with_spectrum(1 + 1e-13 * np.arange(20)),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "diagonal": np.diag([1.0, 3, 3, 0, 2, 3]),
    "blocks": np.kron(np.eye(3), make_matrix_with_spectrum([1.0, 2, 3])),
    "identity": np.eye(30),
    "zero": np.zeros((4, 4)),
    "tiny": 1e-200 * make_matrix_with_spectrum([3.0, 2, 1]),
    "single": np.array([[7.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    assert_eigenpairs(MATRICES[name], min(len(MATRICES[name]), 12))


@settings(deadline=None, derandomize=True)
@given(
    st.integers(1, 7).flatmap(
        lambda size: st.lists(st.tuples(*[st.integers(-2, 2)] * size), min_size=1)
    )
)
def test_eigenpairs_of_small_gram_matrices(rows):
    assert_eigenpairs(np.array(rows, float).T @ np.array(rows, float), len(rows[0]))


def test_sturm_counts_equal_number_of_eigenvalues_below_shift():
    diagonal, off_diagonal, _ = tridiagonalise(
        make_matrix_with_spectrum(np.arange(1.0, 10))
    )
    assert sturm_counts(diagonal, off_diagonal, np.arange(10) + 0.5).tolist() == list(
        range(10)
    )


def reference_rows(embeddings):
    """Yield the expected query rows by id and component, using NumPy's eigensolver and exact Python integers."""
    quantised = [
        (vec_id, [math.floor(1024 * entry) + 100_000 for entry in vector])
        for vec_id, vector in embeddings
    ]
    matrix = np.array([vector for _, vector in quantised])
    covariance = np.cov(matrix.T, bias=True)
    sums = matrix.sum(0).tolist()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    for vec_id, vector in sorted(quantised):
        deviation = sum(
            (len(quantised) * entry - total) ** 2 for entry, total in zip(vector, sums)
        )
        for component_no, (eigenvalue, component) in enumerate(
            list(zip(eigenvalues, eigenvectors.T))[::-1][:8], 1
        ):
            whitened = (
                (vector - matrix.mean(0))
                @ component
                * np.sign(max(component, key=abs))
                / math.sqrt(eigenvalue)
            )
            yield vec_id, component_no, len(
                quantised
            ), deviation, whitened, eigenvalue / np.trace(covariance), 0


def assert_matches_reference(result_df, embeddings):
    actual = sorted(result_df.collect())
    expected = sorted(reference_rows(embeddings))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert np.allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], rtol=0, atol=1e-9
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    embeddings = [
        (row["vec_id"], row["embedding"]) for row in load(sample_dir, "embeddings")
    ]
    assert_matches_reference(whitened_embeddings(spark, sample_dir), embeddings)


def test_query_drops_invalid_vectors_and_counts_duplicates(spark, tmp_path):
    valid_rows = (
        list(
            enumerate(
                (np.random.default_rng(1).integers(-2000, 2000, (9, 3)) / 512).tolist()
            )
        )
        * 2
    )
    embeddings = [
        (*row, None) for row in [*valid_rows, *enumerate(INVALID_EMBEDDINGS, 100)]
    ]
    assert_matches_reference(
        whitened_embeddings(spark, write_corpus(tmp_path, embeddings=embeddings)),
        valid_rows,
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    embeddings = [(1, [-1e9], None), (2, [0.0], None), (3, [1e9], None)]
    rows = sorted(
        whitened_embeddings(
            spark, write_corpus(tmp_path, embeddings=embeddings)
        ).collect()
    )
    assert [row.deviation for row in rows] == [None, 0, None]
    assert [row.whitened for row in rows] == pytest.approx(
        [-math.sqrt(1.5), 0, math.sqrt(1.5)]
    )


def test_compute_moments_scans_twice_and_sums_exactly_beyond_int64(spark):
    vectors = [[2**63 - 1 - n, n - 2**63, -n] for n in range(50)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_df(
        spark,
        list(enumerate(vectors + [[1, 2]] * 50 + [[1] * 9])),
        "vec_id long, embedding array<long>",
    )
    moments = compute_moments(df.mapInArrow(count_rows, df.schema))
    assert (moments.count, moments.sums) == (50, tuple(map(sum, zip(*vectors))))
    assert rows_read.value == 2 * 101


def test_whitening_keeps_invalid_rows_and_is_accurate_with_large_offset(spark):
    matrix = 1e9 + np.random.default_rng(2).normal(size=(300, 3)) * (5, 1, 0.1)
    rows = [
        *enumerate(INVALID_EMBEDDINGS),
        *((None, vector) for vector in matrix.tolist()),
    ]
    extra_cols = {
        name: F.lit("extra")
        for name in ("vector", "whitened", "length", "count", "a.b")
    }
    vectors_df = (
        create_df(spark, rows, VECTOR_SCHEMA).repartition(7).withColumns(extra_cols)
    )
    whitening = fit_whitening(vectors_df)
    assert np.allclose(
        whitening.moments.covariance,
        np.cov((matrix - 1e9).T, bias=True),
        rtol=0,
        atol=1e-9,
    )
    result_df = whiten(vectors_df, whitening)
    assert sorted(
        row.vec_id for row in result_df.collect() if row.whitened is None
    ) == list(range(len(INVALID_EMBEDDINGS)))
    assert (
        result_df.count() == len(rows)
        and compute_moments(result_df, "whitened").identity_error < 1e-8
    )


def test_whitening_handles_equal_variances(spark):
    vectors_df = create_df(
        spark,
        list(enumerate(np.vstack([np.eye(12), -np.eye(12)]).tolist())),
        VECTOR_SCHEMA,
    )
    whitening = fit_whitening(vectors_df)
    result_df = whiten(vectors_df, whitening)
    assert whitening.explained == pytest.approx(
        [1 / 12] * 8
    ) and "Exchange" not in get_executed_plan(result_df)
    assert compute_moments(result_df, "whitened").identity_error < 1e-12


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[n, 2.0 * n, 5.0] for n in range(4)], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    vectors_df = create_df(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
    whitened = [
        row.whitened for row in whiten(vectors_df, fit_whitening(vectors_df)).collect()
    ]
    assert [output and len(output) for output in whitened] == [
        vector and (components or []) for vector in vectors
    ]


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(
            create_df(spark, [(1, [0.0] * (MAX_DIMENSIONS + 1))], VECTOR_SCHEMA)
        )
