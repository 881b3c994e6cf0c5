"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

Vectors are never shuffled. One pass computes the mean and a second the scatter matrix, of which each task emits only
the upper triangle. Only a d x d matrix (for d dimensions) reaches the driver, and only the components are broadcast.

A vector is *valid* if it is non-null and non-empty, has no null, NaN or infinite entry, and has the most common length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from crawlframe.llm.eigen import leading_eigenpairs

COMPONENTS = 8

# The covariance matrix of longer vectors would take more than 128 MB.
MAX_DIMENSIONS = 4096

# A component with less than this fraction of the total variance is treated as rounding error.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` and population ``covariance`` of the valid vectors.

    Sums are exact for integer vectors.
    """

    count: int
    sums: tuple[int | float, ...]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return np.array([total / self.count for total in self.sums], float)

    @property
    def identity_error(self) -> float:
        """The maximum absolute difference between the covariance and the identity; 0 for perfectly whitened vectors."""
        return float(np.abs(self.covariance - np.eye(len(self.sums))).max(initial=0))

    def require_alike(self, other: "Moments") -> None:
        """Raise ``ValueError`` if both are non-empty and their dimensions differ."""
        if self.count and other.count and len(self.sums) != len(other.sums):
            raise ValueError(
                f"Vectors of {len(self.sums)} and of {len(other.sums)} dimensions can't be combined."
            )

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets without rereading the vectors (Chan, Golub and LeVeque, 1979)."""
        self.require_alike(other)
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        sum_pairs = list(zip(self.sums, other.sums))
        # Subtract before dividing, so that a common offset cancels exactly for integer vectors.
        mean_diff = [
            (left * other.count - right * self.count) / (self.count * other.count)
            for left, right in sum_pairs
        ]
        within_cov = (
            self.count * self.covariance + other.count * other.covariance
        ) / count
        between_cov = np.outer(mean_diff, mean_diff) * (
            self.count * other.count / count**2
        )
        return Moments(count, tuple(map(sum, sum_pairs)), within_cov + between_cov)


EMPTY_MOMENTS = Moments(0, (), np.empty((0, 0)))


@dataclass(frozen=True)
class Whitening:
    """Unit-norm ``components`` as columns, sorted by descending ``variances``, and the ``moments`` used to fit them."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite entries. The result is never null."""
    has_null = F.size(F.array_compact(vector)) < F.size(vector)
    max_abs = F.greatest(
        F.array_max(vector).cast("double"), -F.array_min(vector).cast("double")
    )
    return F.coalesce(~has_null & (max_abs < float("inf")), F.lit(False))


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, including duplicates. If lengths tie for most common, use the longest.

    Vectors are centred before they are multiplied, so a large common offset causes no loss of precision.
    """
    vector = F.col("vector")
    finite_df = df.select(df[column].alias("vector")).filter(is_finite(vector))
    count, sums = _compute_count_and_sums(finite_df)
    if not count:
        return EMPTY_MOMENTS
    mean = np.array([total / count for total in sums])
    return Moments(
        count,
        sums,
        _compute_scatter_matrix(finite_df.filter(F.size(vector) == len(sums)), mean)
        / count,
    )


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int = COMPONENTS
) -> Whitening:
    """Find the leading principal components of all valid vectors.

    Zero-variance directions can't be scaled, so the number of components is capped at the rank of the centred data,
    which is zero if the table is empty or all vectors are identical. Components of equal variance form an arbitrary
    orthonormal basis of their eigenspace.
    """
    return fit_whitening_from_moments(compute_moments(df, column), components)


def fit_whitening_from_moments(
    moments: Moments, components: int = COMPONENTS
) -> Whitening:
    """Fit the same transform as ``fit_whitening`` from precomputed moments."""
    if components < 1:
        raise ValueError("Whitening needs at least one component.")
    if not moments.covariance.any():
        return Whitening(moments, np.empty(0), np.empty((len(moments.sums), 0)))
    variances, eigenvectors = leading_eigenpairs(
        moments.covariance, min(components, len(moments.sums))
    )
    mean_rounding_error = np.square(_NOISE_TOLERANCE * moments.mean).sum()
    has_variance = variances > max(
        _NOISE_TOLERANCE * np.trace(moments.covariance), mean_rounding_error
    )
    return Whitening(moments, variances[has_variance], eigenvectors[:, has_variance])


def whiten(
    df: DataFrame,
    whitening: Whitening,
    column: str = "embedding",
    keep: Sequence[Column | str] = ("vec_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``whitened`` vector for every row, even if its id is duplicate or null.

    ``whitened`` is null for invalid vectors. No other input columns are read, regardless of their names.
    """
    dimensions = len(whitening.moments.sums)
    projection = whitening.moments.mean, whitening.components / np.sqrt(
        whitening.variances
    )
    projection_bc = df.sparkSession.sparkContext.broadcast(projection)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, weights = projection_bc.value
        coordinates = (_to_matrix(vectors, dimensions) - mean) @ weights
        offsets = (
            np.append(0, np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False)))
            * weights.shape[1]
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), coordinates.ravel(), mask=vectors.is_null()
        )

    vector = df[column]
    valid_vector = F.when(is_finite(vector) & (F.size(vector) == dimensions), vector)
    return df.select(*keep, project(valid_vector).alias("whitened"))


def _compute_count_and_sums(
    finite_df: DataFrame,
) -> tuple[int, tuple[int | float, ...]]:
    """Return the count and per-dimension sums for the most common vector length, aggregating all lengths in one pass.

    Integers are summed as separate high and low 32-bit halves to avoid overflow within a batch.
    """
    is_integral = isinstance(
        finite_df.schema["vector"].dataType.elementType, IntegralType
    )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths).tolist():
                entries = pc.list_flatten(
                    batch["vector"].filter(lengths == length)
                ).to_numpy()
                matrix = entries.reshape(-1, length).astype(
                    np.int64 if is_integral else float
                )
                high, low = (
                    (matrix >> 32, matrix & 2**32 - 1)
                    if is_integral
                    else (np.zeros((1, length)), matrix)
                )
                keys = {
                    "length": np.full(length, length),
                    "dimension": np.arange(length),
                }
                sums = {
                    "count": np.full(length, len(matrix)),
                    "high": high.sum(0),
                    "low": low.sum(0),
                }
                yield pa.record_batch(keys | sums)

    half_type, total_type = (
        ("long", "decimal(19, 0)") if is_integral else ("double", "double")
    )
    partial_sums = finite_df.mapInArrow(
        sum_batches,
        f"length long, dimension long, count long, high {half_type}, low {half_type}",
    )
    totals = partial_sums.groupBy("length", "dimension").agg(
        F.sum("count").alias("count"),
        F.sum(F.col("high").cast(total_type) * 2**32 + F.col("low")).alias("total"),
    )
    ordered_sums = F.sort_array(F.collect_list(F.struct("dimension", "total")))["total"]
    sums_by_length = totals.groupBy("count", "length").agg(ordered_sums)
    count, dimensions, sums = sums_by_length.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0, ())
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have at most {MAX_DIMENSIONS} dimensions, not {dimensions}."
        )
    return count, tuple(map(int if is_integral else float, sums))


def _compute_scatter_matrix(valid_df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors."""
    dimensions = len(mean)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = _to_matrix(batch["vector"], dimensions) - mean
            products += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.ravel()[flat_indices]}
        )

    partial_sums = valid_df.mapInArrow(sum_outer_products, "cell long, product double")
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    upper = np.zeros((dimensions, dimensions))
    upper.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return upper + np.triu(upper, 1).T


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null vector."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(float)
        .reshape(len(vectors) - vectors.null_count, dimensions)
    )
