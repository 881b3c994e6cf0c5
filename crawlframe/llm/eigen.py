"""Compute only the leading eigenpairs of a covariance matrix (Golub and Van Loan, chapter 8)."""

import numpy as np

_EPSILON = np.finfo(float).eps

# Eigenvalues closer than this fraction of the matrix norm form a cluster, whose eigenvectors need reorthogonalization.
_CLUSTER_GAP = 1e-3

_BISECTION_STEPS = 110
_INVERSE_STEPS = 4


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a symmetric matrix, descending, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an orthonormal eigenspace basis.
    """
    scale = np.abs(matrix).max() or 1.0
    diag, off_diag, reflectors = tridiagonalise(matrix / scale)
    eigvals = bisect_eigenvalues(diag, off_diag, k)
    eigvecs = inverse_iteration(diag, off_diag, eigvals)
    for reflector in reversed(reflectors):
        tail = eigvecs[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    return eigvals * scale, eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(0), np.arange(k)]
    )


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a symmetric matrix to tridiagonal form, returning the diagonal, off-diagonal and Householder vectors.

    A Householder vector of length ``m`` acts on the last ``m`` coordinates.
    """
    work, reflectors = np.array(matrix, float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        submatrix = work[column + 1 :, column + 1 :]
        if np.linalg.norm(subcolumn[1:]) == 0:
            continue
        alpha = -np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
        reflector = np.append(subcolumn[0] - alpha, subcolumn[1:])
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update = np.outer(reflector, 2 * (product - (reflector @ product) * reflector))
        submatrix -= update + update.T
        subcolumn[0] = alpha
        reflectors.append(reflector)
    return work.diagonal().copy(), work.diagonal(-1).copy(), reflectors


def sturm_counts(
    diag: np.ndarray, off_diag: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count a tridiagonal matrix's eigenvalues below each shift, using the negative pivots of its factorization."""
    min_pivot = np.finfo(float).tiny * np.square(off_diag).max(initial=1)
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for diag_entry, off_diag_entry in zip(diag, np.append(0, off_diag)):
        pivots = diag_entry - shifts - off_diag_entry**2 / pivots
        pivots[np.abs(pivots) < min_pivot] = -min_pivot
        counts += pivots < 0
    return counts


def bisect_eigenvalues(diag: np.ndarray, off_diag: np.ndarray, k: int) -> np.ndarray:
    """Find the ``k`` largest eigenvalues of a tridiagonal matrix, in descending order, by vectorized bisection."""
    highs = np.full(k, 2 * _norm(diag, off_diag))
    lows, ranks = -highs, len(diag) - np.arange(k)
    for _ in range(_BISECTION_STEPS):
        midpoints = (lows + highs) / 2
        is_above = sturm_counts(diag, off_diag, midpoints) >= ranks
        lows = np.where(is_above, lows, midpoints)
        highs = np.where(is_above, midpoints, highs)
    return (lows + highs) / 2


def inverse_iteration(
    diag: np.ndarray, off_diag: np.ndarray, eigvals: np.ndarray
) -> np.ndarray:
    """Return the unit eigenvectors of a tridiagonal matrix as columns, given eigenvalues in descending order."""
    norm = _norm(diag, off_diag) or 1.0
    eigvecs = np.random.default_rng(0).uniform(-1, 1, (len(diag), len(eigvals)))
    cluster_start, shift = 0, np.inf
    for i, eigval in enumerate(eigvals):
        if shift - eigval > _CLUSTER_GAP * norm:
            cluster_start = i
        # Perturb equal shifts, which would all favour the same direction in a repeated eigenvalue's eigenspace.
        shift = min(eigval, shift - 10 * _EPSILON * norm)
        vector = eigvecs[:, i]
        cluster = eigvecs[:, cluster_start:i]
        for _ in range(_INVERSE_STEPS):
            vector = _solve_tridiagonal(diag - shift, off_diag, vector, _EPSILON * norm)
            # A second Gram-Schmidt pass removes the cancellation error left by the first.
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        eigvecs[:, i] = vector
    return eigvecs


def _norm(diag: np.ndarray, off_diag: np.ndarray) -> float:
    return np.abs(diag).max() + 2 * np.abs(off_diag).max(initial=0)


def _solve_tridiagonal(
    diag: np.ndarray, off_diag: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting."""
    size = len(diag)
    padded_off_diag = np.append(off_diag, 0)
    # Each row stores its pivot, two superdiagonal entries and right-hand side.
    rows = np.stack([diag, padded_off_diag, np.zeros(size), rhs], 1)
    for i in range(size - 1):
        upper = rows[i].copy()
        lower = np.array(
            [padded_off_diag[i], diag[i + 1], padded_off_diag[i + 1], rhs[i + 1]]
        )
        if abs(lower[0]) > abs(upper[0]):
            upper, lower = lower, upper
        if lower[0]:
            lower -= lower[0] / upper[0] * upper
        rows[i], rows[i + 1] = upper, (lower[1], lower[2], 0, lower[3])
    solution = np.zeros(size + 2)
    for i, (pivot, superdiag1, superdiag2, row_rhs) in reversed(list(enumerate(rows))):
        numerator = (
            row_rhs - superdiag1 * solution[i + 1] - superdiag2 * solution[i + 2]
        )
        solution[i] = numerator / np.copysign(max(abs(pivot), min_pivot), pivot)
    return solution[:size]
