"""Eigendecomposition of a scatter matrix using pivoted Cholesky factorisation and one-sided Jacobi rotations.

Given S = L L', rotating the columns of L until they are orthogonal leaves S unchanged. The resulting columns are
the eigenvectors, each scaled by the square root of its eigenvalue. Pivoting orders the columns by magnitude, which
speeds up convergence and keeps small eigenvalues accurate (Veselic and Hari, "A note on a one-sided Jacobi
algorithm", 1989). The columns are stored as array rows so that each is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
# Allowance for rounding error accumulated in the matrix, per dimension and relative to the largest diagonal entry.
_NOISE_TOLERANCE = 16 * _EPSILON
_MAX_SWEEPS = 100


def eigendecompose(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise(pivoted_cholesky(scatter))
    eigenvalues = np.einsum("ij,ij->i", columns, columns)
    order = np.argsort(-eigenvalues, kind="stable")
    signs = np.array([np.sign(column[np.abs(column).argmax()]) for column in columns])
    return (
        eigenvalues[order],
        (columns * (signs / np.sqrt(eigenvalues))[:, None])[order],
    )


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return the columns of the Cholesky factor, triangular in pivot order and truncated to the numerical rank."""
    columns = np.zeros_like(scatter)
    residual_diag = scatter.diagonal().copy()
    is_pivot = np.zeros(len(scatter), bool)
    tolerance = _NOISE_TOLERANCE * len(scatter) * residual_diag.max(initial=0)
    for rank in range(len(scatter)):
        pivot = residual_diag.argmax()
        if residual_diag[pivot] <= tolerance:
            return columns[:rank]
        residual = scatter[pivot] - columns[:rank, pivot] @ columns[:rank]
        columns[rank] = np.where(is_pivot, 0, residual / np.sqrt(residual_diag[pivot]))
        is_pivot[pivot] = True
        residual_diag = np.where(is_pivot, 0, residual_diag - columns[rank] ** 2)
    return columns


def orthogonalise(columns: np.ndarray) -> np.ndarray:
    """Rotate column pairs until all are orthogonal to working precision, vectorised over disjoint pairs."""
    columns, tolerance = columns.copy(), _EPSILON * columns.shape[1]
    for _ in range(_MAX_SWEEPS):
        num_rotations = 0
        for left_idx, right_idx in _round_robin_pairs(len(columns)):
            left, right = columns[left_idx], columns[right_idx]
            left_sq_norm, right_sq_norm, dot_product = (
                np.einsum("ij,ij->i", *pair)
                for pair in ((left, left), (right, right), (left, right))
            )
            needs_rotation = np.abs(dot_product) > tolerance * np.sqrt(
                left_sq_norm
            ) * np.sqrt(right_sq_norm)
            cotangent = (right_sq_norm - left_sq_norm)[needs_rotation, None] / (
                2 * dot_product[needs_rotation, None]
            )
            tangent = np.copysign(
                1 / (np.abs(cotangent) + np.hypot(1, cotangent)), cotangent
            )
            cosine = 1 / np.hypot(1, tangent)
            columns[left_idx[needs_rotation]] = cosine * (
                left[needs_rotation] - tangent * right[needs_rotation]
            )
            columns[right_idx[needs_rotation]] = cosine * (
                right[needs_rotation] + tangent * left[needs_rotation]
            )
            num_rotations += needs_rotation.sum()
        if not num_rotations:
            return columns
    raise ArithmeticError("the Jacobi rotations have not converged")


def _round_robin_pairs(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of indices below ``n`` once, in rounds of disjoint pairs with the same sum modulo ``n``."""
    indices = np.arange(n)
    for index_sum in range(n):
        partners = (index_sum - indices) % n
        yield indices[indices < partners], partners[indices < partners]
