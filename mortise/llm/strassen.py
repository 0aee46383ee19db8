"""Recursive integer matrix multiplication using Strassen's algorithm (1969)."""

import numpy as np

LEAF_SIZE = 16


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into four equal blocks in row-major order, zero-padding odd dimensions."""
    if any(dim % 2 for dim in matrix.shape):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return [block for half in np.vsplit(matrix, 2) for block in np.hsplit(half, 2)]


def strassen_multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Multiply int64 matrices of any shape, using seven block multiplications instead of eight.

    Recursion stops when any dimension is at most ``leaf_size``. Only addition, subtraction and
    multiplication are used, so entries that fit in 64 bits are exact even if intermediates overflow.
    """
    if min(*left.shape, *right.shape) <= leaf_size:
        return left @ right
    a, b, c, d = _split_quadrants(left)
    e, f, g, h = _split_quadrants(right)
    factors = (
        (a + d, e + h),
        (c + d, e),
        (a, f - h),
        (d, g - e),
        (a + b, h),
        (c - a, e + f),
        (b - d, g + h),
    )
    m1, m2, m3, m4, m5, m6, m7 = (
        strassen_multiply(*pair, leaf_size) for pair in factors
    )
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: left.shape[0], : right.shape[1]]
