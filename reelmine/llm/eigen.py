"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Counting
sign changes of its Sturm sequence tells how many eigenvalues lie below a
number, and halving intervals by that count closes in on each of the largest.
Inverse iteration finds the vectors; those of close eigenvalues are kept at
right angles to each other.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the largest belong to one cluster.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal, the off-diagonal and the unit vectors of the reflections that made them."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
    return a.diagonal().copy(), a.diagonal(-1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number of ``at``, how many eigenvalues of the tridiagonal matrix are smaller."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], off**2])
    q = np.ones_like(at)
    below = np.zeros(len(at), int)
    for d, s in zip(diagonal, squares):
        q = d - at - s / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling."""
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    ranks = n - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= ranks
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """The solution of (T - shift) x = right by elimination with row exchanges; pivots of zero count as ``tiny``."""
    n = len(diagonal)
    main, upper, far = diagonal - shift, np.append(off, 0.0), np.zeros(n)
    x = right.copy()
    for i in range(n - 1):
        own, below = (main[i], upper[i], 0.0), (off[i], main[i + 1], upper[i + 1])
        if abs(below[0]) > abs(own[0]):
            own, below = below, own
            x[i], x[i + 1] = x[i + 1], x[i]
        pivot = own[0] or tiny
        factor = below[0] / pivot
        main[i], upper[i], far[i] = pivot, own[1], own[2]
        main[i + 1], upper[i + 1] = below[1] - factor * own[1], below[2] - factor * own[2]
        x[i + 1] -= factor * x[i]
    main[-1] = main[-1] or tiny
    for i in range(n - 1, -1, -1):
        after = upper[i] * x[i + 1] if i + 1 < n else 0.0
        after += far[i] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - after) / main[i]
    return x


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    n = len(matrix)
    k = min(k, n)
    size = float(np.abs(matrix).max()) if n else 0.0
    if not size:
        return np.zeros(k), np.eye(k, n)
    diagonal, off, mirrors = tridiagonal(matrix / size)
    values = largest_values(diagonal, off, k)
    scale = max(np.abs(diagonal).max(), np.abs(values).max())
    tiny = np.finfo(float).eps * scale
    random = np.random.default_rng(0)
    vectors = np.zeros((k, n))
    first, shift = 0, np.inf
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLOSE * scale:
            first = j
        # Equal eigenvalues are moved apart a little, so that each start finds a vector of its own.
        shift = min(value, shift - 4 * tiny) if j > first else value
        x = random.standard_normal(n)
        for _ in range(5):
            x = solve_shifted(diagonal, off, shift, x / np.linalg.norm(x), tiny)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[first:j].T @ (vectors[first:j] @ x)
        vectors[j] = x / np.linalg.norm(x)
    for i in range(len(mirrors) - 1, -1, -1):
        part = vectors[:, i + 1 :]
        part -= 2 * np.outer(part @ mirrors[i], mirrors[i])
    return values * size, vectors
