"""Eigenvectors of a symmetric matrix by contour integration.

The spectrum is cut into intervals by counting eigenvalues on either side of a
shift (inertia). For each interval, shifted linear systems are solved at points
of a circle around it; their weighted sum keeps the eigenvectors inside and
damps all others. A Rayleigh-Ritz step takes them out, and the count tells
whether any is missing.
"""

from __future__ import annotations

import numpy as np

INTERVAL_EIGENVALUES = 12
QUADRATURE_POINTS = 8
MAX_ROUNDS = 60


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (norm := np.linalg.norm(v)):
            continue
        v /= norm
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(shift: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted tridiagonal matrix."""
    count, pivot, tiny = 0, 1.0, np.finfo(float).tiny ** 0.5
    for d, b in zip(diagonal - shift, np.append(0.0, beside)):
        pivot = d - b * b / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def _intervals(low: float, high: float, least: int, count) -> list[tuple[float, float, int]]:
    """Intervals from the top down, with few eigenvalues each, that hold ``least`` or more together."""
    waiting, found, total = [(low, high, count(low), count(high))], [], 0
    while waiting and total < least:
        a, b, above_a, above_b = waiting.pop()
        if above_a - above_b <= INTERVAL_EIGENVALUES or b - a <= 1e-13 * high:
            if above_a > above_b:
                found.append((a, b, above_a - above_b))
                total += above_a - above_b
            continue
        middle = (a + b) / 2
        waiting += [(a, middle, above_a, count(middle)), (middle, b, count(middle), above_b)]
    return found


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between ``low`` and ``high``, as columns."""
    size, scale = len(matrix), np.abs(matrix).max()
    points, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    circle = np.exp(1j * np.pi / 2 * (points + 1))  # the upper half; the lower one is its mirror image
    centre, radius = (low + high) / 2, max((high - low) / 2, 1e-13 * scale)
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * count + 4)))
    for _ in range(MAX_ROUNDS):
        projected = sum(w * np.real(radius * z * np.linalg.solve((centre + radius * z) * np.eye(size) - matrix, basis))
                        for w, z in zip(weights, circle)) / 2
        basis = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        nearest = np.argsort(np.abs(values - centre), kind="stable")[:count]
        found = basis[:, nearest]
        if np.abs(matrix @ found - found * values[nearest]).max() <= 1e-14 * size * scale:
            return found
    raise ArithmeticError(f"eigenvectors between {low} and {high} did not settle")


def largest_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` is symmetric without negative eigenvalues. Directions in which it
    vanishes are left out, so there may be fewer."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside = tridiagonal(matrix)
    intervals = _intervals(1e-13 * len(matrix) * top, top, count, lambda s: count_above(s, diagonal, beside))
    # One more Rayleigh-Ritz step over all intervals makes their vectors orthogonal to each other.
    basis = np.linalg.qr(np.hstack([_inside(matrix, *i) for i in intervals]))[0]
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], basis @ turn[:, order]
