"""Singular values and right singular vectors of a small triangular matrix, by quotient-difference steps.

The matrix is reduced to two diagonals by Householder reflections. The dqds iteration finds
all singular values without subtracting large numbers, so small ones keep their digits.
A vector comes from factorising the shifted matrix from both ends until the factors meet at
the row where they fit best (a twisted factorisation), which solves for it without iterating.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
CLOSE = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    scale = np.abs(x).max(initial=0.0)
    if not scale:
        return None
    v = x / scale
    v[0] += math.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor of a square matrix: ``right`` maps their vectors to the matrix's."""
    a, n = matrix.astype(float, copy=True), len(matrix)
    right = np.eye(n)
    for k in range(n):
        if (v := _reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n and (v := _reflector(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential quotient-difference step with a shift; also the smallest pivot seen, negative if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i, low in enumerate(e):
        top = d + low
        ratio = q[i + 1] / top if top else 0.0
        new_q.append(top)
        new_e.append(low * ratio)
        d = d * ratio - shift if top else q[i + 1] - shift
        least = min(least, d)
        if least < 0:
            return q, e, least
    return [*new_q, d], new_e, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    found, total, guess = [], 0.0, 0.0
    while q:
        while len(q) > 1 and e[-1] > EPS ** 2 * (total + q[-1]) and e[-1] > TINY:
            if 1.5 * q[0] < q[-1]:  # work towards the smaller end
                q, e = q[::-1], e[::-1]
            shift = guess
            while True:
                q, e, least = _dqds(q, e, shift)
                if least >= 0:
                    break
                shift = shift / 4 if shift > EPS * total and shift > TINY else 0.0
            total += shift
            # The smallest pivot bounds the smallest remaining value from above.
            guess = least * (1 - math.sqrt(e[-1] / (e[-1] + q[-1]))) if q[-1] + e[-1] else 0.0
        found.append(total + q.pop())
        if e:
            e.pop()
        guess = 0.0
    return np.sort(found)[::-1]


def _twisted(q: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Factors from the top and the bottom of the shifted matrix, its pivots, and the row where both meet."""
    n, floor = len(q), EPS * EPS * max(float(q.max()), TINY) + TINY
    down, up, pivots_down, pivots_up = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s, p = np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n):
        pivots_down[i] = s[i] + q[i] or floor
        if i + 1 < n:
            down[i] = low[i] * q[i] / pivots_down[i]
            s[i + 1] = down[i] * low[i] * s[i] - value
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        pivots_up[i + 1] = low[i] ** 2 * q[i] + p[i + 1] or floor
        ratio = q[i] / pivots_up[i + 1]
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    meet = s + p + value
    k = int(np.argmin(np.abs(meet)))
    return down, up, np.concatenate([pivots_down[:k], [meet[k] or floor], pivots_up[k + 1:]]), k


def _solve(factors: tuple[np.ndarray, np.ndarray, np.ndarray, int], b: np.ndarray) -> np.ndarray:
    """Solve the shifted system with right-hand side ``b``, scaled to unit length."""
    down, up, pivots, k = factors
    w, n = b.copy(), len(b)
    for i in range(1, k + 1):
        w[i] -= down[i - 1] * w[i - 1]
    for i in range(n - 2, k - 1, -1):
        w[i] -= up[i] * w[i + 1]
    w /= pivots
    w /= np.abs(w).max()
    for i in range(k - 1, -1, -1):
        w[i] -= down[i] * w[i + 1]
    for i in range(k, n - 1):
        w[i + 1] -= up[i] * w[i]
    return w / np.linalg.norm(w)


def right_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the right singular vectors of the first ``count`` as rows."""
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    size = math.sqrt(values[0]) or 1.0
    diagonal = np.where(np.abs(diagonal) < EPS * size, np.copysign(EPS * size, diagonal), diagonal)
    q, low = diagonal ** 2, above / diagonal[:-1]
    vectors, start = [], np.random.default_rng(0)
    noise = (EPS * len(q)) ** 2 * values[0]
    for value in values[:count]:
        factors = _twisted(q, low, float(value))
        unit = np.zeros(len(q))
        unit[factors[3]] = 1.0
        vector = _solve(factors, unit)
        near = [v for v, other in zip(vectors, values) if other - value <= CLOSE * other + noise]
        # Vectors of nearly equal values are not yet at right angles: take out the earlier ones and solve again.
        for _ in range(3 if near else 0):
            for v in near * 2:
                vector = vector - (v @ vector) * v
            if np.linalg.norm(vector) < 1e-4:
                vector = start.standard_normal(len(q))
                for v in near * 2:
                    vector = vector - (v @ vector) * v
            vector = _solve(factors, vector / np.linalg.norm(vector))
        for v in near * 2:
            vector = vector - (v @ vector) * v
        vectors.append(vector / np.linalg.norm(vector))
    return values, np.array(vectors).reshape(-1, len(q)) @ right.T
