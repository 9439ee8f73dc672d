"""Eigenvalues and eigenvectors of symmetric integer matrices without negative eigenvalues, from
their exact characteristic polynomial.

The polynomial comes from residues modulo primes below 2^31. All its roots are real, so the number
of roots above a point is the number of sign changes among the coefficients around that point.
That isolates every root, however close to the next one. Arithmetic is on Python integers: a
fixed-point number is one with ``PLACES`` binary places.
"""

from __future__ import annotations

from math import comb, isqrt, prod

import numpy as np

ROOT_BITS = 160
SAME_ROOT_BITS = 96
PLACES = 256


def primes_for(trace: int, size: int) -> list[int]:
    """Primes whose product exceeds twice each coefficient of the polynomial of a ``size`` by ``size`` matrix."""
    most = 2 * max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    small = [p for p in range(3, 46341, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    small = np.array(small)
    found, candidate, reached = [], (1 << 31) - 1, 1
    while reached <= most:
        if (candidate % small).all():
            found.append(candidate)
            reached *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p``, constant first, by reduction to Hessenberg form."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap = [k, k + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        weight, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weight[:, None] * found[:k + 1] % p).sum(axis=0)) % p
    return found[size]


def from_residues(primes: list[int], residues: list[list[int]]) -> list[int]:
    """The integers of least size that leave the given residues, by Chinese remaindering."""
    whole = prod(primes)
    weights = [whole // p * pow(whole // p, -1, p) for p in primes]
    values = [sum(w * int(r) for w, r in zip(weights, column)) % whole for column in zip(*residues)]
    return [v - whole if 2 * v > whole else v for v in values]


def roots_above(polynomial: list[int], at: int, places: int) -> int:
    """How many roots, counted with multiplicity, exceed ``at`` / 2^``places``."""
    last = len(polynomial) - 1
    around = np.array([c << places * (last - k) for k, c in enumerate(polynomial)], object)
    if at:
        # Scaling the variable turns the shift by ``at`` into one by 1, which needs only additions.
        around *= np.array([at ** k for k in range(last + 1)], object)
        for k in range(last):
            around[k:] = np.cumsum(around[k:][::-1])[::-1]
    signs = [c > 0 for c in around if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign_at(polynomial: list[int], at: int, places: int) -> int:
    """Sign of the polynomial at ``at`` / 2^``places``."""
    value = 0
    for k, c in enumerate(reversed(polynomial)):
        value = value * at + (c << places * k)
    return (value > 0) - (value < 0)


def nth_root(polynomial: list[int], rank: int) -> tuple[int, int, int, int]:
    """The ``rank``-th largest root, which must be positive, as (number, binary places).

    Further gives how many roots are larger, and how many equal it to ``SAME_ROOT_BITS`` bits, itself included.
    """
    # Roots lie in (low, low + 1] / 2^places; the first such interval reaches beyond their sum.
    low, places = 0, -(-polynomial[-2]).bit_length()
    above_low, above_high = roots_above(polynomial, 0, 0), 0

    def counted(at: int) -> int:
        return roots_above(polynomial, at, places) if places > 0 else roots_above(polynomial, at << -places, 0)

    while above_low - above_high > 1 and low.bit_length() < SAME_ROOT_BITS:
        low, places = 2 * low, places + 1
        middle = counted(low + 1)
        if middle >= rank:
            low, above_low = low + 1, middle
        else:
            above_high = middle
    beyond = -1 if above_high % 2 else 1
    while above_low - above_high == 1 and low.bit_length() < ROOT_BITS:
        low, places = 2 * low, places + 1
        at, fine = (low + 1, places) if places > 0 else (low + 1 << -places, 0)
        if _sign_at(polynomial, at, fine) == -beyond:
            low += 1
    return 2 * low + 1, places + 1, above_high, above_low - above_high


def _solve(matrix: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Columns x with matrix x = sides, all fixed-point, by elimination with the largest pivots."""
    a = np.concatenate([matrix, sides], axis=1)
    size = len(matrix)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1:, k] << PLACES) // a[k, k]
        a[k + 1:, k:] -= factor[:, None] * a[k, k:] >> PLACES
    found = np.zeros_like(sides)
    for k in range(size - 1, -1, -1):
        rest = a[k, size:] - ((a[k, k + 1:size, None] * found[k + 1:]).sum(axis=0) >> PLACES)
        found[k] = (rest << PLACES) // a[k, k]
    return found


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    """Fixed-point columns of length 1 at right angles, spanning the same space."""
    for j in range(columns.shape[1]):
        for i in range(j):
            columns[:, j] -= columns[:, i] * (int((columns[:, i] * columns[:, j]).sum()) >> PLACES) >> PLACES
        columns[:, j] = (columns[:, j] << PLACES) // isqrt(int((columns[:, j] ** 2).sum()))
    return columns


def eigenpair(matrix: np.ndarray, polynomial: list[int], rank: int) -> tuple[int, int, list[float]]:
    """The ``rank``-th largest eigenvalue, as (number, binary places), and its unit eigenvector.

    Inverse iteration finds the null space of the matrix less the eigenvalue. The vector's largest
    entry is positive. Equal eigenvalues get vectors at right angles, one for each rank.
    """
    root, places, larger, equal = nth_root(polynomial, rank)
    scale = PLACES - max(root.bit_length() - places, 0)
    shifted = matrix * (1 << scale)
    np.fill_diagonal(shifted, shifted.diagonal() - (root << scale - places if scale > places else root >> places - scale))
    draw = np.random.default_rng(0).integers(1, 1 << 30, (len(matrix), equal))
    found = _orthonormal(draw.astype(object) << PLACES - 30)
    for _ in range(2):
        found = _orthonormal(_solve(shifted, found))
    vector = [int(x) / (1 << PLACES) for x in found[:, rank - larger - 1]]
    sign = 1 if max(vector, key=abs) > 0 else -1
    return root, places, [sign * x for x in vector]
