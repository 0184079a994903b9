"""Eigenvalues and eigenvectors of a symmetric integer matrix, free of rounding until the last step.

The characteristic polynomial is computed modulo many small primes by reducing
the matrix to Hessenberg form, and put together by Chinese remaindering.  All
its roots are real, so the sign changes of the polynomial's coefficients, moved
to any point, count the roots above that point exactly.  Bisection with that
count isolates the roots, repeated ones included.  A component is found by
inverse iteration at its root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import prod

import numpy as np

# Binary places after the point to which roots are computed.
ROOT_BITS = 128
# Binary places that inverse iteration has beyond those of the roots.
GUARD_BITS = 96
# Products of two residues, summed over 2048 dimensions, stay below 2**63.
LARGEST_PRIME, MOST_DIMENSIONS = 1 << 26, 2048


def primes_below(limit: int) -> Iterator[int]:
    """All primes below ``limit``, greatest first."""
    small = np.ones(int(limit**0.5) + 2, bool)
    small[:2] = False
    for i in range(2, int(len(small) ** 0.5) + 1):
        if small[i]:
            small[i * i :: i] = False
    divisors, step = np.flatnonzero(small), 1 << 12
    for end in range(limit, 2, -step):
        window = np.arange(max(2, end - step), end)
        composite = ((window[:, None] % divisors == 0) & (window[:, None] != divisors)).any(axis=1)
        yield from reversed(window[~composite].tolist())


def enough_primes(trace: int, size: int) -> list[int]:
    """Primes whose product exceeds all coefficients, for a matrix without negative eigenvalues."""
    bound, product, found = 2 * (2 + trace // size) ** size, 1, []
    for prime in primes_below(LARGEST_PRIME):
        if product > bound:
            return found
        product *= prime
        found.append(prime)
    raise ValueError("the matrix is too large")


def characteristic_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``prime``, constant term first."""
    a = (matrix % prime).astype(np.int64)
    size = len(a)
    for k in range(size - 2):
        nonzero = np.flatnonzero(a[k + 1 :, k])
        if not len(nonzero):
            continue
        pivot = k + 1 + int(nonzero[0])
        if pivot != k + 1:
            a[[k + 1, pivot]] = a[[pivot, k + 1]]
            a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factors = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, prime) % prime
        a[k + 2 :] = (a[k + 2 :] - factors[:, None] * a[k + 1]) % prime
        a[:, k + 1] = (a[:, k + 1] + a[:, k + 2 :] @ factors) % prime
    # The polynomial of each leading block follows from those of the smaller blocks.
    leading, below = np.zeros((size + 1, size + 1), np.int64), np.ones(0, np.int64)
    leading[0, 0] = 1
    for k in range(size):
        if k:
            below = np.append(below, 1) * a[k, k - 1] % prime
        leading[k + 1, 1:] = leading[k, :-1]
        taken = (a[:k, k] * below % prime) @ leading[:k] + a[k, k] * leading[k] % prime
        leading[k + 1] = (leading[k + 1] - taken) % prime
    return leading[size]


def join_residues(primes: list[int], residues: Iterable[Iterable[int]]) -> list[int]:
    """The integers of least absolute value with the given residues for each prime."""
    product = prod(primes)
    weights = [product // p * pow(product // p, -1, p) for p in primes]
    values = [sum(w * int(r) for w, r in zip(weights, column)) % product for column in zip(*residues)]
    return [v - product if 2 * v > product else v for v in values]


class RealRoots:
    """Positive roots of a monic integer polynomial that has only real roots, in units of ``2**-ROOT_BITS``."""

    def __init__(self, coefficients: list[int]):
        degree = len(coefficients) - 1
        self.scaled = [c << ROOT_BITS * (degree - k) for k, c in enumerate(coefficients)]

    def above(self, point: int) -> int:
        """How many roots are greater than ``point``, counted as often as they repeat."""
        moved = self.scaled.copy()
        for first in range(len(moved) - 1):
            for k in range(len(moved) - 2, first - 1, -1):
                moved[k] += point * moved[k + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def _value(self, point: int) -> int:
        value = 0
        for c in reversed(self.scaled):
            value = value * point + c
        return value

    def _narrow(self, low: int, high: int, above: int) -> int:
        """The only root between the bounds, with ``above`` roots beyond it, rounded up."""
        while high - low > 1:
            middle = (low + high) // 2
            # Between this root and the next greater one the sign depends on how many lie above.
            if self._value(middle) * (-1) ** above >= 0:
                high = middle
            else:
                low = middle
        return high

    def greatest(self, count: int, bound: int) -> list[tuple[int, int]]:
        """The ``count`` greatest positive roots as (root, times it repeats), falling; none exceeds ``bound``."""
        found, open_ = [], [(0, bound << ROOT_BITS, self.above(0), 0)]
        while open_:
            low, high, above_low, above_high = open_.pop()
            if above_low == above_high or above_high >= count:
                continue
            if above_low - above_high == 1:
                found.append((self._narrow(low, high, above_high), 1))
            elif high - low == 1:
                found.append((high, above_low - above_high))
            else:
                middle = (low + high) // 2
                above = self.above(middle)
                open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
        return found


def null_vectors(matrix: np.ndarray, root: int, repeats: int) -> np.ndarray:
    """Unit vectors, one per row, that span the components of ``matrix`` at ``root``.

    The matrix holds Python integers.  Solving with the matrix less a value just
    beside the root enlarges these components far above all others.
    """
    size, bits = len(matrix), ROOT_BITS + GUARD_BITS
    a = matrix * (1 << bits)
    a[np.diag_indices(size)] -= (root + 1) << GUARD_BITS
    start = np.random.default_rng(0).integers(1, 1 << 30, (size, repeats)).astype(object)
    rows = np.concatenate([a, start * (1 << bits)], axis=1)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factors = rows[k + 1 :, k] * (1 << bits) // rows[k, k]
        rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> bits
    solved = np.zeros((size, repeats), object)
    for k in reversed(range(size)):
        rest = rows[k, size:] * (1 << bits) - rows[k, k + 1 : size] @ solved[k + 1 :]
        solved[k] = rest // rows[k, k]
    greatest = [max(map(abs, column)) or 1 for column in solved.T]
    return np.linalg.qr(np.array([[v / g for v, g in zip(row, greatest)] for row in solved]))[0].T

