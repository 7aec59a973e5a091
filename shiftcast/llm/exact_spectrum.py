"""Eigenvalues and eigenvectors of symmetric matrices of whole numbers, through the exact characteristic polynomial.

The polynomial is computed modulo many primes and put together by Chinese
remainders.  All its roots are real, so the sign changes of its coefficients, moved to
any point, tell exactly how many roots lie above that point; halving finds each root
as closely as asked.  Eigenvectors follow by inverse iteration in long fixed-point numbers.
"""

from __future__ import annotations

from math import isqrt, prod

import numpy as np

#: Roots are found to this many bits after the point; eigenvectors are solved for with twice as many.
ROOT_BITS = 64
SOLVE_BITS = 2 * ROOT_BITS


def primes_for(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds twice the bound."""
    small = np.ones(isqrt(1 << 31) + 2, bool)
    small[:2] = False
    for p in range(2, isqrt(len(small)) + 1):
        small[p * p :: p] = False
    found, product, end = [], 1, 1 << 31
    while product <= 2 * bound:
        start = end - 100_000
        prime = np.ones(100_000, bool)
        for p in np.flatnonzero(small):
            prime[-start % p :: p] = False
        for p in (start + np.flatnonzero(prime)[::-1]).tolist():
            if product > 2 * bound:
                break
            found.append(p)
            product *= p
        end = start
    return found


def _inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo each prime by Fermat's little theorem; 0 for 0."""
    out, power, exponent = np.ones_like(values), values % primes, primes - 2
    while exponent.any():
        out = np.where(exponent & 1, out * power % primes, out)
        power, exponent = power * power % primes, exponent >> 1
    return np.where(values % primes == 0, 0, out)


def polynomials_modulo(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime, the leading coefficient first.

    Similarity steps bring the matrix to Hessenberg form, from which the polynomials of
    its leading blocks follow one from another.
    """
    p, size = np.array(primes, np.int64), len(matrix)
    h = np.array([[[x % q for x in row] for row in matrix] for q in primes], np.int64).reshape(len(p), size, size)
    every, q = np.arange(len(p)), p[:, None, None]
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        held = h[every, pivot].copy()
        h[every, pivot], h[:, m] = h[:, m].copy(), held
        held = h[every, :, pivot].copy()
        h[every, :, pivot], h[:, :, m] = h[:, :, m].copy(), held
        ratio = h[:, m + 1 :, m - 1] * _inverses(h[:, m, m - 1], p)[:, None] % p[:, None]
        h[:, m + 1 :] = (h[:, m + 1 :] - ratio[:, :, None] * h[:, m, None, :] % q) % q
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * ratio[:, None, :] % q).sum(axis=2)) % p[:, None]
    blocks = np.zeros((size + 1, len(p), size + 1), np.int64)
    blocks[0, :, -1] = 1
    for k in range(size):
        total = np.roll(blocks[k], -1, axis=1) - h[:, k, k, None] * blocks[k] % p[:, None]
        chain = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            chain = chain * h[:, i + 1, i] % p
            total -= (h[:, i, k] * chain % p)[:, None] * blocks[i] % p[:, None]
        blocks[k + 1] = total % p[:, None]
    return blocks[size]


def coefficient_bound(matrix: list[list[int]]) -> int:
    """What no coefficient exceeds if no eigenvalue is negative: the product of all (1 + eigenvalue) at a given trace."""
    size = len(matrix)
    return (2 + sum(matrix[i][i] for i in range(size)) // size) ** size


def joined(residues: dict[int, list[int]]) -> list[int]:
    """Coefficients, negative ones too, from what they are modulo each prime."""
    modulus = prod(residues)
    parts = {p: modulus // p * pow(modulus // p, -1, p) for p in residues}
    whole = [sum(part * r[i] for (part, r) in ((parts[p], r) for p, r in residues.items())) % modulus for i in range(len(next(iter(residues.values()))))]
    return [c - modulus if 2 * c > modulus else c for c in whole]


def _roots_above(polynomial: list[int], point: int) -> int:
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += point * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest roots of a polynomial without negative ones, as (root, how often it occurs).

    Roots come in units of 2^-ROOT_BITS, rounded up.  Those that share a unit count as one.
    """
    scaled = [c << ROOT_BITS * i for i, c in enumerate(polynomial)]
    highest = -scaled[1] if len(scaled) > 1 else 0
    found: list[tuple[int, int]] = []
    spans = [(-1, highest, len(scaled) - 1, 0)]
    while spans and sum(times for _, times in found) < count:
        low, high, above_low, above_high = spans.pop()
        times = above_low - above_high
        if times == 1:
            while high - low > 1:
                middle, value = (low + high) // 2, 0
                for c in scaled:
                    value = value * middle + c
                if value == 0 or (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if times and high - low == 1:
            found.append((high, times))
        elif times:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def eigenvectors(matrix: list[list[int]], root: int, times: int) -> np.ndarray:
    """Unit vectors, as columns, that span the ``times``-fold eigenvalue's space.

    Solves twice with the matrix less its eigenvalue, which turns any vector into that
    space.  The largest entry of each vector is positive.
    """
    size = len(matrix)
    shifted = np.array([[x << SOLVE_BITS for x in row] for row in matrix], object).reshape(size, size)
    shifted[np.diag_indices(size)] -= root << SOLVE_BITS - ROOT_BITS
    random = np.random.default_rng(size)
    vectors = np.array(random.integers(1, 1 << 30, (size, times)).tolist(), object).reshape(size, times) << SOLVE_BITS
    for _ in range(2):
        a, b = shifted.copy(), vectors
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
            a[k, k] = a[k, k] or 1
            ratio = (a[k + 1 :, k] << SOLVE_BITS) // a[k, k]
            a[k + 1 :, k:] -= ratio[:, None] * a[k, k:] >> SOLVE_BITS
            b[k + 1 :] -= ratio[:, None] * b[k] >> SOLVE_BITS
        solved = np.zeros_like(b)
        for k in range(size - 1, -1, -1):
            rest = b[k] - ((a[k, k + 1 :, None] * solved[k + 1 :]).sum(axis=0) >> SOLVE_BITS) if k + 1 < size else b[k]
            solved[k] = (rest << SOLVE_BITS) // a[k, k]
        vectors = np.stack([(column << SOLVE_BITS) // max(1, *map(abs, column)) for column in solved.T], axis=1)
        for i in range(times):
            for j in range(i):
                along = (int((vectors[:, i] * vectors[:, j]).sum()) << SOLVE_BITS) // int((vectors[:, j] ** 2).sum())
                vectors[:, i] -= vectors[:, j] * along >> SOLVE_BITS
            vectors[:, i] = (vectors[:, i] << SOLVE_BITS) // max(1, *map(abs, vectors[:, i]))
    units = vectors.astype(float) / 2.0**SOLVE_BITS
    units /= np.linalg.norm(units, axis=0)
    return units * np.sign(units[np.abs(units).argmax(axis=0), np.arange(times)])
