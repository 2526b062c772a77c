"""Exact integer matrix multiplication using float32 operations and a residue number system."""

from __future__ import annotations

import math

import numpy as np

# The largest primes below 256. Their residues uniquely identify every 64-bit integer.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# A sum of this many residue products stays below 2^22, where float32 addition and modular reduction are exact.
_TERM_BATCH_SIZE = 256


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes whose residues uniquely identify every integer from ``-bound`` to ``bound``."""
    if not bound < 2**63:
        raise OverflowError(
            "inner products of vectors this long may not fit in 64 bits; take a smaller scale"
        )
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:count]) > 2 * bound
    )


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly as int64 for integer-valued matrices.

    The product of the maximum row norms bounds every inner product and determines how many primes are needed.
    """
    max_norms = (
        np.linalg.norm(matrix.astype(np.float64), axis=1).max(initial=1)
        for matrix in (left, right)
    )
    primes = select_primes(math.prod(max_norms) * (1 + 1e-12))
    left, right = left.astype(np.int64), right.astype(np.int64)
    return _from_residues([_matmul_mod(left, right, prime) for prime in primes], primes)


def _centred_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``values`` modulo ``prime`` to the residues closest to zero."""
    return values - prime * np.rint(values / prime)


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    left, right = (
        _centred_residues((matrix % prime).astype(np.float32), prime)
        for matrix in (left, right)
    )
    product = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], _TERM_BATCH_SIZE):
        terms = slice(start, start + _TERM_BATCH_SIZE)
        product = _centred_residues(product + left[:, terms] @ right[:, terms].T, prime)
    return product


def _from_residues(residues: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Reconstruct integers from residues using Garner's mixed-radix algorithm (Chinese remainder theorem).

    The digits are centred, so negative values need no special handling.
    """
    digits: list[np.ndarray] = []
    for residue, prime in zip(residues, primes):
        for digit, radix in zip(digits, primes):
            residue = _centred_residues(
                (residue - digit) * pow(radix, -1, prime), prime
            )
        digits.append(residue)
    values = digits.pop().astype(np.int64)
    for digit, radix in reversed(list(zip(digits, primes))):
        values = values * radix + digit.astype(np.int64)
    return values
