"""Exact products of integer matrices, made of float32 products.

Float32 multiplication is the fastest that processors offer, but it is exact
for small numbers only.  The matrices are therefore multiplied modulo several
small primes, and the Chinese remainder theorem gives the products themselves.
"""

from __future__ import annotations

from itertools import count

import numpy as np

#: Largest absolute product that can be rebuilt.
LARGEST = 1 << 44
#: Float32 holds all integers up to here.
_EXACT = 1 << 24
_PRIMES = [p for p in range(509, 2, -2) if all(p % q for q in range(3, 23, 2))]


def _modulo(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    """``a @ b.T`` modulo a prime, as float32."""
    half = prime // 2
    a, b = (((m + half) % prime - half).astype(np.float32) for m in (a, b))
    columns = _EXACT // half ** 2 - 1
    product = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, a.shape[1], columns):
        product += a[:, start:start + columns] @ b[:, start:start + columns].T
        np.fmod(product, prime, out=product)
    return product


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two int64 matrices, exactly; raises OverflowError beyond ``LARGEST``."""
    bound = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if bound > LARGEST:
        raise OverflowError("vector components are too large for exact scores")
    value, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for i in count():
        if modulus > 2 * bound:
            break
        prime = _PRIMES[i]
        digit = (_modulo(a, b, prime).astype(np.int64) - value) % prime * pow(modulus, -1, prime) % prime
        value += digit * modulus
        modulus *= prime
    return np.where(value > modulus // 2, value - modulus, value)
