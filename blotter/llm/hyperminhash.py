"""HyperMinHash signatures: minimum hashes kept as floating-point registers.

The leading bits of an element's hash choose one of ``BUCKETS`` buckets, the
rest is its value. A register describes the least value of its bucket by the
number of leading zeros and the ``MANTISSA_BITS`` bits after the first one, so
it fits 16 bits and stays exact enough for sets of any size.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 128
MANTISSA_BITS = 10
#: Registers in a band; two sets become candidates when a whole band agrees.
BAND_REGISTERS = 4

_VALUE_BITS = 64 - BUCKETS.bit_length() + 1
# For each bucket, all buckets in the order in which it borrows from them when it is empty.
_BORROW = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)) + 2 - 2 * np.eye(BUCKETS), axis=1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit registers for each non-empty set of distinct 64-bit hashes.

    An empty bucket takes the register of the first filled one in an order of
    its own, so small sets, too, agree in a register with the probability of
    their Jaccard similarity."""
    if not sets:
        return np.zeros((0, BUCKETS), np.uint16)
    flat = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = row * BUCKETS + (flat >> np.uint64(_VALUE_BITS)).astype(np.int64)
    value = flat & np.uint64(2**_VALUE_BITS - 1)
    least = np.full(len(sets) * BUCKETS, 2**_VALUE_BITS, np.uint64)
    np.minimum.at(least, cell, value)
    filled = (least < 2**_VALUE_BITS).reshape(-1, BUCKETS)
    # A double holds the position of the first one in its exponent and what follows in its mantissa.
    bits = (np.minimum(least, np.uint64(2**_VALUE_BITS - 1)) | np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + _VALUE_BITS) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64(2**MANTISSA_BITS - 1)
    registers = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16).reshape(-1, BUCKETS)
    gaps = np.flatnonzero(~filled.all(axis=1))
    has, own, out = filled[gaps], registers[gaps], registers.copy()
    for bucket, order in enumerate(_BORROW):
        out[gaps, bucket] = own[np.arange(len(gaps)), order[has[:, order].argmax(axis=1)]]
    return out


def bands(registers: np.ndarray) -> np.ndarray:
    """One 64-bit number for each band of each row: its registers side by side."""
    return np.ascontiguousarray(registers).view(np.uint64)


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The share of registers in which disjoint sets of ``n`` and ``m`` elements agree.

    Their least values fall into one cell of relative width 2**-MANTISSA_BITS."""
    return n * m / (n + m) ** 2.0 * 0.72 / 2**MANTISSA_BITS


def similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sets with ``n`` and ``m`` elements, row by row,
    corrected for registers that agree by chance."""
    agree, chance = (a == b).mean(axis=-1), chance_agreement(n, m)
    return np.clip((agree - chance) / (1 - chance), 0, 1)
