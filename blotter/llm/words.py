"""Words of whole Arrow batches of text, found and hashed with numpy.

Texts are read as UTF-8 bytes. Space and the ASCII controls tab to carriage
return separate words; every other byte belongs to one. Hashes are 64 bits
wide, so equal hashes are taken as equal words or word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 4 << 20
# Hashing takes some 40 bytes of memory for each byte of text.
HASHED_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
LOWER = np.arange(256)
LOWER[65:91] += 32
_POWERS_STEP = (1 << 20) + 1
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of several texts: where each starts and ends in ``data``, and
    ``first[i]:first[i + 1]`` as the words of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the offset of each; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``column``; one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each run of equal numbers in ``column``, however many batches it spans."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        value = batch[column].to_numpy()
        first = np.flatnonzero(np.append(len(value) > 0, value[1:] != value[:-1])).tolist()
        for start, stop in zip(first, [*first[1:], len(value)]):
            if held and held[-1][column][0].as_py() != value[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def split_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """Find the words of every text."""
    data, offsets = text_bytes(texts)
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edges = offsets[:-1][filled]
    starts[edges] = inside[edges]
    edges = offsets[1:][filled] - 1
    ends[edges] = inside[edges]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def sequence_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start[i]:end[i]]`` for every i, in linear time."""
    if len(_powers[0]) <= len(values):
        n = (len(values) // _POWERS_STEP + 1) * _POWERS_STEP
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 2**64))):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            _powers[k] = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][:len(values)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[end] - sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A hash of each word; ``lower`` takes A-Z as a-z. Words are hashed in parts, which bounds memory."""
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    hashes, at = np.empty(len(words.start), np.uint64), 0
    while at < len(hashes):
        begin = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, begin + HASHED_BYTES, "right")))
        data = words.data[begin:words.end[to - 1]]
        hashes[at:to] = sequence_hashes(values[data], words.start[at:to] - begin, words.end[at:to] - begin)
        at = to
    return hashes


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` consecutive words of one text start."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return np.repeat(first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``length`` values from each position on;
    positions too close to the end cover what is there."""
    out, covered = values.copy(), 1
    while covered < length:
        step = min(covered, length - covered)
        out[:len(out) - step] = pick(out[:len(out) - step], out[step:])
        covered += step
    return out
