"""A compressed FM-index over short word sequences, searched for many at once.

The Burrows-Wheeler transform of all sequences is kept in a wavelet matrix of
packed bits. Backward search adds a word on the left of a pattern with two
rank queries on each level; here every query runs for an array of patterns.
"""

from __future__ import annotations

import numpy as np

#: Patterns may have up to this many words, as suffixes are sorted by so many.
MAX_PATTERN = 64
#: Three numbers of this many bits fit into one sorting key.
MAX_SYMBOLS = 2**21 - 2


class BitVector:
    """Packed bits with the number of ones before every 64th."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little").tobytes()
        self._words = np.frombuffer(packed + bytes(16 - len(packed) % 8), np.uint64)
        ones = np.bitwise_count(self._words).astype(np.int32)
        self._before = np.cumsum(ones, dtype=np.int32) - ones

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix, ordered by the first ``MAX_PATTERN`` symbols."""
    n, bits = len(text), np.int64(21)
    rank, place, step = text.astype(np.int64) + 1, np.arange(len(text)), 1
    mask = np.int64(2**21 - 1)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:]
        keys = np.sort((rank << (2 * bits)) | (after << bits) | place)
        order = keys & mask
        step *= 2
        if step >= MAX_PATTERN:
            return order
        changed = np.ones(n, np.int64)
        changed[1:] = (keys[1:] >> bits) != (keys[:-1] >> bits)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(changed)


class WordIndex:
    """Index over symbols from 1 on, with 0 between sequences."""

    def __init__(self, text: np.ndarray):
        if len(text) > MAX_SYMBOLS:
            raise ValueError("too many words for one index")
        last = text[suffix_order(text) - 1]
        counts = np.bincount(text)
        self.size, self._levels = len(text), []
        for bit in range(int(len(counts) - 1).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self._levels.append((bit, BitVector(ones), int(len(last) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        symbols = np.arange(len(counts))
        self._shift = np.cumsum(counts) - counts - self._down(symbols, np.zeros(len(counts), np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, vector, zeros in self._levels:
            ones = vector.ones(at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the patterns with ``symbol`` put before each."""
        shift = self._shift[symbol]
        return shift + self._down(symbol, low), shift + self._down(symbol, high)


def repeated_windows(index: WordIndex, text: np.ndarray, first: np.ndarray, windows: np.ndarray,
                     length: int) -> np.ndarray:
    """Mark in ``text`` where a window starts that occurs at least twice.

    Sequence i has ``windows[i]`` windows of ``length`` words from ``first[i]``
    on. The open windows of a sequence are narrowed from both ends. Searching
    back from the end of the last one finds the longest repeated stretch that
    ends there; all windows inside it are repeats. Searching back from the end
    of the first one shows where it stops being a repeat, and no window that
    holds that place and that end can be one.
    """
    found = np.zeros(len(text), bool)
    low_w, high_w = first.copy(), first + windows - 1
    from_last = True
    while len(low_w):
        end = (high_w if from_last else low_w) + length - 1
        at = end.copy()  # the pattern is text[at + 1:end + 1]
        live = np.arange(len(at))
        low, high = np.zeros(len(at), np.int64), np.full(len(at), index.size)
        while len(live):
            low, high = index.extend(text[at[live]], low, high)
            more = high - low >= 2
            live, low, high = live[more], low[more], high[more]
            at[live] -= 1
            inside = at[live] >= low_w[live]
            live, low, high = live[inside], low[inside], high[inside]
        if from_last:
            start, stop = at + 1, high_w + 1
            high_w = np.minimum(high_w - 1, at)
        else:
            start, stop = np.where(at < low_w, low_w, 1), np.where(at < low_w, low_w + 1, 0)
            low_w = np.maximum(low_w, at) + 1
        count = np.maximum(stop - start, 0)
        found[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())] = True
        open_ = low_w <= high_w
        low_w, high_w, from_last = low_w[open_], high_w[open_], not from_last
    return found
