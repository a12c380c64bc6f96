"""Token ids of whole Arrow batches of text.

A tokenizer splits text before it merges, and never across the step from a
word to the white space after it. So each text is cut there, every distinct
piece is encoded once by the tokenizer, and the ids are put together again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from blotter.llm.words import SPACE, _BYTE_VALUES, sequence_hashes, text_bytes

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
#: What an encoder remembers at most: pieces, and ids of all pieces together.
CACHED_PIECES = 1_000_000
CACHED_IDS = 8_000_000


class Encoder:
    """Encodes texts with a tokenizer file, remembering the pieces seen so far.

    Strings that the tokenizer lists as special tokens get their own ids, also
    inside a text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # sorted
        self._place = np.zeros(0, np.int32)  # the number of each key's piece
        self._ends = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = [self._ids], []
        for at in range(0, len(pieces), 20_000):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces[at:at + 20_000], add_special_tokens=False)]
            lengths += [len(x) for x in found]
            ids.append(np.fromiter((i for x in found for i in x), np.uint32, sum(lengths[at:])))
        order = np.argsort(keys)
        at = np.searchsorted(self._keys, keys[order])
        self._place = np.insert(self._place, at, order + len(self._keys))
        self._keys = np.insert(self._keys, at, keys[order])
        self._ends = np.concatenate([self._ends, np.cumsum(lengths) + self._ends[-1]])
        self._ids = np.concatenate(ids)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is, and whether it is there."""
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        return at, known

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end_id`` after each, and the offset of each text."""
        import pandas as pd

        if len(self._keys) > CACHED_PIECES or len(self._ids) > CACHED_IDS:
            self._forget()
        data, offsets = text_bytes(texts)
        start = _cuts(data, offsets)
        end = np.append(start[1:], len(data))
        codes, keys = pd.factorize(sequence_hashes(_BYTE_VALUES[data], start, end))
        new = np.flatnonzero(~self._find(keys)[1])
        if len(new):
            seen_at = np.zeros(len(keys), np.int64)
            seen_at[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            raw = data.tobytes()
            self._learn(keys[new], [raw[start[j]:end[j]].decode() for j in seen_at[new].tolist()])
        piece = self._place[self._find(keys)[0]][codes]
        length = self._ends[piece + 1] - self._ends[piece]
        # One more id after each text.
        piece_of = np.searchsorted(start, offsets)
        total = np.append(0, np.cumsum(length))
        out_offsets = total[piece_of] + np.arange(len(offsets))
        ids = np.full(out_offsets[-1], end_id, np.uint32)
        at = np.arange(total[-1])
        text_of = np.repeat(np.repeat(np.arange(len(piece_of) - 1), np.diff(piece_of)), length)
        ids[at + text_of] = self._ids[at + np.repeat(self._ends[piece] - total[:-1], length)]
        return ids, out_offsets


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of pieces: where a text starts and where white space follows a word.

    After a character that might be wide white space, nothing is cut."""
    space = SPACE[data]
    cut = space.copy()
    if len(data):
        cut[1:] &= ~space[:-1]
        cut[2:] &= data[:-2] != 0xC2
        cut[3:] &= ~np.isin(data[:-3], (0xE1, 0xE2, 0xE3))
        cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(cut)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file; one is kept at a time."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = Encoder(path)
    return _encoders[path]
