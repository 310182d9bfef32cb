"""Runs of words within the pieces that punctuation cuts texts into, many documents at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskframe.llm.texts import Texts, byte_set

#: Bytes that end a piece, and bytes that only part words.
BREAKS = byte_set((0x0A, 0x0D))
for _sign in b".,;:!?":
    BREAKS[_sign] = True
GAPS = byte_set((0x20, 0x20), (0x09, 0x09))


class Runs:
    """The texts with one byte after each word, so that neighbouring words are written as they stand in a phrase."""

    def __init__(self, texts: Texts):
        texts = texts.lower()
        words = texts.words(~(BREAKS | GAPS))
        size = words.end - words.start
        # Words of one piece have the same number of a piece.
        self.doc = words.doc
        breaks = np.concatenate([[0], np.cumsum(BREAKS[texts.data])])
        self.piece = breaks[words.start] + self.doc
        self.end = np.cumsum(size + 1) - 1
        self.start = self.end - size
        data = np.full(int(self.end[-1]) + 1 if len(size) else 0, 0x20, dtype=np.uint8)
        inside = np.ones(len(data), dtype=bool)
        inside[self.end] = False
        of_words = np.zeros(len(texts.data) + 1, dtype=np.int8)
        of_words[words.start] += 1
        of_words[words.end] -= 1
        data[inside] = texts.data[np.cumsum(of_words[:-1]).astype(bool)]
        self.texts = Texts(data, np.array([0, len(data)]))

    def whole(self, words: int) -> np.ndarray:
        """Places where so many words stand in one piece."""
        n = max(0, len(self.piece) - words + 1)
        return np.flatnonzero(self.piece[:n] == self.piece[words - 1 :])

    def hashes(self, at: np.ndarray, words: int) -> np.ndarray:
        return self.texts.range_hashes(self.start[at], self.end[at + words - 1])

    def phrases(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases of so many words at the given places."""
        start, size = self.start[at], self.end[at + words - 1] - self.start[at]
        offsets = np.concatenate([[0], np.cumsum(size)])
        chosen = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.texts.data[chosen]))
