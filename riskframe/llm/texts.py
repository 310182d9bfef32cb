"""Whole texts as numpy arrays: byte ranges, words and their hashes, many documents at a time.

Operators read documents through ``mapInArrow``.  An Arrow string column is already one
buffer of UTF-8 bytes with offsets, so words, lines and windows are found with array
operations over that buffer instead of one Python object per word.  Batches are cut into
slices of about a megabyte, which keeps working memory flat; a longer text is a slice of
its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

#: Base of the polynomial hash modulo 2**64 (odd, so it has an inverse).
BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of 256 entries, true for bytes inside any inclusive range."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that white space separates.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of digits, lower-case ASCII letters and everything beyond ASCII.
LETTERS_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        made = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """Byte ranges of words in document order; ``first[d]:first[d + 1]`` are those of document d."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def __len__(self) -> int:
        return len(self.start)


class Texts:
    """The texts of some documents as one byte array; NULL reads as the empty text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null("")
        width = np.int64 if pa.types.is_large_string(column.type) else np.int32
        buffers = column.buffers()
        if not len(column) or buffers[2] is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(buffers[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def words(self, inside: np.ndarray) -> Words:
        """Longest runs of bytes of the set ``inside``; none goes on into the next document."""
        member = inside[self.data]
        starts = member.copy()
        starts[1:] &= ~member[:-1]
        ends = member.copy()
        ends[:-1] &= ~member[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        head, tail = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        starts[head] = member[head]
        ends[tail] = member[tail]
        start = np.flatnonzero(starts)
        return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.offsets))

    @cached_property
    def prefix_hashes(self) -> np.ndarray:
        """``h[i]``: polynomial hash of the bytes before i."""
        powers, _ = _powers(len(self.data) + 1)
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=out[1:])
        return out

    def range_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, the same for equal bytes anywhere."""
        _, inverse = _powers(len(self.data) + 1)
        return mix((self.prefix_hashes[end] - self.prefix_hashes[start]) * inverse[start])


def window_hashes(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash for each place where ``hashes`` at all the given offsets exist, sensitive to their order."""
    n = max(0, len(hashes) - offsets[-1])
    total = np.zeros(n, dtype=np.uint64)
    for k, offset in enumerate(offsets):
        factor = np.uint64((0xD1342543DE82EF95 * (2 * k + 3) | 1) & (2**64 - 1))
        total += hashes[offset : offset + n] * factor
    return mix(total)


def whole_windows(words: Words, width: int) -> np.ndarray:
    """True at each word that starts ``width`` words of one document; as long as ``window_hashes`` is."""
    n = max(0, len(words) - width + 1)
    return words.doc[:n] == words.doc[width - 1 :]


class Lookup:
    """Places of hashes in a small sorted set."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(np.asarray(hashes, dtype=np.uint64))
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.hashes & np.uint64(0xFFFF)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash in ``self.hashes``, or -1."""
        out = np.full(len(hashes), -1)
        if len(self.hashes):
            some = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
            out[some] = np.where(self.hashes[at] == hashes[some], at, -1)
        return out


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of one text, made of digits and letters, with A-Z in lower case."""
    texts = Texts.of(pa.array([text])).lower()
    words = texts.words(LETTERS_DIGITS)
    return texts.range_hashes(words.start, words.end)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of whole documents of about ``SLICE_BYTES`` bytes of text."""
    for batch in batches:
        index = batch.schema.get_field_index(column)
        offsets, low = Texts.of(batch.column(index)).offsets, 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
            part = batch.slice(low, high - low)
            yield part, Texts.of(part.column(index))
            low = high
        # Arrow keeps freed memory for itself, and Spark keeps this process for later tasks.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    scan: Callable[[pa.RecordBatch, Texts], dict | None],
    schema: str,
    *keep: str,
) -> DataFrame:
    """Run ``scan`` over slices of ``doc_id``, ``text`` and the columns ``keep``; it returns output columns.

    ``schema`` lists the output columns as ``name type``, separated by semicolons.
    Only these columns are read, so other columns of the input, whatever their names, cost nothing.
    Documents stay in the partitions they are read in: nothing is shuffled.
    """
    chosen = docs.select(*(F.col(f"`{c}`") for c in ("doc_id", "text", *keep)))
    fields = [part.split(maxsplit=1) for part in schema.split(";")]
    names = [name for name, _ in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            columns = scan(batch, texts)
            if columns is not None:
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in (columns[n] for n in names)], names
                )

    return chosen.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in fields))
