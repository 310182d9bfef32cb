"""A filter of fixed size that lets through the numbers of a column, to thin out rows before a join.

The join stays right whatever the filter lets through: a full filter only costs time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import mix

#: The filter has 2**24 bits, 2 MB, for any number of rows.
SLOT_BITS = 24
BLOCKS = 1 << (SLOT_BITS - 6)


def _slots(numbers: np.ndarray) -> list[np.ndarray]:
    """The two bits that stand for each number."""
    h = mix(numbers.astype(np.uint64))
    return [(h >> np.uint64(shift)) & np.uint64((1 << SLOT_BITS) - 1) for shift in (0, SLOT_BITS)]


def _bits(slot: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (slot & np.uint64(63))


def membership(rows: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A test for arrays of 64-bit numbers: true for all in ``column`` (long) and, by chance, for some others.

    Each partition sends its blocks of 64 bits to Spark's aggregation, so the driver gets 2**18 numbers at most.
    """

    def blocks(batches):
        bits = np.zeros(BLOCKS, dtype=np.uint64)
        for batch in batches:
            for slot in _slots(batch.column(0).drop_null().to_numpy(zero_copy_only=False)):
                np.bitwise_or.at(bits, (slot >> np.uint64(6)).astype(np.int64), _bits(slot))
        used = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used].view(np.int64))], ["block", "bits"])

    sent = rows.select(column).mapInArrow(blocks, "block long, bits long")
    joined = sent.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(BLOCKS, dtype=np.int64)
    table[joined["block"].to_numpy(np.int64)] = joined["bits"].to_numpy(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def test(numbers: np.ndarray) -> np.ndarray:
        found = np.ones(len(numbers), dtype=bool)
        for slot in _slots(numbers):
            found &= (shared.value[(slot >> np.uint64(6)).astype(np.int64)] & _bits(slot)) != 0
        return found

    return test


def possibly(column: str, test: Callable[[np.ndarray], np.ndarray]) -> Column:
    """``test`` of a column of longs as a condition; NULL fails it.  Python gets this column only, never whole rows."""

    @F.arrow_udf("boolean")
    def tested(numbers: pa.Array) -> pa.Array:
        found = test(numbers.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(found & numbers.is_valid().to_numpy(zero_copy_only=False))

    return tested(F.col(f"`{column}`").cast("long"))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` stands in ``ids`` (doc_id); all columns stay.

    Only rows that may be among them are shuffled for the join.  A NULL doc_id stays.
    """
    doubtful = possibly("doc_id", membership(ids, "doc_id"))
    rest = docs.filter(doubtful).join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    return docs.filter(~doubtful).unionByName(rest)


#: A large filter is built in segments of 2**20 bits and has 2**29 bits, 64 MB, at most.
SEGMENT_BITS, MOST_BITS = 20, 29


def large_filter_bits(rows: int) -> int:
    """Size of a filter with 32 to 64 bits for each row, as a power of two, as far as the bound allows."""
    return min(MOST_BITS, max(SEGMENT_BITS, rows.bit_length() + 5))


def large_membership(rows: DataFrame, column: str, slot_bits: int) -> Callable[[np.ndarray], np.ndarray]:
    """Like ``membership`` for many rows, where ``column`` holds hashes (long) whose bits are spread evenly.

    The numbers are dealt out by segment, so each segment is built in one task; the driver gets the filter once.
    """
    above, low = 64 - slot_bits + SEGMENT_BITS, SEGMENT_BITS
    inside, segment_bytes = np.uint64((1 << low) - 1), 1 << low - 3

    def places(numbers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Segment of each number, and the two bits in it."""
        h = numbers.view(np.uint64)
        segment = h >> np.uint64(above) if above < 64 else np.zeros(len(h), dtype=np.uint64)
        return segment, [h & inside, (h >> np.uint64(low)) & inside]

    def build(batches):
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            segment, slots = places(batch.column(0).to_numpy())
            for own in np.unique(segment).tolist():
                bits = segments.setdefault(own, np.zeros(segment_bytes, dtype=np.uint8))
                for slot in slots:
                    chosen = slot[segment == own]
                    np.bitwise_or.at(bits, (chosen >> np.uint64(3)).astype(np.int64), np.uint8(1) << (chosen & np.uint64(7)).astype(np.uint8))
        content = [pa.array(list(segments), pa.int64()), pa.array([bits.tobytes() for bits in segments.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(content, ["segment", "bits"])

    dealt = rows.select(F.col(column).alias("number")).filter("number IS NOT NULL")
    if above < 64:
        dealt = dealt.repartition(F.shiftrightunsigned("number", above))
    table = np.zeros((1 << slot_bits - low, segment_bytes), dtype=np.uint8)
    for row in dealt.mapInArrow(build, "segment long, bits binary").toLocalIterator():
        table[row["segment"]] |= np.frombuffer(row["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def test(numbers: np.ndarray) -> np.ndarray:
        segment, slots = places(numbers)
        found = np.ones(len(numbers), dtype=bool)
        for slot in slots:
            at = ((segment << np.uint64(low)) | slot).astype(np.int64)
            found &= (shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found

    return test
