"""Group documents whose sets of word shingles are nearly the same.

Each set is sketched once by HyperMinHash: its hashes are dealt to buckets, and of the smallest
hash in each bucket the number of leading zeros and some bits after them are kept.  Documents
that agree on all registers of a band are candidates.  The smallest document of each band is its
hub: all others are compared with it, first by their sketches and then by their full sets.  That
joins most groups at a cost that grows with their size only.  Where a hub's candidates still fall
apart, they are compared with each other in blocks of bounded size, and only links that join two
groups leave the block.  So no link between groups is lost, and pairs are never listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import components
from riskframe.llm.documents import read
from riskframe.llm.membership import membership, possibly, without
from riskframe.llm.stages import Stages
from riskframe.llm.texts import NON_SPACE, Texts, map_texts, mix, slices, whole_windows, window_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: 32 bands of 4 registers: a pair of similarity 0.75 shares no band once in 190,000 times, a closer one less often.
BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
BUCKET_BITS = REGISTERS.bit_length() - 1

#: Bits of a shingle's hash; those above them hold the document's number in its slice.
HASH_BITS = 44
MANTISSA_BITS = 10

#: Pairs that the sketches estimate below this are not compared in full; over five standard deviations under 0.75.
MIN_ESTIMATE = 0.5

#: Documents in a block; twice as many are compared with each other at a time.
BLOCK = 1000

#: Where an empty bucket looks for a register: at odd steps, so it passes every bucket.
STEPS = np.random.default_rng(7).integers(0, REGISTERS // 2, REGISTERS) * 2 + 1


def shingle_sets(texts: Texts) -> np.ndarray:
    """Sorted distinct numbers ``document << 44 | hash`` of the shingles of each text.

    A text of fewer words than a shingle has one shingle of all of them; one without words has none.
    """
    lower = texts.lower()
    words = lower.words(NON_SPACE)
    hashes = lower.range_hashes(words.start, words.end)
    at = np.flatnonzero(whole_windows(words, SHINGLE_WORDS))
    doc, shingle = [words.doc[at]], [window_hashes(hashes, tuple(range(SHINGLE_WORDS)))[at]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == size)
        if len(short):
            doc.append(short)
            shingle.append(window_hashes(hashes, tuple(range(size)))[words.first[short]])
    key = (np.concatenate(doc).astype(np.uint64) << np.uint64(HASH_BITS)) | (np.concatenate(shingle) >> np.uint64(64 - HASH_BITS))
    return np.unique(key)


def sketch(sets: np.ndarray, n: int) -> np.ndarray:
    """Registers of ``n`` sets, a row each; empty buckets take the register of another bucket, the same for equal sets."""
    rest_bits = HASH_BITS - BUCKET_BITS
    cell = (sets >> np.uint64(rest_bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    smallest = (sets[first] & np.uint64((1 << rest_bits) - 1)).astype(np.float64)
    # The exponent of a float counts leading zeros; the mantissa starts with the bits after them.
    registers = np.zeros(n * REGISTERS, dtype=np.uint16)
    registers[cell[first]] = ((smallest.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) & np.uint64(0xFFFF)).astype(np.uint16)
    filled = np.zeros(n * REGISTERS, dtype=bool)
    filled[cell[first]] = True
    registers, filled = registers.reshape(n, REGISTERS), filled.reshape(n, REGISTERS)
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    turn = 1
    while len(row):
        source = (column + turn * STEPS[column]) % REGISTERS
        found = filled[row, source]
        registers[row[found], column[found]] = registers[row[found], source[found]]
        row, column, turn = row[~found], column[~found], turn + 1
    return registers


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two sums that name the set (NULL if empty), and its registers."""

    def scan(batch, texts):
        n, sets = len(texts), shingle_sets(texts)
        first = np.searchsorted(sets >> np.uint64(HASH_BITS), np.arange(n + 1, dtype=np.uint64))
        hashes = sets & np.uint64((1 << HASH_BITS) - 1)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
        none = np.diff(first) == 0
        set_a, set_b = (pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64), mask=none) for s in sums)
        registers = [row.tobytes() for row in sketch(sets, n)]
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": np.diff(first),
            "set_a": set_a,
            "set_b": set_b,
            "registers": pa.array(registers, pa.binary(), mask=none),
        }

    return map_texts(docs, scan, "doc_id long; n_shingles long; set_a long; set_b long; registers binary")


def estimate(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Similarity of the sets behind two columns of registers, corrected for registers that are equal by chance."""
    equal = np.mean(
        np.frombuffer(b"".join(a.to_pylist()), np.uint16).reshape(-1, REGISTERS)
        == np.frombuffer(b"".join(b.to_pylist()), np.uint16).reshape(-1, REGISTERS),
        axis=1,
    )
    # Smallest hashes of two sets have the same number of leading zeros a third of the time.
    chance = 2.0**-MANTISSA_BITS / 3
    return (equal - chance) / (1 - chance)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches are similar enough."""

    def run(batches):
        for batch in batches:
            if len(batch):
                keep = estimate(batch.column("registers_a"), batch.column("registers_b")) >= MIN_ESTIMATE
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("rep").alias(side), F.col("registers").alias(f"registers_{side}")), side)
    return pairs.select("a", "b", "registers_a", "registers_b").mapInArrow(run, "a long, b long")


def _texts(docs: DataFrame, ids: DataFrame, stages: Stages) -> DataFrame:
    """doc_id and text of the documents whose id stands in ``ids`` (doc_id), and of a few others.

    They are written, so that what compares them doesn't run beside this filter with Python workers of its own.
    """
    return stages.write("texts", docs.select("doc_id", "text").filter(possibly("doc_id", membership(ids, "doc_id"))))


def _linked(pairs: DataFrame, docs: DataFrame, min_percent: int, stages: Stages) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), stages)

    def run(batches):
        for part, texts_a in slices(batches, "text_a"):
            a, b = shingle_sets(texts_a), shingle_sets(Texts.of(part.column("text_b")))
            both = np.sort(np.concatenate([a, b]))
            common, all_ = (
                np.bincount((s >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(part))
                for s in (both[1:][both[1:] == both[:-1]], both)
            )
            keep = (common > 0) & (100 * common >= min_percent * (all_ - common))
            yield part.select(["a", "b"]).filter(pa.array(keep))

    for side in "ba":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _blocks(members: DataFrame) -> DataFrame:
    """(hub, cell, rep, root) for the hubs whose members have different roots.

    Members are dealt to blocks of about ``BLOCK``; a cell holds two blocks, so any two members meet in one.
    """
    size = F.count("*")
    hubs = members.groupBy("hub").agg(F.ceil(size / BLOCK).alias("blocks"), F.min("root").alias("low"), F.max("root").alias("high"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != block)
    cells = F.transform(others, lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    cells = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(cells)
    apart = hubs.filter("low < high").select("hub", "blocks")
    return members.join(apart, "hub").select("hub", F.explode(cells).alias("cell"), "rep", "root")


def common_shingles(sets: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` sets: how many shingles each two of them share, as a matrix."""
    hashes, doc = sets & np.uint64((1 << HASH_BITS) - 1), (sets >> np.uint64(HASH_BITS)).astype(np.int64)
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    several = times > 1
    number = np.cumsum(several) - 1
    keep = several[column]
    doc, column = doc[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    for low in range(0, int(several.sum()), 1024):
        own = slice(*np.searchsorted(column, [low, low + 1024]))
        has = np.zeros((n, 1024), dtype=np.float32)
        has[doc[own], column[own] - low] = 1
        common += has @ has.T
    return common


def _links_in_blocks(cells: DataFrame, docs: DataFrame, min_percent: int, stages: Stages) -> DataFrame:
    """Links (a, b) between members of a cell that join different roots, no more than it takes to join them."""

    def run(table: pa.Table) -> pa.Table:
        n, ids, root = len(table), table.column("rep").to_pylist(), table.column("root").to_pylist()
        sets = shingle_sets(Texts.of(table.column("text")))
        size = np.bincount((sets >> np.uint64(HASH_BITS)).astype(np.int64), minlength=n)
        common = common_shingles(sets, n)
        linked = 100 * common >= min_percent * (size[:, None] + size[None, :] - common)
        number = np.unique(root, return_inverse=True)[1]
        linked &= number[:, None] < number[None, :]
        groups, links = list(range(n)), []

        def top(k: int) -> int:
            while groups[k] != k:
                groups[k] = k = groups[groups[k]]
            return k

        for i, j in zip(*(x.tolist() for x in np.nonzero(linked)), strict=True):
            a, b = top(int(number[i])), top(int(number[j]))
            if a != b:
                groups[a] = b
                links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    texts = _texts(docs, cells.select(F.col("rep").alias("doc_id")), stages).withColumnRenamed("doc_id", "rep")
    return cells.join(texts, "rep").groupBy("hub", "cell").applyInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Shingles are five words in a row (runs of anything but ASCII white space, A-Z in lower case).  Documents
    are linked if their sets share at least ``min_percent`` of their union; ``component_id`` is the smallest
    doc_id reachable over links, and only that document is ``kept``.  NULL and empty texts are linked with
    nothing.  An id that is repeated with the same text counts as a copy of itself.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    sketches = stages.write("sketches", sketch_documents(docs))
    # Equal sets are one set from here on, whatever their number.
    sets = stages.write(
        "sets",
        sketches.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.min("registers").alias("registers")),
    )
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(F.substring(F.col("registers"), k * (2 * BAND_REGISTERS) + 1, F.lit(2 * BAND_REGISTERS)), k),
    )
    banded = sets.select("rep", F.explode(band).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    waiting = stages.write("waiting", banded.join(shared, "band").select("band", "rep"))

    hubs = waiting.groupBy("band").agg(F.min("rep").alias("hub"))
    members = stages.write("members", waiting.join(hubs, "band").select("hub", "rep").distinct())
    pairs = members.filter("rep <> hub").select(F.col("hub").alias("a"), F.col("rep").alias("b"))
    links = stages.write("links", _linked(stages.write("likely", _likely(pairs, sets)), docs, min_percent, stages))
    roots = components(links, stages).withColumnRenamed("node", "rep")
    rooted = members.join(roots, "rep", "left").select("hub", "rep", F.coalesce("root", "rep").alias("root"))
    apart = stages.write("apart", _blocks(stages.write("rooted", rooted)))
    links = stages.write("links", links.unionByName(_links_in_blocks(apart, docs, min_percent, stages)))
    roots = components(links, stages).withColumnRenamed("node", "rep")
    grouped = sketches.join(sets.select("set_a", "set_b", "rep"), ["set_a", "set_b"], "left").join(roots, "rep", "left")
    stages.remove("waiting", "members", "likely", "texts", "links", "rooted", "apart")
    component = F.coalesce("root", "rep", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id; all columns stay."""
    return without(docs, group_near_duplicates(docs, min_percent).filter("NOT kept").select("doc_id"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Size of the shingle set and group of every document."""
    return group_near_duplicates(read(spark, tables, "documents"))
