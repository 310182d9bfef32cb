"""Remove every passage of 200 bytes that stands anywhere else in the corpus.

Suffix arrays find repeats exactly, but one over the whole corpus can't be spread over machines.
So each window of 200 bytes gets an anchor: the 48 bytes in it with the smallest hash.  Equal
windows have equal anchors, and neighbouring windows mostly share one.  Windows whose anchor
stands once can't repeat.  A run of windows that repeats as a whole is known by its hash.  Only
runs that share an anchor but differ, at the edges of repeated passages, go into suffix arrays:
all runs of an anchor into the same shard, or, if there are very many, into several shards whose
open windows are then merged by binary search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.documents import read
from riskframe.llm.membership import membership
from riskframe.llm.stages import Stages
from riskframe.llm.suffix_array import repeated_windows
from riskframe.llm.texts import Texts, map_texts

WIDTH, ANCHOR = 200, 48

#: Text of whole anchors that one suffix array holds, about.
SHARD_BYTES = 4 << 20
#: Different runs of one anchor that go into one shard; more are dealt to several shards.
SHARD_RUNS = 2_000

#: Stands between runs in a shard; never part of UTF-8.
BORDER = np.uint8(0xFF)


def runs(texts: Texts) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor: document, first and last window, hash of the anchor and of the run's bytes."""
    n = len(texts.data)
    at = np.arange(max(0, n - ANCHOR + 1))
    hashes = texts.range_hashes(at, at + ANCHOR)
    # The smallest hash of a window, leftmost if equal: its upper bits, with the place below them.
    bits = np.uint64(max(24, n.bit_length()))
    least = ((hashes >> bits) << bits) | at.astype(np.uint64)
    width, span = 1, WIDTH - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    size = np.diff(texts.offsets)
    long = size >= WIDTH
    # Windows that lie inside one document.
    valid = np.zeros(len(least) + 1, dtype=np.int64)
    np.add.at(valid, texts.offsets[:-1][long], 1)
    np.add.at(valid, texts.offsets[1:][long] - WIDTH + 1, -1)
    window = np.flatnonzero(np.cumsum(valid)[:-1])
    if not len(window):
        empty = np.zeros(0, np.int64)
        return {"doc": empty, "first": empty, "last": empty, "anchor": empty.astype(np.uint64), "run": empty.astype(np.uint64)}
    anchor = (least[window] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(window) != 1)]))
    first, last = window[opens], window[np.concatenate([opens[1:], [len(window)]]) - 1]
    return {
        "doc": np.searchsorted(texts.offsets, first, "right") - 1,
        "first": first,
        "last": last,
        "anchor": hashes[anchor[opens]],
        "run": texts.range_hashes(first, last + WIDTH),
    }


def _shards(batches):
    """Tables of whole shards, from rows sorted by anchor, part and run; a run that was sent twice is taken once."""
    held, size, before = [], 0, None
    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in ("anchor", "part", "run")])
        new = np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)])
        new[0] = before is None or bool((key[:, 0] != before).any())
        opens = np.concatenate([[True], (key[:2, 1:] != key[:2, :-1]).any(axis=0)])
        opens[0] = before is None or bool((key[:2, 0] != before[:2]).any())
        before = key[:, -1]
        cuts = [0, *(np.flatnonzero(opens[1:]) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if opens[low] and size > SHARD_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            part = batch.slice(low, high - low).filter(pa.array(new[low:high]))
            if len(part):
                held.append(part)
                size += part.column("bytes").nbytes
    if held:
        yield pa.Table.from_batches(held)


def _ranges(flags: np.ndarray) -> list[dict[str, int]]:
    """First and last place of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True)]


RANGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
KEYS = pa.list_(pa.struct([("at", pa.int64()), ("key", pa.int64())]))


def _search_shards(batches):
    """Each run's windows that repeat in its shard; if its anchor has more shards, also a key for each different window."""
    for table in _shards(batches):
        parts = [np.frombuffer(b, np.uint8) for b in table.column("bytes").to_pylist()]
        ends = np.cumsum([len(p) + 1 for p in parts])
        data = np.concatenate([x for p in parts for x in (p, [BORDER])]).astype(np.uint8)
        repeated = repeated_windows(data, WIDTH)
        starts = [(int(end) - len(p) - 1, len(p) - WIDTH + 1) for end, p in zip(ends, parts, strict=True)]
        keys: list[list[dict[str, int]]] = [[] for _ in parts]
        split = np.flatnonzero(table.column("parts").to_numpy() > 1)
        if len(split):
            window = np.concatenate([np.arange(*(starts[k][0], sum(starts[k]))) for k in split])
            owner = np.repeat(split, [starts[k][1] for k in split])
            key, once = np.unique(Texts(data, np.array([0, len(data)])).range_hashes(window, window + WIDTH), return_index=True)
            for value, k, at in zip(key.view(np.int64).tolist(), owner[once].tolist(), window[once].tolist(), strict=True):
                keys[k].append({"at": at - starts[k][0], "key": value})
        found = [_ranges(repeated[start : start + n]) for start, n in starts]
        columns = [table.column("anchor"), table.column("run"), pa.array(found, RANGES), pa.array(keys, KEYS)]
        yield from pa.table(columns, names=["anchor", "run", "found", "keys"]).to_batches()


def _merge_shards(batches):
    """Windows whose key came from more than one shard, by binary search among all keys of the partition."""
    held = [batch for batch in batches if len(batch)]
    if held:
        table = pa.Table.from_batches(held)
        keys = table.column("key").to_numpy()
        merged = np.sort(keys)
        several = np.searchsorted(merged, keys, "right") - np.searchsorted(merged, keys, "left") > 1
        yield from table.select(["anchor", "run", "at"]).filter(pa.array(several)).to_batches()


def find_repeated_spans(docs: DataFrame, stages: Stages, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """(doc_id, windows) for the documents of ``docs`` (doc_id, text) that share 200 bytes with any place of the corpus.

    ``windows`` lists ranges (first, last) of bytes where such a string starts; they may touch and overlap.
    Texts are their UTF-8 bytes; a string never goes on into another document, but may repeat within one.
    NULL, empty and shorter texts have none.  A repeated row counts as one more document.
    """

    def anchors(batch, texts):
        return {"anchor": runs(texts)["anchor"].view(np.int64)}

    several = map_texts(docs, anchors, "anchor long").groupBy("anchor").count().filter("count > 1")
    repeated_anchor = membership(several, "anchor")

    def candidates(batch, texts):
        found = runs(texts)
        keep = repeated_anchor(found["anchor"])
        doc, first = found["doc"][keep], found["first"][keep]
        return {
            "doc_id": batch.column("doc_id").take(pa.array(doc)),
            "first": first - texts.offsets[doc],
            "last": found["last"][keep] - texts.offsets[doc],
            "anchor": found["anchor"][keep].view(np.int64),
            "run": found["run"][keep].view(np.int64),
        }

    places = stages.write("places", map_texts(docs, candidates, "doc_id long; first long; last long; anchor long; run long"))
    different = stages.write("different", places.groupBy("anchor", "run").agg(F.count("*").alias("n")))
    mixed = stages.write(
        "mixed",
        different.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor", F.ceil(F.col("n") / shard_runs).alias("parts")),
    )
    mixed_anchor = membership(mixed, "anchor")

    def run_bytes(batch, texts):
        found = runs(texts)
        keep = np.flatnonzero(mixed_anchor(found["anchor"]))
        _, once = np.unique(found["run"][keep], return_index=True)
        keep = keep[once]
        ranges = zip(found["first"][keep].tolist(), (found["last"][keep] + WIDTH).tolist(), strict=True)
        return {
            "anchor": found["anchor"][keep].view(np.int64),
            "run": found["run"][keep].view(np.int64),
            "bytes": pa.array([texts.data[a:b].tobytes() for a, b in ranges], pa.binary()),
        }

    shards = (
        map_texts(docs, run_bytes, "anchor long; run long; bytes binary")
        .join(mixed, "anchor")
        .select("anchor", F.pmod("run", "parts").alias("part"), "parts", "run", "bytes")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "run")
        .mapInArrow(
            _search_shards,
            "anchor long, run long, found array<struct<first:long,last:long>>, keys array<struct<at:long,key:long>>",
        )
    )
    searched = stages.write("searched", shards)
    across = (
        searched.select("anchor", "run", F.explode("keys").alias("k"))
        .select("anchor", "run", "k.at", "k.key")
        .repartition("key")
        .mapInArrow(_merge_shards, "anchor long, run long, at long")
        .select("anchor", "run", F.col("at").alias("from"), F.col("at").alias("to"))
    )
    within = searched.select("anchor", "run", F.explode("found").alias("w")).select(
        "anchor", "run", F.col("w.first").alias("from"), F.col("w.last").alias("to")
    )
    whole = places.join(different.filter("n > 1").select("anchor", "run"), ["anchor", "run"]).select("doc_id", "first", "last")
    edges = places.join(within.unionByName(across), ["anchor", "run"]).select(
        "doc_id", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last")
    )
    return whole.unionByName(edges).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("windows"))


def covered(windows: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Maximal runs (start, end) of the bytes that the windows cover."""
    spans: list[list[int]] = []
    for first, last in sorted((w["first"], w["last"]) for w in windows):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + WIDTH)
        else:
            spans.append([first, last + WIDTH])
    return [(start, end) for start, end in spans]


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): n_bytes, the spans (start, end) removed, and a digest of the rest.

    Every byte covered by a repeated string of 200 bytes goes, in all places where the string stands.
    Documents without one are not shuffled.
    """
    stages = Stages(docs.sparkSession, "repeated-spans")
    found = stages.write("windows", find_repeated_spans(docs, stages))
    stages.remove("places", "different", "mixed", "searched")
    touched = membership(found, "doc_id")
    schema = "doc_id long, n_bytes long, removed array<struct<first:long,last:long>>, kept_sha256 string"

    def rows(batch: pa.RecordBatch, windows: list) -> pa.RecordBatch:
        size, removed, digests = [], [], []
        for text, own in zip(batch.column("text").to_pylist(), windows, strict=True):
            data, at, digest = (text or "").encode(), 0, hashlib.sha256()
            spans = covered(own or [])
            for start, end in spans:
                digest.update(data[at:start])
                at = end
            digest.update(data[at:])
            size.append(len(data))
            removed.append([{"first": start, "last": end - 1} for start, end in spans])
            digests.append(digest.hexdigest())
        columns = [batch.column("doc_id"), pa.array(size), pa.array(removed, RANGES), pa.array(digests)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept_sha256"])

    def split(wanted: bool):
        def run(batches):
            for batch in batches:
                part = batch.filter(pa.array(touched(batch.column("doc_id").to_numpy()) == wanted))
                yield part if wanted else rows(part, [None] * len(part))

        return run

    def cut(batches):
        for batch in batches:
            yield rows(batch, batch.column("windows").to_pylist())

    chosen = docs.select("doc_id", "text")
    untouched = chosen.mapInArrow(split(False), schema)
    with_windows = chosen.mapInArrow(split(True), "doc_id long, text string").join(found, "doc_id", "left")
    return untouched.unionByName(with_windows.mapInArrow(cut, schema))


def repeated_span_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of the bytes left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"] + 1)
    return remove_repeated_spans(read(spark, tables, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )
