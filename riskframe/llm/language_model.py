"""Score texts by how probable they are: by word counts, and by a Pitman-Yor model of their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import pitman_yor
from riskframe.llm.documents import fold, read
from riskframe.llm.pitman_yor import ORDER, ByteModel, shorten
from riskframe.llm.stages import Stages
from riskframe.llm.texts import BASE, NON_SPACE, Lookup, Texts, map_texts, slices

#: Contexts of this many bytes and more are seated in tasks, dealt out by their last bytes.  Shorter ones have at most
#: 2**24 keys for any corpus, and far fewer in real text.
SPLIT = 3
#: Keys that a task seats at a time, if the contexts that belong together are not more.
KEYS_AT_ONCE = 1 << 17
#: Different keys that a task counts in memory before it passes their counts on.
COUNTED_AT_ONCE = 1 << 20
#: Chances of keys of this share or more, five million at most, are sent to all executors; the others' are joined.
MIN_KEY_SHARE = 2e-7
#: Words of this share or more, a million at most, are sent to all executors; the others' counts are joined.
MIN_WORD_SHARE = 1e-6

END = 0x00
#: What the byte model reads for each byte of a text.
READ_AS = bytes(byte if NON_SPACE[byte] else 0x20 for byte in bytes(range(256)).lower())


def _keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, and one end for each, with the ``ORDER`` bytes before it; and where each text begins.

    A-Z are in lower case, white space reads as a space, and spaces stand before every text.
    """
    n, room = len(texts), ORDER + 1
    data = np.full(len(texts.data) + n * room, 0x20, dtype=np.uint8)
    ends = texts.offsets[1:] + np.arange(n) * room + ORDER
    own = np.ones(len(data), dtype=bool)
    own[ends] = False
    for k in range(ORDER):
        own[texts.offsets[:-1] + np.arange(n) * room + k] = False
    data[own] = np.frombuffer(texts.data.tobytes().translate(READ_AS), np.uint8)
    data[ends] = END
    pairs = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
    key = np.zeros(max(0, len(data) - ORDER), dtype=np.uint64)
    for k in range(0, room, 2):
        key = (key << np.uint64(16)) | pairs[k : k + len(key)]
    inside = np.ones(len(key), dtype=bool)
    for k in range(1, room):
        across = texts.offsets[1:] + np.arange(n) * room + k
        inside[across[across < len(key)]] = False
    return key[inside], texts.offsets + np.arange(n + 1)


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every different key once, with the sum of its counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(count, first)


def count_keys(texts: DataFrame, find: Callable[[Texts], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Every key that ``find`` sees in the texts, and how often (n) it is in those with ``learned``.

    ``find`` returns the keys of some texts and how many each text has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size = [], [], 0
        for batch, part in slices(batches):
            found, sizes = find(part)
            learned = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), sizes)
            for some, weight in ((found[learned], 1), (found[~learned], 0)):
                key, times = np.unique(some, return_counts=True)
                keys.append(key)
                counts.append(times * weight)
                size += len(key)
            if size >= COUNTED_AT_ONCE:
                key, count = _add_up(keys, counts)
                keys, counts, size = [key], [count], len(key)
                if 2 * size >= COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"key": key.astype(np.int64), "n": count})
                    keys, counts, size = [], [], 0
        if size:
            key, count = _add_up(keys, counts)
            yield pa.RecordBatch.from_pydict({"key": key.astype(np.int64), "n": count})

    counted = texts.select("text", "learned").mapInArrow(run, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"))


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and their counts, cut only between different ends of contexts, by which the rows are sorted."""
    keys, counts, size, enough = [], [], 0, KEYS_AT_ONCE
    for batch in batches:
        keys.append(batch.column(0).to_numpy().astype(np.uint64))
        counts.append(batch.column(1).to_numpy())
        size += len(batch)
        if size >= enough:
            key, count = np.concatenate(keys), np.concatenate(counts)
            ends = shorten(key >> np.uint64(8), SPLIT - 1)
            cut = int(np.searchsorted(ends, ends[-1]))
            if cut:
                yield key[:cut], count[:cut]
            keys, counts, size = [key[cut:]], [count[cut:]], size - cut
            enough = max(KEYS_AT_ONCE, 2 * size)
    if size:
        yield np.concatenate(keys), np.concatenate(counts)


def byte_chances(texts: DataFrame, stages: Stages) -> DataFrame:
    """Every byte of ``texts`` with the bytes before it (key), its count in those learned (n) and its chance.

    All texts with ``learned`` are learned.  The driver only gets keys of contexts shorter than ``SPLIT``.
    """

    def find(part: Texts) -> tuple[np.ndarray, np.ndarray]:
        keys, first = _keys(part)
        return keys, np.diff(first)

    keys = stages.write("keys", count_keys(texts, find))
    ends = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * SPLIT)) - 1))
    dealt = keys.repartition(ends).sortWithinPartitions(ends, "key")

    def shorter(customers: DataFrame) -> ByteModel:
        rows = customers.toPandas().sort_values("key")
        return pitman_yor.fit(rows["key"].to_numpy(np.uint64), rows["n"].to_numpy(np.int64), range(SPLIT))[0]

    def longer(model: ByteModel, samples: int):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches):
            for key, n in _together(batches):
                order = np.argsort(key)
                key, n = key[order], n[order]
                seen, lengths = n > 0, range(SPLIT, ORDER + 1)
                fitted, short, tables = pitman_yor.fit(key[seen], n[seen], lengths, shared.value.probabilities, samples)
                if samples:
                    columns = {"key": key.astype(np.int64), "n": n, "chance": fitted.probabilities(key)}
                else:
                    columns = {"key": shorten(short, SPLIT - 1).astype(np.int64), "n": tables}
                yield pa.RecordBatch.from_pydict(columns)

        return run

    def mask(length: int):
        return F.col("key").bitwiseAND(F.lit((1 << (8 * (length + 1))) - 1)).alias("key")

    first = keys.filter("n > 0").select(mask(SPLIT)).distinct().groupBy(mask(SPLIT - 1)).agg(F.count("*").alias("n"))
    tables = dealt.mapInArrow(longer(shorter(first), 0), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    chances = dealt.mapInArrow(longer(shorter(tables), pitman_yor.SAMPLES), "key long, n long, chance double")
    written = stages.write("chances", chances)
    stages.remove("keys")
    return written


class Frequent:
    """Logarithms of the chances of frequent keys, each at a slot that its hash gives, for a quick look.

    A key whose slots are taken by more frequent ones is not found.
    """

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        """``keys``: the most frequent first."""
        self.tables, self.bits = [], min(21, len(keys).bit_length())
        for probe in range(2):
            known, values = np.zeros(1 << self.bits, dtype=np.uint64), np.full(1 << self.bits, np.nan)
            slot, one = np.unique(self._slot(keys, probe), return_index=True)
            known[slot], values[slot] = keys[one], logs[one]
            self.tables.append((known, values))
            keys, logs = np.delete(keys, one), np.delete(logs, one)

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        shift = 64 - self.bits * (probe + 1)
        return ((keys * np.uint64(BASE)) >> np.uint64(min(63, shift))).astype(np.int64) & ((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The logarithm for each key, NaN for those not found."""
        found, rest = np.empty(0), None
        for probe, (known, values) in enumerate(self.tables):
            some = keys if rest is None else keys[rest]
            slot = self._slot(some, probe)
            logs = np.where(known[slot] == some, values[slot], np.nan)
            if rest is None:
                found = logs
            else:
                found[rest] = logs
            rest = np.flatnonzero(np.isnan(found))
        return found


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = texts.lower()
    words = lower.words(NON_SPACE)
    return lower.range_hashes(words.start, words.end), words.doc, words.counts


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text), scored by what ``training`` (doc_id, text) holds.

    Tokens are words (runs of anything but ASCII white space, A-Z in lower case) and one end per text, so a
    NULL or empty text has one token.  Returns n_tokens; n_known (those seen in training); train_tokens;
    base_score: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) with c a token's count, N all and V different
    training tokens; score: log10 of the byte model's probability of the text; perplexity of it per token.
    Without training texts no token is known and all bytes are equally likely.  doc_id must be unique.
    """

    def marked(rows: DataFrame, scored: bool) -> DataFrame:
        return rows.select("doc_id", "text", F.lit(scored).alias("scored"), F.lit(not scored).alias("learned"))

    return score_marked_texts(marked(docs, True).unionByName(marked(training, False)))


def score_marked_texts(texts: DataFrame) -> DataFrame:
    """What ``score_texts`` returns, for texts (doc_id, text) with ``scored``, learned from those with ``learned``.

    A text with both marks is read once where two tables would have it read twice.
    """
    texts = texts.withColumn("learned", F.coalesce("learned", F.lit(False)))
    docs, training = texts.filter("scored"), texts.filter("learned")
    stages = Stages(texts.sparkSession, "language-model")
    chances = byte_chances(texts, stages)
    n_bytes = chances.agg(F.sum("n")).first()[0] or 0
    top = chances.filter(F.col("n") >= max(1, MIN_KEY_SHARE * n_bytes)).toPandas().sort_values(["n", "key"], ascending=False)
    frequent = Frequent(top["key"].to_numpy(np.uint64), np.log10(top["chance"].to_numpy()))

    def find(part: Texts) -> tuple[np.ndarray, np.ndarray]:
        words, _, sizes = _words(part)
        return words, sizes

    counts = stages.write("counts", count_keys(training, find).withColumnRenamed("key", "word"))
    totals, ends = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first(), training.count()
    n, v = (totals["n"] or 0) + ends, totals["v"] + (ends > 0)
    common = counts.filter(F.col("n") >= MIN_WORD_SHARE * n).toPandas().sort_values("word")
    lookup = Lookup(common["word"].to_numpy().astype(np.uint64))
    times = np.zeros(len(lookup.hashes))
    times[lookup.find(common["word"].to_numpy().astype(np.uint64))] = common["n"]
    shared = docs.sparkSession.sparkContext.broadcast((frequent, lookup, np.log10(times + 0.5)))

    def local(batch, texts):
        frequent, lookup, logs = shared.value
        words, doc, sizes = _words(texts)
        at = lookup.find(words)
        known = at >= 0
        keys, first = _keys(texts)
        total = np.concatenate([[0], np.cumsum(np.nan_to_num(frequent.find(keys)))])
        return {
            "doc_id": batch.column("doc_id"),
            "n_tokens": sizes + 1,
            "n_common": np.bincount(doc[known], minlength=len(texts)),
            "common_logs": np.bincount(doc[known], logs[at[known]], len(texts)).astype(float),
            "frequent_logs": total[first[1:]] - total[first[:-1]],
        }

    def rare(batch, texts):
        _, lookup, _ = shared.value
        words, doc, _ = _words(texts)
        other = lookup.find(words) < 0
        return {"doc_id": batch.column("doc_id").take(pa.array(doc[other])), "word": words[other].astype(np.int64)}

    def rare_bytes(batch, texts):
        keys, first = _keys(texts)
        other = np.isnan(shared.value[0].find(keys))
        different, index = np.unique(keys[other], return_inverse=True)
        doc = np.repeat(np.arange(len(texts)), np.diff(first))[other]
        pairs, times = np.unique(doc << 32 | index, return_counts=True)
        return {
            "doc_id": batch.column("doc_id").take(pa.array(pairs >> 32)),
            "key": different[pairs & 0xFFFFFFFF].astype(np.int64),
            "times": times,
        }

    scored = map_texts(docs, local, "doc_id long; n_tokens long; n_common long; common_logs double; frequent_logs double")
    others = (
        map_texts(docs, rare, "doc_id long; word long")
        .join(counts, "word", "left")
        .groupBy("doc_id")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    )
    other_bytes = (
        map_texts(docs, rare_bytes, "doc_id long; key long; times long")
        .join(chances, "key")
        .groupBy("doc_id")
        .agg(F.sum(F.col("times") * F.log10("chance")).alias("other_logs"))
    )
    score = F.col("frequent_logs") + F.coalesce("other_logs", F.lit(0.0))
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.log10(F.lit(ends + 0.5))
    return scored.join(others, "doc_id", "left").join(other_bytes, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(n + 0.5 * (v + 1)))).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def language_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document, learned from four fifths of them."""
    held_out = fold("doc_id", 5) == 1
    docs = read(spark, tables, "documents")
    scores = score_marked_texts(docs.select("doc_id", "text", F.lit(True).alias("scored"), (~held_out).alias("learned")))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
