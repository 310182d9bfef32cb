"""Keep or drop documents by rules on their text statistics and a forest trained on judged documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import boosting
from riskframe.llm.documents import bounded_sample, read
from riskframe.llm.texts import NON_SPACE, Texts, byte_set, map_texts, mix, whole_windows, window_hashes

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Features of the forest, each with how the chance of being kept may change as it grows.
FEATURES = {
    "log_words": 0,
    "mean_word": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "upper_share": -1,
    "digit_share": 0,
    "punctuation_share": 0,
    "words_per_line": 0,
    "distinct_word_share": 0,
    "short_word_share": 0,
}

#: Judged documents that the forest is fitted to, at most.
TRAINING_ROWS = 20_000
#: Documents scoring below this are dropped.
MIN_SCORE = 0.5


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of documents: whether an equal one stands anywhere in the document, and whether one stands before."""
    key = hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    equal = key[order][1:] == key[order][:-1]
    any_, before = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = equal
    any_[order[1:]] = equal
    any_[order[:-1]] |= equal
    return any_, before


def statistics(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts in ``COUNTS`` and the matrix of ``FEATURES`` for each text."""
    n, data = len(texts), texts.data

    def per_doc(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[texts.offsets[1:]] - total[texts.offsets[:-1]]

    words = texts.words(NON_SPACE)
    hashes = texts.range_hashes(words.start, words.end)
    n_words = words.counts
    word_chars = per_doc(NON_SPACE[data] & ((data & 0xC0) != 0x80))
    n_symbols = per_doc(SYMBOLS[data])

    lines = texts.words(~byte_set((0x0A, 0x0A)))
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_doc = lines.doc[with_word]
    _, repeated = _repeats(line_doc, texts.range_hashes(lines.start[with_word], lines.end[with_word]))
    n_lines = np.bincount(line_doc, minlength=n)
    n_dup_lines = np.bincount(line_doc[repeated], minlength=n)

    window = np.flatnonzero(whole_windows(words, 5))
    twice, _ = _repeats(words.doc[window], window_hashes(hashes, (0, 1, 2, 3, 4))[window])
    inside = np.zeros(len(words) + 5, dtype=np.int64)
    np.add.at(inside, window[twice], 1)
    np.add.at(inside, window[twice] + 5, -1)
    covered = np.cumsum(inside)[: len(words)] > 0
    n_repeat_words = np.bincount(words.doc[covered], minlength=n)

    _, seen = _repeats(words.doc, hashes)
    size, some = np.maximum(1, texts.offsets[1:] - texts.offsets[:-1]), np.maximum(1, n_words)
    short = np.bincount(words.doc[words.end - words.start <= 3], minlength=n)
    features = [
        np.log1p(n_words),
        word_chars / some,
        n_symbols / some,
        n_dup_lines / np.maximum(1, n_lines),
        n_repeat_words / some,
        per_doc(byte_set((0x41, 0x5A))[data]) / size,
        per_doc(byte_set((0x30, 0x39))[data]) / size,
        per_doc(byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))[data]) / size,
        n_words / np.maximum(1, n_lines),
        1 - np.bincount(words.doc[seen], minlength=n) / some,
        short / some,
    ]
    counts = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
    return dict(zip(COUNTS, counts, strict=True)), np.stack(features, axis=1)


def fit_quality(docs: DataFrame, judged: DataFrame, label: str = "quality", limit: int = TRAINING_ROWS) -> boosting.Forest:
    """A forest for ``judged`` (doc_id and a 0/1 label; others are left out), fitted to at most ``limit`` documents.

    The sample is the same for any partitioning.  Only its statistics, a few numbers a document, reach the driver.
    """
    labelled = judged.select("doc_id", F.col(label).alias("label")).filter(F.col("label").isin(0, 1))
    sample = F.broadcast(bounded_sample(labelled, limit))

    def scan(batch, texts):
        return {"doc_id": batch.column("doc_id"), "label": batch.column("label"), "features": list(statistics(texts)[1])}

    joined = docs.select("doc_id", "text").join(sample, "doc_id")
    schema = "doc_id long; label int; features array<double>"
    rows = map_texts(joined.withColumn("label", F.col("label").cast("int")), scan, schema, "label").toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    matrix = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return boosting.fit(matrix, rows["label"].to_numpy(float), np.array(list(FEATURES.values())))


def judge_quality(docs: DataFrame, forest: boosting.Forest, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): its counts and whether to keep it.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` words inside 5-word windows that stand in the text more than once.
    ``base_failed``: fewer than 10 words, or over a fifth of them repeated.  ``kept``: not failed, and the
    forest's ``score`` reaches ``min_score``.  A NULL or empty text has no words and fails.
    """

    def scan(batch, texts):
        counts, features = statistics(texts)
        failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
        score = forest.predict(features)
        verdict = {"base_failed": failed, "kept": ~failed & (score >= min_score), "score": score}
        return {"doc_id": batch.column("doc_id")} | counts | verdict

    schema = "; ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "kept boolean", "score double"])
    return map_texts(docs, scan, schema)


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document, by a forest fitted to the table of labels."""
    docs = read(spark, tables, "documents")
    return judge_quality(docs, fit_quality(docs, read(spark, tables, "labels")))
