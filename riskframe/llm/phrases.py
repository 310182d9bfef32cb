"""Phrases of words that stand together more often than chance, counted exactly over all texts.

A phrase can only be frequent if its parts are.  A sample of the documents proposes which phrases may be frequent.
One pass over all documents then counts the proposed phrases and the border around them: phrases that were not
proposed although all their parts were.  Where a phrase of the border proves frequent, it is proposed too, and another
pass counts what that opens, until no border phrase is frequent.  The sample decides how many passes there are,
never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.documents import read
from riskframe.llm.membership import large_filter_bits, large_membership
from riskframe.llm.stages import Stages
from riskframe.llm.texts import map_texts, mix
from riskframe.llm.word_runs import Runs

#: One document in so many is in the sample, and a phrase seen so often there is proposed.
SAMPLED, SEEN = 8, 2
Test = Callable[[np.ndarray], np.ndarray]


def _salts(languages: pa.Array) -> np.ndarray:
    """A number for the language of each document, the same everywhere."""
    coded = languages.dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(salts, dtype=np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _count(docs: DataFrame, longest: int, proposed: Test | None = None, before: Test | None = None, by_key: bool = True) -> DataFrame:
    """Occurrences (lang, phrase, key, n) of phrases, each counted in one pass only.

    Without ``proposed``: every phrase, by ``key``, a hash of 64 bits, with NULL as phrase.

    In the first pass over all documents: every phrase whose parts are proposed.  Proposed ones are counted by their
    text, those of the border by their key; two may share a key, which can only propose one too many.  The phrase of no
    words, '', stands for all words.

    In later passes, with what was proposed ``before``: the phrases that were opened since, by their text, with a key
    if they are not proposed themselves.  Where the pass before went ``by_key``, also the phrases proposed since.
    """

    def scan(batch, texts):
        runs, languages = Runs(texts), batch.column("lang")
        salts, parts = _salts(languages), []

        def add(at: np.ndarray, keys: np.ndarray, words: int, border: np.ndarray, by_text: bool) -> None:
            found, first, times = np.unique(keys, return_index=True, return_counts=True)
            at = at[first]
            names = [pa.nulls(len(at), pa.string())] * 2
            if by_text:
                names = [languages.take(pa.array(runs.doc[at])), runs.phrases(at, words)]
            parts.append([*names, pa.array(found.view(np.int64), mask=~border[first]), pa.array(times)])

        if proposed and not before:
            total = np.bincount(runs.doc, minlength=len(texts))
            parts.append([languages, pa.array([""] * len(texts), pa.string()), pa.nulls(len(texts), pa.int64()), pa.array(total)])
        # Of the phrases one word shorter, by place: whether they are proposed now, and were before.
        now = earlier = np.ones(len(runs.doc) + 1, dtype=bool)
        for words in range(1, longest + 1):
            at = runs.whole(words)
            opened, known = now[at] & now[at + 1], earlier[at] & earlier[at + 1]
            at, known = at[opened], known[opened]
            keys = mix(runs.hashes(at, words) ^ salts[runs.doc[at]])
            border = ~proposed(keys) if proposed else np.ones(len(keys), dtype=bool)
            now, earlier = np.zeros((2, len(runs.doc) + 1), dtype=bool)
            now[at] = ~border if proposed else True
            if before:
                was = before(keys) & known
                earlier[at] = was
                new = ~known | ~was & ~border if by_key else ~known
                add(at[new], keys[new], words, border[new], by_text=True)
            else:
                add(at[border], keys[border], words, border[border], by_text=False)
                add(at[~border], keys[~border], words, border[~border], by_text=True)
        columns = [pa.concat_arrays([part[k] for part in parts]) for k in range(4)]
        return dict(zip(("lang", "phrase", "key", "n"), columns, strict=True))

    counts = map_texts(docs, scan, "lang string; phrase string; key long; n long", "lang")
    return counts.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, stages: Stages, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, n) for each phrase of 1 to ``longest`` words that occurs ``least`` times or more in its language.

    ``docs`` has doc_id, text and lang; a NULL text is empty and a NULL language is ``und``.  A-Z count as a-z.  Words
    are parted by spaces and tabs, and no phrase goes on over ``.,;:!?`` or the end of a line.  Repeated rows count each
    time.  The row with the phrase '' holds the number of all words of a language, also if it is small.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    likely = _count(sample, longest).filter(F.col("n") >= SEEN).select("key")
    proposals, before, found, number = stages.write("proposals-0", likely), None, None, 0
    # Filters of one size, so that what one lets through the next does too.  A full one only makes more be counted.
    bits = large_filter_bits(proposals.count())
    while True:
        proposed = large_membership(proposals, "key", bits)
        counts = stages.write(f"counts-{number}", _count(docs, longest, proposed, before, by_key=number == 1))
        enough = F.col("n") >= least
        exact = counts.filter("phrase IS NOT NULL").filter(enough | (F.col("phrase") == "")).select("lang", "phrase", "n")
        found = exact if found is None else found.unionByName(exact)
        # What was counted by its text and can't be part of a longer phrase needs no other pass.
        open_ended = F.col("phrase").isNull() | (F.size(F.split("phrase", " ")) < longest)
        missed = counts.filter("key IS NOT NULL").filter(enough & open_ended).select("key")
        if missed.isEmpty():
            result = stages.write("phrases", found)
            stages.remove(*(f"{name}-{k}" for name in ("counts", "proposals") for k in range(number + 1)))
            return result
        number += 1
        proposals, before = stages.write(f"proposals-{number}", proposals.unionByName(missed)), proposed


def _parts(words: str, start: str, size: str):
    return F.expr(f"array_join(slice({words}, {start}, {size}), ' ')")


def collocations(found: DataFrame, covered_percent: int = 50) -> DataFrame:
    """Phrases of two words or more in ``found`` (lang, phrase, n), with how much their parts attract each other.

    A phrase is cut in two where its parts attract each other least: of all cuts, the one with the smallest score
    1,000,000 * a * a / (l * r), rounded down, for a occurrences of the phrase, l of the first part and r of the rest.  Phrases
    are left out if a longer one that holds them has ``covered_percent`` of their occurrences or more.
    """
    counted = found.filter("phrase <> ''")
    candidates = counted.withColumn("words", F.split("phrase", " ")).filter("size(words) > 1").withColumnRenamed("n", "a")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", _parts("words", "1", "k").alias("first"), _parts("words", "k + 1", "size(words) - k").alias("rest")
    )
    parts = counted.select("lang", "phrase", "n")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Counts of up to 16 digits keep the products within the 38 digits of a decimal.
    a, left, right = (F.col(c).cast("decimal(16,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), left * right)
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (
        candidates.filter("size(words) > 2")
        .select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
        .select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("start"))
        .groupBy("lang", _parts("words", "start", "size").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    left_over = weakest.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)
    )
    return left_over.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_of_each_language(scored: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language with their ``rank`` from 1, by score, then occurrences, then bytes.

    A language's phrases are first ranked in as many groups as there are shuffle partitions, and the best of
    each group together, so no task gets all of them.
    """
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    groups = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(groups)))
    best = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= most)
    return best.drop("part").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most)


def phrase_report(spark: SparkSession, tables: str, most: int = 2000) -> DataFrame:
    """The phrases of two and three words of each language whose words attract each other most."""
    found = frequent_phrases(read(spark, tables, "documents"), Stages(spark, "phrases"))
    total = found.filter("phrase = ''").select("lang", "n")
    return best_of_each_language(collocations(found), most).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
