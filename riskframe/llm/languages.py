"""Tell a text's language with one n-gram filter for all languages.

A Bloom filter keeps, in place of each bit, a mask with one bit per language.  Looking up an
n-gram and joining the masks of its slots with AND gives all languages that have it.  For each
text the n-grams of every language are counted, the share expected from false positives is
taken off, and the language with the most n-grams left wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.documents import fold, read
from riskframe.llm.texts import BASE, LETTERS_DIGITS, Texts, map_texts, slices

#: Label of texts without a letter.
UNDETERMINED = "und"

#: Training documents per language, about; n-grams must stand in this share of a language's sample to be learned.
SAMPLE_PER_LANGUAGE = 400
MIN_SHARE = 0.02
#: Share of a text's n-grams that a language must have for the text to be in a known language.  Texts in others reach
#: this by false positives only if they are a few letters long.
MIN_HELD = 0.1
WIDTH = 4
SLOTS = 1 << 18
PROBES = 2


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``WIDTH`` bytes of all texts, packed into integers, and where those of each text begin.

    Anything but letters and digits reads as a space.  Runs over two texts or two spaces are left out.
    """
    data = np.where(LETTERS_DIGITS[texts.data], texts.data, np.uint8(0x20))
    n = max(0, len(data) - WIDTH + 1)
    packed = data[:n].astype(np.uint32)
    for k in range(1, WIDTH):
        packed <<= np.uint32(8)
        packed |= data[k : k + n]
    space = data == 0x20
    good = ~(space[:n] & space[1 : n + 1])
    for k in range(1, WIDTH):
        across = texts.offsets[1:-1] - k
        good[across[(across >= 0) & (across < n)]] = False
    first = np.concatenate([[0], np.cumsum(good)])[np.minimum(texts.offsets, n)]
    return packed[good], first


@dataclass
class LanguageFilter:
    """``masks``: for each block of 64 languages, one mask for each slot."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        masks = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), dtype=np.uint64)
        rates = np.zeros(len(languages))
        for k, language in enumerate(languages):
            bit = np.uint64(1 << (k % 64))
            for slots in cls._slots(grams[language]):
                np.bitwise_or.at(masks[k // 64], slots, bit)
            rates[k] = np.mean(masks[k // 64] & bit != 0) ** PROBES
        return cls(languages, masks, rates)

    @staticmethod
    def _slots(grams: np.ndarray) -> list[np.ndarray]:
        h = grams.astype(np.uint64) * np.uint64(BASE)
        return [((h >> np.uint64(64 - 18 - 13 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(PROBES)]

    def counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """n-grams of each text, and for each text and language those found beyond false positives."""
        grams, first = _grams(texts)
        slots = self._slots(grams)
        total = np.diff(first)
        held = np.zeros((len(texts), len(self.languages)))
        for block, masks in enumerate(self.masks):
            found = masks[slots[0]]
            for more in slots[1:]:
                found &= masks[more]
            for k in range(64 * block, min(64 * block + 64, len(self.languages))):
                has = (found & np.uint64(1 << (k % 64))) != 0
                held[:, k] = np.diff(np.concatenate([[0], np.cumsum(has, dtype=np.int64)])[first])
        held = (held - total[:, None] * self.false_rates) / (1 - self.false_rates)
        return total, np.maximum(held, 0)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilter:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or language are left out.

    Each language gives about ``per_language`` documents, chosen by hashed id at a rate that its total
    sets, so rare languages are as well covered as common ones and what is learned does not grow with
    the corpus.  Documents' n-grams are counted by Spark; the driver receives those that are kept.
    """
    known = docs.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build({})
    rate = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    draw = (F.xxhash64("doc_id") % 1_000_003 + 1_000_003) % 1_000_003 / 1_000_003
    sample = known.filter(draw < F.element_at(rate, F.col("lang")))

    def scan(batch, texts):
        grams, first = _grams(texts.lower())
        doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
        pairs = np.unique((doc << np.uint64(32)) | grams)
        langs = pc.take(batch.column("lang"), pa.array((pairs >> np.uint64(32)).astype(np.int64)))
        return {"lang": langs, "gram": (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)}

    taken = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    least = F.create_map(*(F.lit(x) for lang, n in (taken or {"": 1}).items() for x in (lang, max(1, round(MIN_SHARE * n)))))
    common = (
        map_texts(sample, scan, "lang string; gram long", "lang")
        .groupBy("lang", "gram")
        .count()
        .filter(F.col("count") >= F.element_at(least, F.col("lang")))
        .toPandas()
    )
    return LanguageFilter.build({lang: g["gram"].to_numpy().astype(np.uint32) for lang, g in common.groupby("lang")})


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): ``lang_pred`` and ``score``.

    The score is the share of the text's n-grams that the chosen language has, times its lead over the
    next one, from 0 to 1.  NULL and empty texts and texts without a letter give ``und`` and 0; so does
    every text if nothing was learned.  Ties go to the language that sorts first.
    """
    predict = _predictor(docs, model)

    def scan(batch, texts):
        lang, score, _ = predict(batch.column("text"), texts)
        return {"doc_id": batch.column("doc_id"), "lang_pred": lang.tolist(), "score": score}

    return map_texts(docs, scan, "doc_id long; lang_pred string; score double")


def _predictor(docs: DataFrame, model: LanguageFilter):
    """A function that Spark can send to executors, from a column of texts to their languages and scores.

    It also tells whether each text is in a known language; one too short for an n-gram gets the benefit of the doubt,
    and so does every text with a letter if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(column: pa.Array, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        model = shared.value
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, score, known = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), letters
        if model.languages:
            total, held = model.counts(texts.lower())
            best = np.where(letters, held.argmax(axis=1), len(names) - 1)
            known = letters & (held.max(axis=1) >= MIN_HELD * total)
            ranked = np.sort(np.concatenate([np.zeros((len(texts), 1)), held], axis=1), axis=1)
            score = np.where(letters, (ranked[:, -1] - ranked[:, -2]) / np.maximum(1, total), 0.0)
        return names[best], np.clip(score, 0, 1), known

    return predict


def keep_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` (doc_id, text and others) without the documents in no known language; all columns stay.

    Those are texts without a letter and texts whose n-grams no learned language has.  If no language was learned,
    all texts with a letter stay.
    """
    predict = _predictor(docs, model)

    @F.arrow_udf("boolean")
    def known(column: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]))
        return pa.array(np.concatenate([np.zeros(0, dtype=bool), *(predict(part.column(0), texts)[2] for part, texts in parts)]))

    return docs.filter(known(F.col("text")))


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read(spark, tables, "documents")
    found = identify_languages(docs, fit_languages(docs.filter(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
