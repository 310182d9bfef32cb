"""Find documents that hold passages of a benchmark, also with some words replaced.

A spaced seed is a fixed mask over consecutive words: words under a 1 count, words under a 0
may differ.  Benchmark items and documents that agree under a mask at some place share a seed
hash.  Hits of one item that lie on the same diagonal (place in the document minus place in the
item) show which of the item's words the document has in the right places.  Inserted and missing
words move what follows to a diagonal nearby, so neighbouring diagonals are counted together.
Enough words make a leak, also if they are a small part of a long item.

Many documents and many items may hold the same words, such as a common prompt.  Stretches of a
document with the same hits in the same places are one passage, which is compared with the items once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.documents import read
from riskframe.llm.membership import membership, without
from riskframe.llm.texts import LETTERS_DIGITS, Texts, Words, map_texts, whole_windows, window_hashes

MASKS = ("1111111", "1101101011", "11101001101")
OFFSETS = tuple(tuple(k for k, bit in enumerate(mask) if bit == "1") for mask in MASKS)

#: Words of an item that must stand in the document: this share, but at least ``MIN_WORDS`` (all of a shorter item)
#: and never more than ``ENOUGH_WORDS``.
MIN_SHARE = 0.5
MIN_WORDS = 10
ENOUGH_WORDS = 13
#: Diagonals that are this far apart or less are counted together.
MAX_SHIFT = 16


def seeds(column: pa.Array) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of the texts in lower case and, for each mask, the first word and the hash of each place it fits."""
    lower = Texts.of(pc.utf8_lower(column))
    words = lower.words(LETTERS_DIGITS)
    hashes, found = lower.range_hashes(words.start, words.end), []
    for k, offsets in enumerate(OFFSETS):
        at = np.flatnonzero(whole_windows(words, offsets[-1] + 1))
        found.append((at, window_hashes(hashes, offsets)[at] + np.uint64(k)))
    return words, found


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_share: float = MIN_SHARE,
    min_words: int = MIN_WORDS,
    enough_words: int = ENOUGH_WORDS,
) -> DataFrame:
    """What documents of ``docs`` (doc_id, text) hold or quote of the items of ``benchmark`` (item_id, text).

    Words are runs of digits, letters and characters beyond ASCII, so punctuation and case don't
    matter.  Returns doc_id, item_id, n_words (of the item), n_found (its words that the document has in
    place), first_word (where the item would begin in the document, from 0; negative if its beginning is
    missing) and n_items.  Items that are found by the very same words of a document are one row: the smallest
    item_id stands for all ``n_items``.  So does that of items with the same text, which count as one.  Items with
    fewer words than the shortest mask, NULL and empty texts match nothing.
    """
    unique = benchmark.filter("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("doc_id"))

    def item_seeds(batch, texts):
        words, found = seeds(batch.column("text"))
        at = np.concatenate([a for a, _ in found])
        hashes = np.concatenate([h for _, h in found])
        doc = words.doc[at]
        return {
            "item_id": batch.column("doc_id").take(pa.array(doc)),
            "n_words": words.counts[doc],
            "mask": np.repeat(np.arange(len(MASKS)), [len(a) for a, _ in found]),
            "place": at - words.first[doc],
            "seed": hashes.astype(np.int64),
        }

    schema = "item_id long; n_words long; mask long; place long; seed long"
    items = map_texts(unique, item_seeds, schema)
    wanted = membership(items, "seed")

    def passing(batch, texts):
        words, found = seeds(batch.column("text"))
        at, hashes = [], []
        for places, seed in found:
            hit = wanted(seed)
            at.append(places[hit])
            hashes.append(seed[hit])
        at = np.concatenate(at)
        doc = words.doc[at]
        return {
            "doc_id": batch.column("doc_id").take(pa.array(doc)),
            "doc_place": at - words.first[doc],
            "seed": np.concatenate(hashes).astype(np.int64),
        }

    hits = map_texts(docs, passing, "doc_id long; doc_place long; seed long")
    passages = _passages(hits.join(items.select("seed").distinct(), "seed", "left_semi"), items.agg(F.max("n_words")).scalar())
    different_hits = passages.groupBy("passage").agg(F.any_value("hits").alias("hits")).select("passage", F.inline("hits"))
    offsets = F.array(*(F.array(*(F.lit(o).cast("long") for o in mask)) for mask in OFFSETS))
    under_mask = F.transform(F.element_at(offsets, F.col("mask").cast("int") + 1), lambda o: o + F.col("place"))
    on_diagonal = (
        different_hits.join(items, "seed")
        .groupBy("passage", "item_id", "n_words", (F.col("doc_place") - F.col("place")).alias("first_word"))
        .agg(F.array_distinct(F.flatten(F.collect_set(under_mask))).alias("in_item"))
        .withColumn("in_doc", F.transform("in_item", lambda place: place + F.col("first_word")))
    )
    # Bands of diagonals overlap by half, so any two that are close enough share one.
    band = F.floor(F.col("first_word") / MAX_SHIFT)

    def different(places: str):
        return F.array_distinct(F.flatten(F.collect_list(places)))

    in_bands = (
        on_diagonal.withColumn("band", F.explode(F.array(band, band + 1)))
        .groupBy("passage", "item_id", "n_words", "band")
        .agg(
            F.least(F.size(different("in_item")), F.size(different("in_doc"))).cast("long").alias("n_found"),
            F.max_by("first_word", F.struct(F.size("in_item"), -F.col("first_word"))).alias("first_word"),
            F.xxhash64(F.array_sort(different("in_doc"))).alias("words"),
        )
    )
    share = F.least(F.lit(enough_words), F.ceil(F.col("n_words") * min_share))
    needed = F.least(F.col("n_words"), F.greatest(F.lit(min_words), share))
    best = F.max_by(F.struct("n_found", "first_word", "words"), F.struct("n_found", -F.col("first_word")))
    quoted = (
        in_bands.filter(F.col("n_found") >= needed)
        .groupBy("passage", "item_id", "n_words")
        .agg(best.alias("best"))
        .groupBy("passage", "best.words")
        .agg(F.min(F.struct("item_id", "n_words", "best.n_found", "best.first_word")).alias("item"), F.count(F.lit(1)).alias("n_items"))
    )
    # Two passages of a document may quote the same item; the one with more of its words counts.
    first_word = F.col("item.first_word") + F.col("start")
    found = passages.select("doc_id", "start", "passage").join(quoted, "passage").select("doc_id", "item", first_word.alias("first_word"), "n_items")
    return (
        found.groupBy("doc_id", "item.item_id", "item.n_words")
        .agg(F.max(F.struct("item.n_found", (-F.col("first_word")).alias("before"), "n_items")).alias("best"))
        .select("doc_id", "item_id", "n_words", "best.n_found", (-F.col("best.before")).alias("first_word"), "best.n_items")
    )


def _passages(hits: DataFrame, longest: Column) -> DataFrame:
    """Hits of each document in passages: doc_id, start, passage (a digest of the hits) and hits (doc_place, seed).

    Places count from the passage's start.  A passage ends where no hit follows that one item could also have.
    """
    in_order = Window.partitionBy("doc_id").orderBy("doc_place")
    apart = F.col("doc_place") - F.lag("doc_place").over(in_order) > longest + 2 * MAX_SHIFT
    begun = hits.withColumn("begins", F.when(apart, 1).otherwise(0)).withColumn("number", F.sum("begins").over(in_order))
    grouped = begun.groupBy("doc_id", "number").agg(
        F.min("doc_place").alias("start"), F.array_sort(F.collect_set(F.struct("doc_place", "seed"))).alias("hits")
    )
    moved = F.transform("hits", lambda hit: F.struct((hit.doc_place - F.col("start")).alias("doc_place"), hit.seed.alias("seed")))
    placed = grouped.select("doc_id", "start", moved.alias("hits"))
    return placed.withColumn("passage", F.md5(F.to_json("hits")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``; all columns stay."""
    return without(docs, find_leaks(docs, benchmark, **options).select("doc_id"))


def leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """What every document holds of the benchmark; items found by the same words of a document share a row."""
    return find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
