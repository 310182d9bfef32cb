"""Descriptions that differ by a typing mistake or two.

Descriptions serve as keys, and people retype them.  Two texts that are at most two edits apart have a piece in
common: if one is cut into three, one piece is untouched, and stands in the other at nearly the same place.  Texts
are joined on such pieces, on their lengths and on their digits, so each meets few others, and only those are compared.

Spark guesses the size of a table from its compressed files and would send all descriptions, and pieces of them, to
every machine by way of the driver.  These joins therefore ask for a sorted merge, which holds a few rows at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import trim_spaces

#: Edits apart that texts may be at most; an edit inserts, deletes or replaces one character.
MOST_EDITS = 2
PIECES = MOST_EDITS + 1
#: How much longer a text may be, with how far a piece may have moved: both sides of the piece need edits for that.
MOVES = [
    (longer, moved)
    for longer in range(-MOST_EDITS, MOST_EDITS + 1)
    for moved in range(-MOST_EDITS, MOST_EDITS + 1)
    if abs(moved) + abs(longer - moved) <= MOST_EDITS
]


def plain_text(column: str) -> Column:
    """Lower-case text without white space around it and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))


def digits_of(column: str) -> Column:
    """The digits of a text, in order."""
    return F.regexp_replace(column, r"[^\p{Nd}]+", "")


def _with_pieces(texts: DataFrame, moves: list[tuple[int, int]]) -> DataFrame:
    """``texts`` with their digits and, in rows of their own, hashes of pieces (``piece``).

    Each is a piece of a text that is ``longer`` characters shorter, where it stands if it has ``moved``.
    """
    places = F.array(*(F.struct(*map(F.lit, (longer, moved, k))) for longer, moved in moves for k in range(PIECES)))
    # Digits are found before rows are repeated, once for each text.
    numbered = texts.withColumn("digits", digits_of("plain"))
    placed = numbered.select("plain", "digits", F.explode(places).alias("at"))
    length, number = F.length("plain") - F.col("at.col1"), F.col("at.col3")
    start, end = F.floor(length * number / PIECES), F.floor(length * (number + 1) / PIECES)
    piece = F.substring(F.col("plain"), (start + F.col("at.col2") + 1).cast("int"), (end - start).cast("int"))
    return placed.select("plain", "digits", F.xxhash64("digits", length, number, piece).alias("piece"))


def close_texts(texts: DataFrame, others: DataFrame) -> DataFrame:
    """(plain, other, edits) for all pairs at most two edits apart that have the same digits in the same order.

    Both inputs have one column ``plain``, without repeated values.  Texts with other digits number other things.
    """
    known = _with_pieces(others, [(0, 0)]).toDF("other", "same", "piece").hint("merge")
    edits = F.levenshtein("plain", "other", MOST_EDITS)
    close = _with_pieces(texts, MOVES).join(known, "piece").filter("digits = same").select("plain", "other", edits.alias("edits"))
    return close.filter("edits >= 0").distinct()


def lookalikes(risks: DataFrame) -> DataFrame:
    """Pairs of descriptions that are one or two edits apart, each with its number of risks.

    Case and white space don't count as edits; descriptions that differ in nothing else are one, shown by the lowest.
    """
    names = (
        risks.filter("risk_description IS NOT NULL")
        .groupBy(plain_text("risk_description").alias("plain"))
        .agg(F.min("risk_description").alias("description"), F.count(F.lit(1)).alias("n"))
    )
    # Most texts are the only one with their digits: no other can be close, and they are left before any are cut.
    numbered = names.select("plain", digits_of("plain").alias("digits"))
    shared = numbered.groupBy("digits").agg(F.count("*").alias("texts")).filter("texts > 1")
    plain = numbered.join(shared.hint("merge"), "digits", "left_semi").select("plain")
    return (
        close_texts(plain, plain)
        .filter("plain < other")
        .join(names.hint("merge"), "plain")
        .join(names.toDF("other", "similar_description", "n_similar").hint("merge"), "other")
        .select("description", "similar_description", "edits", "n", "n_similar")
    )


def known_names(risks: DataFrame, changes: DataFrame) -> DataFrame:
    """Every description (``name``) that a risk has now or was given by a logged insert or rename."""
    renamed = (F.col("action") == "update") & (F.col("risk_description") != F.col("target_key"))
    given = changes.filter((F.col("target_table") == "risk_data") & ((F.col("action") == "insert") | renamed))
    names = risks.select("risk_description").unionByName(given.select("risk_description"))
    return names.filter("risk_description IS NOT NULL").distinct().toDF("name")


def lost_changes(risks: DataFrame, changes: DataFrame) -> DataFrame:
    """Logged updates and deletes of risks that never existed, with the known description they most likely meant.

    An update must name a description exactly; a delete ignores spaces around it.  ``suggestion`` has the fewest
    ``edits``, two at most, and of several the lowest is taken; both are NULL if no description is that close.
    """
    names = known_names(risks, changes)
    reachable = names.select(F.lit("update").alias("action"), F.col("name").alias("target_key")).unionByName(
        names.select(F.lit("delete").alias("action"), trim_spaces("name").alias("target_key"))
    )
    lost = (
        changes.filter((F.col("target_table") == "risk_data") & F.col("action").isin("update", "delete"))
        .dropDuplicates(["seq"])
        .join(reachable.hint("merge"), ["action", "target_key"], "left_anti")
        .select("seq", "submitted_at", "actor", "action", "target_key", plain_text("target_key").alias("plain"))
    )
    by_text = names.groupBy(plain_text("name").alias("plain")).agg(F.min("name").alias("name"))
    close = close_texts(lost.select("plain").filter("plain IS NOT NULL").distinct(), by_text.select("plain"))
    best = (
        close.join(by_text.withColumnRenamed("plain", "other").hint("merge"), "other")
        .groupBy("plain")
        .agg(F.min(F.struct("edits", "name")).alias("best"))
    )
    return lost.join(best, "plain", "left").select(
        "seq", "submitted_at", "actor", "action", "target_key", F.col("best.name").alias("suggestion"), F.col("best.edits").alias("edits")
    )
