"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Documents with an id, a text and further columns, one of which has the name of an output column.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"

#: Texts that operators must get through: missing, empty, blank, one word, no letter, odd white space, very long.
ODD = [None, "", " \n\t ", "word", "12 34 -- 5", "a b c\u0085d", "\x00 x\r\n", "🦉 漢字 ﬁ ▁▁ ß", "again and " * 20_000]


def prose(seed: int, words: int) -> str:
    """Words drawn from a made-up vocabulary."""
    draw = random.Random(seed)
    vocabulary = ["".join(random.Random(k).choices("aeiounrstlmd", k=3 + k % 6)) for k in range(400)]
    return " ".join(draw.choice(vocabulary) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
    rows = [
        (i, text, langs[i] if langs else None, None, None if text is None else len(text), "x") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame: DataFrame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}
