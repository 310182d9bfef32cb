"""Find credentials in texts: known shapes, and random strings that a tokenizer handles badly.

A byte-pair vocabulary packs words, even unknown or misspelt ones, into few tokens, while
random keys fall apart into pieces of one or two characters.  Long unbroken strings with few
characters per token are therefore reported as secrets of kind ``random``, unless they are a
digest of a standard length or an identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.documents import read
from riskframe.llm.texts import map_texts, slices

#: Known shapes, in the order in which spans that start together are listed.
SHAPES = {
    "assign": re.compile(
        r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_ASSIGNED = 6
KINDS = [*SHAPES, "random"]

#: Unbroken strings worth encoding; a dot or equals sign inside splits hosts and queries.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: What is judged one by one in a path or an address.
PIECE = re.compile(r"[A-Za-z0-9+_-]{20,}={0,2}")
WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{3,}")
#: Words in paths have at least so many characters per token.
WORD_CHARS_PER_TOKEN = 3
#: Digests (hexadecimal, of 128 to 512 bits), UUIDs, numbers, and identifiers made of words.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+_-]+"
    r"|[A-Za-z]+(?:[_-](?:[A-Za-z]+|[0-9]{1,8}))+)"
)
#: Strings with fewer characters per token than this count as random.
MAX_CHARS_PER_TOKEN = 1.9

#: How the vocabulary's tokenizer splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "secrets", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def shaped_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every known shape, leftmost first and not overlapping within a kind."""
    found = []
    for kind, pattern in enumerate(SHAPES.values()):
        if kind == 0 and ":" not in text and "=" not in text:
            continue
        found += [
            (m.start(), kind, m.end())
            for m in pattern.finditer(text)
            if kind or m.end(2) - m.start(2) >= MIN_ASSIGNED
        ]
    return found


def _is_path(text: str, found: re.Match, encoding) -> bool:
    """Whether a string with slashes is a path, an address or a list, and not a key in base64.

    Keys have letters of both cases and few slashes, are no part of a host or file name, and have neither words
    nor digests between slashes.
    """
    string = found[0]
    if string.count("/") > 3 + len(string) / 16 or string in (string.lower(), string.upper()):
        return True
    if text[max(0, found.start() - 1) : found.start()] == "." or re.match(r"\.\w", text[found.end() : found.end() + 2]):
        return True
    for part in string.split("/"):
        if WORD.fullmatch(part) and len(part) >= WORD_CHARS_PER_TOKEN * len(encoding.encode_ordinary(part)):
            return True
        if PIECE.fullmatch(part) and KNOWN.fullmatch(part):
            return True
    return False


def random_spans(text: str, encoding, max_chars_per_token: float) -> list[tuple[int, int, int]]:
    """Spans of kind ``random``: strings with few characters per token that are no digest or identifier."""

    def random(found: str) -> bool:
        return not KNOWN.fullmatch(found) and len(found) < max_chars_per_token * len(encoding.encode_ordinary(found))

    spans = []
    for m in CANDIDATE.finditer(text):
        whole = "/" not in m[0] or not _is_path(text, m, encoding)
        if whole and random(m[0]):
            spans.append((m.start(), len(SHAPES), m.end()))
        elif "/" in m[0]:
            pieces = PIECE.finditer(text, m.start(), m.end())
            spans += [(p.start(), len(SHAPES), p.end()) for p in pieces if random(p[0])]
    return spans


def span_finder(
    spark: SparkSession, vocabulary: str | None = None, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
) -> Callable[[str], list[tuple[int, int, int]]]:
    """A function from a text to its spans, ordered by start and kind, that Spark can send to executors.

    ``vocabulary`` is the path of a tiktoken rank file, by default ``byte_bpe_50k.tiktoken`` in
    ``$TOKENIZER_DIR``.  Only the driver reads it.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def spans(text: str) -> list[tuple[int, int, int]]:
        return sorted(shaped_spans(text) + random_spans(text, _encoding(ranks.value), max_chars_per_token))

    return spans


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): the spans of all secrets in its text.

    Returns doc_id and ``found``, an array of (start, kind, end) in code points, end exclusive, ordered
    by start and then by kind as in ``KINDS``.  A NULL or empty text has an empty array; repeated rows
    are judged one by one; an empty table gives no rows.  Options are those of ``span_finder``.
    """
    spans = span_finder(docs.sparkSession, **options)
    kind_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def scan(batch, texts):
        rows = [
            [{"start": start, "kind": KINDS[kind], "end": end} for start, kind, end in spans(text or "")]
            for text in batch.column("text").to_pylist()
        ]
        return {"doc_id": batch.column("doc_id"), "found": pa.array(rows, kind_type)}

    return map_texts(docs, scan, "doc_id long; found array<struct<start:long,kind:string,end:long>>")


def redact(docs: DataFrame, mask: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all rows and columns stay.

    Overlapping spans are replaced once.  ``n_chars``, if present, is brought up to date.  A NULL text stays NULL.
    """
    spans = span_finder(docs.sparkSession, **options)

    def clean(text: str) -> str:
        parts, at = [], 0
        for start, _, end in spans(text):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches):
        for batch, _ in slices(batches):
            place = batch.schema.get_field_index("text")
            cleaned = [None if text is None else clean(text) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(cleaned, batch.schema.field(place).type))

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def listed(spans) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets of every document, with a digest of the spans of known shape."""
    found = F.col("found")
    shaped = F.filter(found, lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read(spark, tables, "documents")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(shaped), 256).alias("base_sha256"),
        listed(found).alias("spans"),
        count("random").alias("n_random"),
    )
