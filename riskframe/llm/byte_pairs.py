"""Encode texts with a byte-level pair-merging vocabulary through an automaton, and decode them.

The merges are compiled into a deterministic automaton whose arcs carry tokens.  It starts as one state
with an arc for each byte.  Each merge (u, v) -> uv, in the order of the file, puts in a gadget: where u and
then v could be read, there is an arc for uv now, and after u alone the arc for v is gone.  A path then spells
a text exactly as merging would split it, and each text has one path.

Encoding follows that path with one look-up in the table of arcs for each token found in a word, without merging
anything; decoding puts the labels of the arcs together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.documents import read
from riskframe.llm.remembered import Remembered
from riskframe.llm.texts import map_texts

#: Unicode white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Arcs that one Python worker keeps in its table.
ARCS = 1_000_000


@cache
def split_pattern(last: int = sys.maxunicode) -> str:
    """The rule that splits texts of characters up to ``last`` into words, as a pattern for ``re``.

    Python's tables don't know the newest letters and numbers; whether the vocabulary's library knows them is
    found by letting it split them.
    """
    import regex
    from tokenizers.pre_tokenizers import ByteLevel

    split, newer = ByteLevel(add_prefix_space=False).pre_tokenize_str, regex.compile(r"[\p{L}\p{N}]")

    def kind(code: int) -> str:
        found = unicodedata.category(chr(code))
        if found == "Cn" and newer.match(chr(code)):
            return next((k for k, neighbour in (("L", "a"), ("N", "1")) if len(split(neighbour + chr(code))) == 1), "")
        return found[0]

    ranges = {"L": "", "N": ""}
    for name, codes in groupby(range(last + 1), kind):
        if name in ranges:
            codes = list(codes)
            ranges[name] += f"{re.escape(chr(codes[0]))}-{re.escape(chr(codes[-1]))}"
    letters, numbers = ranges["L"], ranges["N"]
    return (
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for: printable ones are themselves, others follow 255."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """What each id stands for, the merges (left, right, merged id) in order, tokens cut out first, and the split patterns of texts
    in Latin-1 and of others."""

    labels: dict[int, bytes]
    merges: tuple[tuple[int, int, int], ...]
    special: dict[str, int]
    patterns: tuple[str, str]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a vocabulary file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        The file must describe byte-level merging that changes nothing in the text before it.
        """
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            content = json.load(file)
        model, splitter = content["model"], content["pre_tokenizer"]
        plain = splitter["type"] == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if model["type"] != "BPE" or not plain or content["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level merging of unchanged texts is known")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not known")
        ids, byte = model["vocab"], _bytes_of_characters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        labels = {i: bytes(byte[c] for c in token) for token, i in ids.items() if token not in special}
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        merges = tuple((ids[left], ids[right], ids[left + right]) for left, right in pairs)
        return cls(labels | {i: token.encode() for token, i in special.items()}, merges, special, (split_pattern(255), split_pattern()))


class TokenAutomaton:
    """The automaton over tokens.

    All arcs of one token lead to one state, and a gadget changes a state only by copying it without one arc.  So a
    state is written as its token and the number of gadgets put in so far, and its arcs are found from the merges.
    """

    def __init__(self, merges: tuple[tuple[int, int, int], ...]):
        self.gadget: dict[tuple[int, int], int] = {}
        self.made: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for number, (left, right, merged) in enumerate(merges):
            # If an earlier gadget took the arc away, this merge can never happen.
            if merged not in self.made and self.has_arc(left, right, number):
                self.gadget[left, right] = number
                self.made[merged], self.parts[merged] = number, (left, right)

    def has_arc(self, before: int, token: int, gadgets: int = sys.maxsize) -> bool:
        """Whether ``token`` can be read right after ``before``, with the first ``gadgets`` gadgets in place."""
        while self.gadget.get((before, token), gadgets) >= gadgets:
            older, newer = self.made.get(before, -1), self.made.get(token, -1)
            if older == newer == -1:
                return True
            if older > newer:  # its arcs led where those of its right part led just before
                gadgets, before = older, self.parts[before][1]
            else:  # its arcs were put beside those of its left part
                gadgets, token = newer + 1, self.parts[token][0]
        return False


class _Arcs(dict):
    """Table of the automaton's arcs: ``self[before, token]``, filled where texts first need it, in bounded memory."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton

    def __missing__(self, arc: tuple[int | None, int]) -> bool:
        if len(self) >= ARCS:
            self.clear()
        before, token = arc
        there = self[arc] = before is None or self.automaton.has_arc(before, token)
        return there


class Encoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.labels, self.special = vocabulary.labels, vocabulary.special
        automaton = TokenAutomaton(vocabulary.merges)
        self.arcs = _Arcs(automaton)
        self.latin_words, self.any_words = (re.compile(pattern).findall for pattern in vocabulary.patterns)
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.matcher = ahocorasick.Automaton()
        for token, label in self.labels.items():
            if token in automaton.made or (len(label) == 1 and token not in self.special):
                self.matcher.add_word(label.decode("latin-1"), (token, len(label)))
        self.matcher.make_automaton()
        self.known = Remembered(self._encode_and_decode)

    def find_words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any_words(text)
        return self.latin_words(text)  # with short character classes, several times as fast

    def encode_word(self, word: bytes) -> list[int]:
        """The labels of the only path that spells the word.

        Going from left to right, ``ended`` holds the last arc of the path to each place: of all tokens that end
        there, the one whose arc leaves the state reached where it begins.
        """
        arcs, ended, reached = self.arcs, [None], 0
        for last, (token, size) in self.matcher.iter(word.decode("latin-1")):
            if last == reached and arcs[ended[last + 1 - size], token]:
                ended.append(token)
                reached += 1
        ids, at = [], len(word)
        while at:
            ids.append(ended[at])
            at -= len(self.labels[ids[-1]])
        return ids[::-1]

    def _encode_and_decode(self, word: str) -> tuple[str, bytes]:
        """Ids of a word joined by commas, and the labels of their arcs."""
        ids = self.encode_word(word.encode())
        return ",".join(map(str, ids)), self.decode_bytes(ids)

    def encode_text(self, text: str) -> list[tuple[str, bytes]]:
        """Ids and labels, word by word."""
        known = self.known
        if not any(token in text for token in self.special):
            return [known[word] for word in self.find_words(text)]
        found = []
        for part in self.cut(text) if self.special else [text]:
            if part in self.special:
                found.append((str(self.special[part]), part.encode()))
            else:
                found += [known[word] for word in self.find_words(part)]
        return found

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.labels[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


_SHARED: dict[int, Encoder] = {}


def _worker_encoder(shared) -> Encoder:
    """The encoder of this Python worker, made once for each broadcast vocabulary."""
    vocabulary = shared.value
    if id(vocabulary) not in _SHARED:
        _SHARED.clear()
        _SHARED[id(vocabulary)] = Encoder(vocabulary)
    return _SHARED[id(vocabulary)]


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text), repeated ones too: ``ids``, the ids of its whole text.

    NULL and empty texts have no ids; other columns are not read.  The text of an added token becomes that token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))
    own: list[Encoder] = []  # of one task, so that the words it remembers don't stay in memory afterwards

    def scan(batch, texts):
        if not own:
            own.append(Encoder(shared.value))
        encoder = own[0]
        rows = [",".join([ids for ids, _ in encoder.encode_text(text or "")]) for text in batch.column("text").to_pylist()]
        counts = [row.count(",") + 1 if row else 0 for row in rows]
        ids = np.fromstring(",".join(filter(None, rows)), dtype=np.int32, sep=",")
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        return {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))}

    return map_texts(docs, scan, "doc_id long; ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The text of each row of ``encoded`` (doc_id, ids); NULL ids give the empty text, an id that is unknown an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(vocabulary))

    def decode(batches):
        for batch in batches:
            texts = [_worker_encoder(shared).decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def byte_pair_report(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Number of ids of every document, and digests of the ids and of the text they decode to."""
    shared = spark.sparkContext.broadcast(Vocabulary.load(vocabulary))

    def scan(batch, texts):
        encoder, counts, ids, decoded = _worker_encoder(shared), [], [], []
        for text in batch.column("text").to_pylist():
            found = encoder.encode_text(text or "")
            joined = ",".join([x for x, _ in found])
            counts.append(joined.count(",") + 1 if joined else 0)
            ids.append(hashlib.sha256(joined.encode()).hexdigest())
            decoded.append(hashlib.sha256(b"".join([x for _, x in found]).decode("utf-8", "replace").encode()).hexdigest())
        return {"doc_id": batch.column("doc_id"), "n_tokens": counts, "ids_sha256": ids, "decoded_sha256": decoded}

    return map_texts(read(spark, tables, "documents"), scan, "doc_id long; n_tokens long; ids_sha256 string; decoded_sha256 string")
