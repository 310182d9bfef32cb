"""Encode texts with a SentencePiece byte-pair model, and decode them, exactly as the model defines it.

Merging pairs one by one in the order of their scores is slow.  The same pieces are found by
going through a word once: take the longest piece that matches, keep it if it may stand next
to the piece before, else try a shorter one, and go back when none is left.  Two pieces may stand
together if merging their joined text gives just these two again.  Places from which no way led
to the end are remembered in a bit field and not tried again.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.documents import read
from riskframe.llm.remembered import Remembered
from riskframe.llm.texts import map_texts

SPACE = "▁"

#: Score of two neighbours that make no piece.
NEVER = float("-inf")

#: Pairs of pieces that one Python worker remembers.
REMEMBERED = 300_000

#: Room for the words that one task remembers where ids are all that is asked for.
TASK_ROOM = 5_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model that text can match, with their ids and scores, and the first of its 256 byte pieces."""

    pieces: tuple[tuple[str, int, float], ...]
    first_byte: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

        The model must fall back to bytes, put one space before the text and change nothing else in it.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )
        probe = "a  ﬁ \n"
        if model.decode(model.encode(probe)) != probe or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("only models with byte fallback that leave texts as they are can be used")
        ids = range(model.get_piece_size())
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        pieces = tuple((model.id_to_piece(i), i, model.get_score(i)) for i in ids if not any(f(i) for f in special))
        if any(SPACE in piece.lstrip(SPACE) for piece, _, _ in pieces):
            raise ValueError("only models whose pieces don't go on after a space can be used")
        return cls(pieces, model.piece_to_id("<0x00>"))


def split_words(text: str) -> list[str]:
    """The parts that are encoded one by one, each without the space before it."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    parts = text.split(" ")
    if "" not in parts:
        return parts
    # Spaces in a row may merge, so they stay with the word after them.
    joined, spaces = [], ""
    for k, part in enumerate(parts):
        if part or k == len(parts) - 1:
            joined.append(spaces + part)
            spaces = ""
        else:
            spaces += SPACE
    return joined


class Encoder:
    """Encodes and decodes; remembers words and pairs of pieces it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = {piece: i for piece, i, _ in vocabulary.pieces}
        self.scores = {piece: score for piece, _, score in vocabulary.pieces}
        self.text = {i: piece for piece, i, _ in vocabulary.pieces}
        self.first_byte = vocabulary.first_byte
        self.longest = max(map(len, self.ids))
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.together: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = Remembered(self._next_shorter)
        self.known: dict[str, tuple[str, str]] = Remembered(self._ids_after_space)

    def merge(self, text: str) -> list[str]:
        """Pieces by the definition: join the neighbours whose piece scores best, leftmost first, until none is left."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        pair = (before, piece)
        known = self.together.get(pair)
        if known is None:
            if len(self.together) >= REMEMBERED:
                self.together.clear()
            known = self.together[pair] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return known

    def _longest(self, text: str, start: int) -> str:
        """The longest piece at ``start``, or nothing at the end."""
        ids = self.ids
        for stop in range(min(len(text), start + self.longest), start, -1):
            if text[start:stop] in ids:
                return text[start:stop]
        return ""

    def _next_shorter(self, piece: str) -> str:
        """The longest piece that ``piece`` begins with, other than itself, or nothing."""
        return next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), "")

    def split(self, text: str) -> list[str]:
        """Pieces of a text all of whose characters are pieces."""
        greedy = [piece for _, piece in self.matcher.iter_long(text)]
        together, before, at = self.together, "", 0
        pieces: list[str] = []
        for piece in greedy:
            fits = together.get((before, piece))
            if not (self._fits(before, piece) if fits is None else fits):
                break
            pieces.append(piece)
            at += len(piece)
            before = piece
        else:
            return greedy

        size, shorter = len(text), self.shorter
        open_ = (1 << (size + 1)) - 1
        piece = shorter[piece]
        while at < size:
            if not piece:  # no piece leads on from here: take back the one before and try a shorter one
                open_ &= ~(1 << at)
                last = pieces.pop()
                at -= len(last)
                piece = shorter[last]
                continue
            end = at + len(piece)
            if open_ >> end & 1:
                before = pieces[-1] if pieces else ""
                fits = together.get((before, piece))
                if self._fits(before, piece) if fits is None else fits:
                    pieces.append(piece)
                    at, piece = end, self._longest(text, end)
                    continue
            piece = shorter[piece]
        return pieces

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of spaces followed by other characters; characters that are no piece become their bytes."""
        ids, low = [], 0
        for at, character in enumerate(chunk):
            if character not in self.ids:
                if low < at:
                    ids += [self.ids[p] for p in self.split(chunk[low:at])]
                ids += [self.first_byte + b for b in character.encode("utf-8")]
                low = at + 1
        if low < len(chunk):
            ids += [self.ids[p] for p in self.split(chunk[low:])]
        return ids

    def _ids_after_space(self, word: str) -> tuple[str, str]:
        """For a word with a space before it: its ids joined by commas, and their text after the first space."""
        ids = self.encode_chunk(SPACE + word)
        return ",".join(map(str, ids)), self.decode(ids)

    def encode(self, text: str) -> list[int]:
        return [i for word in split_words(text) for i in self.encode_chunk(SPACE + word)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        try:
            parts, raw = [self.text[i] for i in ids], bytearray()
            ids = []
        except KeyError:  # some ids are bytes
            parts, raw = [], bytearray()
        for i in ids:
            if self.first_byte <= i < self.first_byte + 256:
                raw.append(i - self.first_byte)
                continue
            if raw:
                parts.append(raw.decode("utf-8", "replace"))
                raw.clear()
            parts.append(self.text[i])
        parts.append(raw.decode("utf-8", "replace"))
        text = "".join(parts)
        return (text[1:] if text.startswith(SPACE) else text).replace(SPACE, " ")


_SHARED: dict[int, Encoder] = {}


def _worker_encoder(shared) -> Encoder:
    """The encoder of this Python worker, made once for each broadcast vocabulary."""
    vocabulary = shared.value
    if id(vocabulary) not in _SHARED:
        _SHARED.clear()
        _SHARED[id(vocabulary)] = Encoder(vocabulary)
    return _SHARED[id(vocabulary)]


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): ``ids``, the ids of its whole text, without begin or end.

    NULL and empty texts have no ids.  The driver reads the model file; Spark hands the vocabulary to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model))
    own: list[Remembered] = []  # ids by word, of one task, so that they don't stay in memory afterwards

    def scan(batch, texts):
        if not own:
            encoder = Encoder(shared.value)
            own.append(Remembered(lambda word: ",".join(map(str, encoder.encode_chunk(SPACE + word))), TASK_ROOM))
        known = own[0]
        rows = [",".join([known[word] for word in split_words(text or "")]) for text in batch.column("text").to_pylist()]
        counts = [row.count(",") + 1 if row else 0 for row in rows]
        ids = np.fromstring(",".join(filter(None, rows)), dtype=np.int32, sep=",")
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        return {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))}

    return map_texts(docs, scan, "doc_id long; ids array<int>")


def piece_report(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Number of ids of every document, and digests of the ids and of the text they decode to."""
    docs = read(spark, tables, "documents")
    shared = spark.sparkContext.broadcast(Vocabulary.load(model))

    def scan(batch, texts):
        encoder = _worker_encoder(shared)
        known, counts, ids, decoded = encoder.known, [], [], []
        for text in batch.column("text").to_pylist():
            found = [known[word] for word in split_words(text or "")]
            joined = ",".join([x for x, _ in found])
            counts.append(joined.count(",") + 1 if joined else 0)
            ids.append(hashlib.sha256(joined.encode()).hexdigest())
            decoded.append(hashlib.sha256(" ".join([x for _, x in found]).encode()).hexdigest())
        return {"doc_id": batch.column("doc_id"), "n_tokens": counts, "ids_sha256": ids, "decoded_sha256": decoded}

    return map_texts(docs, scan, "doc_id long; n_tokens long; ids_sha256 string; decoded_sha256 string")
