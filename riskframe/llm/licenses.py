"""Find licence texts in documents with a generalised suffix automaton of licence templates.

All templates go into one automaton over words.  Streaming a document through it gives, at
every word, the length of the longest phrase ending there that some template contains
(matching statistics).  Long matches that follow each other in both the document and the
template are chained into one span, so a licence with changed names or dates is still found
whole.  The automaton only grows with the templates, never with the corpus.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.documents import read
from riskframe.llm.texts import LETTERS_DIGITS, Lookup, map_texts, word_hashes

#: Short phrases that name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TEMPLATES = Path(__file__).with_name("licenses.txt")

#: Words that a match needs, and the largest gap between chained matches in the document and in the template.
MIN_MATCH = 4
MAX_GAP = 12
#: Share of a template's words that its chained matches must cover.
MIN_COVERED = 0.5


def read_templates(path: str | Path = TEMPLATES) -> list[tuple[str, str]]:
    """(label, text) of each template in a file of paragraphs that start with ``== label``."""
    parts = Path(path).read_text(encoding="utf-8").split("== ")[1:]
    return [(label.strip(), text.strip()) for label, _, text in (part.partition("\n") for part in parts)]


class SuffixAutomaton:
    """Every run of words of every template, with a template and the place in it where the run first ends."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.place = [-1], [0], [(-1, -1)]
        for k, sequence in enumerate(sequences):
            last = 0
            for at, symbol in enumerate(sequence):
                last = self._extend(last, symbol, (k, at))

    def _state(self, length: int, place: tuple[int, int], edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.place.append(place)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, symbol: int) -> int:
        """The state reached from ``parent`` by ``symbol``, holding no longer run than that step allows."""
        target = self.next[parent][symbol]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, self.place[target], dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(symbol) == target:
            self.next[parent][symbol] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, symbol: int, place: tuple[int, int]) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        made, at = self._state(self.length[last] + 1, place, {}, 0), last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = made
            at = self.link[at]
        if at >= 0:
            self.link[made] = self._split(at, symbol)
        return made

    def matches(self, symbols: list[int], least: int) -> list[tuple[int, int, int, int]]:
        """(first word, length, template, first word in the template) of matches that can't go on to the right."""
        found, state, length = [], 0, 0
        for at, symbol in enumerate([*symbols, -1]):
            if symbol not in self.next[state]:
                if length >= least:
                    k, end = self.place[state]
                    found.append((at - length, length, k, end - length + 1))
                while state and symbol not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
        return found


class LicenseMatcher:
    """Templates ready for scanning; built once per Python worker."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        # Short ones first: what a short template shares with a long one counts for the short one.
        templates = tuple(sorted(templates, key=lambda t: len(t[1])))
        hashed = [word_hashes(text) for _, text in templates]
        self.labels = [label for label, _ in templates]
        self.sizes = [len(h) for h in hashed]
        self.vocabulary = Lookup(np.concatenate([*hashed, np.zeros(0, np.uint64)]))
        self.automaton = SuffixAutomaton([self.vocabulary.find(h).tolist() for h in hashed])
        self.phrases = [(word_hashes(phrase), label) for phrase, label in PHRASES.items()]

    def chain(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """(label, first word, end, share of the template covered) of chains that cover enough of a template."""
        open_: dict[int, list[int]] = {}  # template: start, end, end in the template, words covered
        spans = []

        def close(k: int) -> None:
            start, end, _, covered = open_.pop(k)
            if covered >= MIN_COVERED * self.sizes[k]:
                spans.append((self.labels[k], start, end, min(1.0, covered / self.sizes[k])))

        for start, length, k, place in matches:
            if k in open_:
                _, end, template_end, _ = open_[k]
                if start - end > MAX_GAP or not -length < place - template_end <= MAX_GAP:
                    close(k)
            if k not in open_:
                open_[k] = [start, start, place, 0]
            chain = open_[k]
            chain[3] += min(length, start + length - chain[1])
            chain[1], chain[2] = start + length, place + length
        for k in list(open_):
            close(k)
        return spans


@lru_cache(maxsize=4)
def matcher(templates: tuple[tuple[str, str], ...]) -> LicenseMatcher:
    return LicenseMatcher(templates)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): licence phrases and licence texts in it.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case, counted from 0.
    Returns n_words; n_base, first_word and last_word: number of places of the phrases in ``PHRASES``
    and the first words of the first and last (NULL without any); base_labels: their labels;
    labels: these and the labels of templates found; score: 1 where a phrase stands, else the largest
    share of a template that is covered; spans: (label, first word, end) of templates found.
    A NULL or empty text has no words and score 0.  ``templates`` are (label, text) pairs.
    """
    chosen = tuple(templates if templates is not None else read_templates())
    label_list = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batch, texts):
        model, lower = matcher(chosen), texts.lower()
        words = lower.words(LETTERS_DIGITS)
        hashes = lower.range_hashes(words.start, words.end)
        n = len(texts)
        count, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        base: list[set[str]] = [set() for _ in range(n)]
        for phrase, label in model.phrases:
            at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
            for k in range(1, len(phrase)):
                at = at[hashes[at + k] == phrase[k]]
            at = at[words.doc[at] == words.doc[at + len(phrase) - 1]]
            doc = words.doc[at]
            place = at - words.first[doc]
            np.add.at(count, doc, 1)
            np.minimum.at(first, doc, place)
            np.maximum.at(last, doc, place)
            for d in np.unique(doc).tolist():
                base[d].add(label)

        # Only runs of template words can hold a match: the automaton streams those.
        symbols = model.vocabulary.find(hashes)
        edge = np.zeros(len(symbols) + 1, dtype=bool)
        edge[words.first] = True
        member = symbols >= 0
        opens = np.flatnonzero(member & (edge[:-1] | ~np.concatenate([[False], member[:-1]])))
        closes = np.flatnonzero(member & (edge[1:] | ~np.concatenate([member[1:], [False]]))) + 1
        long = closes - opens >= MIN_MATCH
        matches: dict[int, list] = {}
        for low, high in zip(opens[long].tolist(), closes[long].tolist(), strict=True):
            if found := model.automaton.matches(symbols[low:high].tolist(), MIN_MATCH):
                doc = int(words.doc[low])
                shift = low - int(words.first[doc])
                matches.setdefault(doc, []).extend((s + shift, size, k, at) for s, size, k, at in found)
        spans = {doc: model.chain(found) for doc, found in matches.items()}

        none = count == 0
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": words.counts,
            "n_base": count,
            "first_word": pa.array(first, mask=none),
            "last_word": pa.array(last, mask=none),
            "base_labels": [",".join(sorted(b)) for b in base],
            "labels": [",".join(sorted(b | {s[0] for s in spans.get(d, ())})) for d, b in enumerate(base)],
            "score": [1.0 if b else max((s[3] for s in spans.get(d, ())), default=0.0) for d, b in enumerate(base)],
            "spans": pa.array(
                [[{"label": s[0], "start": s[1], "end": s[2]} for s in spans.get(d, ())] for d in range(n)], label_list
            ),
        }

    return map_texts(
        docs,
        scan,
        "doc_id long; n_words long; n_base long; first_word long; last_word long; base_labels string;"
        "labels string; score double; spans array<struct<label:string,start:long,end:long>>",
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases, licence labels and covered template spans of every document."""
    return find_licenses(read(spark, tables, "documents"))
