"""Score texts for toxicity by clauses: who is insulted or threatened, and whether it is said, denied or quoted.

Five small transducers read the same marked words: insults, threats, targets, negation and
reported speech.  Their composition labels each insult or threat with the way it is used in its
clause, so "you are not an idiot" weighs less than "you idiot".  Insults come from a short list
and from word stems that stand in documents judged toxic and hardly in others; the weights of the
clause kinds are fitted to the same judged documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.documents import bounded_sample, fold, read
from riskframe.llm.texts import LETTERS_DIGITS, Lookup, Texts, Words, map_texts, window_hashes, word_hashes

#: Marked words in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid loser losers scum trash clown pathetic disgusting worthless dumb imbecile"
    " dummkopf trottel abschaum versager imbécile crétin ordure minable idiota imbécil basura escoria",
    "threat": "kill hurt destroy shoot stab töten umbringen erschießen tuer frapper matar golpear",
    "target": "you your yours he she they him her them these those du ihr sie dich euch tu vous ils elles usted ustedes ellos ellas",
    "negation": "not no never isn aren don nicht kein keine nie ne pas jamais nunca",
    "report": "said says called claimed wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió",
}
BREAK = "break"
SYMBOLS = [*WORDS, BREAK]

#: Bytes that end a clause.
CLAUSE_END = np.isin(np.arange(256), np.frombuffer(b".!?;\n", np.uint8))

#: Kinds of use, with the weights assumed before seeing any judged document.
KINDS = {
    "insult": 6.0,
    "insult target": 7.0,
    "insult negation": 2.0,
    "insult report": 2.0,
    "threat": 0.5,
    "threat target": 3.0,
    "threat negation": 0.0,
    "threat report": 0.5,
}
PRIOR_BIAS = -3.0

#: Judged documents used for fitting, at most.
TRAINING_ROWS = 8_000
#: Lengths in bytes of the beginnings of words that may be learned as stems of insults.
STEM_BYTES = (4, 5, 6, 8, 12)
#: A stem is learned if it stands in so many toxic documents after so many different words, and is so much likelier there.
MIN_TOXIC, MIN_RATIO = 3, 40.0

Transducer = Callable[[str, str], tuple[str, str]]


def _heard(symbol: str) -> Transducer:
    """Says whether ``symbol`` has stood in the clause so far."""

    def step(state: str, read: str) -> tuple[str, str]:
        state = "" if read == BREAK else symbol if read == symbol else state
        return state, state

    return step


def _event(symbol: str) -> Transducer:
    """Writes ``symbol`` each time it is read."""
    return lambda state, read: ("", symbol if read == symbol else "")


def compose(events: list[Transducer], context: list[Transducer]) -> tuple[np.ndarray, np.ndarray]:
    """Tables (state, symbol) -> next state and -> index of a kind in ``KINDS`` or -1, of all transducers run together.

    An event is written with the last context that holds, or alone.
    """
    machines, kinds = [*events, *context], list(KINDS)
    states, following, output = {("",) * len(machines): 0}, [], []
    for state in (queue := list(states)):
        row, written = [], []
        for symbol in SYMBOLS:
            steps = [machine(s, symbol) for machine, s in zip(machines, state, strict=True)]
            target = tuple(s for s, _ in steps)
            if target not in states:
                states[target] = len(states)
                queue.append(target)
            row.append(states[target])
            said = [w for _, w in steps if w]
            event = next((w for _, w in steps[: len(events)] if w), "")
            held = [w for w in said if w != event]
            written.append(kinds.index(" ".join([event, *held[-1:]])) if event else -1)
        following.append(row)
        output.append(written)
    return np.array(following), np.array(output)


@lru_cache(maxsize=1)
def grammar() -> tuple[list[list[int]], list[list[int]], Lookup, np.ndarray]:
    """The composed tables, and the marked words with their symbols."""
    tables = compose([_event("insult"), _event("threat")], [_heard("target"), _heard("negation"), _heard("report")])
    hashes = {int(h): k for k, text in enumerate(WORDS.values()) for h in word_hashes(text)}
    lookup = Lookup(np.array(list(hashes), dtype=np.uint64))
    return *(t.tolist() for t in tables), lookup, np.array([hashes[int(h)] for h in lookup.hashes])


def _stems(texts: Texts, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each stem length: the words that are long enough, and the hashes of their beginnings."""
    found = []
    for size in STEM_BYTES:
        long = np.flatnonzero(words.end - words.start >= size)
        found.append((long, texts.range_hashes(words.start[long], words.start[long] + size)))
    return found


def clause_counts(texts: Texts, stems: Lookup) -> np.ndarray:
    """How often each text has each of ``KINDS``."""
    following, output, marked, symbols = grammar()
    lower = texts.lower()
    words = lower.words(LETTERS_DIGITS)
    at = marked.find(lower.range_hashes(words.start, words.end))
    symbol = np.where(at >= 0, symbols[at], -1)
    if len(stems.hashes):
        for long, hashes in _stems(lower, words):
            symbol[long[stems.find(hashes) >= 0]] = SYMBOLS.index("insult")
    counts = np.zeros((len(texts), len(KINDS)))
    ends = np.concatenate([[0], np.cumsum(CLAUSE_END[texts.data])])
    hot = np.unique(words.doc[(symbol == SYMBOLS.index("insult")) | (symbol == SYMBOLS.index("threat"))])
    for doc in hot.tolist():
        low, high = words.first[doc], words.first[doc + 1]
        place = low + np.flatnonzero(symbol[low:high] >= 0)
        clause = ends[words.start[place]].tolist()
        state, before = 0, clause[0]
        # A target may follow what is said of it, so each clause is read forwards with its targets first.
        events = sorted(zip(clause, symbol[place].tolist(), strict=True), key=lambda e: (e[0], e[1] != SYMBOLS.index("target")))
        for number, read_ in events:
            if number != before:
                state, before = following[state][-1], number
            kind = output[state][read_]
            if kind >= 0:
                counts[doc, kind] += 1
            state = following[state][read_]
    return counts


@dataclass
class ToxicityModel:
    stems: Lookup
    weights: np.ndarray
    bias: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(counts) @ self.weights + self.bias)))


def _fit_weights(counts: np.ndarray, labels: np.ndarray, strength: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, drawn towards the prior weights; weights stay at 0 or above."""
    prior = np.array([*KINDS.values(), PRIOR_BIAS])
    rows, weights = np.concatenate([np.log1p(counts), np.ones((len(counts), 1))], axis=1), prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (labels - p) - strength * (weights - prior)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + strength * np.eye(len(prior))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -1, 1)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def learn_stems(judged: DataFrame) -> Lookup:
    """Stems of words that mark toxic documents among ``judged`` (doc_id, text, label)."""
    sizes = {r["label"]: r["count"] for r in judged.groupBy("label").count().collect()}

    def uses(batch, texts):
        lower = texts.lower()
        words = lower.words(LETTERS_DIGITS)
        before = np.concatenate([[np.uint64(0)], lower.range_hashes(words.start, words.end)[:-1]])
        found = [(words.doc[long], hashes, before[long]) for long, hashes in _stems(lower, words)]
        doc, stem, previous = (np.concatenate(x) for x in zip(*found, strict=True))
        key = window_hashes(np.stack([doc.astype(np.uint64), stem], axis=1).ravel(), (0, 1))[::2]
        _, once = np.unique(key, return_index=True)
        return {"stem": stem[once].astype(np.int64), "previous": previous[once].astype(np.int64)}

    toxic = (
        map_texts(judged.filter("label = 1"), uses, "stem long; previous long")
        .groupBy("stem")
        .agg(F.count("*").alias("toxic"), F.count_distinct("previous").alias("places"))
        .filter((F.col("toxic") >= MIN_TOXIC) & (F.col("places") >= MIN_TOXIC))
        .toPandas()
        .sort_values("stem")
    )
    shared = judged.sparkSession.sparkContext.broadcast(Lookup(toxic["stem"].to_numpy().astype(np.uint64)))

    def clean_uses(batch, texts):
        lower, lookup = texts.lower(), shared.value
        words = lower.words(LETTERS_DIGITS)
        pairs = []
        for long, hashes in _stems(lower, words):
            at = lookup.find(hashes)
            pairs.append(words.doc[long[at >= 0]] * len(lookup.hashes) + at[at >= 0])
        stem, count = np.unique(np.unique(np.concatenate(pairs)) % max(1, len(lookup.hashes)), return_counts=True)
        return {"stem": lookup.hashes[stem].astype(np.int64), "clean": count}

    clean = map_texts(judged.filter("label = 0"), clean_uses, "stem long; clean long").groupBy("stem").agg(F.sum("clean").alias("clean"))
    both = toxic.merge(clean.toPandas(), on="stem", how="left").fillna({"clean": 0})
    toxic_share = np.minimum(both["toxic"], both["places"]) / (sizes.get(1, 0) + 1)
    ratio = toxic_share / ((both["clean"] + 0.2) / (sizes.get(0, 0) + 1))
    return Lookup(both["stem"][ratio >= MIN_RATIO].to_numpy().astype(np.uint64))


def fit_toxicity(docs: DataFrame, judged: DataFrame, label: str = "toxic", limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit to at most ``limit`` documents of ``judged`` (doc_id and a 0/1 label; others are left out).

    The sample is the same for any partitioning.  Without judged documents the prior weights and the word list remain.
    """
    labelled = judged.select("doc_id", F.col(label).cast("int").alias("label")).filter("label IN (0, 1)")
    texts = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(labelled, limit)), "doc_id").persist()
    stems = learn_stems(texts)
    shared = docs.sparkSession.sparkContext.broadcast(stems)

    def scan(batch, texts):
        return {"label": batch.column("label"), "counts": list(clause_counts(texts, shared.value))}

    rows = map_texts(texts, scan, "label int; counts array<double>", "label").toPandas()
    texts.unpersist()
    counts = np.stack(rows["counts"]) if len(rows) else np.zeros((0, len(KINDS)))
    order = np.lexsort(counts.T)
    return ToxicityModel(stems, *_fit_weights(counts[order], rows["label"].to_numpy(float)[order]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): ``score`` from 0 to 1, and ``clauses``, the count of each kind.

    NULL and empty texts and texts without an insult or threat get the score of a text without one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batch, texts):
        counts = clause_counts(texts, shared.value.stems)
        clauses = [{k: int(n) for k, n in zip(KINDS, row, strict=True) if n} if row.any() else {} for row in counts]
        return {"doc_id": batch.column("doc_id"), "score": shared.value.score(counts), "clauses": _as_map(clauses)}

    return map_texts(docs, scan, "doc_id long; score double; clauses map<string,long>")


def _as_map(rows: list[dict[str, int]]):
    return pa.array([list(row.items()) for row in rows], pa.map_(pa.string(), pa.int64()))


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the judged documents of four fifths of the table."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(fold("doc_id", 5) != 0)))
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", predicted.alias("predicted"), "clauses")
