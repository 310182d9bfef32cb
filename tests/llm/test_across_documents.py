"""Operators that compare documents, against brute force over all pairs or windows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np

from riskframe.llm import decontamination, language_model, near_duplicates, pitman_yor, repeated_spans
from riskframe.llm.stages import Stages
from riskframe.llm.suffix_array import repeated_windows
from tests.llm.helpers import ODD, by_id, documents, prose


def edited(text: str, edits: int, seed: int) -> str:
    """The text with some words replaced."""
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


def test_leaks_with_replaced_words(spark):
    items = [prose(k, 30) for k in range(20)] + [prose(0, 30), "too short", None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    texts = [f"{prose(100 + k, 50)} {edited(items[k], k % 3, k).upper()}. {prose(200 + k, 50)}" for k in range(20)]
    texts += [prose(300 + k, 200) for k in range(20)] + ODD
    docs = documents(spark, texts)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(20)}
    assert all(r["first_word"] == 50 for r in found)
    left = decontamination.remove_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(range(20, len(texts)))
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_shared_prompt_is_one_row_for_each_document(spark):
    """Items with a prompt in common don't multiply the documents that hold it; real leaks keep their own row."""
    def own(name, n):
        return " ".join(f"{name}w{k}" for k in range(n))

    prompt, n = prose(70, 16), 60
    items = spark.createDataFrame([(k, f"{prompt} {own(f'item{k}', 20)}") for k in range(n)], "item_id long, text string")
    texts = [f"{own(f'before{k}', 30)} {prompt} {own(f'after{k}', 30)}" for k in range(n)] + [f"{own('before', 30)} {prompt} {own('item7', 20)}"]
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    shared = {(r["doc_id"], r["item_id"], r["n_items"]) for r in found if r["n_items"] > 1}
    assert shared == {(k, 0, n) for k in range(n)} | {(n, 0, n - 1)}
    assert [(r["doc_id"], r["item_id"], r["n_found"], r["first_word"]) for r in found if r["n_items"] == 1] == [(n, 7, 36, 30)]


def test_leaks_of_parts_and_with_inserted_words(spark):
    item, long, loop = prose(1, 30).split(), prose(2, 1000).split(), "one two three four " * 10
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(long)), (2, loop)], "item_id long, text string")
    cut = [*item[:10], "inserted", *item[10:20], "again", *item[20:]]
    missing = [*item[:9], *item[10:19], *item[20:]]
    texts = [" ".join([prose(9, 40), *part, prose(8, 40)]) for part in (cut, missing, long[300:329], long[:8], loop.split()[:8])]
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 0), (2, 1)}


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(len(words) - 4)) if len(words) > 4 else frozenset([tuple(words)] if words else [])


def groups(texts: list[str | None]) -> list[int]:
    """Smallest id reachable over links of similarity 0.75, by comparing all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    # One large group whose members are linked to some others only, compared in several blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    base = prose(1, 200)
    texts = [edited(base, 2 + k % 7, k) for k in range(90)] + [base] * 5
    texts += [prose(k, 60) for k in range(2, 30)] + [edited(prose(k, 60), 1, k) for k in range(2, 30)]
    texts += ["one two", "One  two", "one two three", *ODD, *ODD]
    found = by_id(near_duplicates.group_near_duplicates(documents(spark, texts)))
    assert [found[i]["component_id"] for i in range(len(texts))] == groups(texts)
    assert all(found[i]["n_shingles"] == len(shingles(t)) for i, t in enumerate(texts))
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(groups(texts))
    assert near_duplicates.group_near_duplicates(documents(spark, [])).count() == 0


def cut(texts: list[str | None], width: int = 200) -> list[tuple[int, int, str]]:
    """Bytes removed, runs removed and digest of the rest, by counting every window."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k : k + width] for d in data for k in range(len(d) - width + 1))
    out = []
    for d in data:
        covered = np.zeros(len(d) + 1, dtype=bool)
        for k in range(len(d) - width + 1):
            if times[d[k : k + width]] > 1:
                covered[k : k + width] = True
        rest = bytes(b for b, gone in zip(d, covered, strict=False) if not gone)
        out.append((int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest()))
    return out


def test_repeated_passages_match_all_windows(spark, monkeypatch):
    passage = prose(7, 60)
    texts = [f"{prose(k, 20)} {passage if k % 3 else passage[:230]} ü{prose(50 + k, 20)}" for k in range(40)]
    texts += [prose(90, 100), prose(90, 100), prose(91, 50) + "\n" + prose(91, 50), "ab" * 300, *ODD[:-1]]
    expected = cut(texts)
    for shard_runs in (repeated_spans.SHARD_RUNS, 3):
        stages = Stages(spark, "test")
        found = {r["doc_id"]: r["windows"] for r in repeated_spans.find_repeated_spans(documents(spark, texts), stages, shard_runs).collect()}
        spans = [repeated_spans.covered(found.get(i, [])) for i in range(len(texts))]
        assert [(sum(b - a for a, b in s), len(s)) for s in spans] == [e[:2] for e in expected]
    removed = by_id(repeated_spans.remove_repeated_spans(documents(spark, texts)))
    assert [removed[i]["kept_sha256"] for i in range(len(texts))] == [e[2] for e in expected]


def test_suffix_array_windows():
    draw = np.random.default_rng(1)
    data = draw.integers(0, 2, 3000, dtype=np.uint8)
    text = data.tobytes()
    times = Counter(text[k : k + 20] for k in range(len(text) - 19))
    assert repeated_windows(data, 20)[: len(text) - 19].tolist() == [times[text[k : k + 20]] > 1 for k in range(len(text) - 19)]


def test_language_model_scores(spark):
    texts = [prose(k, 120) for k in range(60)] + ODD[:-1]
    docs = documents(spark, texts)
    found = by_id(language_model.score_texts(docs, docs.filter("doc_id % 5 <> 1")))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    times = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    n, v = sum(times.values()), len(times)
    for i, own in enumerate(tokens):
        score = sum(math.log10((times[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert math.isclose(found[i]["base_score"], score, rel_tol=1e-9)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(times[w] > 0 for w in own), n)
    # Held-out prose is likelier than the same letters in another order.
    mixed = documents(spark, ["".join(random.Random(k).sample(texts[k], len(texts[k]))) for k in (1, 6, 11)])
    worse = by_id(language_model.score_texts(mixed, docs.filter("doc_id % 5 <> 1")))
    assert all(found[5 * k + 1]["score"] > worse[k]["score"] + 50 for k in range(3))
    assert by_id(language_model.score_texts(docs.limit(1), docs.limit(0)))[0]["n_known"] == 0


def test_language_model_learns_rare_words_of_a_large_corpus(spark, monkeypatch):
    # Made-up words, seen three times among nine million bytes.
    rare = "zyqwxvk jbvqzhx"
    training = documents(spark, [prose(k, 400) * 90 for k in range(40)] + [rare] * 3)
    new = documents(spark, [rare, "xkvwqyz xhzqvbj"])
    found = by_id(language_model.score_texts(new, training))
    assert found[0]["score"] > -10 and found[1]["score"] < -25
    # How contexts are dealt out, and which chances are joined, changes nothing.
    monkeypatch.setattr(language_model, "KEYS_AT_ONCE", 50)
    monkeypatch.setattr(language_model, "MIN_KEY_SHARE", 1.0)
    again = by_id(language_model.score_texts(new, training.repartition(3)))
    assert all(math.isclose(found[k]["score"], again[k]["score"], rel_tol=1e-9) for k in range(2))


def test_texts_with_both_marks_score_like_two_tables(spark, monkeypatch):
    docs = documents(spark, [prose(k, 80) for k in range(20)] + ODD[:-1])
    expected = by_id(language_model.score_texts(docs, docs.filter("doc_id % 5 <> 1")))
    monkeypatch.setattr(language_model, "COUNTED_AT_ONCE", 100)
    marked = docs.selectExpr("doc_id", "text", "true AS scored", "doc_id % 5 <> 1 AS learned")
    found = by_id(language_model.score_marked_texts(marked))
    assert found.keys() == expected.keys()
    for k, row in expected.items():
        assert all(math.isclose(found[k][c], row[c], rel_tol=1e-9) for c in row.asDict())


def test_seating_many_customers_takes_few_steps(monkeypatch):
    customers, rate, steps = np.full(40, 10**6), np.linspace(2000, 6000, 40), []
    draws = np.random.default_rng(5)

    def draw(at, step):
        steps.append(step)
        return draws.random(len(at))

    monkeypatch.setattr(pitman_yor, "SINGLE_TABLES", 10**9, raising=False)
    singly = pitman_yor.seat(customers, rate, draw)
    monkeypatch.undo()
    steps.clear()
    tables = pitman_yor.seat(customers, rate, draw)
    assert len(steps) < 6000 < singly.min()
    assert np.allclose(tables, singly, rtol=0.05) and math.isclose(tables.sum(), singly.sum(), rel_tol=0.005)


def test_chances_after_one_seating_add_up_to_one():
    draw = np.random.default_rng(3)
    keys, counts = np.unique(draw.integers(0, 3, (5000, 6)) @ (256 ** np.arange(6)), return_counts=True)
    model = pitman_yor.fit(keys.astype(np.uint64), counts, range(6), samples=1)[0]
    for context in (keys[0] >> 8, keys[-1] >> 8, 77):
        after = (context << 8) + np.arange(256)
        assert math.isclose(model.probabilities(after.astype(np.uint64)).sum(), 1)
