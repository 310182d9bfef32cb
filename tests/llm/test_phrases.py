"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from riskframe.llm import membership, phrases
from riskframe.llm.stages import Stages
from tests.llm.helpers import ODD, documents, prose


def counted(texts, langs, longest=3):
    """Occurrences of all phrases by language; '' stands for all words."""
    found = defaultdict(Counter)
    for text, lang in zip(texts, langs, strict=True):
        own = found[lang or "und"]
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            own[""] += len(words)
            own.update(" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return found


def report(found, most):
    rows = []
    for lang, times in found.items():
        covered, scored = Counter(), []
        candidates = {p: a for p, a in times.items() if " " in p and a >= 10}
        for p, a in candidates.items():
            for inner in (p.split(" ", 1)[1], p.rsplit(" ", 1)[0]):
                covered[inner] = max(covered[inner], a)
        for p, a in candidates.items():
            if covered[p] == 0 or 100 * covered[p] < 50 * a:
                words = p.split(" ")
                cuts = [(times[" ".join(words[:k])], times[" ".join(words[k:])]) for k in range(1, len(words))]
                score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, p.encode(), left, right))
        rows += [(lang, i + 1, p.decode(), -a, x, y, times[""], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:most])]
    return set(rows)


def corpus():
    draw = random.Random(4)
    fixed = ["open source licence", "Open\tsource  code", "new york, new york", "ß ü ß ü ß ü", "10 % of all", "of all the people"]
    texts = [" ".join(draw.choice([prose(draw.randrange(60), 3), draw.choice(fixed), ". "]) for _ in range(60)) for _ in range(60)]
    texts += ["again and again"] * 30 + ODD
    return texts, [draw.choice(["en", "en", "de", None]) for _ in texts]


def test_report_matches_counting_everything(spark, tmp_path):
    texts, langs = corpus()
    documents(spark, texts, langs).write.parquet(str(tmp_path / "documents.parquet"))
    for most in (2000, 7):
        assert {tuple(r) for r in phrases.phrase_report(spark, str(tmp_path), most).collect()} == report(counted(texts, langs), most)


def test_the_sample_and_the_filter_change_nothing(spark, monkeypatch):
    texts, langs = corpus()
    expected = {(lang, p, n) for lang, own in counted(texts, langs, 4).items() for p, n in own.items() if n >= 12 or p == ""}
    docs = documents(spark, texts, langs)
    # No proposal at all, everything proposed, and a filter so small that it lets nearly everything through.
    for sampled, seen, bits in ((1, 10**9, 20), (1, 1, 22), (8, 2, 10)):
        monkeypatch.setattr(phrases, "SAMPLED", sampled)
        monkeypatch.setattr(phrases, "SEEN", seen)
        monkeypatch.setattr(membership, "SEGMENT_BITS", min(bits, 20))
        monkeypatch.setattr(phrases, "large_filter_bits", lambda rows, bits=bits: bits)
        found = phrases.frequent_phrases(docs, Stages(spark, "test"), longest=4, least=12)
        assert {tuple(r) for r in found.collect()} == expected
    assert phrases.collocations(phrases.frequent_phrases(docs.limit(0), Stages(spark, "test"))).count() == 0
