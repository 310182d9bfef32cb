"""Descriptions a few typing mistakes apart, and edits of risks that never existed, against plain Python."""

from __future__ import annotations

import glob
import os
import random
import re

import pyarrow.parquet as pq

from riskframe import jobs
from riskframe.operators.lookalikes import close_texts
from tests.tables import change, risk, write_tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return re.sub(r"\s+", " ", text.strip()).lower()


def digits(text):
    return re.sub(r"\D", "", text)


def close(a, b):
    return abs(len(a) - len(b)) <= 2 and digits(a) == digits(b) and distance(a, b) <= 2


def texts_with_typos(seed, n):
    rng, found = random.Random(seed), {"", "a", "ab", "1", "é"}
    for _ in range(n):
        text = [rng.choice("abé 1") for _ in range(rng.randrange(12))]
        found.add("".join(text))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randrange(2)] = rng.choice(["", "b", "x"])
        found.add("".join(text))
    return sorted(found)


def test_no_close_pair_is_missed(spark):
    texts = texts_with_typos(3, 250)
    given = spark.createDataFrame([(t,) for t in texts], "plain string")
    found = {(r["plain"], r["other"]): r["edits"] for r in close_texts(given, given).collect()}
    assert found == {(a, b): distance(a, b) for a in texts for b in texts if close(a, b)}


def test_lookalikes_of_risks(spark):
    names = ["Loss of keys 12", "loss  of keys 12 ", "Los of key 12", "Loss of keys 13", "Theft", "Thetf", None, "", "Loss of keys 12"]
    found = jobs.description_lookalikes(spark, write_tables(spark, risk_data=[risk(k, risk_description=n) for k, n in enumerate(names)]))
    assert {tuple(r) for r in found.collect()} == {("Los of key 12", "Loss of keys 12", 2, 1, 3), ("Theft", "Thetf", 2, 1, 1)}


def expected(risks, changes):
    changes = list({c["seq"]: c for c in changes if c["target_table"] == "risk_data"}.values())
    names = {r["risk_description"] for r in risks} | {c["risk_description"] for c in changes if c["action"] == "insert"}
    names |= {c["risk_description"] for c in changes if c["action"] == "update" and c["target_key"] not in (None, c["risk_description"])}
    names -= {None}
    trimmed, by_digits, out = {n.strip(" ") for n in names}, {}, {}
    for n in names:
        by_digits.setdefault(digits(n), []).append((plain(n), n))
    for c in changes:
        key = c["target_key"]
        if c["action"] not in ("update", "delete") or key in (names if c["action"] == "update" else trimmed):
            continue
        near = [(distance(plain(key), p), n) for p, n in by_digits.get(digits(key), []) if close(plain(key), p)] if key is not None else []
        edits, name = min(near, default=(None, None))
        out[c["seq"]] = (c["submitted_at"], c["actor"], c["action"], key, name, edits)
    return out


def rows(folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    return [r for f in glob.glob(f"{path}/*.parquet") or [path] for r in pq.read_table(f).to_pylist()]


def test_lost_changes(spark, data_root):
    risks = [risk(1, risk_description=" Fire in store 4 "), risk(2, risk_description="Fire in stove 4"), risk(3, risk_description=None)]
    log = [
        change(1, "delete", target_key="Fire in store 4"),
        change(2, "update", target_key="Fire in store 4", risk_description="Fire in store 4"),
        change(3, "update", target_key="FIRE in\xa0stoe 4", risk_description="Flood"),
        change(4, "delete", target_key="Fire in store 5"),
        change(5, "update", target_key=None, risk_description="Never known"),
        change(6, "delete", target_key="Flod"),
        change(6, "delete", target_key="Flod"),
        change(7, "Delete", target_key="Flod"),
        change(8, "delete", "risk_register", target_key="Flod"),
        change(9, "insert", risk_description="Theft"),
        change(10, "delete", target_key=""),
    ]
    own = write_tables(spark, risk_data=risks, risk_changes=log)
    result = {r["seq"]: (r["suggestion"], r["edits"]) for r in jobs.lost_changes(spark, own).collect()}
    assert result == {2: (" Fire in store 4 ", 0), 3: (" Fire in store 4 ", 1), 4: (None, None), 5: (None, None), 6: ("Flood", 1), 10: (None, None)}
    for folder in [own, *(f for f in (os.path.join(data_root, n) for n in ("sf0.001", "odd")) if os.path.isdir(f))]:
        found = jobs.lost_changes(spark, folder).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == expected(rows(folder, "risk_data"), rows(folder, "risk_changes"))
        assert len({r[0] for r in found}) == len(found)
