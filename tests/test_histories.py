"""Histories of risks against applying the change log row by row."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from riskframe import jobs
from riskframe.schema import ENTERED_COLUMNS, RISK_COLUMNS
from tests.tables import BASE_APPETITE, EXTRA_DEFAULT, LEVELS, change, risk, scoring_rating, write_tables

RANKS = ["Low", "Moderate", "High", "Critical"]
APPETITE = {**BASE_APPETITE, **EXTRA_DEFAULT}


def replay(risks, changes, accounts):
    """All states: after each change that touched something, (change, {id: row before}, {id: row after})."""
    roles = {a["user_name"]: a["role"] for a in sorted(accounts, key=lambda a: -a["id"])}
    now = {r["id"]: {c: r.get(c) for c in RISK_COLUMNS} for r in risks}
    highest, log = max(now, default=0), []
    for c in sorted({c["seq"]: c for c in changes}.values(), key=lambda c: (c["submitted_at"], c["seq"])):
        if c["target_table"] != "risk_data" or c["actor"] not in roles:
            continue
        values = {k: c.get(k) for k in ENTERED_COLUMNS}
        for stage in ("inherent", "residual"):
            values[f"{stage}_risk_rating"] = scoring_rating(c.get(f"{stage}_risk_probability"), c.get(f"{stage}_risk_impact"))
        name, key, before, after = c.get("risk_description"), c.get("target_key"), {}, {}
        if c["action"] == "insert":
            if name is not None and all(r["risk_description"] != name for r in now.values()):
                after = {highest + c["seq"]: {**dict.fromkeys(RISK_COLUMNS), "id": highest + c["seq"], **values}}
        elif roles[c["actor"]] in ("admin", "superadmin") and key is not None:
            if c["action"] == "update":
                before = {i: r for i, r in now.items() if r["risk_description"] == key}
                after = {i: {**r, **values} for i, r in before.items()}
            elif c["action"] == "delete":
                before = {i: r for i, r in now.items() if r["risk_description"] is not None and r["risk_description"].strip(" ") == key}
        for i in before:
            del now[i]
        now.update(after)
        log.append((c, before, after))
    return log


def in_register(row):
    accepted, rating = APPETITE.get(row["risk_type"]), row["residual_risk_rating"]
    return bool(accepted) and rating in RANKS and row["opportunity_type"] != "Yes" and RANKS.index(rating) > max(map(RANKS.index, accepted))


def stays(risks, log):
    inside = {r["id"]: None for r in risks if in_register(r)}
    rows, days = [], sorted({c["submitted_at"].date() for c, _, _ in log})
    for day in days:
        last = {}
        for c, before, after in log:
            if c["submitted_at"].date() == day:
                last.update({**dict.fromkeys(before), **after})
        for i, row in last.items():
            if row is not None and in_register(row):
                inside.setdefault(i, day)
            elif i in inside:
                rows.append((i, inside.pop(i), day))
    return Counter(rows + [(i, entered, None) for i, entered in inside.items()])


def trail(log):
    rows, nothing = [], dict.fromkeys(RISK_COLUMNS)
    for c, before, after in log:
        for i in {**before, **after}:
            old, new = before.get(i, nothing), after.get(i, nothing)
            rows += [
                (c["seq"], c["submitted_at"], c["actor"], c["action"], i, k, *(None if v is None else str(v) for v in (old[k], new[k])))
                for k in RISK_COLUMNS
                if k != "id" and old[k] != new[k]
            ]
    return Counter(rows)


def movements(risks, changes, log):
    now = {r["id"]: r.get("residual_risk_rating") for r in risks}
    times = [c["submitted_at"] for c in changes]
    month, rows = min(times).date().replace(day=1), []
    while month <= max(times).date():
        old = dict(now)
        for c, before, after in log:
            if c["submitted_at"].date().replace(day=1) == month:
                for i in before:
                    del now[i]
                now.update({i: r["residual_risk_rating"] for i, r in after.items()})
        for rating in RANKS:
            was, now_so = {i for i, r in old.items() if r == rating}, {i for i, r in now.items() if r == rating}
            came, went = now_so - was, was - now_so
            counts = len(was), len(came - set(old)), len(came & set(old)), len(went - set(now)), len(went & set(now)), len(now_so)
            rows.append((month, rating, *counts))
        month = (month + dt.timedelta(days=31)).replace(day=1)
    return Counter(rows)


def random_log(seed, n=500):
    """Few descriptions, many renames, ties in time, padded and missing names."""
    draw = random.Random(seed)
    names = ["a", "b", " a", "b ", "c", "d", "A", None]
    accounts = [{"id": 1, "user_name": "boss", "role": "admin"}, {"id": 2, "user_name": "clerk", "role": "user"}]

    def values(i):
        return {
            "risk_description": draw.choice(names), "risk_type": draw.choice(["Ethical Risk", "Strategic Risk", "Other", None]),
            "residual_risk_probability": draw.choice([*LEVELS, "high"]), "residual_risk_impact": draw.choice(LEVELS),
            "opportunity_type": draw.choice(["No", "No", "Yes", None]), "unit": draw.choice(["Finance", None]), "updated_by": f"u{i % 3}",
            "date_last_updated": draw.choice([None, dt.date(2025, 1, 2)]),
        }

    def submitted():
        return dt.datetime(2025, 1, 20) + dt.timedelta(hours=12 * draw.randrange(120))

    risks = [risk(3 * i, **values(i), residual_risk_rating=draw.choice([*RANKS, None])) for i in range(14)]
    changes = [
        change(i, draw.choice(["insert", "update", "update", "update", "delete", "archive"]), submitted_at=submitted(), target_key=draw.choice(names),
               actor=draw.choice(["boss", "boss", "boss", "clerk", None]), **values(i))
        for i in range(n)
    ]
    return risks, changes + changes[:7], accounts


def check(spark, folder, risks, changes, accounts):
    log = replay(risks, changes, accounts)
    found = [Counter(map(tuple, job(spark, folder).collect())) for job in (jobs.register_history, jobs.risk_audit_trail, jobs.monthly_risk_movements)]
    assert found[0] == stays(risks, log)
    assert found[1] == trail(log)
    assert found[2] == movements(risks, changes, log)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_logs(spark, seed):
    risks, changes, accounts = random_log(seed)
    check(spark, write_tables(spark, risk_data=risks, risk_changes=changes, accounts=accounts), risks, changes, accounts)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    check(spark, folder, *(pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in ("risk_data", "risk_changes", "accounts")))


def test_no_changes_and_no_risks(spark):
    critical = risk(5, risk_type="Ethical Risk", residual_risk_rating="Critical")
    folder = write_tables(spark, risk_data=[critical], risk_changes=[], accounts=[])
    assert [tuple(r) for r in jobs.register_history(spark, folder).collect()] == [(5, None, None)]
    assert jobs.risk_audit_trail(spark, folder).count() == jobs.monthly_risk_movements(spark, folder).count() == 0
    new = change(4, "insert", actor="boss", risk_description="x", risk_type="Ethical Risk", residual_risk_probability="High", residual_risk_impact="High")
    folder = write_tables(spark, risk_data=[], risk_changes=[new], accounts=[{"id": 1, "user_name": "boss"}])
    assert [tuple(r) for r in jobs.register_history(spark, folder).collect()] == [(4, dt.date(2025, 1, 1), None)]
