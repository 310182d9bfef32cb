"""Changes that nobody could have signed in for, against applying the account log row by row."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pyarrow.parquet as pq

from riskframe import jobs
from tests.tables import change, write_tables


def replay(changes: list[dict], accounts: list[dict], log: list[dict]) -> dict[int, str]:
    """The reason for each risk change that has one, by seq."""
    supers = {a["user_name"] for a in accounts if a["role"] == "superadmin"}
    now = [dict(a) for a in accounts]
    added = max((a["id"] for a in accounts), default=0)
    waiting = sorted((c for c in log if c["actor"] in supers), key=lambda c: (c["submitted_at"], c["seq"]))
    reasons = {}
    for c in sorted({c["seq"]: c for c in changes}.values(), key=lambda c: c["submitted_at"]):
        while waiting and waiting[0]["submitted_at"] <= c["submitted_at"]:
            e = waiting.pop(0)
            own = [a for a in now if a["user_name"] == e["user_name"]]
            if e["action"] == "add" and not own:
                added += 1
                now.append({"id": added, "user_name": e["user_name"], "has_password": e["has_password"], "role": None, "expiry_date": None})
            elif e["action"] == "update":
                for a in own:
                    a.update(role=e["role"], expiry_date=e["expiry_date"] and e["expiry_date"].isoformat())
            elif e["action"] == "delete":
                now = [a for a in now if a["user_name"] != e["user_name"]]
        account = min((a for a in now if a["user_name"] == c["actor"]), key=lambda a: a["id"], default=None)
        if reason := fault(account, c["submitted_at"].date()):
            reasons[c["seq"]] = reason
    return reasons


def fault(account: dict | None, day: dt.date) -> str | None:
    if account is None:
        return "unknown"
    if not account["has_password"]:
        return "no_password"
    if account["expiry_date"]:
        try:
            assert re.fullmatch("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", account["expiry_date"])
            expiry = dt.date(*map(int, account["expiry_date"].split("-")))
        except (AssertionError, ValueError):
            return "invalid_expiry"
        if expiry <= day:
            return "expired"
    return None if account["role"] else "no_role"


def found(spark, folder):
    rows = jobs.changes_without_sign_in(spark, folder).collect()
    assert len({r["seq"] for r in rows}) == len(rows)
    return {r["seq"]: r["reason"] for r in rows}


def test_given_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        if os.path.isdir(folder):
            changes, accounts, log = (
                pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist() for t in ("risk_changes", "accounts", "account_changes")
            )
            assert found(spark, folder) == replay(changes, accounts, log)


def test_few_names_with_many_lives(spark):
    # Times tie often, so that the order of both logs matters.
    draw = random.Random(8)

    def moment():
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=6 * draw.randrange(60))

    names = ["ann", "bo", "cy", "Ann"]
    accounts = [{"id": 1, "user_name": "root", "has_password": True, "role": "superadmin"}]
    accounts += [
        {"id": 9 - k, "user_name": draw.choice(names[:2]), "has_password": k != 2, "role": "user", "expiry_date": e}
        for k, e in enumerate(["2025-01-09", "", None, "2025-02-30"])
    ]
    log = [
        {
            "seq": k, "submitted_at": moment(), "action": draw.choice(["add", "add", "update", "update", "delete", "ADD"]),
            "actor": draw.choice(["root", "root", "root", "ann", None]), "user_name": draw.choice(names), "role": draw.choice(["user", "", None]),
            "expiry_date": draw.choice([None, moment().date()]), "has_password": draw.choice([True, True, False]),
        }
        for k in range(150)
    ]
    changes = [change(k, "update", submitted_at=moment(), actor=draw.choice([*names, None])) for k in range(400)]
    folder = write_tables(spark, risk_changes=changes + changes[:5], accounts=accounts, account_changes=log)
    assert found(spark, folder) == replay(changes, accounts, log)
    assert found(spark, write_tables(spark, risk_changes=changes[:3], accounts=[], account_changes=[])) == dict.fromkeys(range(3), "unknown")
