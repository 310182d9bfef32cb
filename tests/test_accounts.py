"""Account administration and sign-in status."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from riskframe import jobs
from tests.tables import write_tables


def brute_force_accounts(accounts: list[dict], changes: list[dict]) -> list[tuple]:
    """Apply the log one change at a time in seq order, as an administrator would."""
    supers = {a["user_name"] for a in accounts if a["role"] == "superadmin"}
    state = [dict(a) for a in accounts]
    next_id = max([a["id"] for a in accounts], default=0)
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["actor"] not in supers:
            continue
        name = c["user_name"]
        if c["action"] == "add" and not any(a["user_name"] == name for a in state):
            next_id += 1
            state.append({"id": next_id, "user_name": name, "has_password": c["has_password"], "expiry_date": None, "role": None})
        elif c["action"] == "update":
            for a in state:
                if a["user_name"] == name:
                    a["role"] = c["role"]
                    a["expiry_date"] = c["expiry_date"].isoformat() if c["expiry_date"] else None
        elif c["action"] == "delete":
            state = [a for a in state if a["user_name"] != name]
    return state


def _key(rows):
    # New ids are only required to be fresh, so compare new accounts without them.
    return sorted((r["user_name"], r["has_password"], r["expiry_date"], r["role"]) for r in rows)


def _acct(id, name, role="user", expiry=None, has_password=True):
    return {"id": id, "user_name": name, "has_password": has_password, "expiry_date": expiry, "role": role}


def _ch(seq, action, name, actor="root", role=None, expiry=None, has_password=None):
    return {"seq": seq, "submitted_at": dt.datetime(2025, 1, 1) + dt.timedelta(days=seq), "action": action,
            "actor": actor, "user_name": name, "role": role, "expiry_date": expiry, "has_password": has_password}


def test_sequential_rules_on_hand_built_log(spark):
    # Made-up accounts and administration log for the test.
    accounts = [_acct(1, "root", "superadmin"), _acct(2, "amy"), _acct(3, "amy"), _acct(5, "bob", "admin", "2026-01-01")]
    log = [
        _ch(1, "update", "amy", role="admin", expiry=dt.date(2027, 1, 2)),
        _ch(2, "delete", "amy"),
        _ch(3, "update", "amy", role="ghost"),
        _ch(4, "add", "amy", has_password=False),
        _ch(5, "add", "amy", has_password=True),
        _ch(6, "update", "amy", role="user"),
        _ch(7, "add", "bob", has_password=False),
        _ch(8, "update", "bob", actor="bob", role="superadmin"),
        _ch(9, "update", "bob", actor="Root", role="superadmin"),
        _ch(10, "add", "cat", has_password=True),
        _ch(11, "archive", "cat"),
        _ch(12, "update", "dan", role="user"),
    ]
    folder = write_tables(spark, policy=False, accounts=accounts, account_changes=log)
    got = [r.asDict() for r in jobs.apply_account_changes(spark, folder).collect()]
    assert _key(got) == _key(brute_force_accounts(accounts, log))
    ids = [r["id"] for r in got]
    assert len(set(ids)) == len(ids)
    assert all(r["id"] > 5 for r in got if r["user_name"] in ("amy", "cat"))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_brute_force_on_the_tables(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    accounts = pq.read_table(f"{folder}/accounts.parquet").to_pylist()
    changes = pq.read_table(f"{folder}/account_changes.parquet").to_pylist()
    got = [r.asDict() for r in jobs.apply_account_changes(spark, folder).collect()]
    assert _key(got) == _key(brute_force_accounts(accounts, changes))


def test_account_status_first_rule_wins(spark):
    # Made-up accounts with deliberately malformed expiry dates.
    accounts = [
        _acct(1, "a", role=None, expiry="2020-01-01", has_password=False),
        _acct(2, "b", expiry="31/12/2025"),
        _acct(3, "c", expiry="2025-6-30"),
        _acct(4, "d", role="", expiry="2025-07-01"),
        _acct(5, "e", role="viewer", expiry=""),
        _acct(6, "f", expiry="2025-02-30"),
        _acct(7, "g", expiry="2025-06-01 00:00:00"),
        _acct(8, "h", role="Admin", expiry=None),
    ]
    folder = write_tables(spark, policy=False, accounts=accounts)
    got = {r["id"]: (r["status"], r["expiry"]) for r in jobs.account_status(spark, folder).collect()}
    assert got == {
        1: ("no_password", dt.date(2020, 1, 1)),
        2: ("invalid_expiry", None),
        3: ("expired", dt.date(2025, 6, 30)),
        4: ("no_role", dt.date(2025, 7, 1)),
        5: ("active", None),
        6: ("invalid_expiry", None),
        7: ("invalid_expiry", None),
        8: ("active", None),
    }
