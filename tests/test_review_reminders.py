"""Reminders for risks left alone: the same ones however the log is cut, each sent once."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from riskframe import jobs
from riskframe.schema import CHANGE_SCHEMA
from riskframe.streaming.reminders import run_review_reminders
from tests.tables import change

START = dt.datetime(2024, 1, 1)


def expected(log):
    unique = list({c["seq"]: c for c in log}.values())
    counted = [c for c in unique if c["target_table"] == "risk_data" and c["action"] in ("insert", "update", "delete")]
    touched = {}
    for c in counted:
        for name in {c.get("target_key"), c.get("risk_description")} - {None}:
            touched.setdefault(name, []).append((c["submitted_at"], c["seq"]))
    latest, out = max(c["submitted_at"] for c in log), {}
    for c in counted:
        name, at = c.get("risk_description"), (c["submitted_at"], c["seq"])
        due = c["submitted_at"] + dt.timedelta(days=90)
        if c["action"] != "delete" and name is not None and due <= latest - dt.timedelta(days=7):
            if not any(at < other and other[0] <= due for other in touched[name]):
                out[c["seq"]] = (c["submitted_at"], name, c.get("risk_owners"), due)
    return out


def made_up_log(seed, n):
    """Changes of few risks over three years; some arrive days late, some twice."""
    rng, log = random.Random(seed), []
    for seq in range(n):
        at = START + dt.timedelta(days=seq * 1100 // n, hours=rng.randrange(24)) - dt.timedelta(days=rng.choice([0, 0, 0, 5]))
        names = [None, *(f"risk {k}" for k in range(12))]
        log.append(
            change(seq, rng.choice(["insert", "update", "update", "delete", "Update"]), rng.choice(["risk_data"] * 4 + ["risk_register"]))
            | {"submitted_at": at, "risk_description": rng.choice(names), "target_key": rng.choice(names), "risk_owners": f"owner {seq}"}
        )
        if rng.random() < 0.1:
            log.append(log[-1])
    return log


def found(rows):
    result = {r["seq"]: tuple(r)[1:] for r in rows}
    assert len(result) == len(rows)
    return result


def test_restarts_and_late_rows_change_nothing(spark):
    log = made_up_log(5, 160)
    # Exactly 90 days later still counts as touched; one microsecond more doesn't.
    for k, extra in enumerate((0, 1)):
        log.append(change(1000 + k, "insert", risk_description=f"edge {k}") | {"submitted_at": START + dt.timedelta(days=1095)})
        log.append(change(1010 + k, "delete", target_key=f"edge {k}") | {"submitted_at": START + dt.timedelta(days=1185, microseconds=extra)})
    log.append(change(1020, "other") | {"submitted_at": START + dt.timedelta(days=1192)})
    inbox, out = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="reminders-")
    cuts = [0, 50, 51, 120, len(log)]
    for low, high in zip(cuts, cuts[1:]):
        data = [tuple(c.get(f.name) for f in CHANGE_SCHEMA.fields) for c in log[low:high]]
        spark.createDataFrame(data, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        rows = run_review_reminders(spark, inbox, out).collect()
        assert found(rows) == expected(log[:high])
    assert 1001 in found(rows) and 1000 not in found(rows)


def test_whole_tables(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        if os.path.isdir(folder):
            log = [r.asDict() for r in spark.read.parquet(f"{folder}/risk_changes.parquet").collect()]
            assert found(jobs.stream_review_reminders(spark, folder).collect()) == expected(log)
