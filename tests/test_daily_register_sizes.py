"""The day-by-day register sizes equal a brute-force replay of the change log.

The brute force applies each day's authorized risk_data changes to whole rows in
plain Python (deletes by trimmed description, the day's last update per key with
re-rating and renames, the day's first insert per new description) and counts
the register after every day.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from riskframe import jobs

LEVEL = {"Very Low": 1, "Low": 2, "Medium": 3, "High": 4, "Very High": 5}
RANK = {"Low": 1, "Moderate": 2, "High": 3, "Critical": 4}


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def brute_force_sizes(folder: str) -> list[tuple[dt.date, int]]:
    scoring = {(r["probability"], r["impact"]): r["rating"] for r in _rows(folder, "rating_matrix") if r["matrix"] == "scoring"}
    ceiling = {}
    for r in _rows(folder, "appetite"):
        if r["policy"] == "default":
            ceiling[r["risk_type"]] = max(RANK.get(x, 0) for x in r["risk_appetite"]) if r["risk_appetite"] else None

    def in_register(row):
        c = ceiling.get(row["risk_type"])
        rk = RANK.get(row["residual_risk_rating"])
        return c is not None and rk is not None and rk > c and row["opportunity_type"] != "Yes"

    accounts = {}
    for a in sorted(_rows(folder, "accounts"), key=lambda a: a["id"]):
        accounts.setdefault(a["user_name"], a)
    seen, log = set(), []
    for c in sorted(_rows(folder, "risk_changes"), key=lambda c: c["seq"]):
        if c["seq"] in seen or c["target_table"] != "risk_data":
            continue
        seen.add(c["seq"])
        acct = accounts.get(c["actor"])
        ok = (c["action"] == "insert" and acct is not None) or (
            c["action"] in ("update", "delete") and acct is not None and acct["role"] in ("admin", "superadmin")
        )
        if ok:
            log.append(c)

    state = [dict(r) for r in _rows(folder, "risk_data")]
    out = []
    for day in sorted({c["submitted_at"].date() for c in _rows(folder, "risk_changes")}):
        batch = [c for c in log if c["submitted_at"].date() == day]
        deletes = {c["target_key"] for c in batch if c["action"] == "delete" and c["target_key"] is not None}
        winners = {}
        for c in batch:
            if c["action"] == "update" and c["target_key"] is not None:
                if c["target_key"] not in winners or c["seq"] > winners[c["target_key"]]["seq"]:
                    winners[c["target_key"]] = c
        before = {r["risk_description"] for r in state}
        nxt = []
        for r in state:
            d = r["risk_description"]
            if d is not None and d.strip(" ") in deletes:
                continue
            w = winners.get(d) if d is not None else None
            if w is not None:
                r = dict(r, risk_description=w["risk_description"], risk_type=w["risk_type"],
                         opportunity_type=w["opportunity_type"],
                         residual_risk_rating=scoring.get((LEVEL.get(w["residual_risk_probability"]), LEVEL.get(w["residual_risk_impact"]))))
            nxt.append(r)
        first = {}
        for c in batch:
            d = c["risk_description"]
            if c["action"] == "insert" and d is not None and (d not in first or c["seq"] < first[d]["seq"]):
                first[d] = c
        for d, c in first.items():
            if d not in before:
                nxt.append({"risk_description": d, "risk_type": c["risk_type"], "opportunity_type": c["opportunity_type"],
                            "residual_risk_rating": scoring.get((LEVEL.get(c["residual_risk_probability"]), LEVEL.get(c["residual_risk_impact"])))})
        state = nxt
        out.append((day, sum(1 for r in state if in_register(r))))
    return out


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_daily_register_sizes_match_brute_force(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    got = [(r["day"], r["register_size"]) for r in jobs.daily_register_sizes(spark, folder).collect()]
    assert got == brute_force_sizes(folder)


def test_components_label_long_chains_and_isolated_nodes(spark):
    from riskframe.plans.replay import linked_names

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    cycle = [("c1", "c2"), ("c2", "c3"), ("c3", "c1")]
    pair = [("z", "y")]
    links = spark.createDataFrame(chain + cycle + pair + [("solo", None)], "a string, b string")
    names = sorted({x for e in chain + cycle + pair for x in e} | {"solo", "alone"})
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r["node"]: r["comp"] for r in linked_names(nodes, links).collect()}
    assert set(got) == set(names)
    assert {got[f"n{i:03d}"] for i in range(61)} == {"n000"}
    assert {got[c] for c in ("c1", "c2", "c3")} == {"c1"}
    assert got["z"] == got["y"] == "y" and got["solo"] == "solo" and got["alone"] == "alone"
