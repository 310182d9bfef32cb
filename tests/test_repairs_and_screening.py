"""Repairs, merges and screened loads against plain Python, and their laws on the snapshots they write."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from riskframe import jobs
from riskframe.functions.labels import LEVELS, RATINGS, RISK_TYPES
from riskframe.plans import loads
from riskframe.schema import RISK_COLUMNS
from riskframe.sources.tables import read_risks, read_upload
from tests.tables import risk, scoring_rating, write_tables

LABELS = {
    "risk_type": RISK_TYPES,
    **{f"{stage}_risk_{part}": LEVELS for stage in ("inherent", "residual") for part in ("probability", "impact")},
    "inherent_risk_rating": RATINGS,
    "residual_risk_rating": RATINGS,
    "adequacy": ("Weak", "Acceptable", "Strong"),
    "direction": ("Increasing", "Decreasing", "Stable"),
    "status": ("Open", "Closed"),
    "opportunity_type": ("No", "Yes"),
}
TYPOS = {"enviromental risk": "Environmental Risk", "envioronmental risk": "Environmental Risk", "technlogical risk": "Technological Risk"}


def folders(data_root):
    return [f for f in (os.path.join(data_root, name) for name in ("sf0.001", "odd")) if os.path.isdir(f)]


def rows(path):
    return [r for f in glob.glob(f"{path}/*.parquet") or [path] for r in pq.read_table(f).to_pylist()]


def table(folder, name):
    return rows(os.path.join(folder, f"{name}.parquet"))


def written(out, job, name="risk_data"):
    return rows(glob.glob(f"{out}/{job}/*/{name}")[0])


def test_repaired_labels(spark, data_root):
    own = write_tables(spark, risk_data=[risk(1, status="\xa0OPEN ", risk_type="human\t  resource RISK"), risk(2, risk_type="Enviromental risk", adequacy="")])
    for folder in [*folders(data_root), own]:
        expected = {}
        for r in table(folder, "risk_data"):
            for column, labels in LABELS.items():
                if r[column] is not None and r[column] not in labels:
                    plain = re.sub(r"\s+", " ", r[column].strip()).lower()
                    known = {x.lower(): x for x in labels} | (TYPOS if column == "risk_type" else {})
                    expected[r["id"], column] = (r[column], known.get(plain))
        out = tempfile.mkdtemp(prefix="run-")
        found = jobs.repair_labels(spark, folder, out).collect()
        assert {(r["id"], r["column_name"]): (r["old_value"], r["new_value"]) for r in found} == expected and len(found) == len(expected)
        after = {r["id"]: r for r in written(out, "repair_labels")}
        for r in table(folder, "risk_data"):
            assert after[r["id"]] == {c: expected.get((r["id"], c), (None, None))[1] or r[c] for c in RISK_COLUMNS}


def merged(risks):
    groups = {}
    for r in risks:
        if r["risk_description"] is not None:
            groups.setdefault(r["risk_description"].strip().lower(), []).append(r)
    found = {}
    for group in groups.values():
        if len(group) > 1:
            group.sort(key=lambda r: (r["date_last_updated"] or dt.date.min, r["id"]), reverse=True)
            row = {c: next((r[c] for r in group if r[c] is not None), None) for c in RISK_COLUMNS}
            for stage in ("inherent", "residual"):
                row[f"{stage}_risk_rating"] = scoring_rating(row[f"{stage}_risk_probability"], row[f"{stage}_risk_impact"])
            found[row["id"]] = {**row, "merged_ids": sorted(r["id"] for r in group[1:])}
    return found


def test_merged_duplicates(spark, data_root):
    for folder in folders(data_root):
        risks, out = table(folder, "risk_data"), tempfile.mkdtemp(prefix="run-")
        expected = merged(risks)
        assert {r["id"]: r.asDict() for r in jobs.merge_duplicate_risks(spark, folder, out).collect()} == expected
        after = {r["id"]: r for r in written(out, "merge_duplicate_risks")}
        gone = {i for r in expected.values() for i in r["merged_ids"]}
        assert set(after) == {r["id"] for r in risks} - gone and merged(after.values()) == {}
        assert all(after[r["id"]] == {c: r[c] for c in RISK_COLUMNS} for r in risks if r["id"] not in gone | set(expected))


def screened(risks, upload):
    known, found = {r["risk_description"] for r in risks}, {}
    for r in sorted(upload, key=lambda r: r["seq"]):
        faults = []
        try:
            assert re.fullmatch("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", r["date_last_updated"] or "")
            dt.date(*map(int, r["date_last_updated"].split("-")))
        except (AssertionError, ValueError):
            faults.append("date_last_updated")
        faults += [c for c, labels in list(LABELS.items())[:5] if r[c] not in labels]
        if r["risk_description"] is None or r["risk_description"] in known:
            faults.append("risk_description")
        if not faults:
            known.add(r["risk_description"])
        ratings = [scoring_rating(r[f"{s}_risk_probability"], r[f"{s}_risk_impact"]) for s in ("inherent", "residual")]
        found[r["seq"]] = (r["upload_name"], r["risk_description"], *ratings, faults)
    return found


def test_screened_load(spark, data_root, monkeypatch):
    for folder in folders(data_root):
        risks, upload, out = table(folder, "risk_data"), table(folder, "risk_upload"), tempfile.mkdtemp(prefix="run-")
        expected = screened(risks, upload)
        # A load that stops before its last write leaves nothing that counts.
        write = loads.write_snapshot

        def broken(rows, path, write=write):
            if path.endswith("risk_data"):
                raise OSError("disk full")
            return write(rows, path)

        monkeypatch.setattr(loads, "write_snapshot", broken)
        with pytest.raises(OSError):
            jobs.screened_upload_load(spark, folder, out)
        monkeypatch.setattr(loads, "write_snapshot", write)
        for _ in range(2):
            assert {r[0]: tuple(r[1:]) for r in jobs.screened_upload_load(spark, folder, out).collect()} == expected
        snapshots = glob.glob(f"{out}/screened_upload_load/*/attempt-*/risk_data")
        assert len(snapshots) == 1
        loaded = [s for s, (*_, faults) in expected.items() if not faults]
        after, quarantine = rows(snapshots[0]), rows(os.path.join(os.path.dirname(snapshots[0]), "quarantine"))
        assert len(after) == len({r["id"] for r in after}) == len(risks) + len(loaded)
        assert {r["seq"]: {k: v for k, v in r.items() if k != "faults"} for r in quarantine} == {r["seq"]: r for r in upload if r["seq"] not in loaded}
        again = loads.screen_upload(spark.read.parquet(snapshots[0]), read_upload(spark, folder), jobs.policy(spark, folder))
        assert again.filter("size(faults) = 0").count() == 0
        assert read_risks(spark, folder).count() == len(risks)


def test_time_to_close(spark, data_root):
    for folder in folders(data_root):
        usable = [r for r in table(folder, "risk_data") if r["risk_type"] is not None and r["status"] in ("Open", "Closed") and (r["time_open"] or 0) >= 0 and r["time_open"] is not None]
        expected = {}
        for kind in {r["risk_type"] for r in usable}:
            own, share = [r for r in usable if r["risk_type"] == kind], 1.0
            for day in sorted({r["time_open"] for r in own if r["status"] == "Closed"}):
                at_risk = sum(r["time_open"] >= day for r in own)
                closed = sum(r["time_open"] == day and r["status"] == "Closed" for r in own)
                share *= 1 - closed / at_risk
                expected[kind, day] = (at_risk, closed, pytest.approx(share, abs=1e-12))
        found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.time_to_close_curve(spark, folder).collect()}
        assert found == expected
