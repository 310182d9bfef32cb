"""Streams survive restarts; loads are all or nothing; exports round-trip."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from riskframe import jobs
from riskframe.operators.accounts import authorized
from riskframe.plans.in_order import apply_in_order
from riskframe.schema import ENTERED_COLUMNS, RISK_COLUMNS
from riskframe.sources import storage
from riskframe.sources.tables import read_accounts, read_changes, read_risks
from riskframe.streaming import change_log
from tests.tables import risk, write_tables


def _batch_counts(rows):
    seen, out = set(), {}
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        k = (r["submitted_at"].date(), r["action"], r["target_table"])
        out[k] = out.get(k, 0) + 1
    return out


def test_change_counts_survive_a_restart_with_late_and_repeated_rows(spark, small_tables):
    log = pq.read_table(f"{small_tables}/risk_changes.parquet").to_pylist()
    rows = sorted(log, key=lambda r: r["seq"])
    half = len(rows) // 2
    # The second part repeats some deliveries of the first part.
    parts = [rows[:half], rows[half - 20:]]
    inbox = tempfile.mkdtemp(prefix="riskframe-inbox-")
    out_dir = tempfile.mkdtemp(prefix="riskframe-stream-")
    schema = spark.read.parquet(f"{small_tables}/risk_changes.parquet").schema
    spark.createDataFrame(parts[0], schema).write.mode("append").parquet(inbox)
    first = {(r["day"], r["action"], r["target_table"]): r["n"] for r in change_log.run_change_counts(spark, inbox, out_dir).collect()}
    assert first == _batch_counts(parts[0])
    spark.createDataFrame(parts[1], schema).write.mode("append").parquet(inbox)
    final = {(r["day"], r["action"], r["target_table"]): r["n"] for r in change_log.run_change_counts(spark, inbox, out_dir).collect()}
    assert final == _batch_counts(rows)


def test_alerts_are_emitted_once_across_restarts(spark, small_tables):
    inbox = tempfile.mkdtemp(prefix="riskframe-inbox-")
    out_dir = tempfile.mkdtemp(prefix="riskframe-stream-")
    log = spark.read.parquet(f"{small_tables}/risk_changes.parquet")
    log.filter("seq % 2 = 0").write.mode("append").parquet(inbox)
    policy = jobs.policy(spark, small_tables)
    change_log.run_register_alerts(spark, inbox, policy, out_dir)
    log.write.mode("append").parquet(inbox)
    alerts = change_log.run_register_alerts(spark, inbox, policy, out_dir)
    seqs = [r["seq"] for r in alerts.collect()]
    assert len(seqs) == len(set(seqs))
    assert sorted(seqs) == sorted(r["seq"] for r in jobs.stream_register_alerts(spark, small_tables).collect())


def test_bulk_load_is_rerun_safe_and_dates_are_strict(spark):
    # Made-up spreadsheet lines for the test.
    rows = [risk(7)]
    upload = [
        {"seq": 1, "upload_name": "a.xlsx", "risk_description": "U1", "date_last_updated": "2024-3-5", "inherent_risk_rating": "Severe"},
        {"seq": 2, "upload_name": "a.xlsx", "risk_description": "U1", "date_last_updated": "05/03/2024"},
        {"seq": 3, "upload_name": "b.xlsx", "risk_description": "risk 7", "date_last_updated": "2024-02-30"},
        {"seq": 4, "upload_name": "b.xlsx", "risk_description": None, "date_last_updated": " 2024-03-05"},
        {"seq": 5, "upload_name": "b.xlsx", "risk_description": "U5", "date_last_updated": "2024-03-05 10:00"},
    ]
    folder = write_tables(spark, risk_data=rows, risk_upload=upload)
    out_dir = tempfile.mkdtemp(prefix="riskframe-load-")
    first = {r["seq"]: r for r in jobs.bulk_upload_load(spark, folder, out_dir=out_dir).collect()}
    assert [first[s]["date_last_updated"] for s in range(1, 6)] == [__import__("datetime").date(2024, 3, 5), None, None, None, None]
    assert first[1]["inherent_risk_rating"] == "Severe" and first[1]["status"] is None
    ids = [first[s]["id"] for s in range(1, 6)]
    assert ids == sorted(ids) and ids[0] > 7
    again = {r["seq"]: r["id"] for r in jobs.bulk_upload_load(spark, folder, out_dir=out_dir).collect()}
    assert again == {s: r["id"] for s, r in first.items()}
    snaps = glob.glob(f"{out_dir}/bulk_upload_load/*/attempt-*/risk_data")
    assert len(snaps) == 1 and spark.read.parquet(snaps[0]).count() == 6


def test_a_stopped_load_attempt_is_never_read(spark):
    folder = write_tables(spark, risk_data=[risk(1)], risk_upload=[{"seq": 1, "upload_name": "x", "risk_description": "N"}])
    root = tempfile.mkdtemp(prefix="riskframe-load-")
    # A half-written attempt: new rows written, snapshot never committed.
    os.makedirs(f"{root}/attempt-0/loaded")
    from riskframe.plans import loads
    from riskframe.sources.tables import read_upload

    assert loads.committed_attempt(spark, root) is None
    loaded = loads.load_upload(spark, read_risks(spark, folder), read_upload(spark, folder), root)
    assert loaded.count() == 1 and loads.committed_attempt(spark, root) != f"{root}/attempt-0"


def test_csv_export_keeps_quotes_commas_newlines_and_spaces(spark):
    # Made-up free text with the awkward characters that spreadsheets must keep.
    text = '  He said "stop", then left,\nnext line  '
    df = spark.createDataFrame([(1, text, ["Low", "Moderate"]), (2, "", None)], "id long, note string, risk_appetite array<string>")
    path = os.path.join(tempfile.mkdtemp(prefix="riskframe-csv-"), "out")
    storage.export_csv(df, path)
    rows = []
    for f in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(f, newline="", encoding="utf-8") as fh:
            rd = csv.reader(fh)
            header = next(rd)
            rows += list(rd)
    assert header == ["id", "note", "risk_appetite"]
    assert sorted(rows) == sorted([["1", text, "Low,Moderate"], ["2", "", ""]])


def test_register_job_writes_a_new_folder_and_a_csv(spark, small_tables):
    out_dir = tempfile.mkdtemp(prefix="riskframe-reg-")
    a = jobs.register_above_appetite(spark, small_tables, out_dir=out_dir)
    b = jobs.register_above_appetite(spark, small_tables, out_dir=out_dir)
    folders = glob.glob(f"{out_dir}/register_above_appetite/*")
    assert len(folders) == 2 and a.count() == b.count()
    for f in folders:
        assert os.path.exists(f"{f}/table/_SUCCESS") and glob.glob(f"{f}/csv/part-*.csv")


def _one_by_one(risks, changes, largest_id):
    """Make each change on a list of rows, in order."""
    rows = [r.asDict() for r in risks]
    for c in sorted(changes, key=lambda c: c["seq"]):
        key = c["target_key"]
        values = {n: c[n] for n in (*ENTERED_COLUMNS, "inherent_risk_rating", "residual_risk_rating")}
        if c["action"] == "insert" and c["risk_description"] is not None:
            if all(r["risk_description"] != c["risk_description"] for r in rows):
                rows.append({**dict.fromkeys(RISK_COLUMNS), **values, "id": largest_id + 1 + c["seq"]})
        elif c["action"] == "update" and key is not None:
            for r in rows:
                if r["risk_description"] == key:
                    r.update(values)
        elif c["action"] == "delete" and key is not None:
            rows = [r for r in rows if r["risk_description"] is None or r["risk_description"].strip(" ") != key]
    return sorted((tuple(r[c] for c in RISK_COLUMNS) for r in rows), key=repr)


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.select(*RISK_COLUMNS).collect()), key=repr)


def test_risk_table_stream_applies_each_change_once_across_restarts(spark, small_tables):
    policy = jobs.policy(spark, small_tables)
    risks, accounts = read_risks(spark, small_tables), read_accounts(spark, small_tables)
    log = read_changes(spark, small_tables)
    inbox = tempfile.mkdtemp(prefix="riskframe-inbox-")
    out_dir = tempfile.mkdtemp(prefix="riskframe-stream-")
    log.filter("seq <= 150").write.mode("append").parquet(inbox)
    change_log.run_risk_changes(spark, inbox, risks, accounts, policy, out_dir)
    # The second part delivers some changes again.
    log.filter("seq > 140").write.mode("append").parquet(inbox)
    final = change_log.run_risk_changes(spark, inbox, risks, accounts, policy, out_dir)
    made = policy.with_ratings(authorized(log.filter("target_table = 'risk_data'"), accounts)).collect()
    stored = risks.select(*RISK_COLUMNS).collect()
    assert _sorted_rows(final) == _one_by_one(stored, made, max(r["id"] for r in stored))


def test_linked_changes_do_not_depend_on_how_the_log_is_cut(spark, small_tables):
    # Made-up risks and changes: an insert, a rename and an edit of one risk, merged names, and a padded name.
    policy, accounts = jobs.policy(spark, small_tables), read_accounts(spark, small_tables)
    log = read_changes(spark, small_tables)
    sample = authorized(log.filter("target_table = 'risk_data' AND action = 'delete'"), accounts).first().asDict()
    steps = [
        ("insert", None, "A"), ("update", "A", "B"), ("update", "B", "C"), ("insert", None, "A"), ("insert", None, "C"),
        ("update", "P", "Q"), ("update", "Q", " Q "), ("delete", "Q", None), ("insert", None, "Q"), ("update", "S", "C"),
        ("update", "C", "C"), ("update", "T", None), ("delete", "A", None), ("insert", None, "A"), ("update", "none", "A"),
    ]
    rows = [{**sample, "seq": n, "action": a, "target_key": k, "risk_description": d, "controls": f"c{n}"} for n, (a, k, d) in enumerate(steps, 1)]
    changes = spark.createDataFrame([tuple(r[c] for c in log.columns) for r in rows], log.schema)
    stored = [{**dict.fromkeys(RISK_COLUMNS), "id": n, "risk_description": d} for n, d in enumerate(["P", "P", "Q", "S", "T", "U", None], 1)]
    schema = read_risks(spark, small_tables).select(*RISK_COLUMNS).schema
    risks = spark.createDataFrame([tuple(r[c] for c in RISK_COLUMNS) for r in stored], schema)
    expected = _one_by_one(risks.collect(), policy.with_ratings(changes).collect(), 7)
    assert _sorted_rows(apply_in_order(risks, changes, accounts, policy, F.lit(7)).snapshot) == expected
    for part in ("seq <= 1", "seq BETWEEN 2 AND 7", "seq > 7"):
        risks = storage.materialize(apply_in_order(risks, changes.filter(part), accounts, policy, F.lit(7)).snapshot)
    assert _sorted_rows(risks) == expected
