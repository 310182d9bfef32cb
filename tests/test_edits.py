"""Keyed edits of risk_data and the stored register on hand-built change logs."""

from __future__ import annotations

import datetime as dt

from riskframe import jobs
from tests.tables import change, risk, scoring_rating, write_tables

HOT = "Unplanned outage of the central case-management platform – Head office"


def _by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_insert_first_submission_wins_and_existing_descriptions_are_skipped(spark):
    rows = [risk(10, risk_description="Kept"), risk(20, risk_description=" padded ")]
    log = [
        change(5, "insert", risk_description="New A", residual_risk_probability="High", residual_risk_impact="Very High",
               inherent_risk_probability="Medium", inherent_risk_impact="bad"),
        change(3, "insert", risk_description="New A", residual_risk_probability="Low", residual_risk_impact="Low"),
        change(3, "insert", risk_description="New A", residual_risk_probability="Low", residual_risk_impact="Low"),
        change(7, "insert", risk_description="Kept"),
        change(8, "insert", risk_description="padded"),
        change(9, "insert", risk_description=None),
        change(11, "insert", target_table="risk_register", risk_description="Register only"),
        change(12, "INSERT", risk_description="Upper-case action"),
    ]
    folder = write_tables(spark, risk_data=rows, risk_changes=log)
    out = {r["seq"]: r for r in jobs.insert_new_risks(spark, folder).collect()}
    assert set(out) == {3, 8}
    a, p = out[3], out[8]
    assert a["risk_description"] == "New A" and a["residual_risk_rating"] == "Low" and a["inherent_risk_rating"] is None
    assert p["risk_description"] == "padded"
    assert a["id"] > 20 and p["id"] > a["id"]
    assert a["time_open"] is None and a["risk_category"] is None


def test_insert_rerun_on_the_new_snapshot_inserts_nothing(spark, small_tables):
    out_dir = spark.conf.get("riskframe.output.dir") + "/rerun-check"
    inserted = jobs.insert_new_risks(spark, small_tables, out_dir=out_dir)
    assert inserted.count() > 0
    import glob
    import shutil
    import tempfile

    snap = glob.glob(f"{out_dir}/insert_new_risks/*/risk_data")[0]
    folder = tempfile.mkdtemp(prefix="riskframe-rerun-")
    for t in ("risk_changes", "rating_matrix", "appetite"):
        shutil.copy(f"{small_tables}/{t}.parquet", f"{folder}/{t}.parquet")
    spark.read.parquet(snap).write.parquet(f"{folder}/risk_data.parquet")
    assert jobs.insert_new_risks(spark, folder).count() == 0


def test_update_latest_wins_overwrites_nulls_renames_without_chaining(spark):
    rows = [
        risk(1, risk_description="A", unit="Finance", time_open=5, risk_category="External"),
        risk(2, risk_description="A", unit="Legal"),
        risk(3, risk_description="B"),
        risk(4, risk_description="A "),
        risk(5, risk_description="C"),
    ]
    log = [
        change(1, "update", target_key="A", risk_description="A", unit="Early"),
        change(2, "update", target_key="A", risk_description="B", unit=None, residual_risk_probability="Very High",
               residual_risk_impact="Very High"),
        change(3, "update", target_key="B", risk_description="B2", unit="Moved"),
        change(4, "update", target_key="Nobody", risk_description="X"),
        change(6, "UPDATE", target_key="C", risk_description="never"),
        change(7, "update", target_key=None, risk_description="never"),
    ]
    folder = write_tables(spark, risk_data=rows, risk_changes=log)
    out = _by_id(jobs.update_risks(spark, folder))
    assert len(out) == 5
    # Both rows named exactly "A" take the latest update: renamed to "B", unit NULL, re-rated.
    for i in (1, 2):
        assert out[i]["risk_description"] == "B" and out[i]["unit"] is None
        assert out[i]["residual_risk_rating"] == scoring_rating("Very High", "Very High") == "Critical"
    assert out[1]["time_open"] == 5 and out[1]["risk_category"] == "External"
    # The stored "B" is renamed by its own key; the rename of "A" into "B" does not chain.
    assert out[3]["risk_description"] == "B2" and out[3]["unit"] == "Moved"
    assert out[4]["risk_description"] == "A " and out[5]["risk_description"] == "C"


def test_delete_trims_only_the_stored_side(spark):
    rows = [risk(1, risk_description="Gone"), risk(2, risk_description="  Gone "), risk(3, risk_description="gone"),
            risk(4, risk_description="Kept"), risk(5, risk_description=None), risk(6, risk_description=" Gone")]
    log = [change(1, "delete", target_key="Gone"), change(2, "delete", target_key=" Kept"),
           change(3, "delete", target_table="risk_register", target_key="Kept")]
    folder = write_tables(spark, risk_data=rows, risk_changes=log)
    assert set(_by_id(jobs.delete_risks(spark, folder))) == {3, 4, 5, 6}


def _reg(desc, **values):
    row = {"risk_description": desc, "risk_type": "Operational Risk", "updated_by": "u", "date_last_updated": dt.date(2024, 1, 1),
           "risk_owners": "o", "inherent_risk_rating": "High", "residual_risk_rating": "High", "controls": "c"}
    row.update(values)
    return row


def test_patch_sets_only_supplied_columns_from_the_latest_supplier(spark):
    register = [_reg("A", risk_owners="old", controls="old"), _reg("A", risk_owners="old", controls="old"), _reg("B")]
    log = [
        change(1, "update", "risk_register", target_key="A", risk_owners="first", controls="first"),
        change(2, "update", "risk_register", target_key="A", risk_owners="second", unit="ignored", risk_description="Renamed"),
        change(3, "update", "risk_data", target_key="B", risk_owners="wrong table"),
    ]
    folder = write_tables(spark, risk_register=register, risk_changes=log)
    rows = [r.asDict() for r in jobs.patch_register(spark, folder).collect()]
    a = [r for r in rows if r["risk_description"] == "A"]
    assert len(a) == 2 and all(r["risk_owners"] == "second" and r["controls"] == "first" for r in a)
    assert all(r["residual_risk_rating"] == "High" for r in a)
    (b,) = [r for r in rows if r["risk_description"] == "B"]
    assert b["risk_owners"] == "o"


def test_register_delete_is_exact_and_keeps_null_descriptions(spark):
    register = [_reg("A"), _reg("A"), _reg("A "), _reg(None), _reg(HOT)]
    log = [change(1, "delete", "risk_register", target_key="A"), change(2, "delete", "risk_register", target_key=HOT),
           change(2, "delete", "risk_register", target_key=HOT)]
    folder = write_tables(spark, risk_register=register, risk_changes=log)
    assert sorted((r["risk_description"] or "") for r in jobs.delete_from_register(spark, folder).collect()) == ["", "A "]


def test_append_register_keeps_duplicates_and_rates(spark):
    register = [_reg("A"), _reg("A")]
    log = [change(1, "insert", "risk_register", risk_description="A", inherent_risk_probability="Medium",
                  inherent_risk_impact="Medium", residual_risk_probability="Low", residual_risk_impact="x"),
           change(1, "insert", "risk_register", risk_description="A", inherent_risk_probability="Medium",
                  inherent_risk_impact="Medium", residual_risk_probability="Low", residual_risk_impact="x"),
           change(2, "insert", "risk_data", risk_description="not register")]
    folder = write_tables(spark, risk_register=register, risk_changes=log)
    rows = [r.asDict() for r in jobs.append_register(spark, folder).collect()]
    assert len(rows) == 3
    new = [r for r in rows if r["inherent_risk_rating"] == "Moderate"]
    assert len(new) == 1 and new[0]["residual_risk_rating"] is None


def test_batch_applies_only_authorized_changes_and_keeps_refusals(spark):
    # Made-up accounts for the test.
    accounts = [{"id": 1, "user_name": "risk.office", "has_password": True, "role": "admin"},
                {"id": 2, "user_name": "ops.desk", "has_password": True, "role": "user"},
                {"id": 3, "user_name": "Admin.Desk", "has_password": True, "role": "Admin"}]
    rows = [risk(1, risk_description="A"), risk(2, risk_description="B"), risk(3, risk_description="C")]
    log = [
        change(1, "delete", target_key="A", actor="ops.desk"),
        change(2, "delete", target_key="B", actor="risk.office"),
        change(3, "update", target_key="C", risk_description="C2", actor="Admin.Desk"),
        change(4, "insert", risk_description="D", actor="ops.desk"),
        change(5, "insert", risk_description="E", actor="stranger"),
        change(6, "insert", risk_description="A", actor="ops.desk"),
    ]
    folder = write_tables(spark, risk_data=rows, risk_changes=log, accounts=accounts)
    out_dir = spark.conf.get("riskframe.output.dir") + "/batch-check"
    snap = jobs.apply_risk_changes(spark, folder, out_dir=out_dir)
    assert sorted(r["risk_description"] for r in snap.collect()) == ["A", "C", "D"]
    import glob

    refused = spark.read.parquet(glob.glob(f"{out_dir}/apply_risk_changes/*/refused")[0])
    assert sorted(r["seq"] for r in refused.collect()) == [1, 3, 5]
    decisions = {r["seq"]: r["allowed"] for r in jobs.authorize_changes(spark, folder).collect()}
    assert decisions == {1: False, 2: True, 3: False, 4: True, 5: False, 6: True}
    reasons = sorted((r["actor"], r["reason"], r["n"]) for r in jobs.refused_change_summary(spark, folder).collect())
    assert reasons == [("Admin.Desk", "role", 1), ("ops.desk", "role", 1), ("stranger", "unknown_actor", 1)]


def test_append_register_rows_keeps_register_columns_and_duplicates(spark):
    from riskframe.operators.changes import append_register_rows
    from riskframe.sources.tables import read_register

    folder = write_tables(spark, risk_register=[_reg("A")])
    rows = spark.createDataFrame([("A", "Operational Risk", "Finance", 3), ("A", None, None, None)],
                                 "risk_description string, risk_type string, unit string, time_open int")
    out = append_register_rows(read_register(spark, folder), rows)
    assert out.count() == 3 and "unit" not in out.columns
    assert len(out.columns) == 14
