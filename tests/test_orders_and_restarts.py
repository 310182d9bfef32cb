"""Promised orders, filters at their limits, many risk types, and streams that stopped while writing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F

from riskframe import jobs
from riskframe.operators import filters, summaries
from riskframe.plans.in_order import STORED, _follow
from riskframe.sources.tables import table_path
from riskframe.streaming import change_log


def test_listings_come_back_in_order(spark, medium_tables):
    positions = [r["position"] for r in jobs.risks_newest_first(spark, medium_tables).select("position").collect()]
    assert positions == list(range(1, len(positions) + 1))
    keys = [(r["risk_type"], r["residual_risk_rating"]) for r in jobs.risk_dashboard(spark, medium_tables).collect()]
    assert keys == sorted(keys)


def test_filters_at_their_limits(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 1), "Internal"), (dt.date(2024, 6, 1), "External")], "date_last_updated date, Risk_Category string")
    assert filters.filter_dates(df, "2024-12-31", "2024-01-01").count() == 0
    assert filters.filter_category(df, "Internal").count() == 1


def test_trend_has_no_limit_on_types(spark):
    df = spark.range(10_050).select(F.lit(dt.date(2024, 1, 1)).alias("date_last_updated"), F.concat(F.lit("Type "), "id").alias("risk_type"))
    assert summaries.risk_trend(df).agg(F.sum("n")).first()[0] == summaries.risk_trend(df).count() == 10_050


def test_register_jobs_do_not_read_the_matrices(spark, small_tables, tmp_path):
    for name in ("risk_data", "appetite"):
        os.symlink(table_path(small_tables, name), tmp_path / f"{name}.parquet")
    assert jobs.register_above_appetite(spark, str(tmp_path)).count() == jobs.register_above_appetite(spark, small_tables).count()


def test_streams_start_again_after_a_half_written_batch(spark, small_tables, tmp_path):
    log, risks = table_path(small_tables, "risk_changes"), jobs.read_risks(spark, small_tables)
    accounts, policy = jobs.read_accounts(spark, small_tables), jobs.policy(spark, small_tables)
    counts, table = str(tmp_path / "counts"), str(tmp_path / "risks")
    # Folders without a commit marker, as a stop in the middle of a write leaves them.
    for half in (f"{counts}/counts/batch_000000000000-half", f"{table}/snapshots/batch_000000000000-half", f"{table}/refused/batch_000000000000-half"):
        os.makedirs(half)
    assert change_log.run_change_counts(spark, log, counts).agg(F.sum("n")).first()[0] > 0
    expected = jobs.apply_risk_changes(spark, small_tables)
    assert change_log.run_risk_changes(spark, log, risks, accounts, policy, table).count() == expected.count()


def test_outcomes_of_small_groups_go_out_together():
    names = [f"risk {k:04d}" for k in range(3000)]
    rows = [{"comp": n, "action": a, "name": n, "new_name": None, "seq": k} for n in names for k, a in enumerate((STORED, "delete"))]
    sent = list(_follow([pa.RecordBatch.from_pylist(rows[:2001]), pa.RecordBatch.from_pylist(rows[2001:])]))
    assert [r for batch in sent for r in batch.to_pylist()] == [{"name": n, "born": None, "last": None, "gone": True} for n in names]
    assert len(sent) == 1
