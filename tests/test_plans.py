"""Physical plans: broadcast policy joins, pushed filters, pruned columns, no Python in SQL jobs."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from riskframe import jobs
from riskframe.operators import appetite, changes, scoring, summaries
from riskframe.sources.tables import read_changes, read_risks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_register_uses_a_broadcast_join_and_pushes_filters_to_the_scan(spark, small_tables):
    reg = appetite.risk_register(read_risks(spark, small_tables), jobs.policy(spark, small_tables))
    plan = _plan(reg)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [" in plan and "In(residual_risk_rating" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_level_scores_reads_only_the_columns_it_needs(spark, small_tables):
    plan = _plan(scoring.level_scores(read_risks(spark, small_tables)))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "risk_description" not in read_schema and "controls" not in read_schema
    assert "inherent_risk_probability" in read_schema


def test_summaries_do_not_run_python(spark, small_tables):
    for name in ("heat_maps", "treatment_kpis", "unit_kpis", "performance_shares", "filter_choices", "rating_counts"):
        plan = _plan(getattr(jobs, name)(spark, small_tables))
        assert "Python" not in plan, name


def test_results_do_not_depend_on_input_partitioning(spark, small_tables):
    risks = read_risks(spark, small_tables)
    policy = jobs.policy(spark, small_tables)
    from riskframe.operators import heatmap, kpis

    for fn in (lambda d: heatmap.heat_maps(d, policy), kpis.treatment_kpis, summaries.risk_dashboard):
        a = sorted(map(tuple, fn(risks).collect()))
        b = sorted(map(tuple, fn(risks.repartition(7, "risk_owners")).collect()))
        assert a == b


def test_heat_maps_scan_once_and_shuffle_no_risks(spark, small_tables):
    from riskframe.operators import heatmap

    risks, policy = read_risks(spark, small_tables), jobs.policy(spark, small_tables)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(heatmap.heat_maps(risks, policy))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("FileScan") == 1 and "SortMergeJoin" not in plan
    # Read from the scan upwards, the first exchange comes after an aggregate on hashes.
    below = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "HashAggregate" in below and "SortAggregate" not in below


def test_heat_map_cells_are_named_by_their_oldest_risk(spark, small_tables):
    from riskframe.operators import heatmap

    policy = jobs.policy(spark, small_tables)
    schema = (
        "id long, date_last_updated date, inherent_risk_probability string, inherent_risk_impact string, inherent_risk_rating string, "
        "residual_risk_probability string, residual_risk_impact string, residual_risk_rating string"
    )
    early, late = dt.date(1950, 1, 1), dt.date(2024, 1, 1)
    for rows, oldest in (
        ([(1, late, "Low"), (2, early, "High"), (3, late, "Critical")], "High"),
        ([(1, early, "Low"), (2, early, "High")], "High"),
        ([(9, early, "Low"), (2, None, "Critical"), (5, None, "Moderate"), (99, late, "High")], "Moderate"),
        ([(None, None, "Low"), (-4, None, "High")], "High"),
    ):
        df = spark.createDataFrame([(i, day, "Low", "High", rating, None, "Low", "Low") for i, day, rating in rows], schema)
        cells = [r for r in heatmap.heat_maps(df, policy).collect() if r["n"]]
        assert [(r["stage"], r["probability"], r["impact"], r["n"], r["rating"]) for r in cells] == [("inherent", 2, 4, len(rows), oldest)]


@pytest.mark.parametrize("name", ["description_lookalikes", "lost_changes", "risk_audit_trail", "register_history", "monthly_risk_movements", "delete_risks"])
def test_tables_that_grow_are_not_sent_whole_to_every_machine(spark, small_tables, name):
    keys = re.findall(r"BroadcastHashJoin \[(\w+)", _plan(getattr(jobs, name)(spark, small_tables)))
    assert set(keys) <= {"risk_type", "rating"}  # small by nature


def test_updates_after_deletes_move_no_risk_again(spark, small_tables):
    risks, log, policy = read_risks(spark, small_tables), read_changes(spark, small_tables), jobs.policy(spark, small_tables)
    kept = changes.delete_risks(risks, log)
    deletes, updates, both = (
        _plan(df).count("Exchange hashpartitioning") for df in (kept, changes.update_risks(risks, log, policy), changes.update_risks(kept, log, policy))
    )
    assert both == deletes + updates - 1
