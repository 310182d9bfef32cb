"""Empty inputs, parameter errors and multiset laws."""

from __future__ import annotations

import datetime as dt

import pytest

from riskframe import jobs
from riskframe.operators import filters
from riskframe.sources.tables import read_risks
from tests.tables import risk, write_tables


@pytest.fixture(scope="module")
def empty_tables(spark):
    return write_tables(spark, risk_data=[], risk_register=[], risk_changes=[], accounts=[], risk_upload=[])


def test_fixed_shape_reports_on_empty_input(spark, empty_tables):
    assert sorted((r["stage"], r["rating"], r["n"]) for r in jobs.rating_counts(spark, empty_tables).collect()) == sorted(
        (s, r, 0) for s in ("inherent", "residual") for r in ("Low", "Moderate", "High", "Critical")
    )
    heat = jobs.heat_maps(spark, empty_tables).collect()
    assert len(heat) == 50 and all(r["n"] == 0 and r["rating"] is not None for r in heat)
    assert [tuple(r) for r in jobs.treatment_kpis(spark, empty_tables).collect()] == [(0.0,) * 7]
    assert [tuple(r) for r in jobs.kpis_critical(spark, empty_tables).collect()] == [(0.0, 0.0, 0.0)]
    assert [tuple(r) for r in jobs.date_bounds(spark, empty_tables).collect()] == [(dt.date(2025, 6, 30),) * 2]
    assert jobs.find_risk_id(spark, empty_tables).collect()[0]["id"] is None
    assert jobs.residual_rating_share(spark, empty_tables).count() == 0
    assert jobs.latest_risk(spark, empty_tables).count() == 0
    assert jobs.risk_trend(spark, empty_tables).count() == 0
    assert jobs.risks_newest_first(spark, empty_tables).count() == 0


def test_date_bounds_ignore_nulls_and_fall_back_when_all_null(spark):
    folder = write_tables(spark, risk_data=[risk(1, date_last_updated=None), risk(2, date_last_updated=dt.date(2019, 3, 1)),
                                            risk(3, date_last_updated=dt.date(2099, 1, 1))])
    assert tuple(jobs.date_bounds(spark, folder).collect()[0]) == (dt.date(2019, 3, 1), dt.date(2099, 1, 1))
    nulls = write_tables(spark, risk_data=[risk(1, date_last_updated=None)])
    assert tuple(jobs.date_bounds(spark, nulls).collect()[0]) == (dt.date(2025, 6, 30),) * 2


def test_trend_filter_lists_and_dates(spark):
    rows = [risk(1, risk_type="Financial Risk", risk_owners=None), risk(2, risk_type=None, risk_owners="A"),
            risk(3, risk_type="Ethical Risk", risk_owners="A"), risk(4, risk_type="Financial Risk", date_last_updated=None)]
    folder = write_tables(spark, risk_data=rows)
    df = read_risks(spark, folder)

    def ids(d):
        return sorted(r["id"] for r in d.collect())

    assert ids(filters.filter_trend(df)) == [1, 2, 3]
    assert ids(filters.filter_trend(df, types=["Financial Risk"])) == [1]
    assert ids(filters.filter_trend(df, types=["Financial Risk", None])) == [1, 2]
    assert ids(filters.filter_trend(df, owners=[None])) == [1]
    assert ids(filters.filter_trend(df, types=[])) == []
    with pytest.raises(ValueError):
        filters.filter_trend(df, start="2025-01-02", end="2025-01-01")


def test_outside_appetite_rejects_an_empty_list(spark):
    folder = write_tables(spark, risk_data=[risk(1, residual_risk_rating="High "), risk(2, residual_risk_rating=None)])
    assert [r["id"] for r in jobs.outside_appetite(spark, folder).collect()] == [1]
    with pytest.raises(ValueError):
        jobs.outside_appetite(spark, folder, ratings=[])


def test_register_drift_counts_copies(spark):
    above = dict(risk_type="Ethical Risk", residual_risk_rating="High")
    reg_row = {k: v for k, v in risk(1, **above).items() if k in (
        "risk_description", "risk_type", "updated_by", "date_last_updated", "cause_consequences", "risk_owners",
        "inherent_risk_probability", "inherent_risk_impact", "inherent_risk_rating", "control_owners",
        "residual_risk_probability", "residual_risk_impact", "residual_risk_rating", "controls")}
    stale = dict(reg_row, risk_description="stale")
    # Now: three copies of the row above appetite; stored: one copy of it and two stale rows.
    rows = [risk(1, **above), risk(2, **above), risk(3, **above), risk(4)]
    for r in rows[1:3]:
        r["risk_description"] = "risk 1"
    folder = write_tables(spark, risk_data=rows, risk_register=[reg_row, stale, stale])
    got = sorted((r["change"], r["copies"], r["risk_description"]) for r in jobs.register_drift(spark, folder).collect())
    assert got == [("added", 2, "risk 1"), ("removed", 2, "stale")]
