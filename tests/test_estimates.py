"""Approximate views stay within their stated error against exact answers."""

from __future__ import annotations

import pyarrow.parquet as pq

from riskframe import jobs


def test_distinct_owner_estimates_within_five_percent(spark, medium_tables):
    rows = pq.read_table(f"{medium_tables}/risk_data.parquet", columns=["unit", "risk_owners"]).to_pylist()
    exact: dict = {}
    for r in rows:
        if r["risk_owners"] is not None:
            exact.setdefault(r["unit"], set()).add(r["risk_owners"])
            exact.setdefault("__all__", set()).add(r["risk_owners"])
    got = {r["unit"]: r["owners_estimate"] for r in jobs.approx_distinct_owners(spark, medium_tables).collect()}
    units = {r["unit"] for r in rows if r["unit"] is not None}
    assert set(got) == units | {None}
    for unit, est in got.items():
        want = len(exact.get("__all__" if unit is None else unit, ()))
        assert abs(est - want) <= 0.05 * want, (unit, est, want)


def test_time_open_quantiles_within_one_percent_rank_error(spark, medium_tables):
    rows = pq.read_table(f"{medium_tables}/risk_data.parquet", columns=["risk_type", "time_open"]).to_pylist()
    values: dict = {}
    for r in rows:
        if r["risk_type"] is not None and r["time_open"] is not None:
            values.setdefault(r["risk_type"], []).append(r["time_open"])
    got = {r["risk_type"]: r for r in jobs.time_open_quantiles(spark, medium_tables).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        n = len(vs)
        assert got[t]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ans = got[t][col]
            assert ans in vs
            below = sum(v < ans for v in vs)
            at_or_below = sum(v <= ans for v in vs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (t, col, ans)
