"""Ratings, appetite and the register on hand-built rows, including odd values."""

from __future__ import annotations

import itertools

import pytest

from riskframe import jobs
from riskframe.schema import MissingColumnsError
from tests.tables import BASE_APPETITE, EXTRA_DEFAULT, LEVELS, risk, scoring_rating, write_tables

RATINGS = ["Low", "Moderate", "High", "Critical"]


def test_all_25_cells_and_bad_labels_rate_as_the_matrix(spark):
    rows, want = [], {}
    for n, (p, i) in enumerate(itertools.product(LEVELS + ["high", " Medium", "5", None], repeat=2), start=1):
        rows.append(risk(n, inherent_risk_probability=p, inherent_risk_impact=i,
                         residual_risk_probability=i, residual_risk_impact=p))
        want[n] = (scoring_rating(p, i), scoring_rating(i, p))
    folder = write_tables(spark, risk_data=rows)
    got = {r["id"]: (r["inherent_rating"], r["residual_rating"]) for r in jobs.rate_risks(spark, folder).collect()}
    assert got == want


def test_level_scores_only_for_exact_labels(spark):
    folder = write_tables(spark, risk_data=[risk(1, inherent_risk_probability="Very High", inherent_risk_impact="high",
                                                 residual_risk_probability=" Low", residual_risk_impact=None)])
    (row,) = jobs.level_scores(spark, folder).collect()
    assert tuple(row) == (1, 5, None, None, None)


def _all_cases():
    types = list(BASE_APPETITE) + list(EXTRA_DEFAULT) + ["Cyber Risk", "financial risk", None]
    ratings = RATINGS + ["critical", "High ", None]
    opps = ["Yes", "No", "yes", None]
    return list(itertools.product(types, ratings, opps))


@pytest.mark.parametrize("policy", ["default", "literal"])
def test_register_over_every_type_rating_and_flag(spark, policy):
    cases = _all_cases()
    rows = [risk(n, risk_type=t, residual_risk_rating=r, opportunity_type=o) for n, (t, r, o) in enumerate(cases, 1)]
    folder = write_tables(spark, risk_data=rows)
    lists = dict(BASE_APPETITE) if policy == "literal" else {**BASE_APPETITE, **EXTRA_DEFAULT}
    want = set()
    for n, (t, r, o) in enumerate(cases, 1):
        ceiling = max((RATINGS.index(x) for x in lists[t]), default=None) if t in lists else None
        if ceiling is not None and r in RATINGS and RATINGS.index(r) > ceiling and o != "Yes":
            want.add(n)
    job = jobs.register_above_appetite if policy == "default" else jobs.register_literal_policy
    out = job(spark, folder)
    assert {r["id"] for r in out.collect()} == want
    # The appetite list travels with each row, in stored order.
    for r in out.collect():
        assert list(r["risk_appetite"]) == lists[r["risk_type"]]


def test_environmental_risks_never_qualify_under_the_literal_policy(spark):
    rows = [risk(1, risk_type="Environmental Risk", residual_risk_rating="Critical"),
            risk(2, risk_type="Envioronmental Risk", residual_risk_rating="High"),
            risk(3, risk_type="Enviromental Risk", residual_risk_rating="High")]
    folder = write_tables(spark, risk_data=rows)
    assert {r["id"] for r in jobs.register_literal_policy(spark, folder).collect()} == {3}
    assert {r["id"] for r in jobs.register_above_appetite(spark, folder).collect()} == {1, 2, 3}


def test_appetite_flags_and_attach_appetite_on_unknown_types(spark):
    rows = [risk(1, risk_type="Cyber Risk", residual_risk_rating="Critical"),
            risk(2, risk_type=None, residual_risk_rating="Critical"),
            risk(3, risk_type="Ethical Risk", residual_risk_rating="High", opportunity_type="Yes"),
            risk(4, risk_type="Ethical Risk", residual_risk_rating="High", opportunity_type=None)]
    folder = write_tables(spark, risk_data=rows)
    flags = {r["id"]: r for r in jobs.appetite_flags(spark, folder).collect()}
    assert list(flags[1]["risk_appetite"]) == [] and flags[1]["ceiling"] is None
    assert not flags[2]["exceeds_appetite"] and not flags[2]["in_register"]
    assert flags[3]["exceeds_appetite"] and flags[3]["is_opportunity"] and not flags[3]["in_register"]
    assert flags[4]["ceiling"] == "Moderate" and flags[4]["in_register"] and not flags[4]["is_opportunity"]
    attached = {r["id"]: list(r["risk_appetite"]) for r in jobs.attach_appetite(spark, folder).collect()}
    assert attached == {1: [], 2: [], 3: ["Low", "Moderate"], 4: ["Low", "Moderate"]}


def test_register_is_a_subset_disjoint_from_opportunities(spark, small_tables):
    reg = {r["id"] for r in jobs.register_above_appetite(spark, small_tables).select("id").collect()}
    opp = {r["id"] for r in jobs.opportunities(spark, small_tables).select("id").collect()}
    ids = {r["id"] for r in spark.read.parquet(f"{small_tables}/risk_data.parquet").select("id").collect()}
    assert reg <= ids and not (reg & opp)
    literal = {r["id"] for r in jobs.register_literal_policy(spark, small_tables).select("id").collect()}
    assert literal <= reg


def test_missing_required_column_fails_the_register_job(spark):
    folder = write_tables(spark, risk_data=[risk(1)])
    broken = write_tables(spark, policy=True)
    spark.read.parquet(f"{folder}/risk_data.parquet").drop("residual_risk_rating").write.parquet(
        f"{broken}/risk_data.parquet"
    )
    with pytest.raises(MissingColumnsError, match="residual_risk_rating"):
        jobs.register_above_appetite(spark, broken)


def test_category_filter_passes_everything_when_the_column_is_absent(spark):
    folder = write_tables(spark, risk_data=[risk(1, risk_category="External"), risk(2, risk_category="Internal")])
    assert {r["id"] for r in jobs.filter_category(spark, folder).collect()} == {1}
    bare = write_tables(spark)
    spark.read.parquet(f"{folder}/risk_data.parquet").drop("risk_category").write.parquet(f"{bare}/risk_data.parquet")
    out = jobs.filter_category(spark, bare)
    assert {r["id"] for r in out.collect()} == {1, 2}
    assert "risk_category" in out.columns


def test_validate_domains_names_bad_columns_in_order(spark):
    folder = write_tables(spark, risk_data=[
        risk(1),
        risk(2, risk_type="Cyber Risk", residual_risk_impact="high", status=None, opportunity_type="yes"),
        risk(3, inherent_risk_rating="Severe", adequacy=" Weak"),
    ])
    got = {r["id"]: list(r["bad_columns"]) for r in jobs.validate_domains(spark, folder).collect()}
    assert got == {2: ["risk_type", "residual_risk_impact", "status", "opportunity_type"],
                   3: ["inherent_risk_rating", "adequacy"]}


def test_policy_is_reused_until_its_tables_change(spark):
    import time

    from tests.tables import SCHEMAS

    folder = write_tables(spark, risk_data=[risk(1, risk_type="Cyber Risk", residual_risk_rating="Critical")])
    first = jobs.policy(spark, folder)
    assert jobs.policy(spark, folder) is first
    assert jobs.register_above_appetite(spark, folder).count() == 0
    time.sleep(1.1)
    spark.createDataFrame([("default", "Cyber Risk", ["Low"])], SCHEMAS["appetite"]).write.mode("append").parquet(
        f"{folder}/appetite.parquet"
    )
    assert jobs.policy(spark, folder) is not first
    assert [r["id"] for r in jobs.register_above_appetite(spark, folder).collect()] == [1]
