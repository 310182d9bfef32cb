"""Property checks over generated risk rows with odd labels, NULLs and repeated descriptions."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe.operators import appetite, changes, heatmap, summaries
from riskframe.policy import Policy
from riskframe.schema import CHANGE_SCHEMA, RISK_SCHEMA
from tests.tables import BASE_APPETITE, EXTRA_DEFAULT, LEVELS, appetite_rows, matrix_rows, risk

RATINGS = ["Low", "Moderate", "High", "Critical"]
TYPES = list(BASE_APPETITE) + list(EXTRA_DEFAULT) + ["Cyber Risk", " Financial Risk", None]
LABELS = LEVELS + ["high", "5", None]
RATING_TEXTS = RATINGS + ["critical", "High ", None]
DESCRIPTIONS = ["A", " A", "A ", "B", "b", None]

row_strategy = st.fixed_dictionaries(
    {
        "risk_description": st.sampled_from(DESCRIPTIONS),
        "risk_type": st.sampled_from(TYPES),
        "inherent_risk_probability": st.sampled_from(LABELS),
        "inherent_risk_impact": st.sampled_from(LABELS),
        "inherent_risk_rating": st.sampled_from(RATING_TEXTS),
        "residual_risk_probability": st.sampled_from(LABELS),
        "residual_risk_impact": st.sampled_from(LABELS),
        "residual_risk_rating": st.sampled_from(RATING_TEXTS),
        "opportunity_type": st.sampled_from(["Yes", "No", "yes", None]),
        "status": st.sampled_from(["Open", "Closed", "Open ", None]),
        "date_last_updated": st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2025, 12, 31))),
    }
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@pytest.fixture(scope="module")
def policy(spark):
    return Policy.from_tables(spark.createDataFrame(appetite_rows()), spark.createDataFrame(matrix_rows()))


def _frame(spark, rows):
    data = [risk(i, **r) for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame([tuple(d.get(f.name) for f in RISK_SCHEMA.fields) for d in data], RISK_SCHEMA)


def _in_register(r) -> bool:
    lists = {**BASE_APPETITE, **EXTRA_DEFAULT}
    if r["risk_type"] not in lists or r["residual_risk_rating"] not in RATINGS:
        return False
    ceiling = max(RATINGS.index(x) for x in lists[r["risk_type"]])
    return RATINGS.index(r["residual_risk_rating"]) > ceiling and r["opportunity_type"] != "Yes"


@SETTINGS
@given(st.lists(row_strategy, max_size=40))
def test_register_heat_map_and_share_laws(spark, policy, rows):
    df = _frame(spark, rows)
    got = {r["id"] for r in appetite.risk_register(df, policy).select("id").collect()}
    assert got == {i for i, r in enumerate(rows, start=1) if _in_register(r)}

    cells = heatmap.heat_maps(df, policy).collect()
    assert len(cells) == 50
    for stage in ("inherent", "residual"):
        counted = sum(
            1
            for r in rows
            if r[f"{stage}_risk_probability"] in LEVELS
            and r[f"{stage}_risk_impact"] in LEVELS
            and r[f"{stage}_risk_rating"] in RATINGS
        )
        assert sum(c["n"] for c in cells if c["stage"] == stage) == counted

    shares = summaries.status_share(df).collect()
    if shares:
        assert abs(sum(s["pct"] for s in shares) - 100.0) < 1e-9
    counts = {(r["stage"], r["rating"]): r["n"] for r in summaries.rating_counts(df).collect()}
    reg_counts = {(r["stage"], r["rating"]): r["n"] for r in summaries.rating_counts_after_appetite(df, policy).collect()}
    assert all(reg_counts[k] <= counts[k] for k in counts)


@SETTINGS
@given(st.lists(row_strategy, max_size=30), st.lists(st.sampled_from(["A", " A", "B", "b", "C"]), max_size=4))
def test_deletes_are_idempotent_and_match_trimmed_descriptions(spark, rows, keys):
    df = _frame(spark, rows)
    log = spark.createDataFrame(
        [
            tuple({"seq": i, "submitted_at": dt.datetime(2025, 1, 1), "action": "delete", "target_table": "risk_data",
                   "target_key": k}.get(f.name) for f in CHANGE_SCHEMA.fields)
            for i, k in enumerate(keys, start=1)
        ],
        CHANGE_SCHEMA,
    )
    once = changes.delete_risks(df, log)
    twice = changes.delete_risks(once, log)
    kept = {r["id"] for r in once.select("id").collect()}
    assert kept == {r["id"] for r in twice.select("id").collect()}
    want = {i for i, r in enumerate(rows, start=1) if r["risk_description"] is None or r["risk_description"].strip(" ") not in keys}
    assert kept == want
