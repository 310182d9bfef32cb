"""Small hand-built table folders for the tests.

``write_tables`` writes each given table as ``<folder>/<name>.parquet`` with the
library's fixed schema; missing columns are NULL.  The two policy tables are
built from the documented 5x5 matrices and appetite lists unless a test passes
its own.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from riskframe.schema import (
    ACCOUNT_CHANGE_SCHEMA,
    ACCOUNT_SCHEMA,
    APPETITE_SCHEMA,
    CHANGE_SCHEMA,
    MATRIX_SCHEMA,
    REGISTER_SCHEMA,
    RISK_SCHEMA,
    UPLOAD_SCHEMA,
)

SCHEMAS = {
    "risk_data": RISK_SCHEMA,
    "risk_register": REGISTER_SCHEMA,
    "risk_upload": UPLOAD_SCHEMA,
    "risk_changes": CHANGE_SCHEMA,
    "accounts": ACCOUNT_SCHEMA,
    "account_changes": ACCOUNT_CHANGE_SCHEMA,
    "appetite": APPETITE_SCHEMA,
    "rating_matrix": MATRIX_SCHEMA,
}

# Ratings by probability (rows, 5 down to 1) and impact (columns, 1 to 5).
# L = Low, M = Moderate, H = High, C = Critical.
SCORING_GRID = ["HCCCC", "MHHCC", "LMMHH", "LLMMH", "LLLLM"]
DISPLAY_GRID = ["MHHCC", "LMHCC", "LMMHC", "LLMHC", "LLLMH"]
LETTER = {"L": "Low", "M": "Moderate", "H": "High", "C": "Critical"}

# Accepted ratings per risk type.  The 'literal' policy keeps the two historical
# misspellings as its only keys for those types; 'default' adds the correct names
# and the entry form's own misspelling.
BASE_APPETITE = {
    "Strategic Risk": ["Moderate", "High", "Critical"],
    "Operational Risk": ["Low", "Moderate", "High"],
    "Compliance Risk": ["Low", "Moderate", "High"],
    "Reputational Risk": ["Low", "Moderate", "High"],
    "Financial Risk": ["Low", "Moderate", "High"],
    "Regulatory Risk": ["Moderate", "High", "Critical"],
    "Enviromental Risk": ["Low", "Moderate"],
    "Human Resource Risk": ["Moderate", "High"],
    "Supply Chain Risk": ["Low", "Moderate", "High"],
    "Ethical Risk": ["Low", "Moderate"],
    "Technlogical Risk": ["Moderate", "High", "Critical"],
    "Public Health Risk": ["Low", "Moderate", "High"],
}
EXTRA_DEFAULT = {
    "Environmental Risk": ["Low", "Moderate"],
    "Envioronmental Risk": ["Low", "Moderate"],
    "Technological Risk": ["Moderate", "High", "Critical"],
}

LEVELS = ["Very Low", "Low", "Medium", "High", "Very High"]


def matrix_rows() -> list[dict]:
    rows = []
    for name, grid in (("scoring", SCORING_GRID), ("display", DISPLAY_GRID)):
        for k, line in enumerate(grid):
            for i, letter in enumerate(line, start=1):
                rows.append({"matrix": name, "probability": 5 - k, "impact": i, "rating": LETTER[letter]})
    return rows


def appetite_rows() -> list[dict]:
    rows = [{"policy": "literal", "risk_type": t, "risk_appetite": a} for t, a in BASE_APPETITE.items()]
    rows += [{"policy": "default", "risk_type": t, "risk_appetite": a} for t, a in {**BASE_APPETITE, **EXTRA_DEFAULT}.items()]
    return rows


def scoring_rating(probability: str, impact: str) -> str | None:
    if probability not in LEVELS or impact not in LEVELS:
        return None
    p, i = LEVELS.index(probability) + 1, LEVELS.index(impact) + 1
    return LETTER[SCORING_GRID[5 - p][i - 1]]


def risk(id: int, **values) -> dict:
    """A risk_data row: a plain, valid Low/Low risk unless ``values`` say otherwise."""
    row = {
        "id": id,
        "risk_description": f"risk {id}",
        "risk_type": "Operational Risk",
        "updated_by": "ops.desk",
        "date_last_updated": dt.date(2024, 1, 1),
        "risk_owners": "Owner A",
        "inherent_risk_probability": "Low",
        "inherent_risk_impact": "Low",
        "inherent_risk_rating": "Low",
        "residual_risk_probability": "Low",
        "residual_risk_impact": "Low",
        "residual_risk_rating": "Low",
        "adequacy": "Strong",
        "direction": "Stable",
        "unit": "Finance",
        "status": "Open",
        "opportunity_type": "No",
        "time_open": 10,
        "risk_category": "Internal",
    }
    row.update(values)
    return row


def change(seq: int, action: str, target_table: str = "risk_data", **values) -> dict:
    row = {
        "seq": seq,
        "submitted_at": dt.datetime(2025, 1, 1, 12, 0) + dt.timedelta(hours=seq),
        "action": action,
        "target_table": target_table,
        "actor": "risk.office",
    }
    row.update(values)
    return row


def write_tables(spark: SparkSession, policy: bool = True, **tables: list[dict]) -> str:
    folder = tempfile.mkdtemp(prefix="riskframe-tables-")
    if policy:
        tables.setdefault("appetite", appetite_rows())
        tables.setdefault("rating_matrix", matrix_rows())
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
