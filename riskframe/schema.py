"""Fixed schemas of the risk-register tables and the boundary check that enforces them.

Every job reads its inputs through :func:`conform_schema`, so a table written by
another tool with a missing column fails loudly instead of producing silently
wrong numbers, and optional columns come back as typed NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 14 columns of a stored register row, in their stored order.
REGISTER_COLUMNS: tuple[str, ...] = (
    "risk_description",
    "risk_type",
    "updated_by",
    "date_last_updated",
    "cause_consequences",
    "risk_owners",
    "inherent_risk_probability",
    "inherent_risk_impact",
    "inherent_risk_rating",
    "control_owners",
    "residual_risk_probability",
    "residual_risk_impact",
    "residual_risk_rating",
    "controls",
)

# Treatment columns that risk_data carries beyond the register columns.
TREATMENT_COLUMNS: tuple[str, ...] = (
    "adequacy",
    "direction",
    "unit",
    "status",
    "opportunity_type",
    "time_open",
    "risk_category",
)

# The 22 columns of a risk_data row.
RISK_COLUMNS: tuple[str, ...] = ("id",) + REGISTER_COLUMNS + TREATMENT_COLUMNS

# Stored ratings are derived on write, never entered.
RATING_COLUMNS: tuple[str, ...] = ("inherent_risk_rating", "residual_risk_rating")

# The 17 columns a user enters on the risk form (the 19 writable ones less the two ratings).
ENTERED_COLUMNS: tuple[str, ...] = (
    "risk_description",
    "risk_type",
    "updated_by",
    "date_last_updated",
    "cause_consequences",
    "risk_owners",
    "inherent_risk_probability",
    "inherent_risk_impact",
    "control_owners",
    "residual_risk_probability",
    "residual_risk_impact",
    "controls",
    "adequacy",
    "direction",
    "unit",
    "status",
    "opportunity_type",
)

# Entered columns that also live in the stored register (ratings excluded).
REGISTER_ENTERED_COLUMNS: tuple[str, ...] = tuple(c for c in REGISTER_COLUMNS if c not in RATING_COLUMNS)

_STRING = T.StringType()


def _field(name: str) -> T.StructField:
    if name in ("id", "seq"):
        return T.StructField(name, T.LongType(), name not in ("id", "seq"))
    if name == "date_last_updated":
        return T.StructField(name, T.DateType(), True)
    if name == "time_open":
        return T.StructField(name, T.IntegerType(), True)
    return T.StructField(name, _STRING, True)


RISK_SCHEMA = T.StructType([_field(c) for c in RISK_COLUMNS])
REGISTER_SCHEMA = T.StructType([_field(c) for c in REGISTER_COLUMNS])

UPLOAD_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False), T.StructField("upload_name", _STRING, True)]
    + [
        T.StructField(c, _STRING, True) if c == "date_last_updated" else _field(c)
        for c in REGISTER_COLUMNS
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), True),
        T.StructField("action", _STRING, True),
        T.StructField("target_table", _STRING, True),
        T.StructField("actor", _STRING, True),
        T.StructField("target_key", _STRING, True),
    ]
    + [_field(c) for c in ENTERED_COLUMNS]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("user_name", _STRING, True),
        T.StructField("has_password", T.BooleanType(), True),
        T.StructField("expiry_date", _STRING, True),
        T.StructField("role", _STRING, True),
    ]
)

ACCOUNT_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), True),
        T.StructField("action", _STRING, True),
        T.StructField("actor", _STRING, True),
        T.StructField("user_name", _STRING, True),
        T.StructField("role", _STRING, True),
        T.StructField("expiry_date", T.DateType(), True),
        T.StructField("has_password", T.BooleanType(), True),
    ]
)

APPETITE_SCHEMA = T.StructType(
    [
        T.StructField("policy", _STRING, True),
        T.StructField("risk_type", _STRING, True),
        T.StructField("risk_appetite", T.ArrayType(_STRING, True), True),
    ]
)

MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("matrix", _STRING, True),
        T.StructField("probability", T.IntegerType(), True),
        T.StructField("impact", T.IntegerType(), True),
        T.StructField("rating", _STRING, True),
    ]
)

# risk_category is optional: older risk tables never had it, and the category
# filter treats its absence as "no filter".
OPTIONAL_RISK_COLUMNS: frozenset[str] = frozenset({"risk_category"})


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that a job requires."""


def conform_schema(
    df: DataFrame,
    schema: T.StructType,
    optional: Iterable[str] = (),
) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, NULL-fill optional ones.

    Required columns that are missing raise :class:`MissingColumnsError` naming all
    of them.  The result has exactly the fields of ``schema`` in schema order, so an
    empty input still carries a usable schema.  Only a projection is added, so
    column pruning and filter pushdown still reach the scan.
    """
    optional = set(optional)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present and f.name not in optional]
    if missing:
        raise MissingColumnsError(f"input is missing required column(s): {', '.join(missing)}")
    cols: list[Column] = []
    actual_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    for f in schema.fields:
        key = f.name.lower()
        if key in present:
            c = F.col(f"`{present[key]}`")
            if actual_types[key] != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` in the given order (a convenience for fixed output layouts)."""
    return df.select(*[F.col(f"`{n}`") for n in names])
