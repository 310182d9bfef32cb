"""Dashboard filters and key lookups over risk rows.

A parameter of ``None`` means "no filter" and adds no predicate, so Catalyst sees
only real conditions; all of them are simple comparisons that reach the Parquet scan
as pushed filters.  Text compares exactly: case and surrounding spaces matter.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import trim_spaces
from riskframe.operators.ordering import newest_first_order

DateLike = _dt.date | str


def _date(v: DateLike) -> Column:
    return F.lit(v if isinstance(v, _dt.date) else _dt.date.fromisoformat(v))


def date_predicate(start: DateLike | None = None, end: DateLike | None = None, column: str = "date_last_updated") -> Column:
    """``start <= d <= end``; absent bounds default to the data's own range, so NULL dates never pass."""
    d = F.col(column)
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= _date(start))
    if end is not None:
        cond = cond & (d <= _date(end))
    return cond


def filter_dates(df: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Risks last updated within ``[start, end]``, both ends inclusive.

    NULL dates never pass; with ``start`` after ``end`` no row does.
    """
    return df.filter(date_predicate(start, end))


def unit_predicate(unit: str | None) -> Column | None:
    """Unit equals the value exactly, or is NULL (risks without a unit belong to every unit)."""
    if unit is None:
        return None
    return (F.col("unit") == F.lit(unit)) | F.col("unit").isNull()


def filter_unit(df: DataFrame, unit: str | None) -> DataFrame:
    """Risks of one unit; risks without a unit always pass."""
    cond = unit_predicate(unit)
    return df if cond is None else df.filter(cond)


def filter_owner(df: DataFrame, owner: str | None) -> DataFrame:
    """Risks whose whole ``risk_owners`` text equals ``owner`` ('A, B' is one owner)."""
    return df if owner is None else df.filter(F.col("risk_owners") == F.lit(owner))


def filter_category(df: DataFrame, category: str | None) -> DataFrame:
    """Risks of one category; an input without a ``risk_category`` column passes whole."""
    if category is None or "risk_category" not in (c.lower() for c in df.columns):
        return df
    return df.filter(F.col("risk_category") == F.lit(category))


def filter_residual_rating(df: DataFrame, rating: str | None) -> DataFrame:
    """Risks whose stored residual rating equals ``rating`` exactly."""
    return df if rating is None else df.filter(F.col("residual_risk_rating") == F.lit(rating))


def in_list(column: str, values: Sequence[str | None] | None) -> Column | None:
    """Membership where a listed ``None`` matches NULL; ``None`` (no list) means no filter."""
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(*present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(column).isNull()
    return F.coalesce(cond, F.lit(False))


def filter_trend(
    df: DataFrame,
    types: Sequence[str | None] | None = None,
    owners: Sequence[str | None] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """The trend report's filters: listed types, listed owners and a date range.

    An absent list keeps every value, NULL included; an empty list keeps nothing.
    NULL matches only when ``None`` is listed.  ``start`` after ``end`` is an error.
    """
    if start is not None and end is not None and _dt.date.fromisoformat(str(start)) > _dt.date.fromisoformat(str(end)):
        raise ValueError(f"start {start} is after end {end}")
    out = filter_dates(df, start, end)
    for cond in (in_list("risk_type", types), in_list("risk_owners", owners)):
        if cond is not None:
            out = out.filter(cond)
    return out


def opportunities(df: DataFrame) -> DataFrame:
    """Risks flagged as opportunities (``opportunity_type`` exactly 'Yes'), whatever their rating."""
    return df.filter(F.col("opportunity_type") == F.lit("Yes"))


def outside_appetite(df: DataFrame, ratings: Sequence[str]) -> DataFrame:
    """Risks whose residual rating is set and not in one global list of accepted ratings."""
    ratings = list(ratings)
    if not ratings:
        raise ValueError("ratings must list at least one accepted rating")
    r = F.col("residual_risk_rating")
    return df.filter(r.isNotNull() & ~r.isin(*ratings))


def find_risk(df: DataFrame, description: str) -> DataFrame:
    """The newest risk whose description equals ``description`` exactly (zero or one row)."""
    hits = df.filter(F.col("risk_description") == F.lit(description))
    return hits.orderBy(*newest_first_order()).limit(1)


def find_risk_id(df: DataFrame, description: str) -> DataFrame:
    """One row: the smallest id whose space-trimmed description equals ``description``, or NULL."""
    return df.filter(trim_spaces("risk_description") == F.lit(description)).agg(F.min("id").alias("id"))
