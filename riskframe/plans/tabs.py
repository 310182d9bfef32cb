"""The numbers behind each dashboard tab, as single-pass plans.

Operators never filter implicitly: each report takes its filter parameters
explicitly and applies them before aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import RATINGS, is_opportunity, rating_rank
from riskframe.operators import summaries
from riskframe.operators.appetite import _with_appetite
from riskframe.operators.filters import (
    DateLike,
    filter_dates,
    filter_owner,
    filter_residual_rating,
    filter_trend,
    filter_unit,
)
from riskframe.policy import Policy

SCOPES = ("all", "register")


def risks_overview_report(
    df: DataFrame,
    policy: Policy,
    start: DateLike | None = None,
    end: DateLike | None = None,
    unit: str | None = None,
    owner: str | None = None,
) -> DataFrame:
    """16 rows ``scope, stage, rating, n``: rating counts of filtered risks and of those in the register.

    Register membership is a flag from one broadcast join, so both scopes come from a
    single aggregate over one scan.
    """
    filtered = filter_owner(filter_unit(filter_dates(df, start, end), unit), owner)
    flagged = _with_appetite(filtered, policy)
    in_reg = F.coalesce(rating_rank("residual_risk_rating") > F.col("ceiling_rank"), F.lit(False)) & ~is_opportunity()
    aggs = []
    names = []
    for scope in SCOPES:
        for stage in summaries.STAGES:
            for r in RATINGS:
                cond = F.col(f"{stage}_risk_rating") == F.lit(r)
                if scope == "register":
                    cond = cond & in_reg
                name = f"{scope}|{stage}|{r}"
                aggs.append(F.count_if(cond).alias(name))
                names.append((name, (scope, stage, r)))
    wide = flagged.agg(*aggs)
    return summaries._stack(wide, [], names, ["scope", "stage", "rating"])


def performance_shares(
    df: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    rating: str | None = None,
    owner: str | None = None,
) -> DataFrame:
    """Pie-chart shares of the performance tab over filtered risks (one scan, four metrics)."""
    filtered = filter_owner(filter_residual_rating(filter_dates(df, start, end), rating), owner)
    return summaries.performance_shares(filtered)


def trend_report(
    df: DataFrame,
    types: Sequence[str | None] | None = None,
    owners: Sequence[str | None] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """``date_last_updated, risk_type, n`` after the trend filters, zero-filled over observed dates and types."""
    return summaries.date_type_counts(filter_trend(df, types, owners, start, end))
