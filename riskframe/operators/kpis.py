"""Treatment KPIs: conditional counts turned into percentages.

Each KPI is ``100 * a / b``, or 0.0 when ``b`` is 0, unrounded.  "All rows" counts
NULLs too.  All KPIs of a report are computed in one global aggregate, so the
risks are scanned once and only one partial row per task is shuffled.

A critical (or high) risk counts as *reduced* when its residual rating is anything
but exactly that rating, a NULL or a worse residual included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pct(a: Column, b: Column) -> Column:
    """``100 * a / b`` as a double, 0.0 when ``b`` is 0 (no divide-by-zero error in ANSI mode)."""
    return F.coalesce(F.try_divide(F.lit(100.0) * a.cast("double"), b.cast("double")), F.lit(0.0))


def _is(c: str, v: str) -> Column:
    return F.col(c) == F.lit(v)


def kpi_counts(rating_levels=("Critical", "High")) -> list[Column]:
    """Numerators and denominators of every treatment KPI, as aggregate columns."""
    cols = [F.count(F.lit(1)).alias("all_rows")]
    for r in rating_levels:
        key = r.lower()
        cols += [
            F.count_if(_is("inherent_risk_rating", r)).alias(f"{key}_inherent"),
            F.count_if(_is("inherent_risk_rating", r) & ~F.col("residual_risk_rating").eqNullSafe(F.lit(r))).alias(
                f"{key}_reduced"
            ),
            F.count_if(_is("residual_risk_rating", r)).alias(f"{key}_residual"),
        ]
    cols += [
        F.count_if(_is("status", "Closed")).alias("closed"),
        F.count_if(_is("adequacy", "Acceptable")).alias("acceptable"),
        F.count_if(_is("direction", "Stable")).alias("stable"),
    ]
    return cols


def kpi_values(prefix: str = "") -> list[Column]:
    """All seven KPI percentages from the columns of :func:`kpi_counts` (optionally prefixed)."""

    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        pct(c("critical_reduced"), c("critical_inherent")).alias("critical_reduction_pct"),
        pct(c("critical_residual"), c("all_rows")).alias("critical_residual_pct"),
        pct(c("high_reduced"), c("high_inherent")).alias("high_reduction_pct"),
        pct(c("high_residual"), c("all_rows")).alias("high_residual_pct"),
        pct(c("closed"), c("all_rows")).alias("completion_pct"),
        pct(c("acceptable"), c("all_rows")).alias("adequacy_pct"),
        pct(c("stable"), c("all_rows")).alias("direction_pct"),
    ]


def treatment_kpis(df: DataFrame) -> DataFrame:
    """All treatment KPIs in one row (also one row of zeros for empty input)."""
    return df.agg(*kpi_counts()).select(*kpi_values())


def _rating_kpis(df: DataFrame, rating: str) -> DataFrame:
    key = rating.lower()
    counts = df.agg(*kpi_counts((rating,)))
    return counts.select(
        pct(F.col(f"{key}_reduced"), F.col(f"{key}_inherent")).alias("risk_reduction_pct"),
        pct(F.col("closed"), F.col("all_rows")).alias("action_completion_pct"),
        pct(F.col(f"{key}_residual"), F.col("all_rows")).alias("residual_risk_pct"),
    )


def kpis_critical(df: DataFrame) -> DataFrame:
    """Reduction, completion and residual shares for Critical risks."""
    return _rating_kpis(df, "Critical")


def kpis_high(df: DataFrame) -> DataFrame:
    """Reduction, completion and residual shares for High risks."""
    return _rating_kpis(df, "High")


def adequacy_kpi(df: DataFrame) -> DataFrame:
    """Percentage of risks whose controls are exactly 'Acceptable' ('Strong' does not count)."""
    return df.agg(pct(F.count_if(_is("adequacy", "Acceptable")), F.count(F.lit(1))).alias("adequacy_pct"))


def direction_kpi(df: DataFrame) -> DataFrame:
    """Percentage of risks whose direction is exactly 'Stable' ('Decreasing' does not count)."""
    return df.agg(pct(F.count_if(_is("direction", "Stable")), F.count(F.lit(1))).alias("direction_pct"))
