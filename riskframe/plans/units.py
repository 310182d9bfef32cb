"""Per-unit views computed for every unit at once.

The unit filter lets risks without a unit through for every unit.  Copying those
risks into each unit would multiply them by the unit count; instead they are
aggregated once into a single row of counts (a scalar subquery, evaluated once and
inlined) and added to every unit's own aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import RATINGS
from riskframe.operators import heatmap
from riskframe.operators.appetite import register_flag
from riskframe.operators.kpis import kpi_counts, kpi_values
from riskframe.operators.summaries import STAGES, _stack, _stage_rating_counts
from riskframe.policy import Policy


def _with_shared(df: DataFrame, aggs: list, names: list[str]) -> DataFrame:
    """Per non-NULL unit aggregates plus the same aggregates over unit-less rows."""
    per_unit = df.filter(F.col("unit").isNotNull()).groupBy("unit").agg(*aggs)
    shared = df.filter(F.col("unit").isNull()).agg(F.struct(*aggs).alias("s")).scalar()
    return per_unit.select("unit", *[(F.col(f"`{n}`") + shared.getField(n)).alias(n) for n in names])


def unit_rating_counts(df: DataFrame) -> DataFrame:
    """``unit, stage, rating, n`` for every unit; unit-less risks count in every unit."""
    aggs = _stage_rating_counts(df)
    names = [f"{s}|{r}" for s in STAGES for r in RATINGS]
    wide = _with_shared(df, aggs, names)
    return _stack(wide, ["unit"], [(n, tuple(n.split("|"))) for n in names], ["stage", "rating"])


def unit_register_counts(df: DataFrame, policy: Policy) -> DataFrame:
    """``unit, stage, rating, n`` over the register of ``policy`` for every unit at once.

    The risks overview's register counts with the unit filter applied to every unit
    of the table: register risks without a unit count in every unit, and a unit
    with no register risk of its own still gets its rows.  Membership is a flag from
    one broadcast join, so all units come from one aggregate over one scan.
    """
    flagged = register_flag(df, policy)
    aggs = [
        F.count_if((F.col(f"{s}_risk_rating") == F.lit(r)) & F.col("in_register")).alias(f"{s}|{r}")
        for s in STAGES
        for r in RATINGS
    ]
    names = [f"{s}|{r}" for s in STAGES for r in RATINGS]
    wide = _with_shared(flagged, aggs, names)
    return _stack(wide, ["unit"], [(n, tuple(n.split("|"))) for n in names], ["stage", "rating"])


def unit_kpis(df: DataFrame) -> DataFrame:
    """All treatment KPIs per unit; unit-less risks enter every unit's numerators and denominators."""
    aggs = kpi_counts()
    names = [
        "all_rows",
        "critical_inherent",
        "critical_reduced",
        "critical_residual",
        "high_inherent",
        "high_reduced",
        "high_residual",
        "closed",
        "acceptable",
        "stable",
    ]
    return _with_shared(df, aggs, names).select("unit", *kpi_values())


def heat_maps_by_unit(df: DataFrame, policy: Policy) -> DataFrame:
    """50 heat-map cells per unit; see :func:`riskframe.operators.heatmap.heat_maps_by_unit`."""
    return heatmap.heat_maps_by_unit(df, policy)
