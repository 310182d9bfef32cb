"""Probability x impact heat maps, per stage and optionally per unit.

A risk counts in a stage's cell when both of that stage's level labels score and
its stored rating of that stage is an exact rating label.  A filled cell is
labelled with the stored rating of its *oldest* counted risk (smallest update date,
a NULL date older than any, ties to the highest id); an empty cell takes the
display matrix's rating.

Everything comes from one hash aggregate, combined map-side: a task hands on at most
one row per cell and rating, so no risk row is shuffled and a crowded cell is never
gathered in one task.  The 50-cell grid is generated, not joined, and the small
per-cell results are joined to it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import RATINGS, level_score
from riskframe.operators.appetite import register_rows
from riskframe.policy import Policy

STAGES = ("inherent", "residual")


# An age is one decimal number, so that its minimum is a plain hash aggregate: the day
# (0 for a NULL date, which is older than any other), then the id counted down from the
# largest long, in 20 digits.
_DAY_SHIFT = 1 << 32
_MAX_ID = (1 << 63) - 1


def _age() -> Column:
    """A number that is smaller the older a risk is; of one day, the highest id is the oldest."""
    day = F.coalesce(F.unix_date("date_last_updated").cast("long") + F.lit(_DAY_SHIFT), F.lit(0))
    id_ = F.coalesce(F.col("id").cast("long"), F.lit(-_MAX_ID)).cast("decimal(19,0)")
    return day.cast("decimal(10,0)") * F.lit(Decimal(10**20)) + (F.lit(Decimal(_MAX_ID)) - id_)


def _stage_cells(df: DataFrame, extra: list[str]) -> DataFrame:
    """One row per (risk, stage) that counts in a cell: the cell, the risk's age and the rating."""
    per_stage = [
        F.struct(
            F.lit(stage).alias("stage"),
            level_score(f"{stage}_risk_probability").alias("probability"),
            level_score(f"{stage}_risk_impact").alias("impact"),
            F.col(f"{stage}_risk_rating").alias("rating"),
        )
        for stage in STAGES
    ]
    cells = df.select(*extra, _age().alias("age"), F.explode(F.array(*per_stage)).alias("c")).select(*extra, "age", "c.*")
    return cells.filter(
        F.col("probability").isNotNull() & F.col("impact").isNotNull() & F.col("rating").isin(*RATINGS)
    )


def _cell_stats(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per cell: ``n`` and ``oldest``, a struct (age, rating) of the oldest counted row.

    Risks are reduced to one row per cell and rating first; only those are compared as structs.
    """
    group = [*keys, "stage", "probability", "impact"]
    per_rating = cells.groupBy(*group, "rating").agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("age"))
    return per_rating.groupBy(*group).agg(F.sum("n").alias("n"), F.min(F.struct("age", "rating")).alias("oldest"))


def _grid_cells() -> Column:
    """The 50 (stage, probability, impact) cells as a literal array of structs."""
    return F.array(
        *[
            F.struct(F.lit(s).alias("stage"), F.lit(p).alias("probability"), F.lit(i).alias("impact"))
            for s in STAGES
            for p in range(1, 6)
            for i in range(1, 6)
        ]
    )


def heat_maps(df: DataFrame, policy: Policy) -> DataFrame:
    """Exactly 50 rows ``stage, probability, impact, n, rating`` (also on empty input)."""
    stats = _cell_stats(_stage_cells(df, []), [])
    grid = df.sparkSession.range(1).select(F.explode(_grid_cells()).alias("g")).select("g.*")
    # The per-cell table has at most 50 rows by construction.
    out = grid.join(F.broadcast(stats), ["stage", "probability", "impact"], "left").withColumn(
        "display_rating", policy.display_rating(F.col("probability"), F.col("impact"))
    )
    return out.select(
        "stage",
        F.col("probability").cast("int").alias("probability"),
        F.col("impact").cast("int").alias("impact"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col("oldest.rating")).otherwise(F.col("display_rating")).alias("rating"),
    ).orderBy("stage", "probability", "impact")


def heat_maps_after_appetite(df: DataFrame, policy: Policy) -> DataFrame:
    """The 50 heat-map cells over the risks in the register of ``policy``."""
    return heat_maps(register_rows(df, policy), policy)


def heat_maps_by_unit(df: DataFrame, policy: Policy) -> DataFrame:
    """50 cells for every distinct non-NULL unit; risks without a unit count in every unit.

    Unit-less risks are aggregated once into at most 50 cells and added to each
    unit's cells, instead of being copied into every unit.
    """
    cells = _stage_cells(df, ["unit"])
    per_unit = _cell_stats(cells.filter(F.col("unit").isNotNull()), ["unit"])
    shared = _cell_stats(cells.filter(F.col("unit").isNull()).drop("unit"), []).select(
        "stage", "probability", "impact", F.col("n").alias("n_shared"), F.col("oldest").alias("oldest_shared")
    )
    units = df.select("unit").filter(F.col("unit").isNotNull()).distinct()
    grid = units.select("unit", F.explode(_grid_cells()).alias("g")).select("unit", "g.*")
    out = (
        grid.join(per_unit, ["unit", "stage", "probability", "impact"], "left")
        .join(F.broadcast(shared), ["stage", "probability", "impact"], "left")
        .withColumn("display_rating", policy.display_rating(F.col("probability"), F.col("impact")))
    )
    n = F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.col("n_shared"), F.lit(0))
    oldest = F.least(F.col("oldest"), F.col("oldest_shared"))
    return out.select(
        "unit",
        "stage",
        F.col("probability").cast("int").alias("probability"),
        F.col("impact").cast("int").alias("impact"),
        n.cast("bigint").alias("n"),
        F.when(n > 0, oldest.getField("rating")).otherwise(F.col("display_rating")).alias("rating"),
    )
