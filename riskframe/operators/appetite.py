"""Risk appetite: attach each risk's accepted ratings, flag excess, and select the register.

A risk is *in the register* when its residual rating ranks strictly above the
highest rating its type's appetite accepts (the *ceiling*) and it is not accepted
as an opportunity.  Types are matched by exact text, so a misspelt or unknown type
has no ceiling and never enters the register.  Stored ratings are used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import RATINGS, is_opportunity, rating_rank
from riskframe.policy import Policy
from riskframe.schema import RISK_COLUMNS

def _empty_list() -> F.Column:
    return F.array().cast("array<string>")


def _with_appetite(df: DataFrame, policy: Policy) -> DataFrame:
    """Left-join the (broadcast, size-checked) appetite table on the exact risk type."""
    app = policy.appetite.select(
        F.col("risk_type").alias("__type"), "risk_appetite", "ceiling", "ceiling_rank"
    )
    base = df.drop("risk_appetite", "ceiling", "ceiling_rank")
    joined = base.join(app, base["risk_type"] == app["__type"], "left").drop("__type")
    return joined.withColumn("risk_appetite", F.coalesce(F.col("risk_appetite"), _empty_list()))


def attach_appetite(df: DataFrame, policy: Policy) -> DataFrame:
    """Add ``risk_appetite``: the accepted ratings of the row's type, empty (never NULL) if unknown."""
    return _with_appetite(df, policy).select(*df.columns, "risk_appetite")


def _exceeds(ceiling_rank: str = "ceiling_rank") -> F.Column:
    return F.coalesce(rating_rank("residual_risk_rating") > F.col(ceiling_rank), F.lit(False))


def appetite_flags(df: DataFrame, policy: Policy) -> DataFrame:
    """Per-risk appetite columns: list, ceiling, excess, opportunity and register membership."""
    flagged = _with_appetite(df, policy)
    exceeds = _exceeds()
    opp = is_opportunity("opportunity_type")
    return flagged.select(
        "id",
        "risk_appetite",
        "ceiling",
        exceeds.alias("exceeds_appetite"),
        opp.alias("is_opportunity"),
        (exceeds & ~opp).alias("in_register"),
    )


def register_flag(df: DataFrame, policy: Policy, name: str = "in_register") -> DataFrame:
    """Add boolean ``name``: the row is above its type's ceiling and not an accepted opportunity."""
    flagged = _with_appetite(df, policy)
    return flagged.select(*[c for c in df.columns if c != name], (_exceeds() & ~is_opportunity()).alias(name))


def register_candidates(df: DataFrame) -> DataFrame:
    """Cheap necessary conditions for register membership, pushed down to the scan.

    Only Moderate, High and Critical can rank above a ceiling (Low is the lowest
    rank), a row needs a type to have a ceiling, and accepted opportunities never
    qualify.  On Parquet these become row-group filters before any join runs.
    """
    return df.filter(
        F.col("residual_risk_rating").isin(*RATINGS[1:])
        & F.col("risk_type").isNotNull()
        & (F.col("opportunity_type").isNull() | (F.col("opportunity_type") != F.lit("Yes")))
    )


def risk_register(df: DataFrame, policy: Policy, keep_appetite: bool = True) -> DataFrame:
    """Rows above their type's appetite that are not opportunities: the computed register.

    The plan is a pushed-down scan filter, a broadcast hash join against the appetite
    table and one more filter; no shuffle of the risk rows.  Output keeps every input
    column plus ``risk_appetite`` (unless ``keep_appetite`` is false).
    """
    flagged = _with_appetite(register_candidates(df), policy).filter(_exceeds() & ~is_opportunity())
    cols = list(df.columns) + (["risk_appetite"] if keep_appetite else [])
    return flagged.select(*cols)


def owner_overdue_risks(df: DataFrame, policy: Policy, as_of: str, review_days: int) -> DataFrame:
    """Open register risks last updated more than ``review_days`` days before ``as_of``, with each owner's number of them.

    Owners compare as whole text; risks without an owner form one group.  Totals are counted before they are
    joined to the risks, so an owner of very many risks is never gathered in one task.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("date_last_updated"))
    overdue = register_rows(df, policy).filter((F.col("status") == F.lit("Open")) & (age > review_days))
    totals = overdue.groupBy(F.col("risk_owners").alias("__owner")).agg(F.count(F.lit(1)).alias("owner_total"))
    return overdue.join(totals, F.col("risk_owners").eqNullSafe(F.col("__owner"))).select(
        "risk_owners",
        "owner_total",
        "id",
        "risk_description",
        "risk_type",
        "residual_risk_rating",
        "date_last_updated",
        age.cast("int").alias("days_since_update"),
    )


def register_rows(df: DataFrame, policy: Policy) -> DataFrame:
    """The register as plain risk rows (all risk columns, no appetite list)."""
    return risk_register(df, policy, keep_appetite=False)


__all__ = [
    "attach_appetite",
    "appetite_flags",
    "register_candidates",
    "risk_register",
    "register_rows",
    "register_flag",
    "RISK_COLUMNS",
]
