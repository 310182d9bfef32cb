"""Counts, shares, filter choices and trends over risk rows.

Every summary is a grouped or global aggregate, which Spark splits into a
map-side partial step and a final step: a hot key (an owner holding a tenth of all
risks, say) is pre-aggregated in every task before the shuffle, so no task sees
its raw rows.  Group keys compare as exact text, and NULL keys are left out unless
a summary says otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.labels import RATINGS, opportunity_label
from riskframe.operators.appetite import register_rows

STAGES: tuple[str, ...] = ("inherent", "residual")


def date_bounds(df: DataFrame, today: _dt.date | None = None) -> DataFrame:
    """One row ``min_date, max_date`` over non-NULL update dates; each falls back to ``today``."""
    fallback = F.lit(today) if today is not None else F.current_date()
    return df.agg(
        F.coalesce(F.min("date_last_updated"), fallback).alias("min_date"),
        F.coalesce(F.max("date_last_updated"), fallback).alias("max_date"),
    )


def distinct_values(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Sorted distinct values of ``column`` as ``value`` (NULL first when kept)."""
    out = df.select(F.col(column).cast("string").alias("value"))
    if not keep_null:
        out = out.filter(F.col("value").isNotNull())
    return out.distinct().orderBy(F.col("value").asc_nulls_first())


# Lists offered by the risk filters: (list name, column, keep NULL as a choice).
RISK_CHOICE_LISTS: tuple[tuple[str, str, bool], ...] = (
    ("owner", "risk_owners", False),
    ("category", "risk_category", False),
    ("residual_rating", "residual_risk_rating", False),
    ("trend_type", "risk_type", True),
    ("trend_owner", "risk_owners", True),
)

# Lists offered by the account forms.
ACCOUNT_CHOICE_LISTS: tuple[tuple[str, str, bool], ...] = (
    ("role", "role", True),
    ("user_name", "user_name", False),
)


def _choices(df: DataFrame, lists: Sequence[tuple[str, str, bool]]) -> DataFrame:
    # One scan emits (list, value) pairs for every list; one distinct dedupes them all.
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("list"), F.col(col).cast("string").alias("value"), F.lit(keep).alias("keep"))
                    for name, col, keep in lists
                ]
            )
        ).alias("p")
    ).select("p.*")
    return pairs.filter(F.col("value").isNotNull() | F.col("keep")).select("list", "value").distinct()


def filter_choices(risks: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """``list, value`` rows for every filter's choices, value ascending with NULL first."""
    out = _choices(risks, RISK_CHOICE_LISTS)
    if accounts is not None:
        out = out.unionByName(_choices(accounts, ACCOUNT_CHOICE_LISTS))
    return out.orderBy("list", F.col("value").asc_nulls_first())


def _stage_rating_counts(df: DataFrame, prefix: str = "") -> list[Column]:
    return [
        F.count_if(F.col(f"{stage}_risk_rating") == F.lit(r)).alias(f"{prefix}{stage}|{r}")
        for stage in STAGES
        for r in RATINGS
    ]


def _stack(
    wide: DataFrame,
    keys: Sequence[str],
    names: Sequence[tuple[str, ...]],
    labels: Sequence[str],
    value: str = "n",
) -> DataFrame:
    """Turn the wide count columns ``names`` into rows labelled by ``labels``."""
    rows = [
        F.struct(*[F.lit(v).alias(lbl) for v, lbl in zip(parts, labels)], F.col(f"`{col}`").alias(value))
        for col, parts in names
    ]
    return wide.select(*keys, F.explode(F.array(*rows)).alias("s")).select(*keys, "s.*")


def rating_counts(df: DataFrame) -> DataFrame:
    """Exactly 8 rows ``stage, rating, n``: risks per stored rating per stage, zero-filled.

    One global aggregate of eight conditional counts; also 8 zero rows on empty input.
    """
    wide = df.agg(*_stage_rating_counts(df))
    names = [(f"{s}|{r}", (s, r)) for s in STAGES for r in RATINGS]
    return _stack(wide, [], names, ["stage", "rating"])


def _count_by(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    src = df if keep_null else df.filter(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def _largest_first(df: DataFrame, column: str) -> DataFrame:
    return df.orderBy(F.col("n").desc(), F.col(column).asc())


def type_counts(df: DataFrame, after_appetite: bool = False, policy=None) -> DataFrame:
    """Risks per exact ``risk_type``, largest first; NULL types left out.

    With ``after_appetite`` the count is over the register of ``policy`` only.
    """
    if after_appetite:
        df = _register_of(df, policy)
    return _largest_first(_count_by(df, "risk_type"), "risk_type")


def _register_of(df: DataFrame, policy) -> DataFrame:
    if policy is None:
        raise ValueError("a policy is needed to count register risks")
    return register_rows(df, policy)


def rating_counts_after_appetite(df: DataFrame, policy) -> DataFrame:
    """The 8 zero-filled stage/rating counts over the register of ``policy``."""
    return rating_counts(_register_of(df, policy))


def owner_counts(df: DataFrame) -> DataFrame:
    """Risks per whole ``risk_owners`` text, largest first; NULL left out."""
    return _largest_first(_count_by(df, "risk_owners"), "risk_owners")


def control_owner_counts(df: DataFrame) -> DataFrame:
    """Risks per whole ``control_owners`` text, largest first; NULL left out."""
    return _largest_first(_count_by(df, "control_owners"), "control_owners")


def risk_dashboard(df: DataFrame) -> DataFrame:
    """Observed ``(risk_type, residual_risk_rating)`` pairs with counts, sorted by key."""
    keys = ["risk_type", "residual_risk_rating"]
    return (
        df.filter(F.col("risk_type").isNotNull() & F.col("residual_risk_rating").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(*keys)
    )


def residual_rating_totals(df: DataFrame) -> DataFrame:
    """Risks per residual rating, keeping one group for missing ratings."""
    return _count_by(df, "residual_risk_rating", keep_null=True)


def progress_report(df: DataFrame) -> DataFrame:
    """Risks per exact status, sorted by status; NULL left out."""
    return _count_by(df, "status").withColumnRenamed("status", "status").orderBy("status")


def shares(df: DataFrame, value: Column, value_name: str = "value") -> DataFrame:
    """``value, n, pct, label`` over non-NULL values; ``label`` is ``'<value> (<n>)'``.

    The denominator is the sum of the grouped counts, taken as a one-row scalar
    subquery over the grouped result, so the input is scanned once and no single
    task ever holds all groups.
    """
    counts = (
        df.select(value.alias(value_name))
        .filter(F.col(value_name).isNotNull())
        .groupBy(value_name)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(
        value_name,
        "n",
        (F.lit(100.0) * F.col("n") / total).alias("pct"),
        F.concat(F.col(value_name).cast("string"), F.lit(" ("), F.col("n").cast("string"), F.lit(")")).alias("label"),
    )


def residual_rating_share(df: DataFrame) -> DataFrame:
    return shares(df, F.col("residual_risk_rating"))


def status_share(df: DataFrame) -> DataFrame:
    return shares(df, F.col("status"))


def time_open_share(df: DataFrame) -> DataFrame:
    """Share per exact day count open (no bucketing; -1 is its own value)."""
    return shares(df, F.col("time_open"))


def opportunity_share(df: DataFrame) -> DataFrame:
    """Share of opportunities and threats; other flags are left out."""
    return shares(df, opportunity_label("opportunity_type"))


# Metrics of the performance tab's pie charts: (metric, value expression).
def _performance_metrics() -> list[tuple[str, Column]]:
    return [
        ("residual_risk_rating", F.col("residual_risk_rating")),
        ("status", F.col("status")),
        ("time_open", F.col("time_open").cast("string")),
        ("opportunity", opportunity_label("opportunity_type")),
    ]


def performance_shares(df: DataFrame) -> DataFrame:
    """``metric, value, n, pct, label`` for all four pie charts from one scan."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in _performance_metrics()])
        ).alias("p")
    ).select("p.*")
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("metric", "value").agg(F.count(F.lit(1)).alias("n"))
    # One total per metric: a four-row table, broadcast by construction.
    totals = counts.groupBy("metric").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), "metric").select(
        "metric",
        "value",
        "n",
        (F.lit(100.0) * F.col("n") / F.col("total")).alias("pct"),
        F.concat(F.col("value"), F.lit(" ("), F.col("n").cast("string"), F.lit(")")).alias("label"),
    )


def date_type_counts(df: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """``date_last_updated, risk_type, n`` zero-filled over observed dates x types.

    Rows need both a date and a type.  ``types`` fixes the type axis; by default it is the
    observed types.  Risks are counted once; dates and types come from the counts, and each
    date takes the list of types as a scalar.  No calendar fill.
    """
    considered = df.filter(F.col("date_last_updated").isNotNull() & F.col("risk_type").isNotNull())
    counts = considered.groupBy("date_last_updated", "risk_type").agg(F.count(F.lit(1)).alias("n"))
    axis = counts.agg(F.collect_set("risk_type")).scalar() if types is None else F.lit(list(types)).cast("array<string>")
    grid = counts.select("date_last_updated").distinct().select("date_last_updated", F.explode(axis).alias("risk_type"))
    return grid.join(counts, ["date_last_updated", "risk_type"], "left").select(
        "date_last_updated", "risk_type", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def risk_trend(df: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Risks per update date and type over all rows, zero-filled across observed dates and types."""
    return date_type_counts(df, types)


def trend_wide(long: DataFrame) -> DataFrame:
    """One row per date and one count column per type, for the trend export.

    The types become the header, so their names are read first.  Column names are the type texts; types that differ only in letter case get a
    ``#2``, ``#3`` suffix because Spark resolves column names case-insensitively.
    """
    types = [r[0] for r in long.select("risk_type").distinct().orderBy("risk_type").collect()]
    seen: dict[str, int] = {}
    aggs = []
    for t in types:
        k = t.lower()
        seen[k] = seen.get(k, 0) + 1
        name = t if seen[k] == 1 else f"{t} #{seen[k]}"
        aggs.append(F.sum(F.when(F.col("risk_type") == F.lit(t), F.col("n")).otherwise(F.lit(0))).alias(name))
    if not aggs:
        return long.select("date_last_updated").distinct()
    return long.groupBy("date_last_updated").agg(*aggs).orderBy("date_last_updated")


def time_to_close_curve(df: DataFrame) -> DataFrame:
    """Share of risks still open after so many days, per risk type (Kaplan-Meier estimate).

    One row per ``risk_type`` and ``time_open`` at which a risk of that type closed.  Open risks count as at risk up to
    their days so far.  Rows are counted by type and day first, so running sums and products go over days, not risks.
    """
    usable = df.filter(F.col("risk_type").isNotNull() & F.col("status").isin("Open", "Closed") & (F.col("time_open") >= 0))
    days = usable.groupBy("risk_type", "time_open").agg(F.count("*").alias("n"), F.count_if(F.col("status") == "Closed").alias("closed"))
    by_day = Window.partitionBy("risk_type").orderBy("time_open")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    closings = days.withColumn("at_risk", at_risk).filter("closed > 0")
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return closings.select("risk_type", "time_open", "at_risk", "closed", still_open.alias("still_open"))
