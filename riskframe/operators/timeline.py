"""Values that hold at a moment, carried along the rows of a log without gathering a key in one task.

A busy name may hold a large share of a log.  Its rows are therefore ordered within each day only; from day to day
one row per name and day is carried on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry(rows: DataFrame, key: str, at: str, order: Sequence[str], columns: Sequence[str], backward: bool = False) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its latest value up to and including the row; NULL is no value.

    Rows of one ``key`` are ordered by the timestamp ``at`` and then by ``order``, which must tell them apart.  With
    ``backward`` the nearest value from the row on counts instead.  A NULL key is a key like others.
    """
    places = [at, *order]
    tagged = rows.withColumns({"__day": F.to_date(at), "__key": F.struct(key)})
    sorting = [F.desc(c) if backward else F.asc(c) for c in places]
    pick, days = (F.min, F.desc("__day")) if backward else (F.max, F.asc("__day"))
    within = Window.partitionBy("__key", "__day").orderBy(*sorting).rowsBetween(Window.unboundedPreceding, 0)
    other_days = Window.partitionBy("__key").orderBy(days).rowsBetween(Window.unboundedPreceding, -1)
    last = tagged.groupBy("__key", "__day").agg(
        *(pick(F.when(F.col(c).isNotNull(), F.struct(*places, F.col(c).alias("__value")))).alias(f"__{c}") for c in columns)
    )
    carried = last.select("__key", "__day", *(F.last(f"__{c}.__value", ignorenulls=True).over(other_days).alias(f"__{c}") for c in columns))
    inside = tagged.withColumns({c: F.last(c, ignorenulls=True).over(within) for c in columns})
    # A merge holds a few rows at a time; Spark may take the names of a long log for a small table to send around.
    return inside.join(carried.hint("merge"), ["__key", "__day"]).select(
        *(F.coalesce(c, f"__{c}").alias(c) if c in columns else F.col(c) for c in rows.columns)
    )
