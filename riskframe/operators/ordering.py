"""Listing order of risks: newest update first, NULL dates last, then by id.

``newest_first`` numbers every row with its global position without a global
window (which would pull all rows into one task): rows are range-partitioned and
sorted by Spark, the sorted partitions are written out so their boundaries stay
fixed, and each row's position is its partition's offset plus its index inside the
partition.  Offsets come from one row per partition, a table whose size is bounded
by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.storage import ensure_checkpoint_dir, materialize


def newest_first_order() -> list[Column]:
    return [F.col("date_last_updated").desc_nulls_last(), F.col("id").asc()]


def newest_first(df: DataFrame) -> DataFrame:
    """All rows sorted newest first (ties by ascending id)."""
    return df.orderBy(*newest_first_order())


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based gap-free ``name`` column following ``order`` (a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
    )
    # Freeze the sorted partitions; recomputing the sort could move its range boundaries.
    frozen = tagged.transform(materialize)
    sizes = frozen.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__part", "__first", "__offset")
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = frozen.join(F.broadcast(offsets), "__part")
    pos = (F.col("__offset") + (F.col("__row") - F.col("__first")) + F.lit(1)).cast("bigint")
    return out.select(pos.alias(name), *df.columns)


def risks_newest_first(df: DataFrame) -> DataFrame:
    """Every risk with its listing ``position`` (1 = most recently updated), in that order."""
    return with_positions(df, newest_first_order()).orderBy("position")


def latest_risk(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most recently updated risks (a per-partition top-k, then one small merge)."""
    return df.orderBy(*newest_first_order()).limit(k)
