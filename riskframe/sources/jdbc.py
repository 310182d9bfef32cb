"""Relational sources: read a risk table over JDBC in parallel, append results back.

A production register often lives in an operational database.  The read is split
into ``num_partitions`` ranges of the numeric key so each executor pulls its own
slice; without the bounds Spark would read the whole table through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` split on ``key`` into ``num_partitions`` ranges.

    ``bounds`` are the key's (min, max); when omitted they are fetched with one small
    aggregate query pushed to the database.
    """
    props = dict(properties or {})
    if bounds is None:
        q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS key_bounds"
        row = spark.read.jdbc(url, q, properties=props).collect()[0]
        lo, hi = row[0], row[1]
        if lo is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(lo), int(hi))
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table``; each partition commits its own transaction."""
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
