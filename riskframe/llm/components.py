"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.stages import Stages



def components(links: DataFrame, stages: Stages, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots: the smallest node it is connected with.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller
    ones, to the smallest node around it.  Each is an aggregation and a join, so a node with very many
    neighbours is never gathered in one place; the number of steps grows with the logarithm of the
    graph's size.  Links of a node with itself are ignored.
    """
    edges = stages.write(name, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(smallest, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")
        )
        edges = stages.write(name, small.select("e.*").filter("node <> root").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
