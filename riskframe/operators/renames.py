"""Follow successive renames in the change log to the final description of each risk.

A rename ``k -> r`` at ``seq`` renames every risk whose *current* name is ``k``.
Starting from an original description ``o``, the chain is: the earliest rename of
``o``, then the earliest rename of its new name that comes later, and so on.

Two distributed steps replace the sequential replay:

1. *Next link.*  For every rename, the earliest later rename of its new name.  This
   is a "next event after" lookup, done in two levels so no task holds all renames
   of one hot name: first inside ``(name, seq bucket)`` windows (at most
   ``bucket_width`` rows each, as seqs are unique), then across the per-bucket
   minima of a name (one row per bucket).
2. *Pointer doubling.*  Each rename keeps a pointer to the first link not yet
   covered, the count covered and the last name reached; every round joins the
   table with itself and doubles the covered length, so chains of length L finish
   in about log2(L) rounds.  Each round is written out to keep lineage short.

Seqs strictly increase along a chain, so chains end even when names cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.changes import changes_for
from riskframe.sources.storage import ensure_checkpoint_dir, materialize

DEFAULT_BUCKET_WIDTH = 1 << 20


def logged_renames(changes: DataFrame) -> DataFrame:
    """Distinct updates of risk_data whose new description differs from the key: ``seq, old, new``."""
    ups = changes_for(changes, "risk_data", "update").filter(
        F.col("target_key").isNotNull()
        & F.col("risk_description").isNotNull()
        & (F.col("risk_description") != F.col("target_key"))
    )
    return ups.select("seq", F.col("target_key").alias("old"), F.col("risk_description").alias("new"))


def next_event_after(queries: DataFrame, events: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """For each query ``(qid, name, seq)``, the smallest event ``seq`` of ``name`` strictly after it.

    ``events`` has ``(name, seq)`` with unique seqs.  Returns ``qid, next_seq`` (NULL
    when no later event exists).
    """
    bucket = F.floor(F.col("seq") / F.lit(bucket_width)).cast("bigint")
    rows = (
        events.select("name", "seq", F.lit(None).cast("bigint").alias("qid"), F.lit(0).alias("is_query"))
        .unionByName(queries.select("name", "seq", F.col("qid").cast("bigint"), F.lit(1).alias("is_query")))
        .withColumn("bucket", bucket)
    )
    # Level 1: next event inside the same (name, bucket); events sort before queries on equal seq.
    # Latest first, so the frame only grows and its minimum is kept as it goes.
    w_in = Window.partitionBy("name", "bucket").orderBy(F.desc("seq"), F.desc("is_query")).rowsBetween(Window.unboundedPreceding, -1)
    level1 = rows.withColumn(
        "in_bucket", F.min(F.when(F.col("is_query") == 0, F.col("seq"))).over(w_in)
    ).filter(F.col("is_query") == 1)
    # Level 2: first event of any later bucket of the same name (one row per bucket).
    per_bucket = rows.groupBy("name", "bucket").agg(
        F.min(F.when(F.col("is_query") == 0, F.col("seq"))).alias("bucket_min")
    )
    w_after = Window.partitionBy("name").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    later = per_bucket.withColumn("later_min", F.min("bucket_min").over(w_after)).select("name", "bucket", "later_min")
    joined = level1.join(later, ["name", "bucket"], "left")
    return joined.select("qid", F.coalesce(F.col("in_bucket"), F.col("later_min")).alias("next_seq"))


def _chain_ends(links: DataFrame) -> DataFrame:
    """Pointer doubling over ``seq, next_seq, new``: covered count and last name from each rename."""
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    state = links.select(
        "seq", F.col("next_seq").alias("ptr"), F.lit(1).cast("bigint").alias("cnt"), F.col("new").alias("last")
    ).transform(materialize)
    while not state.filter(F.col("ptr").isNotNull()).isEmpty():
        target = state.select(
            F.col("seq").alias("__t"), F.col("ptr").alias("__ptr"), F.col("cnt").alias("__cnt"), F.col("last").alias("__last")
        )
        stepped = state.join(target, state["ptr"] == target["__t"], "left")
        has = F.col("__t").isNotNull()
        state = stepped.select(
            "seq",
            F.when(has, F.col("__ptr")).otherwise(F.col("ptr")).alias("ptr"),
            (F.col("cnt") + F.when(has, F.col("__cnt")).otherwise(F.lit(0))).alias("cnt"),
            F.when(has, F.col("__last")).otherwise(F.col("last")).alias("last"),
        ).transform(materialize)
    return state


def rename_chains(risks: DataFrame, changes: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``original, final_name, renames`` for every stored description renamed at least once."""
    renames = logged_renames(changes)
    queries = renames.select(F.col("seq").alias("qid"), F.col("new").alias("name"), "seq")
    events = renames.select(F.col("old").alias("name"), "seq")
    nxt = next_event_after(queries, events, bucket_width)
    links = renames.join(nxt, renames["seq"] == nxt["qid"], "left").select("seq", "next_seq", "new")
    ends = _chain_ends(links)
    first = renames.groupBy("old").agg(F.min("seq").alias("first_seq"))
    originals = risks.select(F.col("risk_description").alias("original")).filter(F.col("original").isNotNull()).distinct()
    started = originals.join(first, originals["original"] == first["old"], "inner")
    return started.join(ends, started["first_seq"] == ends["seq"], "inner").select(
        "original", F.col("last").alias("final_name"), F.col("cnt").cast("bigint").alias("renames")
    )
