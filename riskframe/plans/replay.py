"""Replay the change log onto risk_data one day at a time and track the register's size.

Each day's authorized risk_data changes form one batch, applied with the batch rules
of :mod:`riskframe.plans.batches` to the snapshot left by the previous day: deletes
match the space-trimmed description, updates the exact description (the highest seq
of the day wins and may rename), inserts are checked against the descriptions that
existed before the day, and only the lowest seq of a description is inserted.

The replay never materialises a snapshot per day.  Two facts make it small:

* Rows that share a description are matched by the same keys, so they move
  together; and register membership depends only on a row's type, residual rating
  and opportunity flag, which an update overwrites.  A snapshot is therefore fully
  described, for counting, by ``(description, in_register) -> rows``.
* Descriptions interact only through renames (an update key and its new
  description), through trimming (a delete key and the padded descriptions it
  removes) and through the insert check (the same description).  Linking those
  pairs splits all descriptions into independent components, found with Spark by
  label propagation.

Descriptions that no update or delete can ever reach keep their rows unchanged
for the whole log; they only block inserts of their own text, which is settled
with one anti join.  Each remaining component is replayed day by day inside one
pass over its pre-aggregated events, which Spark partitions by component and
sorts by day: at most one delete flag, one winning update and one winning insert
per description and day, so the state held for a component is bounded by its
descriptions, however many rows share a description or however many changes hit
one key, and a task holds one component at a time.  The groups emit the
change of the register size per day, and a running sum over the days (one row per
calendar day) turns those into sizes.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import trim_spaces
from riskframe.operators.accounts import authorized
from riskframe.operators.appetite import register_flag, register_rows
from riskframe.operators.changes import changes_for
from riskframe.policy import Policy
from riskframe.sources.storage import ensure_checkpoint_dir, materialize

# Executors run the per-component replay below; sending this module's code with the
# tasks means executors need only pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def linked_names(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, comp``: every node labelled by its component under the undirected ``a, b`` links.

    Nodes without links are their own component.  Linked nodes (renames and padded
    descriptions, a small share of all nodes) repeat two steps until no label
    changes: take the smallest label among themselves and their neighbours, then
    jump to the label of their label, which halves long chains each round.  Labels
    only decrease, so the loop ends; each round is written out so the plan stays
    one round deep.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = both.distinct().transform(materialize)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("comp", F.col("node")).transform(materialize)
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("comp").alias("offer"))
        hooked = labels.join(offered.withColumnRenamed("a", "node"), "node", "left").select(
            "node", "comp", F.least("comp", F.coalesce("offer", "comp")).alias("new")
        )
        jumps = hooked.select(F.col("node").alias("new"), F.col("new").alias("via"))
        nxt = (
            hooked.join(jumps, "new", "left")
            .select("node", F.least("new", F.coalesce("via", "new")).alias("new"), "comp")
            .select("node", F.col("new").alias("comp"), (F.col("new") < F.col("comp")).alias("moved"))
            .transform(materialize)
        )
        labels = nxt.select("node", "comp")
        if nxt.filter("moved").limit(1).count() == 0:
            return nodes.join(labels, "node", "left").select("node", F.coalesce("comp", "node").alias("comp"))


class _Names:
    """How many rows outside and inside the register each description of one component has."""

    def __init__(self):
        self.rows: dict = {}
        self.by_trimmed: dict = defaultdict(set)
        self.in_register = 0

    def add(self, name: str | None, flag: bool, count: int) -> None:
        if name not in self.rows:
            self.rows[name] = [0, 0]
            if name is not None:
                self.by_trimmed[name.strip(" ")].add(name)
        self.rows[name][int(flag)] += count
        self.in_register += count if flag else 0

    def take(self, name: str) -> int:
        """Remove a description; returns how many rows it had."""
        outside, inside = self.rows.pop(name)
        self.by_trimmed[name.strip(" ")].discard(name)
        self.in_register -= inside
        return outside + inside

    def apply_day(self, deletes: set, updates: dict, inserts: list) -> None:
        """One day's batch; only the descriptions that it names are touched."""
        fresh = [(name, flag) for name, flag in inserts if name not in self.rows]
        for key in deletes:
            for name in list(self.by_trimmed.get(key, ())):
                self.take(name)
        moved = [(*updates[name], self.take(name)) for name in updates if name in self.rows]
        for name, flag, count in moved:
            self.add(name, flag, count)
        for name, flag in fresh:
            self.add(name, flag, 1)


def _replay_partitions(batches):
    """Replay every component of a partition sorted by ``comp, day`` (initial rows first).

    Yields ``day, delta``: the change of the component's register rows at the end
    of each day that changed it.  Only the current component is held in memory.
    """
    comp = day = None
    names = _Names()
    deletes: set = set()
    updates: dict = {}
    inserts: list = []
    days: list = []
    deltas: list = []

    def close_day():
        if day is None:
            return
        before = names.in_register
        names.apply_day(deletes, updates, inserts)
        if names.in_register != before:
            days.append(day)
            deltas.append(names.in_register - before)

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("comp", "kind", "day", "name", "new_name", "flag", "cnt")]
        for c, kind, d, name, new_name, flag, cnt in zip(*cols):
            if c != comp or d != day:
                close_day()
                if c != comp:
                    comp, names = c, _Names()
                day, deletes, updates, inserts = d, set(), {}, []
            if kind == "init":
                names.add(name, bool(flag), int(cnt))
            elif kind == "delete":
                deletes.add(name)
            elif kind == "update":
                updates[name] = (new_name, bool(flag))
            else:
                inserts.append((name, bool(flag)))
        if days:
            yield pd.DataFrame({"day": pd.Series(days, dtype="object"), "delta": pd.Series(deltas, dtype="int64")})
            days, deltas = [], []
    close_day()
    if days:
        yield pd.DataFrame({"day": pd.Series(days, dtype="object"), "delta": pd.Series(deltas, dtype="int64")})


def daily_register_sizes(risks: DataFrame, changes: DataFrame, accounts: DataFrame, policy: Policy) -> DataFrame:
    """``day, register_size`` at the end of every day that has authorized risk_data changes."""
    spark = risks.sparkSession
    ensure_checkpoint_dir(spark)
    ok = authorized(changes.filter(F.col("target_table") == F.lit("risk_data")), accounts).withColumn(
        "day", F.to_date("submitted_at")
    )
    ok = ok.filter(F.col("day").isNotNull()).transform(materialize)

    # Per (key, day): whether it deletes, the winning update (highest seq) and insert (lowest seq).
    deletes = (
        changes_for(ok, "risk_data", "delete")
        .filter(F.col("target_key").isNotNull())
        .select(F.col("target_key").alias("name"), "day")
        .distinct()
    )
    upd = register_flag(
        policy.with_ratings(changes_for(ok, "risk_data", "update").filter(F.col("target_key").isNotNull())), policy
    )
    updates = (
        upd.groupBy(F.col("target_key").alias("name"), "day")
        .agg(F.max(F.struct("seq", F.col("risk_description").alias("new_name"), F.col("in_register").alias("flag"))).alias("w"))
        .select("name", "day", "w.new_name", "w.flag")
    )
    ins = register_flag(
        policy.with_ratings(changes_for(ok, "risk_data", "insert").filter(F.col("risk_description").isNotNull())), policy
    )
    keys = deletes.select("name").unionByName(updates.select("name")).distinct()

    # Tag every risk row as reachable (some key matches its description exactly or
    # trimmed) in one scan: keys are distinct, so the two left joins against the
    # small key set never duplicate a row, and risk_data itself is not shuffled.
    tagged_rows = (
        risks.select("risk_description", "risk_type", "residual_risk_rating", "opportunity_type")
        .join(keys.select(F.col("name").alias("__exact")), F.col("risk_description") == F.col("__exact"), "left")
        .join(keys.select(F.col("name").alias("__trimmed")), trim_spaces("risk_description") == F.col("__trimmed"), "left")
        .withColumn("__reachable", F.col("__exact").isNotNull() | F.col("__trimmed").isNotNull())
    )
    reachable = tagged_rows.filter("__reachable")
    # Rows no key can reach stay as they are; their descriptions block inserts for
    # good.  Only descriptions that some insert names are looked up.
    insert_names = ins.select(F.col("risk_description").alias("name")).distinct()
    blocked = (
        tagged_rows.filter(~F.col("__reachable"))
        .select(F.col("risk_description").alias("name"))
        .join(insert_names, "name", "left_semi")
        .distinct()
    )
    inserts = (
        ins.groupBy(F.col("risk_description").alias("name"), "day")
        .agg(F.min(F.struct("seq", F.col("in_register").alias("flag"))).alias("w"))
        .select("name", "day", "w.flag")
        .join(blocked, "name", "left_anti")
    )
    init = (
        register_flag(reachable, policy)
        .groupBy(F.col("risk_description").alias("name"), F.col("in_register").alias("flag"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        fill = {
            "day": F.lit(None).cast("date"),
            "new_name": F.lit(None).cast("string"),
            "flag": F.lit(None).cast("boolean"),
            "cnt": F.lit(None).cast("long"),
        }
        present = {c: F.col(c) for c in df.columns if c in fill}
        cols = {**fill, **present}
        return df.select(
            F.lit(kind).alias("kind"),
            "name",
            *[cols[c].alias(c) for c in ("day", "new_name", "flag")],
            cols["cnt"].cast("long").alias("cnt"),
        )

    # All events once, written so the graph and the replay below read the same rows.
    raw = (
        tagged(init, "init")
        .unionByName(tagged(deletes, "delete"))
        .unionByName(tagged(updates, "update"))
        .unionByName(tagged(inserts, "insert"))
        .transform(materialize)
    )

    # Link descriptions that can affect one another: renames, and every name to its trimmed form.
    nodes = (
        raw.select("name")
        .unionByName(raw.filter(F.col("kind") == F.lit("update")).select(F.col("new_name").alias("name")))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    links = nodes.select(F.col("name").alias("a"), trim_spaces("name").alias("b")).unionByName(
        raw.filter(F.col("kind") == F.lit("update")).select(F.col("name").alias("a"), F.col("new_name").alias("b"))
    )
    comp = linked_names(nodes.select(F.col("name").alias("node")), links)
    events = raw.join(comp.withColumnRenamed("node", "name"), "name").select(
        "comp", "kind", "day", "name", "new_name", "flag", "cnt"
    )

    # A component's events meet in one partition, in day order with its initial rows first.
    ordered = events.repartition("comp").sortWithinPartitions("comp", F.col("day").asc_nulls_first())
    deltas = ordered.mapInPandas(_replay_partitions, "day date, delta long")
    per_day = deltas.groupBy("day").agg(F.sum("delta").alias("delta"))

    base = register_rows(risks, policy).agg(F.count(F.lit(1)).alias("n")).scalar()
    # Every day of the log counts, also one whose changes are all refused or concern another table.
    days = changes.select(F.to_date("submitted_at").alias("day")).filter("day IS NOT NULL").distinct()
    # One row per calendar day of the log: a bounded table, so a single ordered window is fine.
    running = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        days.join(per_day, "day", "left")
        .select("day", (base + running).cast("bigint").alias("register_size"))
        .orderBy("day")
    )
