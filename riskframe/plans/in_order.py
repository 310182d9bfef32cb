"""Apply logged risk_data changes one after another, as if each were made on its own.

Within a batch of :mod:`riskframe.plans.batches` all changes match the table as it was before the
batch.  A stream has no such batches: how its rows are cut depends on when files arrive.  Here a
change sees what every change with a lower ``seq`` did, so an insert, a rename and a later edit of
one risk give the same table in one cut as in three.

Rows that share a description share their fate, and only changes that name linked descriptions
(by a rename, or by the spaces a delete ignores) can meet.  So only names and ``seq`` are followed,
in one pass per group of linked names; the table and the entered values are joined to the outcome.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import trim_spaces
from riskframe.plans.batches import BatchResult, screened_batch
from riskframe.plans.replay import linked_names
from riskframe.policy import Policy
from riskframe.schema import ENTERED_COLUMNS, RISK_COLUMNS
from riskframe.sources.storage import materialize

# Executors then need only pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STORED = "stored"
#: Outcomes that are sent back to Spark together.
BATCH_ROWS = 10_000
_OUTCOME = pa.schema([("name", pa.string()), ("born", pa.int64()), ("last", pa.int64()), ("gone", pa.bool_())])


class _Risks:
    """The risks behind one group of linked names.

    A risk is (stored description, None) or (None, seq of its insert).  Under each current name
    stand lists of risks, each with the ``seq`` of the update that wrote them last.
    """

    def __init__(self):
        self.held: dict = {}
        self.by_trimmed: dict = defaultdict(set)
        self.deleted: list = []

    def put(self, name: str | None, risks: list, last: int | None) -> None:
        if name is not None:
            self.by_trimmed[name.strip(" ")].add(name)
        self.held.setdefault(name, []).append((risks, last))

    def take(self, name: str) -> list:
        self.by_trimmed[name.strip(" ")].discard(name)
        first, *others = sorted((risks for risks, _ in self.held.pop(name)), key=len, reverse=True)
        for risks in others:
            first.extend(risks)
        return first

    def apply(self, action: str, name: str, new_name: str | None, seq: int) -> None:
        if action == STORED:
            self.put(name, [(name, None)], None)
        elif action == "delete":
            for hit in list(self.by_trimmed.get(name, ())):
                self.deleted.extend(self.take(hit))
        elif action == "update" and name in self.held:
            self.put(new_name, self.take(name), seq)
        elif action == "insert" and name not in self.held:
            self.put(name, [(None, seq)], None)

    def outcome(self):
        """(name, born, last, gone) of stored risks that changed and of new ones that stay."""
        yield from ((name, None, None, True) for name, born in self.deleted if born is None)
        for lists in self.held.values():
            for risks, last in lists:
                yield from ((name, born, last, False) for name, born in risks if born is not None or last is not None)


def _follow(batches):
    """Outcome of every group of names in a partition that is sorted by group and order of change.

    Most groups are a name or two, so many go out in one batch.
    """
    group, risks, found = None, _Risks(), []

    def table():
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _OUTCOME)], schema=_OUTCOME)

    for batch in batches:
        for comp, *change in zip(*(batch.column(c).to_pylist() for c in ("comp", "action", "name", "new_name", "seq"))):
            if comp != group:
                found.extend(risks.outcome())
                if len(found) >= BATCH_ROWS:
                    yield table()
                    found.clear()
                group, risks = comp, _Risks()
            risks.apply(*change)
    found.extend(risks.outcome())
    yield table()


def _outcomes(risks: DataFrame, changes: DataFrame) -> DataFrame:
    """name, born, last and gone of every stored description and every insert that ``changes`` affect."""
    key = F.when(F.col("action") == "insert", F.col("risk_description")).otherwise(F.col("target_key"))
    new_name = F.when(F.col("action") == "update", F.col("risk_description"))
    edits = changes.select("action", key.alias("name"), new_name.alias("new_name"), "seq").filter("name IS NOT NULL")
    edits = edits.transform(materialize)
    names = edits.select(F.explode(F.array("name", "new_name")).alias("name")).filter("name IS NOT NULL").distinct()
    deletes = edits.filter("action = 'delete'").select(F.col("name").alias("key")).distinct()
    described = risks.select(F.col("risk_description").alias("name"))
    stored = (
        described.join(names, "name", "left_semi")
        .unionByName(described.join(deletes, trim_spaces("name") == F.col("key"), "left_semi"))
        .distinct()
        .select(F.lit(STORED).alias("action"), "name", F.lit(None).cast("string").alias("new_name"), F.lit(0).cast("long").alias("seq"))
    )
    events = edits.unionByName(stored).transform(materialize)
    nodes = events.select(F.explode(F.array("name", "new_name")).alias("node")).filter("node IS NOT NULL").distinct()
    links = nodes.select(F.col("node").alias("a"), trim_spaces("node").alias("b")).unionByName(
        edits.filter("new_name IS NOT NULL").select(F.col("name").alias("a"), F.col("new_name").alias("b"))
    )
    grouped = events.join(linked_names(nodes, links).withColumnRenamed("node", "name"), "name")
    ordered = grouped.repartition("comp").sortWithinPartitions("comp", F.col("action") != STORED, "seq")
    return ordered.mapInArrow(_follow, "name string, born long, last long, gone boolean").transform(materialize)


def apply_in_order(risks: DataFrame, changes: DataFrame, accounts: DataFrame, policy: Policy, largest_id: Column) -> BatchResult:
    """risk_data after the authorized ``changes``, each made in order of ``seq``; refused ones aside.

    The rules are those of single edits: an insert needs a description that no risk has at that
    moment, an update overwrites all entered columns of the risks with exactly its key, and a delete
    takes those whose description without outer spaces is its key.  A new risk's id is
    ``largest_id`` + 1 + ``seq``, so it does not depend on how the log is cut either.
    """
    ok, refused = screened_batch(changes, accounts, "risk_data")
    written = [*ENTERED_COLUMNS, "inherent_risk_rating", "residual_risk_rating"]
    values = policy.with_ratings(ok.filter(F.col("action").isin("insert", "update"))).select(
        F.col("seq").alias("source"), *[F.col(c).alias(f"new_{c}") for c in written]
    )
    outcomes = _outcomes(risks, ok).withColumn("source", F.coalesce("last", "born")).join(values, "source", "left")

    changed = outcomes.filter("born IS NULL").withColumnRenamed("name", "changed")
    kept = risks.join(changed, F.col("risk_description") == F.col("changed"), "left").filter("gone IS NULL OR NOT gone")
    kept = kept.select(
        *[F.when(F.col("source").isNotNull(), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in written else c for c in RISK_COLUMNS]
    )
    new = outcomes.filter("born IS NOT NULL").select(
        (largest_id + F.lit(1) + F.col("born")).cast("long").alias("id"), *[F.col(f"new_{c}").alias(c) for c in written]
    )
    return BatchResult(kept.unionByName(new, allowMissingColumns=True), refused)
