"""What happened to each risk while the change log was applied, one change after another.

An update or delete moves all risks that bear a description at that moment.  So where a risk goes next depends only on
its description and the time: the next change that names the description.  Every change that leaves a risk with
a description is linked to that next change, once and for all risks; a risk's history is the path along these links
from the first change that names it.  Paths are followed by doubling: links over one, two, four, eight changes are
made from each other, so a description that is changed thousands of times takes a dozen joins, not a task of its own.

Whether an insert adds a risk depends on whether its description is in use.  It is, from the first risk that arrived
under that description since it was last vacated; which updates carry any risk along is found over the same links.

Risks and logged values are joined by a sorted merge: Spark guesses their size from compressed files, and would send
tables many times larger than that to every machine by way of the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.labels import RATINGS
from riskframe.functions.text import trim_spaces
from riskframe.operators.accounts import authorized
from riskframe.operators.appetite import register_flag, register_rows
from riskframe.operators.timeline import carry
from riskframe.policy import Policy
from riskframe.schema import ENTERED_COLUMNS, RISK_COLUMNS
from riskframe.sources.storage import ensure_checkpoint_dir, materialize

RATING_COLUMNS = ("inherent_risk_rating", "residual_risk_rating")


@dataclass(frozen=True)
class Histories:
    """``steps`` (id, seq): the changes that each risk went through.  ``changes``: those changes, rated, by seq."""

    steps: DataFrame
    changes: DataFrame


def _next_changes(arrivals: DataFrame, changes: DataFrame) -> DataFrame:
    """``arrivals`` (seq, submitted_at, name) with ``next``: the seq of the next change that moves or deletes the name."""
    both = [F.lit(None).cast("struct<submitted_at:timestamp_ntz,seq:bigint>").alias("change")]
    found = arrivals.withColumn("trimmed", trim_spaces("name"))
    for action, key in (("update", "name"), ("delete", "trimmed")):
        # A change comes before what arrives by it, so nothing is linked to the change it arrived by.
        leaving = changes.filter((F.col("action") == action) & F.col("target_key").isNotNull()).select(
            "seq", "submitted_at", F.col("target_key").alias(key), F.lit(0).alias("arrives"), F.struct("submitted_at", "seq").alias("change")
        )
        rows = found.withColumn("arrives", F.lit(1)).select("*", *both).unionByName(leaving, allowMissingColumns=True)
        carried = carry(rows, key, "submitted_at", ["seq", "arrives"], ["change"], backward=True)
        found = carried.filter("arrives = 1").withColumnRenamed("change", action).drop("arrives")
    return found.withColumn("next", F.least("update", "delete")["seq"]).select("seq", "submitted_at", "name", "next")


def _first_changes(risks: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, name, next) of the risks whose description some change names, or some insert bears; ``next`` may be NULL."""
    place = F.min(F.struct("submitted_at", "seq"))
    named = changes.filter("target_key IS NOT NULL").groupBy("action", "target_key").agg(place.alias("first"))
    updates = named.filter("action = 'update'").select(F.col("target_key").alias("name"), F.col("first").alias("update"))
    deletes = named.filter("action = 'delete'").select(F.col("target_key").alias("trimmed"), F.col("first").alias("delete"))
    inserted = changes.filter("action = 'insert'").select(F.col("risk_description").alias("name"), F.lit(True).alias("inserted")).distinct()
    rows = risks.select("id", F.col("risk_description").alias("name"), trim_spaces("risk_description").alias("trimmed"))
    rows = rows.join(updates.hint("merge"), "name", "left").join(inserted.hint("merge"), "name", "left").join(deletes.hint("merge"), "trimmed", "left")
    touched = rows.filter(F.coalesce("update", "delete").isNotNull() | F.col("inserted"))
    return touched.select("id", "name", F.least("update", "delete")["seq"].alias("next"))


def _doubled(links: DataFrame):
    """Links (a, b) over one change, then over two, four, eight, as long as there are any."""
    while not links.isEmpty():
        yield links
        further = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
        links = links.join(further, "b").select("a", F.col("c").alias("b")).transform(materialize)


def _reached(links: list[DataFrame], starts: DataFrame) -> DataFrame:
    """All changes on the paths from ``starts`` (start, seq), as (start, seq)."""
    found = starts
    for level in links:
        found = found.unionByName(found.join(level, F.col("seq") == F.col("a")).select("start", F.col("b").alias("seq")))
        found = found.distinct().transform(materialize)
    return found


def risk_histories(risks: DataFrame, changes: DataFrame, accounts: DataFrame, policy: Policy) -> Histories:
    """Apply the authorized changes of risk_data singly, by ``submitted_at`` and then ``seq``.

    An insert adds a risk unless its description is NULL or in use; its id is the highest id of ``risks`` plus its
    seq.  An update gives every risk described as ``target_key`` all entered values, a delete removes every risk whose
    description without surrounding spaces is ``target_key``.  Text compares exactly, and NULL matches nothing.
    """
    ensure_checkpoint_dir(risks.sparkSession)
    allowed = authorized(changes.filter(F.col("target_table") == F.lit("risk_data")), accounts)
    usable = F.when(F.col("action") == "insert", F.col("risk_description").isNotNull()).otherwise(F.col("target_key").isNotNull())
    log = policy.with_ratings(allowed.filter(usable)).transform(materialize)

    arriving = log.filter("action <> 'delete'").select("seq", "submitted_at", F.col("risk_description").alias("name"), "action")
    nexts = _next_changes(arriving.drop("action"), log).join(arriving.select("seq", "action").hint("merge"), "seq").transform(materialize)
    given = _first_changes(risks, log).transform(materialize)
    links = list(_doubled(nexts.filter("name IS NOT NULL AND next IS NOT NULL").select(F.col("seq").alias("a"), F.col("next").alias("b"))))

    # Updates that carry a risk along: those that follow a given risk, or an insert, which leaves its description in use.
    used = given.select("next").unionByName(nexts.filter("action = 'insert'").select("next")).filter("next IS NOT NULL").distinct()
    moving = _reached(links, used.select(F.lit(0).alias("start"), F.col("next").alias("seq"))).select("seq")
    # Whoever comes first under a description, after it was last vacated, is the one that an insert can add.
    arrived = nexts.filter("action = 'insert'").unionByName(nexts.filter("action = 'update' AND name IS NOT NULL").join(moving, "seq", "left_semi"))
    first = arrived.groupBy("name", "next").agg(F.min(F.struct("submitted_at", "seq", "action")).alias("first")).select("name", "next", "first.*")
    held = given.select("name", "next").distinct().alias("g")
    same = (F.col("f.name") == F.col("g.name")) & F.col("f.next").eqNullSafe(F.col("g.next"))
    added = first.filter("action = 'insert'").alias("f").join(held, same, "left_anti").select("seq")

    first_steps = given.filter("next IS NOT NULL").select("id", F.col("next").alias("start"))
    highest = F.coalesce(risks.agg(F.max("id")).scalar(), F.lit(0))
    first_steps = first_steps.unionByName(added.select((highest + F.col("seq")).alias("id"), F.col("seq").alias("start"))).transform(materialize)
    starts = first_steps.select("start").distinct()
    paths = _reached(links, starts.select("start", F.col("start").alias("seq")))
    return Histories(first_steps.join(paths.hint("merge"), "start").select("id", "seq"), log)


def _timed_steps(histories: Histories, *columns: Column | str) -> DataFrame:
    """The steps of each risk with the time and action of each change and some of its values."""
    return histories.steps.join(histories.changes.select("seq", "submitted_at", "action", *columns).hint("merge"), "seq")


def _by_time(key: str = "id"):
    return Window.partitionBy(key).orderBy("submitted_at", "seq")


def register_history(risks: DataFrame, histories: Histories, policy: Policy) -> DataFrame:
    """One row (id, entered, left) for each unbroken stay of a risk in the register, judged at the end of each day.

    ``entered`` is NULL if the risk was in the register before the log, and ``left`` if it still is.
    """
    flagged = Histories(histories.steps, register_flag(histories.changes, policy))
    inside = (F.col("action") != "delete") & F.col("in_register")
    state = F.struct("submitted_at", "seq", F.coalesce(inside, F.lit(False)).alias("inside"))
    ends = _timed_steps(flagged, "in_register").groupBy("id", F.to_date("submitted_at").alias("day")).agg(F.max(state)["inside"].alias("inside"))
    before = register_rows(risks, policy).select("id", F.lit(None).cast("date").alias("day"), F.lit(True).alias("inside"))
    # One row for each risk and day on which something happened to it.
    days = Window.partitionBy("id").orderBy(F.asc_nulls_first("day"))
    turns = before.unionByName(ends).withColumn("was", F.lag("inside", 1, False).over(days)).filter("inside <> was")
    return turns.withColumn("left", F.lead("day").over(days)).filter("inside").select("id", F.col("day").alias("entered"), "left")


def audit_trail(risks: DataFrame, histories: Histories) -> DataFrame:
    """One row for each change, risk and column whose value changed, with the value before and after as text.

    Before its insert and after its delete a risk has only NULLs.  Undoing the rows, last first, restores ``risks``.
    """
    changed = (*ENTERED_COLUMNS, *RATING_COLUMNS)
    kept = [c for c in RISK_COLUMNS if c not in ("id", *changed)]  # no change touches these while the risk exists
    nothing = F.array(*[F.lit(None).cast("string")] * len(changed + tuple(kept)))

    def text(columns) -> Column:
        return F.array(*(F.col(c).cast("string") for c in columns))

    entered = F.when(F.col("action") != "delete", text(changed)).alias("entered")
    steps = _timed_steps(histories, "actor", entered).withColumn("earlier", F.lag("entered").over(_by_time()))
    first = risks.select("id", text(changed).alias("given"), text(kept).alias("kept"))
    steps = steps.join(first.hint("merge"), "id", "left")
    no_kept = F.array(*[F.lit(None).cast("string")] * len(kept))
    kept_now = F.coalesce("kept", no_kept)
    before = F.when(F.col("action") == "insert", nothing).otherwise(F.concat(F.coalesce("earlier", "given"), kept_now))
    after = F.when(F.col("action") == "delete", nothing).otherwise(F.concat("entered", kept_now))
    names = F.array(*map(F.lit, (*changed, *kept)))
    values = F.explode(F.arrays_zip(names.alias("column_name"), before.alias("old_value"), after.alias("new_value"))).alias("v")
    rows = steps.select("seq", "submitted_at", "actor", "action", "id", values).select("seq", "submitted_at", "actor", "action", "id", "v.*")
    return rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def monthly_movements(risks: DataFrame, changes: DataFrame, histories: Histories) -> DataFrame:
    """Risks per residual rating at the start and end of each month of the log, and what moved between.

    Of ``closing``, ``added`` didn't exist at the start and ``moved_in`` had another rating; of ``opening``,
    ``removed`` are gone and ``moved_out`` have another one.  Only risks that some change touched are followed one by
    one; all others are counted once.
    """
    exists = (F.col("action") != "delete").alias("exists")
    end = F.max(F.struct("submitted_at", "seq", exists, F.col("residual_risk_rating").alias("rating"))).alias("end")
    month = F.trunc("submitted_at", "month").alias("month")
    ends = _timed_steps(histories, "residual_risk_rating").groupBy("id", month).agg(end).select("id", "month", "end.exists", "end.rating")
    given = risks.select("id", F.lit(True).alias("given"), F.col("residual_risk_rating").alias("given_rating"))
    months = Window.partitionBy("id").orderBy("month")
    moves = ends.join(given.hint("merge"), "id", "left").select(
        "month", "exists", F.when(F.col("exists"), F.col("rating")).alias("rating"),
        F.coalesce(F.lag("exists").over(months), "given", F.lit(False)).alias("existed"),
        F.when(F.lag("exists").over(months).isNull(), F.col("given_rating")).otherwise(F.lag("rating").over(months)).alias("was"),
    ).filter(~F.col("rating").eqNullSafe(F.col("was")) | (F.col("exists") != F.col("existed")))

    def moved(rating: str, came: str, other: str) -> DataFrame:
        counts = [F.count_if(~F.col(other)).alias(came), F.count_if(other).alias(f"moved_{came}")]
        return moves.groupBy("month", F.col(rating).alias("rating")).agg(*counts)

    span = changes.agg(F.trunc(F.min("submitted_at"), "month").alias("low"), F.trunc(F.max("submitted_at"), "month").alias("high"))
    cells = span.filter("low IS NOT NULL").select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
    cells = cells.select("month", F.explode(F.array(*map(F.lit, RATINGS))).alias("rating"))
    start = risks.groupBy(F.col("residual_risk_rating").alias("rating")).agg(F.count("*").alias("start"))
    filled = (
        cells.join(moved("rating", "in", "existed"), ["month", "rating"], "left")
        .join(moved("was", "out", "exists"), ["month", "rating"], "left")
        .join(start, "rating", "left")
        .na.fill(0)
    )
    # One row for each month of the log and rating, so running sums are cheap.
    so_far = Window.partitionBy("rating").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("in") + F.col("moved_in") - F.col("out") - F.col("moved_out")
    closing = F.col("start") + F.sum(net).over(so_far)
    return filled.withColumn("closing", closing).select(
        "month", "rating", (F.col("closing") - net).alias("opening"), F.col("in").alias("added"), "moved_in",
        F.col("out").alias("removed"), "moved_out", "closing",
    )
