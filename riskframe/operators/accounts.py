"""User accounts: sign-in status, change authorization and account administration.

Names, roles and actions compare as exact text.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import strict_ymd_date
from riskframe.operators.changes import distinct_changes, new_ids
from riskframe.operators.timeline import carry

KNOWN_TABLES = ("risk_data", "risk_register")


def account_status(accounts: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """``id, user_name, role, expiry, status`` of every account on day ``as_of``.

    First match wins: ``no_password``; ``invalid_expiry`` (set but not a real
    ``yyyy-M-d`` date); ``expired`` (expiry on or before ``as_of``); ``no_role``
    (NULL or empty); otherwise ``active``.  A NULL or empty expiry never expires.
    """
    day = F.lit(as_of) if as_of is not None else F.current_date()
    status = F.coalesce(sign_in_fault(day), F.lit("active"))
    return accounts.select("id", "user_name", "role", strict_ymd_date("expiry_date").alias("expiry"), status.alias("status"))


def sign_in_fault(day: Column) -> Column:
    """Why an account (has_password, expiry_date, role) can't sign in on ``day``; NULL if it can."""
    text = F.col("expiry_date")
    expiry = strict_ymd_date(text)
    absent = text.isNull() | (text == F.lit(""))
    return (
        F.when(~F.coalesce(F.col("has_password"), F.lit(False)), F.lit("no_password"))
        .when(~absent & expiry.isNull(), F.lit("invalid_expiry"))
        .when(expiry <= day, F.lit("expired"))
        .when(F.col("role").isNull() | (F.col("role") == F.lit("")), F.lit("no_role"))
    )


def actor_accounts(accounts: DataFrame) -> DataFrame:
    """One row per user name: the smallest account id with that name and its role."""
    return (
        accounts.groupBy("user_name")
        .agg(F.min(F.struct("id", "role")).alias("a"))
        .select(F.col("user_name").alias("__actor"), F.col("a.id").alias("actor_id"), F.col("a.role").alias("role"))
    )


def screen_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct change with all its columns plus ``actor_id``, ``role`` and ``allowed``.

    Inserts need a known submitter; updates and deletes of risk_data need role
    ``admin`` or ``superadmin``; of the stored register, ``admin``.  Everything else
    (unknown submitters, other roles or actions) is refused.  Expiry and passwords
    are not checked here.  Accounts are reduced to one row per name before the join.
    """
    ch = distinct_changes(changes)
    acct = actor_accounts(accounts)
    joined = ch.join(acct, ch["actor"] == acct["__actor"], "left").drop("__actor")
    action, table, role = F.col("action"), F.col("target_table"), F.col("role")
    edit = action.isin("update", "delete")
    allowed = (
        ((action == F.lit("insert")) & table.isin(*KNOWN_TABLES) & F.col("actor_id").isNotNull())
        | (edit & (table == F.lit("risk_data")) & role.isin("admin", "superadmin"))
        | (edit & (table == F.lit("risk_register")) & (role == F.lit("admin")))
    )
    return joined.withColumn("allowed", F.coalesce(allowed, F.lit(False)))


DECISION_COLUMNS = ("seq", "actor", "action", "target_table", "actor_id", "role", "allowed")


def authorize_changes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct logged change with its submitter's account and whether it is allowed."""
    return screen_changes(changes, accounts).select(*DECISION_COLUMNS)


def refused_change_summary(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Refused distinct changes per ``actor, action, target_table, reason``, most frequent first.

    ``reason`` is ``unknown_action`` for an action or target table that no rule
    covers, ``unknown_actor`` when no account has the submitter's exact name, and
    ``role`` when the account's role does not permit the change.  A grouped count,
    combined map-side, so a prolific submitter is reduced inside every task.
    """
    action, table = F.col("action"), F.col("target_table")
    known = action.isin("insert", "update", "delete") & table.isin(*KNOWN_TABLES)
    reason = (
        F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_action"))
        .when(F.col("actor_id").isNull(), F.lit("unknown_actor"))
        .otherwise(F.lit("role"))
    )
    return (
        screen_changes(changes, accounts)
        .filter(~F.col("allowed"))
        .groupBy("actor", "action", "target_table", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("actor").asc_nulls_first(), "action", "target_table", "reason")
    )


def authorized(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """The distinct changes whose submitter may make them (all change columns kept)."""
    return screen_changes(changes, accounts).filter("allowed").select(*changes.columns)


def _by_superadmins(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Account changes of a known kind whose actor is a ``superadmin`` in ``accounts``."""
    supers = accounts.filter(F.col("role") == F.lit("superadmin")).select(F.col("user_name").alias("actor")).distinct()
    return changes.filter(F.col("action").isin("add", "update", "delete")).join(supers, "actor", "left_semi")


def changes_without_sign_in(changes: DataFrame, accounts: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Logged risk changes whose submitter could not have signed in when they were submitted, with the ``reason``.

    The account log is applied in the order of submission, and each risk change sees what was submitted up to
    its own time.  An account lives until the next delete of its name: the given accounts at first (the one with the
    lowest id counts), afterwards the first one added.  Its role and expiry are those of the last update in its life.
    So a moment needs only the last delete and the last update before it, which are carried along both logs, and
    the first addition after that delete, which is an aggregate.

    ``reason`` is the first that applies: ``unknown`` (no account, or no submitter), ``no_password``,
    ``invalid_expiry``, ``expired``, ``no_role``.  Changes delivered twice count once.
    """
    log = _by_superadmins(accounts, account_changes).withColumn("place", F.struct("submitted_at", "seq"))
    is_delete, is_update = F.col("action") == "delete", F.col("action") == "update"
    given = F.struct("place", "role", F.date_format("expiry_date", "yyyy-MM-dd").alias("expiry_date"))
    moments = log.select(
        F.col("user_name").alias("name"), "submitted_at", F.lit(0).alias("source"), "seq",
        F.when(is_delete, F.col("place")).alias("deleted"), F.when(is_update, given).alias("updated"),
        F.when(F.col("action") == "add", F.struct("place", "has_password")).alias("added"),
    )
    submitted = distinct_changes(changes).select("seq", "submitted_at", "actor", "action", "target_table", "target_key")
    asked = submitted.select(F.col("actor").alias("name"), "submitted_at", F.lit(1).alias("source"), "seq")
    known = carry(moments.unionByName(asked, allowMissingColumns=True), "name", "submitted_at", ["source", "seq"], ["deleted", "updated"])

    first_added = known.filter("added IS NOT NULL").groupBy("name", "deleted").agg(F.min("added").alias("creator"))
    originals = accounts.groupBy(F.col("user_name").alias("name")).agg(
        F.min(F.struct("id", "has_password", "role", "expiry_date")).alias("original")
    )
    lives = known.filter("source = 1").join(originals, "name", "left").alias("k").join(
        first_added.alias("a"), (F.col("k.name") == F.col("a.name")) & F.col("k.deleted").eqNullSafe(F.col("a.deleted")), "left"
    )
    original = F.when(F.col("k.deleted").isNull(), F.col("original"))
    creator = F.when(original.isNull() & (F.col("creator.place.submitted_at") <= F.col("submitted_at")), F.col("creator"))
    born = F.coalesce(creator["place"], F.col("k.deleted"))
    update = F.when(born.isNull() | (F.col("updated.place") > born), F.col("updated"))

    def now(column: str) -> Column:
        return F.when(update.isNotNull(), update[column]).otherwise(original[column]).alias(column)

    states = lives.select(
        "seq", (original.isNull() & creator.isNull()).alias("unknown"), now("role"), now("expiry_date"),
        F.coalesce(original["has_password"], creator["has_password"]).alias("has_password"),
    )
    reason = F.when(F.col("unknown"), F.lit("unknown")).otherwise(sign_in_fault(F.to_date("submitted_at")))
    return submitted.join(states, "seq").withColumn("reason", reason).filter("reason IS NOT NULL").select(*submitted.columns, "reason")


def apply_account_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Final accounts after applying the administration log one change at a time by ``seq``.

    Only changes whose actor is a ``superadmin`` in the given accounts apply.
    ``add`` creates an account (new id, no role or expiry) unless the name exists;
    ``update`` sets role and expiry on every account of the name; ``delete`` removes
    them all.

    Each name evolves independently, and the sequential fold has a closed form per
    name: after the last delete, only the first later add can create an account;
    without a delete the original accounts survive, or the first add creates one;
    the surviving accounts take the last update that came after they existed.  So
    the fold is two grouped aggregates (combinable map-side, safe for a name with
    very many changes) instead of a per-name loop.
    """
    valid = _by_superadmins(accounts, changes)

    last_delete = valid.groupBy("user_name").agg(
        F.max(F.when(F.col("action") == F.lit("delete"), F.col("seq"))).alias("last_delete")
    )
    existing = accounts.select("user_name").distinct().withColumn("exists0", F.lit(True))
    scoped = valid.join(last_delete, "user_name")
    per_name = (
        scoped.groupBy("user_name")
        .agg(
            F.max("last_delete").alias("last_delete"),
            F.min(
                F.when(
                    (F.col("action") == F.lit("add"))
                    & (F.col("last_delete").isNull() | (F.col("seq") > F.col("last_delete"))),
                    F.struct("seq", "has_password"),
                )
            ).alias("creator"),
            F.max(
                F.when(
                    F.col("action") == F.lit("update"),
                    F.struct("seq", "role", F.date_format("expiry_date", "yyyy-MM-dd").alias("expiry_date")),
                )
            ).alias("last_update"),
        )
        .join(existing, "user_name", "left")
        .withColumn("exists0", F.coalesce(F.col("exists0"), F.lit(False)))
    )
    originals_kept = F.col("last_delete").isNull() & F.col("exists0")

    # Accounts whose name has valid changes: originals survive (maybe updated) or are replaced.
    touched = accounts.join(per_name, "user_name", "inner")
    upd = F.col("last_update")
    kept = touched.filter(originals_kept).select(
        "id",
        "user_name",
        "has_password",
        F.when(upd.isNotNull(), upd.getField("expiry_date")).otherwise(F.col("expiry_date")).alias("expiry_date"),
        F.when(upd.isNotNull(), upd.getField("role")).otherwise(F.col("role")).alias("role"),
    )
    base_id = accounts.agg(F.max("id")).scalar()
    first_seq = changes.agg(F.min("seq")).scalar()
    after_creation = upd.isNotNull() & (upd.getField("seq") > F.col("creator.seq"))
    created = per_name.filter(~originals_kept & F.col("creator").isNotNull()).select(
        new_ids(F.col("creator.seq"), base_id, first_seq).alias("id"),
        "user_name",
        F.col("creator.has_password").alias("has_password"),
        F.when(after_creation, upd.getField("expiry_date")).alias("expiry_date"),
        F.when(after_creation, upd.getField("role")).alias("role"),
    )
    untouched = accounts.join(per_name.select("user_name"), "user_name", "left_anti").select(
        "id", "user_name", "has_password", "expiry_date", "role"
    )
    return untouched.unionByName(kept).unionByName(created)
