"""Keyed edits: apply a batch of logged changes to a snapshot and return the next snapshot.

Changes carry a unique ``seq``; a change delivered twice is one change.  Within a
batch every change matches the snapshot as it was *before* the batch, so renames
do not chain inside one batch.

Winners per key (first insert, last update, last non-NULL patch value) are chosen
with ``min``/``max`` over ``(seq, ...)`` structs in a grouped aggregate.  Those
combine map-side, so a hot key that receives a large share of all changes is
reduced in every task before the shuffle rather than sorted in one window
partition.  The snapshot side of a join is never collected or broadcast by the
library.  Deletes and updates of risks are merged with the snapshot in order of
descriptions, so rows move once and as much for a short log as for a long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import strict_ymd_date
from riskframe.functions.text import trim_spaces
from riskframe.operators.appetite import register_rows
from riskframe.policy import Policy
from riskframe.schema import (
    ENTERED_COLUMNS,
    REGISTER_COLUMNS,
    REGISTER_ENTERED_COLUMNS,
    REGISTER_SCHEMA,
    RISK_COLUMNS,
    conform_schema,
)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: a change delivered twice repeats the same row."""
    return changes.dropDuplicates(["seq"])


def changes_for(changes: DataFrame, table: str, action: str) -> DataFrame:
    """Distinct changes targeting ``table`` whose action is exactly ``action``."""
    return distinct_changes(
        changes.filter((F.col("target_table") == F.lit(table)) & (F.col("action") == F.lit(action)))
    )


def new_ids(seq: Column, base_id: Column, first_seq: Column) -> Column:
    """Keys for new rows: above every existing id, distinct and ascending with ``seq``.

    ``base_id`` (the largest existing id) and ``first_seq`` are scalar subqueries, so
    no global window or row numbering is needed.
    """
    return (F.coalesce(base_id, F.lit(0)) + F.lit(1) + (seq - first_seq)).cast("bigint")


def _null(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def insert_new_risks(
    risks: DataFrame,
    changes: DataFrame,
    policy: Policy,
    base_id: Column | None = None,
    first_seq: Column | None = None,
) -> DataFrame:
    """Rows to insert into risk_data from logged inserts, rated on write.

    Per exact description the lowest ``seq`` wins, and it is inserted unless
    risk_data already holds exactly that description (no trimming, case matters).
    Output: ``seq``, a new ``id`` and the 22 risk columns.  ``base_id`` and
    ``first_seq`` fix the id numbering when batches are applied one after another.
    """
    cands = changes_for(changes, "risk_data", "insert").filter(F.col("risk_description").isNotNull())
    others = [c for c in ENTERED_COLUMNS if c != "risk_description"]
    winners = (
        cands.groupBy("risk_description")
        .agg(F.min(F.struct("seq", *others)).alias("w"))
        .select("risk_description", "w.*")
    )
    # Only descriptions that some insert names are looked up in risk_data: the small
    # set of winners is the build side, so the large table is scanned, not shuffled
    # whole, when the winners fit a broadcast (adaptive execution decides at run time).
    taken = (
        risks.select("risk_description")
        .join(winners.select("risk_description"), "risk_description", "left_semi")
        .distinct()
    )
    fresh = winners.join(taken, "risk_description", "left_anti")
    if base_id is None:
        base_id = risks.agg(F.max("id")).scalar()
    if first_seq is None:
        first_seq = cands.agg(F.min("seq")).scalar()
    rated = policy.with_ratings(fresh)
    return rated.select(
        "seq",
        new_ids(F.col("seq"), base_id, first_seq).alias("id"),
        *[c for c in RISK_COLUMNS if c not in ("id", "time_open", "risk_category")],
        _null("time_open", "int"),
        _null("risk_category", "string"),
    )


def update_risks(risks: DataFrame, changes: DataFrame, policy: Policy) -> DataFrame:
    """The whole snapshot after logged updates by exact description, re-rated.

    Per exact ``target_key`` the highest ``seq`` wins and overwrites all 17 entered
    columns, NULLs included, of every row with exactly that description; a new
    description is a rename.  ``id``, ``time_open`` and ``risk_category`` stay.
    Ratings are computed once per winning update, on the small side of the join.
    """
    ups = changes_for(changes, "risk_data", "update").filter(F.col("target_key").isNotNull())
    winners = (
        ups.groupBy("target_key")
        .agg(F.max(F.struct("seq", *ENTERED_COLUMNS)).alias("w"))
        .select("target_key", "w.*")
    )
    rated = policy.with_ratings(winners)
    new_cols = list(ENTERED_COLUMNS) + ["inherent_risk_rating", "residual_risk_rating"]
    right = rated.select(
        F.col("target_key").alias("__key"), *[F.col(c).alias(f"__new_{c}") for c in new_cols]
    )
    joined = risks.join(right.hint("merge"), risks["risk_description"] == right["__key"], "left")
    matched = F.col("__key").isNotNull()
    out = [
        F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in new_cols else F.col(c)
        for c in RISK_COLUMNS
    ]
    return joined.select(*out)


def delete_risks(risks: DataFrame, changes: DataFrame) -> DataFrame:
    """risk_data without rows whose space-trimmed description equals a logged delete key.

    Only the stored side is trimmed (U+0020 only): a padded key removes nothing.

    Spaced descriptions are looked up first, without their other columns.  Whole rows are then joined on the
    description as it stands, so an update that follows finds them dealt out already and moves them no second time.
    """
    keys = (
        changes_for(changes, "risk_data", "delete")
        .filter(F.col("target_key") == trim_spaces("target_key"))
        .select(F.col("target_key").alias("__key"))
        .distinct()
    )
    stored = risks.select(F.col("risk_description").alias("__stored"))
    spaced = stored.filter(F.col("__stored") != trim_spaces("__stored")).join(
        keys.hint("merge"), trim_spaces("__stored") == F.col("__key"), "left_semi"
    ).distinct()
    gone = keys.union(spaced).distinct().hint("merge")
    return risks.join(gone, F.col("risk_description") == F.col("__key"), "left_anti")


# Register columns a patch may set: everything entered except the key itself.
PATCHABLE_COLUMNS: tuple[str, ...] = tuple(c for c in REGISTER_ENTERED_COLUMNS if c != "risk_description")


def patch_register(register: DataFrame, changes: DataFrame, columns=PATCHABLE_COLUMNS) -> DataFrame:
    """Stored register rows after partial patches by exact description.

    Each column takes the value of the highest-seq patch that supplies it (non-NULL);
    unsupplied columns, the ratings and the description itself keep their values.
    Repeated register rows stay separate rows.
    """
    patches = changes_for(changes, "risk_register", "update").filter(F.col("target_key").isNotNull())
    latest = patches.groupBy("target_key").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("seq", F.col(c).alias("v")))).alias(f"__p_{c}") for c in columns]
    )
    right = latest.withColumnRenamed("target_key", "__key")
    joined = register.join(right, register["risk_description"] == right["__key"], "left")
    out = [
        F.coalesce(F.col(f"__p_{c}.v"), F.col(c)).alias(c) if c in columns else F.col(c)
        for c in REGISTER_COLUMNS
    ]
    return joined.select(*out)


def delete_from_register(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored register rows whose description matches no logged register delete exactly."""
    keys = (
        changes_for(changes, "risk_register", "delete")
        .filter(F.col("target_key").isNotNull())
        .select(F.col("target_key").alias("__key"))
        .distinct()
    )
    return register.join(keys, register["risk_description"] == keys["__key"], "left_anti")


def register_insertions(changes: DataFrame, policy: Policy) -> DataFrame:
    """Logged register insertions as register rows, rated with the scoring matrix."""
    ins = changes_for(changes, "risk_register", "insert")
    return policy.with_ratings(ins).select(*REGISTER_COLUMNS)


def append_register_rows(register: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored register plus ``rows``, keeping only the 14 register columns; duplicates stay.

    Columns of ``rows`` outside the register are dropped and missing ones are NULL.
    """
    return register.select(*REGISTER_COLUMNS).unionByName(
        conform_schema(rows, REGISTER_SCHEMA, optional=REGISTER_COLUMNS)
    )


def append_register(register: DataFrame, changes: DataFrame, policy: Policy) -> DataFrame:
    """The stored register plus one row per logged register insertion; duplicates stay."""
    return register.select(*REGISTER_COLUMNS).unionByName(register_insertions(changes, policy))


def snapshot_diff(before: DataFrame, after: DataFrame, columns=REGISTER_COLUMNS) -> DataFrame:
    """Multiset difference of whole rows: ``change`` ('added'/'removed'), ``copies``, columns.

    Rows are grouped on all columns (NULL equal to NULL) with before/after counts, so
    each distinct row is compared once however many copies it has.
    """
    cols = list(columns)
    tagged = before.select(*cols, F.lit(1).alias("__b"), F.lit(0).alias("__a")).unionByName(
        after.select(*cols, F.lit(0).alias("__b"), F.lit(1).alias("__a"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("__b").alias("__b"), F.sum("__a").alias("__a"))
    diff = counted.filter(F.col("__a") != F.col("__b"))
    return diff.select(
        F.when(F.col("__a") > F.col("__b"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("__a") - F.col("__b")).cast("bigint").alias("copies"),
        *cols,
    )


def register_drift(register: DataFrame, risks: DataFrame, policy: Policy) -> DataFrame:
    """Rows added to and removed from the stored register by recomputing it from risk_data now."""
    return snapshot_diff(register, register_rows(risks, policy).select(*REGISTER_COLUMNS))


def bulk_append(risks: DataFrame, upload: DataFrame) -> DataFrame:
    """Every uploaded line as a new risk: ``seq``, new ``id`` and the 22 risk columns.

    No duplicate check and no re-rating; the typed date is parsed strictly
    (``yyyy-M-d``) and unparseable text becomes NULL.  Treatment columns are NULL.
    """
    base_id = risks.agg(F.max("id")).scalar()
    first_seq = upload.agg(F.min("seq")).scalar()
    typed = upload.withColumn("date_last_updated", strict_ymd_date("date_last_updated"))
    return typed.select(
        "seq",
        new_ids(F.col("seq"), base_id, first_seq).alias("id"),
        *REGISTER_COLUMNS,
        _null("adequacy", "string"),
        _null("direction", "string"),
        _null("unit", "string"),
        _null("status", "string"),
        _null("opportunity_type", "string"),
        _null("time_open", "int"),
        _null("risk_category", "string"),
    )
