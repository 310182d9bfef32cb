"""Reminders to review risks that were left alone, as the change log streams in.

Each micro-batch is joined with what earlier ones left open.  Its result is one table, committed as a whole: the
reminders that became certain, and what stays open.  A batch that is tried again after a stop therefore never sends a
reminder twice.  Open entries are those of the last review period, however long the log grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.sources.storage import is_committed, write_snapshot
from riskframe.streaming.change_log import (
    _attempt_dir,
    _batch_dirs,
    _is_done,
    _run,
    change_stream,
    latest_committed,
)

REVIEW_DAYS = 90
#: Changes may arrive this many days after later ones.
LATE_DAYS = 7

ENTRY_SCHEMA = "name string, seq bigint, submitted_at timestamp_ntz, edited boolean, risk_owners string, sent boolean"


def _days(n: int):
    return F.make_dt_interval(F.lit(n))


def touches(changes: DataFrame) -> DataFrame:
    """One entry for each risk that a change names; ``edited`` marks the one that it enters or edits."""
    counted = changes.filter((F.col("target_table") == "risk_data") & F.col("action").isin("insert", "update", "delete"))
    names = F.array_distinct(F.array_compact(F.array("risk_description", "target_key")))
    edited = F.coalesce((F.col("action") != "delete") & (F.col("name") == F.col("risk_description")), F.lit(False))
    return counted.withColumn("name", F.explode(names)).select("name", "seq", "submitted_at", edited.alias("edited"), "risk_owners")


def with_next_touch(entries: DataFrame) -> DataFrame:
    """``entries`` with ``next_at``, when the same name is touched next.

    A busy name is ordered within each day only; from day to day one row is looked at.
    """
    dated = entries.withColumn("day", F.to_date("submitted_at"))
    days = dated.groupBy("name", "day").agg(F.min("submitted_at").alias("first_at"))
    following = days.select("name", "day", F.lead("first_at").over(Window.partitionBy("name").orderBy("day")).alias("other_day"))
    same_day = F.lead("submitted_at").over(Window.partitionBy("name", "day").orderBy("submitted_at", "seq"))
    return (
        dated.withColumn("same_day", same_day)
        .join(following, ["name", "day"])
        .select(*entries.columns, F.coalesce("same_day", "other_day").alias("next_at"))
    )


def settle(open_entries: DataFrame, changes: DataFrame, review_days: int = REVIEW_DAYS, late_days: int = LATE_DAYS) -> DataFrame:
    """Entries after ``changes`` arrived: those to send now (``sent``), and those that stay open.

    An edit is due ``review_days`` later unless its risk is touched by then; it is sent once nothing that counts can
    arrive any more.  Besides open edits, the last touch of each name stays while late changes may come before it.
    An entry without a name keeps the latest time seen.  Changes that come more than ``late_days`` late are ignored.
    """
    seen = open_entries.agg(F.max("submitted_at").alias("seen"))
    latest = seen.unionByName(changes.agg(F.max("submitted_at").alias("seen"))).agg(F.max("seen").alias("latest"))
    in_time = changes.join(F.broadcast(seen), F.col("seen").isNull() | (F.col("submitted_at") >= F.col("seen") - _days(late_days)))
    entries = open_entries.filter("name IS NOT NULL").drop("sent").unionByName(touches(in_time)).dropDuplicates(["name", "seq"])
    due_at, certain = F.col("submitted_at") + _days(review_days), F.col("latest") - _days(late_days)
    left_alone = F.col("edited") & (F.col("next_at").isNull() | (F.col("next_at") > due_at))
    settled = with_next_touch(entries).join(F.broadcast(latest)).withColumn("sent", left_alone & (due_at <= certain))
    last_touch = F.col("next_at").isNull() & (F.col("submitted_at") >= certain)
    # A last touch whose reminder is sent is older than any change that may still come.
    kept = settled.filter(F.col("sent") | left_alone | last_touch).select("name", "seq", "submitted_at", "edited", "risk_owners", "sent")
    clock = latest.filter("latest IS NOT NULL").selectExpr(
        "CAST(NULL AS string) name", "CAST(NULL AS bigint) seq", "latest submitted_at", "false edited", "CAST(NULL AS string) risk_owners", "false sent"
    )
    return kept.unionByName(clock)


def run_review_reminders(
    spark: SparkSession, log_path: str, out_dir: str, review_days: int = REVIEW_DAYS, late_days: int = LATE_DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Read what is new in the log and return every reminder so far; run again with the same folder to go on."""
    results = f"{out_dir.rstrip('/')}/entries"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _is_done(spark, results, batch_id):
            return
        before = latest_committed(spark, results, before=batch_id)
        earlier = spark.read.schema(ENTRY_SCHEMA).parquet(before) if before else spark.createDataFrame([], ENTRY_SCHEMA)
        write_snapshot(settle(earlier.filter("NOT sent"), batch, review_days, late_days), _attempt_dir(results, batch_id))

    _run(change_stream(spark, log_path, files_per_batch), f"{out_dir.rstrip('/')}/_checkpoint", "append", apply)
    done = [path for name in _batch_dirs(spark, results) if is_committed(spark, path := f"{results}/{name}")]
    entries = spark.read.schema(ENTRY_SCHEMA).parquet(*done) if done else spark.createDataFrame([], ENTRY_SCHEMA)
    due_at = F.col("submitted_at") + _days(review_days)
    return entries.filter("sent").select("seq", "submitted_at", F.col("name").alias("risk_description"), "risk_owners", due_at.alias("due_at"))
