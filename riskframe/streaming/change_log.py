"""The change log read as a stream.

Rows may arrive late (submitted hours or days before rows already seen) and some
are delivered twice with the same ``seq``.  Every job here therefore deduplicates
on ``seq`` with streaming state (exact: a repeated ``seq`` is dropped however late it
comes) and never drops late rows by watermark.  Progress and state live in the
query's checkpoint folder, so a restarted query resumes where it stopped; sinks
either are exactly-once (the Parquet file sink) or write one folder per micro-batch
id and skip a batch whose folder is already committed, so a replayed batch never
counts or applies twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.labels import is_opportunity, rating_rank
from riskframe.plans.in_order import apply_in_order
from riskframe.policy import Policy
from riskframe.schema import CHANGE_SCHEMA
from riskframe.sources.storage import _hadoop_path, is_committed, write_snapshot

BATCH_PREFIX = "batch_"


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change log under ``path`` with the fixed change schema.

    ``path`` is a folder that receives new Parquet files as changes arrive, or a
    single Parquet file; a file is watched through its folder with a name filter,
    because the file source tracks new files per folder.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).load(p.getParent().toString())
    return reader.load(path)


def change_counts(stream: DataFrame) -> DataFrame:
    """Running counts of distinct changes per submission day, action and target table."""
    return (
        stream.dropDuplicates(["seq"])
        .groupBy(F.to_date("submitted_at").alias("day"), "action", "target_table")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def register_alerts(stream: DataFrame, policy: Policy) -> DataFrame:
    """Inserts and updates of risk_data whose entered levels rate above the type's appetite.

    The residual rating comes from the scoring matrix and the ceiling from the
    appetite table.  Changes of other kinds are left out first, so no state is kept for them.
    """
    cand = stream.filter(
        (F.col("target_table") == F.lit("risk_data")) & F.col("action").isin("insert", "update")
    ).dropDuplicates(["seq"])
    rated = policy.rating_of(cand, F.col("residual_risk_probability"), F.col("residual_risk_impact"), "residual_rating")
    app = policy.appetite.select(F.col("risk_type").alias("__type"), "ceiling", "ceiling_rank")
    joined = rated.join(app, rated["risk_type"] == app["__type"], "left")
    alert = F.coalesce(rating_rank("residual_rating") > F.col("ceiling_rank"), F.lit(False)) & ~is_opportunity()
    return joined.filter(alert).select(
        "seq", "submitted_at", "action", "risk_description", "risk_type", "residual_rating", "ceiling"
    )


def _batch_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(BATCH_PREFIX))


def _batch_id(name: str) -> int:
    return int(name[len(BATCH_PREFIX) :].split("-")[0])


def latest_committed(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest committed micro-batch output under ``root`` (optionally older than ``before``)."""
    for name in reversed(_batch_dirs(spark, root)):
        if before is not None and _batch_id(name) >= before:
            continue
        path = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def _attempt_dir(root: str, batch_id: int) -> str:
    """A new folder for one try at a micro-batch: what an earlier, broken-off try left is never in the way."""
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:10]}"


def _is_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    """Whether any try at the micro-batch was committed."""
    return any(
        _batch_id(name) == batch_id and is_committed(spark, f"{root.rstrip('/')}/{name}") for name in _batch_dirs(spark, root)
    )


def _run(query_df: DataFrame, checkpoint: str, mode: str, sink: Callable | str, path: str | None = None):
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(sink).option("path", path)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_change_counts(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Run the change-count stream until the log is consumed; return the final counts.

    Each try at a micro-batch writes the complete running counts to a folder of its own; a
    replayed batch finds one that was committed and skips the write.  Rerunning with the same
    ``out_dir`` resumes from its checkpoint.
    """
    results = f"{out_dir.rstrip('/')}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        if not _is_done(spark, results, batch_id):
            write_snapshot(batch, _attempt_dir(results, batch_id))

    _run(change_counts(change_stream(spark, log_path)), f"{out_dir.rstrip('/')}/_checkpoint", "complete", write)
    latest = latest_committed(spark, results)
    if latest is None:
        return spark.createDataFrame([], "day date, action string, target_table string, n bigint")
    return spark.read.parquet(latest).select("day", "action", "target_table", "n")


def run_register_alerts(spark: SparkSession, log_path: str, policy: Policy, out_dir: str) -> DataFrame:
    """Run the alert stream into an exactly-once Parquet sink and return every alert so far."""
    alerts_path = f"{out_dir.rstrip('/')}/alerts"
    _run(
        register_alerts(change_stream(spark, log_path), policy),
        f"{out_dir.rstrip('/')}/_checkpoint",
        "append",
        "parquet",
        alerts_path,
    )
    return spark.read.parquet(alerts_path)


def run_risk_changes(
    spark: SparkSession,
    log_path: str,
    initial: DataFrame,
    accounts: DataFrame,
    policy: Policy,
    out_dir: str,
) -> DataFrame:
    """Keep risk_data current by applying each micro-batch of new changes to the last snapshot.

    Snapshots are written per batch id; the first batch starts from ``initial``.  The changes of
    a batch are made one after another by ``seq``, so a log that arrives in order gives the same
    table however it is cut into batches; one that arrives late is made when it arrives.
    Changes refused by role checks go to a side table beside each snapshot.
    """
    root = out_dir.rstrip("/")
    snapshots, numbering = f"{root}/snapshots", f"{root}/numbering"
    if latest_committed(spark, numbering) is None:
        # New ids count from here in every batch, also after a restart.
        write_snapshot(initial.agg(F.coalesce(F.max("id"), F.lit(0)).alias("largest_id")), _attempt_dir(numbering, 0))
    largest_id = F.lit(spark.read.parquet(latest_committed(spark, numbering)).first()["largest_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _is_done(spark, snapshots, batch_id):
            return
        prev_path = latest_committed(spark, snapshots, before=batch_id)
        prev = spark.read.parquet(prev_path) if prev_path else initial
        # The batch feeds several joins and two writes; keep it instead of re-reading the source.
        batch = batch.persist()
        try:
            result = apply_in_order(prev, batch, accounts, policy, largest_id)
            write_snapshot(result.refused, _attempt_dir(f"{root}/refused", batch_id))
            write_snapshot(result.snapshot, _attempt_dir(snapshots, batch_id))
        finally:
            batch.unpersist()

    _run(change_stream(spark, log_path).dropDuplicates(["seq"]), f"{root}/_checkpoint", "append", apply)
    latest = latest_committed(spark, snapshots)
    return spark.read.parquet(latest) if latest else initial
