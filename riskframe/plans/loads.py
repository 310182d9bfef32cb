"""All-or-nothing, rerun-safe loading of uploaded spreadsheet lines into risk_data.

A load writes into ``<root>/attempt-<random>/``: first the new rows (``loaded``),
then the whole next snapshot (``risk_data``).  An attempt counts only once its
``risk_data`` folder carries Spark's ``_SUCCESS`` marker, which the committer writes
after every task succeeded.  A rerun of the same load (same ``root``) returns the
committed attempt instead of loading again; an attempt that stopped half-way is
ignored and a fresh one is started beside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.dates import strict_ymd_date
from riskframe.functions.labels import LEVELS, RISK_TYPES
from riskframe.operators.changes import bulk_append
from riskframe.operators.scoring import LEVEL_COLUMNS
from riskframe.policy import Policy
from riskframe.schema import RISK_COLUMNS
from riskframe.sources.storage import _hadoop_path, is_committed, write_snapshot


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    """The committed attempt folder under ``root``, if any."""
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return None
    for status in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        path = status.getPath().toString()
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("attempt-") and is_committed(spark, f"{path}/risk_data"):
            return path
    return None


def load_upload(spark: SparkSession, risks: DataFrame, upload: DataFrame, root: str) -> DataFrame:
    """Load ``upload`` onto ``risks`` under ``root``; return the loaded rows (with ``seq``)."""
    done = committed_attempt(spark, root)
    if done is not None:
        return spark.read.parquet(f"{done}/loaded")
    attempt = f"{root.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    loaded = write_snapshot(bulk_append(risks, upload), f"{attempt}/loaded")
    write_snapshot(risks.select(*RISK_COLUMNS).unionByName(loaded.select(*RISK_COLUMNS)), f"{attempt}/risk_data")
    return loaded


def screen_upload(risks: DataFrame, upload: DataFrame, policy: Policy) -> DataFrame:
    """``upload`` with both ratings computed and ``faults``, the columns that break a rule of the entry form.

    The date must be a real one, type and levels must be listed, and the description must be new: neither in ``risks``
    nor in a line of lower ``seq`` that is loaded.  NULL is always a fault.  Only lines without faults are to be loaded.
    """
    checks = {
        "date_last_updated": strict_ymd_date("date_last_updated").isNotNull(),
        "risk_type": F.col("risk_type").isin(*RISK_TYPES),
        **{c: F.col(c).isin(*LEVELS) for c in LEVEL_COLUMNS},
    }
    faults = F.array_compact(F.array(*(F.when(~F.coalesce(ok, F.lit(False)), F.lit(c)) for c, ok in checks.items())))
    lines = policy.with_ratings(upload).withColumn("__faults", faults)
    # Of the lines that are right otherwise, the first of each description is loaded and makes later ones repeat it.
    first = lines.filter("risk_description IS NOT NULL AND size(__faults) = 0").groupBy("risk_description").agg(F.min("seq").alias("__first"))
    names = upload.select("risk_description").distinct()
    known = risks.select("risk_description").join(names, "risk_description", "left_semi").distinct().withColumn("__known", F.lit(True))
    checked = lines.join(first, "risk_description", "left").join(known, "risk_description", "left")
    repeated = F.col("risk_description").isNull() | F.col("__known").isNotNull() | F.coalesce(F.col("seq") > F.col("__first"), F.lit(False))
    all_faults = F.when(repeated, F.array_append("__faults", F.lit("risk_description"))).otherwise(F.col("__faults"))
    return checked.select(*upload.columns, all_faults.alias("faults"))


def load_screened(spark: SparkSession, risks: DataFrame, upload: DataFrame, policy: Policy, root: str) -> DataFrame:
    """Load the lines of ``upload`` that keep the entry form's rules under ``root``; return all lines with their faults.

    An attempt writes ``lines`` (all of them, screened), ``quarantine`` (faulty lines as uploaded) and, last, the new
    ``risk_data``.  It counts only once that is complete, so a load that stops half-way adds no row and leaves no
    quarantine behind; a rerun returns the attempt that counts.
    """
    done = committed_attempt(spark, root)
    if done is None:
        done = f"{root.rstrip('/')}/attempt-{uuid.uuid4().hex}"
        lines = write_snapshot(screen_upload(risks, upload, policy), f"{done}/lines")
        faulty = lines.filter("size(faults) > 0").select("seq", "faults")
        write_snapshot(upload.join(faulty, "seq"), f"{done}/quarantine")
        loaded = bulk_append(risks, lines.filter("size(faults) = 0").drop("faults"))
        write_snapshot(risks.select(*RISK_COLUMNS).unionByName(loaded.select(*RISK_COLUMNS)), f"{done}/risk_data")
    return spark.read.parquet(f"{done}/lines")
