"""Where jobs write, and how they write so that readers never see half a result.

Parquet folders cannot be updated in place, and overwriting a folder that the same
plan reads destroys the input.  Every job therefore writes each result to a *new*
folder and relies on Spark's output committer: the ``_SUCCESS`` marker appears only
after all tasks committed, so a folder without it is an aborted attempt and is never
read.  Paths default to the cluster's shared folder named by ``spark.checkpoint.dir``;
a machine-local temporary folder is used only when Spark runs in local mode.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "riskframe.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """Root folder for job outputs.

    Order: the session setting ``riskframe.output.dir``; the shared folder in
    ``spark.checkpoint.dir``; in local mode only, a fresh temporary folder.  On a
    cluster without either setting this raises, because a driver-local folder would
    not be visible to executors.
    """
    root = _conf(spark, OUTPUT_DIR_CONF)
    if root:
        return root.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return ckpt.rstrip("/") + "/riskframe"
    if _is_local(spark):
        return tempfile.mkdtemp(prefix="riskframe-")
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep the cluster's folder, set one only when unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        sc.setCheckpointDir(ckpt)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the table read back.

    Cuts the lineage of iterative plans like ``checkpoint()``, but computes the plan
    only once (an eager ``checkpoint()`` of an unpersisted frame runs it twice) and
    leaves a plain table that any executor can re-read after a failure.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    path = f"{root}/riskframe-stages/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def new_output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, never-used folder ``<root>/<name>/<utc-stamp>-<random>``."""
    base = (root or shared_dir(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its ``_SUCCESS`` marker exists)."""
    fs, p = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the committed table.

    The write fails if ``path`` exists, so a snapshot can never overwrite its own
    input.  If ``path`` is already committed (a rerun after the write finished), the
    committed data is returned unchanged, which makes reruns idempotent.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return spark.read.parquet(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV with a header to the new folder ``path``.

    Arrays are joined with commas, quotes are doubled rather than backslash-escaped,
    empty strings stay empty and surrounding spaces are kept, so the files open in a
    spreadsheet the way the data was entered.  Each task writes its own part file:
    no single task gathers the whole table.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c.cast("array<string>"), ",")
        cols.append(c.alias(f.name))
    (
        df.select(*cols)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
