"""Tables that a job writes between its steps, in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.storage import ensure_checkpoint_dir


#: Setting for the size of the batches that Spark sends to Python, and a size that suits long texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send texts to Python in small batches meanwhile: by default each task holds several copies of up to 64 MB."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


class Stages:
    """Writes steps as Parquet and reads them back, so a lost executor costs no more than one step.

    Writing a step under a name that was used before removes the files of the earlier one, which this
    object wrote itself; frames built on the earlier one can't be used any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.root = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.written: dict[str, str] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        with small_batches(self.spark):
            rows.write.parquet(path)
        self.remove(name)
        self.written[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove the files of the named steps, if they were written."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if path := self.written.pop(name, None):
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
