"""Idempotent micro-batch tables for ``foreachBatch`` sinks.

A micro-batch writes its rows into ``<root>/<table>/batch=<id>`` with
overwrite, so a replayed batch id (after a failure between the write and the
checkpoint commit) replaces its own folder instead of adding rows twice.
Reads of "everything before batch N" use partition pruning on ``batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

BATCH_COL = "batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class BatchTable:
    """A table made of one folder per micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        """Replace the folder of ``batch_id`` with ``df`` (optionally partitioned inside it).

        Rows of one inner partition go to one task, or to a few if they are many; else every task would write a file into each.
        """
        if partition_by:
            df = df.hint("rebalance", F.col(partition_by))
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{self.path}/{BATCH_COL}={batch_id}", compression="zstd")

    def _all(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        try:
            return self.spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException as e:  # partitioned batches without rows leave no file
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows written by batches with a smaller id (None when there are none)."""
        df = self._all()
        if df is None:
            return None
        return df.where(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)

    def at(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{BATCH_COL}={batch_id}")

    def last_batch_before(self, batch_id: int) -> int | None:
        """Highest committed batch id below ``batch_id`` (one small distinct over folder names)."""
        df = self._all()
        if df is None:
            return None
        row = df.where(F.col(BATCH_COL) < batch_id).agg(F.max(BATCH_COL).alias("m")).first()
        return row["m"]

    def read(self) -> DataFrame | None:
        df = self._all()
        return None if df is None else df.drop(BATCH_COL)
