"""Folder layout of stored tables and the ordered, restartable load runner.

A load writes only what it changes, into ``<root>/<table>/load=NN``.  Tables are logs of upserts: of each key the
row of its latest load counts.  A row that takes the place of an earlier one says so (``replaces``), so readers only look
for outdated rows where there are any.

The load log is the pointer to the current version of every table.  Its entry for a load can name a *base* for
a table: a folder with all of the table's rows, which stands in for the loads up to then.  Folding a long log and a
full refresh both write new bases beside the old rows and then commit one entry, so readers see all old tables or all new ones.

A load commits by writing its entry in ``<root>/_loads/<job>``.  A rerun of a
committed load is skipped; a load that stopped half way is redone from the
last committed state, overwriting its own partial folders only.  An entry can
name the delivered files its load read: if those change, the loads from that one
on run again, and a further delivery runs its own load alone.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.session import digest, shared_dir

LOAD_COL = "load"
# Raise by one when stored tables get other columns, loads or another meaning; older ones are then left alone.
LAYOUT_VERSION = 5
REPLACES = "replaces"


class TableStore:
    """Warehouse tables of one source under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- paths
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def load_path(self, table: str, load_no: int) -> str:
        return f"{self.root}/{table}/{LOAD_COL}={load_no:02d}"

    # ---- writes
    def write_load(self, df: DataFrame, table: str, load_no: int, sort_by: Sequence[str] | None = None,
                   partition_by: Sequence[str] = (), metrics: Mapping[str, Column] | None = None) -> dict:
        """Write the rows of ``table`` for one load into that load's own folder.

        Returns ``metrics`` (named aggregates) and ``rows``, collected while the rows are written.
        """
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        return observed_write(df, self.load_path(table, load_no), metrics, partition_by)

    def write_base(self, df: DataFrame, table: str, metrics: Mapping[str, Column] | None = None,
                   partition_by: Sequence[str] = ()) -> tuple[str, dict]:
        """Write all rows of ``table``, with their ``load``, to a new folder; returns its name and the metrics."""
        folder = f"_bases/{table}-{uuid.uuid4().hex}"
        return folder, observed_write(df, f"{self.root}/{folder}", metrics, partition_by)

    # ---- reads
    def read_snapshot(self, table: str, load_no: int, schema=None) -> DataFrame:
        """One load's folder of a table (``schema`` skips reading it from the files)."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.load_path(table, load_no))

    def read_increments(self, table: str, up_to: int, keep_load: bool = False, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = (
            reader.option("basePath", self.table_path(table))
            .parquet(self.table_path(table))
            .where(F.col(LOAD_COL) <= up_to)
        )
        return df if keep_load else df.drop(LOAD_COL)

    def read_increment(self, table: str, load_no: int, schema=None) -> DataFrame:
        return self.read_snapshot(table, load_no, schema)

    def read_rows(self, table: str, entry: Mapping) -> DataFrame:
        """All rows of a table up to a log entry, outdated ones too, with the ``load`` that wrote them."""
        schema = T.StructType([*T.StructType.fromJson(entry["schemas"][table]), T.StructField(LOAD_COL, T.IntegerType())])
        base = entry["bases"].get(table, {"load": 0})
        parts = []
        if "folder" in base:
            parts.append(self.spark.read.schema(schema).parquet(f"{self.root}/{base['folder']}"))
        if base["load"] < entry["load_no"]:
            later = self.read_increments(table, entry["load_no"], keep_load=True, schema=schema)
            parts.append(later.where(F.col(LOAD_COL) > base["load"]))
        return functools.reduce(DataFrame.unionByName, parts)

    def read_latest(self, table: str, key: str, entry: Mapping) -> DataFrame:
        """The row of each key's latest load up to a log entry, with its ``load``."""
        rows = self.read_rows(table, entry)
        if not entry["replaced"].get(table):
            return rows.drop(REPLACES)
        newest = rows.where(REPLACES).groupBy(F.col(key).alias("_key")).agg(F.max(LOAD_COL).alias("_newest"))
        outdated = (F.col(key) == F.col("_key")) & (F.col(LOAD_COL) < F.col("_newest"))
        return rows.join(newest, outdated, "left_anti").drop(REPLACES)

    # ---- load log
    # One small JSON file per committed load, written and read through the Hadoop file
    # system API (no Spark job): written to a hidden name, then renamed into place.
    def log_path(self, job: str) -> str:
        return f"{self.root}/_loads/{job}"

    def _fs(self, path):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self, job: str) -> list[dict]:
        """Committed loads of a job, in order (one small entry per load)."""
        folder, fs = self._fs(self.log_path(job))
        if not fs.exists(folder):
            return []
        io = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        out: dict[int, dict] = {}
        for st in sorted(fs.listStatus(folder), key=lambda st: st.getPath().getName()):
            name = st.getPath().getName()
            if name.startswith(f"{LOAD_COL}=") and name.endswith(".json"):
                stream = fs.open(st.getPath())
                try:
                    entry = json.loads(io.toString(stream, "UTF-8"))
                finally:
                    stream.close()
                out[entry["load_no"]] = entry  # the latest attempt comes last
        return [out[k] for k in sorted(out)]

    def commit(self, job: str, load_no: int, load_ts: dt.datetime, **info) -> None:
        entry = json.dumps({"load_no": load_no, "load_ts": load_ts.isoformat(), **info})
        attempt = 0
        while True:
            name = f"{LOAD_COL}={load_no:02d}-{attempt:04d}.json"
            final, fs = self._fs(f"{self.log_path(job)}/{name}")
            if not fs.exists(final):
                break
            attempt += 1
        tmp, _ = self._fs(f"{self.log_path(job)}/.{name}.tmp")
        stream = fs.create(tmp, True)
        try:
            stream.write(bytearray(entry.encode("utf-8")))
        finally:
            stream.close()
        if not fs.rename(tmp, final):
            raise OSError(f"load {load_no} of {job} could not be committed to {final}")


def observed_write(df: DataFrame, path: str, metrics: Mapping[str, Column] | None = None,
                   partition_by: Sequence[str] = ()) -> dict:
    """Write ``df`` and return its number of ``rows`` and other aggregates without reading it again."""
    seen = Observation()
    aggregates = {"rows": F.count(F.lit(1)), **(metrics or {})}
    df.observe(seen, *(c.alias(name) for name, c in aggregates.items())).write.mode("overwrite").partitionBy(
        *partition_by).parquet(path, compression="zstd")
    return {"rows": 0, **seen.get}


StepFn = Callable[[TableStore, int, dt.datetime, dict], dict]


def run_loads(store: TableStore, job: str, load_times: Sequence[dt.datetime], step: StepFn,
              stop_after: int | None = None, inputs: Sequence[str] | None = None) -> list[dict]:
    """Run every pending load of ``job`` in order.

    ``inputs`` describes what each load reads.  A committed load whose inputs, or those of a load
    before it, are no longer the ones it read counts as pending.

    ``step(store, load_no, load_ts, previous_info)`` writes the tables of one
    load and returns the small facts to log (such as high-water marks); they
    are handed to the next load.  Committed loads are skipped, so a rerun
    changes nothing and a restart resumes where the job stopped.
    ``stop_after`` ends the run after that load (used to simulate a stop).
    """
    done = {r["load_no"]: r for r in store.committed(job)}
    previous: dict = {}
    for load_no, load_ts in enumerate(load_times, start=1):
        read = digest(previous.get("read", ""), inputs[load_no - 1]) if inputs is not None else None
        if load_no in done and done[load_no].get("read") == read:
            previous = done[load_no]
            continue
        info = step(store, load_no, load_ts, previous)
        if read is not None:
            info["read"] = read
        store.commit(job, load_no, load_ts, **info)
        previous = {"load_no": load_no, "load_ts": load_ts.isoformat(), **info}
        if stop_after is not None and load_no >= stop_after:
            break
    return store.committed(job)


def source_signature(spark: SparkSession, source_dir: str) -> str:
    """Digest of all files below the source folder: their paths, sizes and times of change.

    Spark lists the files, however many there are, and only their checksum comes to the driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_dir)
    sums = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")).agg(
        F.count("file"), F.sum("file")).first()
    return digest(source_dir, *map(str, sums))


def warehouse_root(spark: SparkSession, source_dir: str, name: str = "warehouse") -> str:
    """Working root for tables built from one state of a source folder, in the shared folder."""
    return f"{shared_dir(spark)}/cardlake/{name}-{digest(source_signature(spark, source_dir), str(LAYOUT_VERSION))}"


def incremental_root(spark: SparkSession, source_dir: str) -> str:
    """Working root that stays the same while deliveries are added to a source folder."""
    return f"{shared_dir(spark)}/cardlake/incremental-{digest(source_dir, str(LAYOUT_VERSION))}"


def result_path(spark: SparkSession, name: str) -> str:
    """A new folder for one written result, so that a later run leaves earlier results readable."""
    return f"{shared_dir(spark)}/cardlake/results/{name}-{uuid.uuid4().hex}"


def to_ts(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def derived_table(spark: SparkSession, source_dir: str, name: str, build: Callable[[], DataFrame],
                  partition_by: str | None = None) -> DataFrame:
    """A table derived from the source folder, computed once and then read from storage.

    It lives beside the warehouse of ``source_dir`` (same signature, so a changed
    source gets a new one).  The table counts as written once Spark's ``_SUCCESS``
    marker exists; a write that stopped half way is redone, overwriting only this folder.
    """
    path = f"{warehouse_root(spark, source_dir)}/derived/{name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        writer = build().write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
