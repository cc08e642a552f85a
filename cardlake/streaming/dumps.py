"""Full dumps of a dimension that arrive in parts, each applied once it is whole.

A full dump says which keys still exist, so applying half of one would close live keys as deleted.  The stream
therefore only puts arriving rows in a holding table.  Senders announce every part in a manifest; after each
stream run, the dumps whose announced parts are all there are applied in order of their times, as ordinary loads
with a load log.  A dump that becomes whole after a later one was applied takes its place in
time: the loads from it on run again from the held rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cardlake.plans import bronze, silver
from cardlake.plans.store import TableStore, path_exists, run_loads, to_ts
from cardlake.sources.tables import source_schema
from cardlake.streaming.batches import BatchTable
from cardlake.streaming.pipelines import read_arrivals, run_available

# One row per part: the time of its dump, its number, how many parts the dump has, and how many keys the part holds.
MANIFEST_SCHEMA = "dump_ts timestamp, part int, parts int, keys long"
PART_COL = "part"
JOB = "dumps"
_TIME_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# apply(stored, history, dump, ts) returns the new bronze table and history.
Apply = Callable[[DataFrame | None, DataFrame | None, DataFrame, dt.datetime], tuple[DataFrame, DataFrame]]


def announce(dump_part: DataFrame, part: int, parts: int) -> DataFrame:
    """Manifest rows for one part of one dump, to be written after its data; an empty part has no row of its own."""
    return dump_part.groupBy("dump_ts").agg(
        F.lit(part).alias("part"), F.lit(parts).alias("parts"), F.count_distinct("id").alias("keys"))


def whole_dumps(held: DataFrame | None, manifest: DataFrame) -> list[dt.datetime]:
    """Times of the announced dumps of which every part is there, in order (one row per dump)."""
    expected = manifest.groupBy("dump_ts", "part").agg(F.max("parts").alias("parts"), F.max("keys").alias("keys"))
    if held is None:
        there = expected.withColumn("arrived", F.lit(0))
    else:
        arrived = held.groupBy("dump_ts", PART_COL).agg(F.count_distinct("id").alias("arrived"))
        there = expected.join(arrived, ["dump_ts", PART_COL], "left").fillna(0, ["arrived"])
    dumps = there.groupBy("dump_ts").agg(
        (F.count("*") == F.max("parts")).alias("announced"), F.every(F.col("arrived") >= F.col("keys")).alias("arrived"))
    rows = dumps.where("announced and arrived").select(F.date_format("dump_ts", _TIME_TEXT).alias("ts")).collect()
    return sorted(to_ts(r["ts"]) for r in rows)


def apply_user_dump(stored, history, dump, ts):
    """Upsert changed users and version them."""
    stored = bronze.upsert_changed(stored, bronze.stage_users(dump, ts), "user_id")
    return stored, silver.user_history(history, stored.where(F.col("bronze_updated_at") == F.lit(ts)), ts)


def apply_card_dump(stored, history, dump, ts):
    """Upsert changed cards, version them, and close cards that the dump no longer lists."""
    stored = bronze.upsert_changed(stored, bronze.stage_cards(dump, ts), "card_id")
    return stored, silver.card_history(history, stored, ts, present=dump.select("id"))


def stream_dumps(spark: SparkSession, table: str, apply: Apply, arrivals: str, manifest: str, out_path: str,
                 checkpoint: str) -> DataFrame:
    """Take in newly arrived parts of ``table``'s dumps, apply what is whole, and return the history so far.

    ``arrivals`` holds Parquet files with the table's columns and ``part``, ``manifest`` files of
    ``MANIFEST_SCHEMA``.  Parts may come in any order, over any number of runs, and more than once.  Without a
    whole dump the history is empty.
    """
    columns = source_schema(table)
    held = BatchTable(spark, f"{out_path}/held")
    store = TableStore(spark, out_path)
    run_available(read_arrivals(spark, arrivals, StructType([*columns, StructField(PART_COL, IntegerType())])),
                  lambda batch, batch_id: held.write(batch, batch_id, partition_by="dump_ts"), checkpoint)

    applied = [to_ts(e["load_ts"]) for e in store.committed(JOB)]
    rows, times = held.read(), applied
    if path_exists(spark, manifest):
        announced = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)
        open_ = ~F.col("dump_ts").isin(applied) if applied else F.lit(True)
        times = sorted({*applied, *whole_dumps(rows if rows is None else rows.where(open_), announced.where(open_))})

    def step(st: TableStore, k: int, ts: dt.datetime, previous: dict) -> dict:
        before = [st.read_snapshot(name, k - 1) if k > 1 else None for name in ("stored", "history")]
        dump = bronze.dump_at(rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in columns)), ts)
        stored, history = apply(*before, dump, ts)
        st.write_load(stored, "stored", k)
        st.write_load(history, "history", k)
        return {}

    if not times or rows is None:
        return apply(None, None, spark.createDataFrame([], columns), dt.datetime.now(dt.timezone.utc))[1]
    run_loads(store, JOB, times, step, inputs=[t.isoformat() for t in times])
    return store.read_snapshot("history", len(times))
