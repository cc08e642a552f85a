"""The warehouse load: bronze, snapshot, silver and gold in order, one load at a time.

``run_warehouse`` runs every pending load of the four source feeds; each load writes what it changes in ten
tables, then commits.  Downstream reports read the committed tables through ``Warehouse``.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.history import VALID_TO
from cardlake.operators.incremental import dedupe_keys, upserts
from cardlake.operators.latest import latest_per_key
from cardlake.plans import bronze, gold, silver
from cardlake.plans.store import (
    LOAD_COL, REPLACES, TableStore, incremental_root, run_loads, source_signature, to_ts,
)
from cardlake.sources.tables import DEFAULT_LOAD_TIMES, read_source

JOB = "warehouse"
# Tables in the order each load writes them, with the key by which a later load replaces a row (None: rows are only added).
TABLE_KEYS = {
    "bronze_transactions": None, "bronze_users": "user_id", "bronze_cards": "card_id", "bronze_mcc": "mcc_code",
    "card_snapshot": "card_id_sk", "silver_transactions": "transaction_id", "user_history": "user_id_sk",
    "dim_users": "user_id_bk", "dim_cards": "card_id_bk", "fact_transactions": "transaction_id",
}
TABLE_ORDER = tuple(TABLE_KEYS)
# Ids of all stored transactions, in folders of 2**ID_BLOCK consecutive ones: a load reads only the blocks of its own ids.
ID_TABLE, ID_BLOCK, BLOCK_COL = "transaction_ids", 22, "block"
# A table is folded once this share of its rows has been replaced since it was last written whole.
FOLD_SHARE = 0.25


def ts_text(col) -> F.Column:
    """A timestamp as ISO text in UTC."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def max_ts_text(df: DataFrame, col: str) -> str | None:
    """Highest timestamp of a column as ISO text in UTC (None when empty)."""
    return df.agg(ts_text(F.max(col)).alias("m")).first()["m"]


def later(a: str | None, b: str | None) -> str | None:
    if a is None:
        return b
    if b is None:
        return a
    return a if to_ts(a) >= to_ts(b) else b

# What a log entry says of each table: its base, its number of rows, how many were replaced since it was last
# written whole, and its columns (so that readers need not open files to learn them).
ENTRY_PARTS = ("bases", "rows", "replaced", "schemas")


class Warehouse:
    """Read access to the committed tables of a warehouse job."""

    def __init__(self, store: TableStore, job: str = JOB):
        self.store = store
        self.job = job
        self.log = store.committed(job)
        self.last = self.log[-1]["load_no"] if self.log else 0

    def load_at(self, ts: dt.datetime) -> int:
        """Number of the last load up to an instant (0 when there is none)."""
        return max((e["load_no"] for e in self.log if to_ts(e["load_ts"]) <= ts), default=0)

    def table(self, name: str, load_no: int | None = None) -> DataFrame:
        """A table as it was after a load, the last one by default."""
        entry = next(e for e in self.log if e["load_no"] == (load_no or self.last))
        return read_table(self.store, name, entry).drop(LOAD_COL)

    def facts_with_load_time(self) -> DataFrame:
        """The fact with ``loaded_at``, the time of the load that last wrote each row."""
        times = self.store.spark.createDataFrame(
            [(e["load_no"], to_ts(e["load_ts"])) for e in self.log], f"{LOAD_COL} int, loaded_at timestamp")
        return read_table(self.store, "fact_transactions", self.log[-1]).join(F.broadcast(times), LOAD_COL).drop(LOAD_COL)

    def row_counts(self) -> DataFrame:
        """Rows each table held right after each load, as counted while they were written."""
        return self.store.spark.createDataFrame(
            [(t, to_ts(e["load_ts"]), e["rows"][t]) for e in self.log for t in TABLE_ORDER],
            "table string, load_ts timestamp, rows bigint")


def read_table(store: TableStore, name: str, entry: Mapping) -> DataFrame:
    """A warehouse table as a log entry describes it, with the ``load`` that wrote each row."""
    key = TABLE_KEYS[name]
    return store.read_rows(name, entry) if key is None else store.read_latest(name, key, entry)


class Load:
    """Writes the changes of one load and keeps its log entry."""

    def __init__(self, store: TableStore, load_no: int, previous: Mapping):
        self.store, self.no, self.previous = store, load_no, previous
        self.info = {part: dict(previous.get(part, {})) for part in ENTRY_PARTS}
        self.replaced: dict[str, int] = {}

    def before(self, name: str) -> DataFrame | None:
        """A table before this load; None in the first one."""
        return read_table(self.store, name, self.previous).drop(LOAD_COL) if self.no > 1 else None

    def now(self, name: str) -> DataFrame:
        """A table with what this load has written."""
        return read_table(self.store, name, {**self.info, "load_no": self.no}).drop(LOAD_COL)

    def write(self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **metrics) -> DataFrame:
        """Store the rows that this load adds or replaces, count them, and read them back."""
        if TABLE_KEYS.get(name) is not None:
            metrics["replaced"] = F.count_if(REPLACES)
        self.seen = self.store.write_load(rows, name, self.no, partition_by=partition_by, metrics=metrics)
        replaced = self.seen.get("replaced") or 0
        self.replaced[name] = replaced
        self.info["schemas"][name] = rows.schema.jsonValue()
        self.info["rows"][name] = self.info["rows"].get(name, 0) + self.seen["rows"] - replaced
        self.info["replaced"][name] = self.info["replaced"].get(name, 0) + replaced
        return self.store.read_increment(name, self.no, schema=rows.schema)

    def wears(self, name: str, more: int) -> bool:
        """Whether a table would have to be folded once ``more`` of its rows are replaced."""
        return self.info["replaced"].get(name, 0) + more > FOLD_SHARE * self.info["rows"].get(name, 0)

    def write_whole(self, name: str, rows: DataFrame) -> DataFrame:
        """Store all rows of a table, so that nobody has to look for replaced ones, and read them back."""
        rows = rows.withColumn(REPLACES, F.lit(False))
        folder, self.seen = self.store.write_base(rows.withColumn(LOAD_COL, F.lit(self.no)), name)
        self.info["bases"][name] = {"folder": folder, "load": self.no}
        self.info["schemas"][name] = rows.schema.jsonValue()
        self.info["rows"][name], self.info["replaced"][name] = self.seen["rows"], 0
        return self.now(name)


def _ids_of_load(store: TableStore, transactions: DataFrame, previous: Mapping) -> DataFrame:
    """Each id of a load once: whether the load has it several times (``copied``) and whether it is stored already (``replaces``).

    Of the stored ids, only the blocks that the load touches are read.
    """
    ids = transactions.select("transaction_id").repartition("transaction_id").groupBy("transaction_id").agg(
        (F.count(F.lit(1)) > 1).alias("copied"))
    if not previous:
        return ids.withColumn(REPLACES, F.lit(False))
    blocks = [r[0] for r in transactions.select(F.shiftright("transaction_id", ID_BLOCK)).distinct().collect()]
    stored = store.read_rows(ID_TABLE, previous).where(F.col(BLOCK_COL).isin(blocks))
    known = stored.select("transaction_id", F.lit(True).alias("_stored"))
    return ids.join(known, "transaction_id", "left").withColumn(REPLACES, F.col("_stored").isNotNull()).drop("_stored")


def _once_per_id(transactions: DataFrame, marked: DataFrame) -> DataFrame:
    """One row per id, flagged if it replaces a stored one; ``marked`` has the ids that are copied or stored.

    They are few in most loads.  Spark then sends them to the transactions, which need not be dealt out by id.
    """
    marks = marked.withColumnRenamed("transaction_id", "_id")
    rows = transactions.join(marks, F.col("transaction_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumn(
        REPLACES, F.coalesce(REPLACES, F.lit(False)))
    copied = F.coalesce("copied", F.lit(False))
    return rows.where(~copied).unionByName(dedupe_keys(rows.where(copied), "transaction_id")).drop("copied")


@contextlib.contextmanager
def _sized(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows kept while they are used, so that Spark knows their size when it plans a join with them."""
    rows = rows.persist()
    rows.count()
    try:
        yield rows
    finally:
        rows.unpersist()


def _id_rows(transactions: DataFrame) -> DataFrame:
    """Ids with their block, one task per block."""
    ids = transactions.select("transaction_id", F.shiftright("transaction_id", ID_BLOCK).alias(BLOCK_COL))
    return ids.repartition(BLOCK_COL).sortWithinPartitions("transaction_id")


def warehouse_step(spark: SparkSession, source_dir: str):
    """The load step for ``run_loads``: writes the changes of one load to the ten tables in order."""
    txns = read_source(spark, source_dir, "card_txns")
    user_dumps = read_source(spark, source_dir, "user_dumps")
    card_dumps = read_source(spark, source_dir, "card_dumps")
    mcc_ref = read_source(spark, source_dir, "mcc_ref")

    def step(store: TableStore, k: int, ts: dt.datetime, previous: dict) -> dict:
        load = Load(store, k, previous)

        def changed(name: str, staged: DataFrame) -> DataFrame:
            key = TABLE_KEYS[name]
            return load.write(name, upserts(staged, load.before(name), key, "bronze_row_hash", REPLACES)).drop(REPLACES)

        def versions(name: str, build, source: DataFrame, changed_keys: int) -> DataFrame:
            history = load.before(name)
            open_ = history.where(F.col(VALID_TO).isNull()) if history is not None else None
            after = build(open_, source, ts)
            new = (F.col("valid_from") == F.lit(ts)) | (F.col(VALID_TO) == F.lit(ts))
            closed = F.col(VALID_TO).isNotNull()
            if history is not None and load.wears(name, changed_keys):
                # Versions that ended earlier are copied as they are.
                return load.write_whole(name, after.unionByName(history.where(closed))).where(new).withColumn(REPLACES, closed)
            return load.write(name, after.where(new).withColumn(REPLACES, closed))

        def dimension(name: str, build, changes: DataFrame) -> None:
            key = TABLE_KEYS[name]
            closed = changes.where(REPLACES).select(key, F.lit(True).alias("_closed"))
            load.write(name, build(changes).join(closed, key, "left")
                       .withColumn(REPLACES, F.col("_closed").isNotNull()).drop("_closed"))

        # bronze transactions: strict mark over everything appended before
        mark = previous.get("txn_mark")
        batch = txns.where(F.col("landed_at") == F.lit(ts))
        newest = ts_text(F.max("transaction_date"))
        # Rows go straight from the feed to the table, unsorted: a sort would have to hold all that a task reads.
        appended = load.write("bronze_transactions", bronze.transactions_after_mark(batch, to_ts(mark) if mark else None, ts),
                              newest=newest)
        load.info["txn_mark"] = later(mark, load.seen.get("newest"))

        # bronze dimensions: fingerprint-gated upserts of the full dumps
        users = changed("bronze_users", bronze.stage_users(bronze.dump_at(user_dumps, ts), ts))
        cards = changed("bronze_cards", bronze.stage_cards(bronze.dump_at(card_dumps, ts), ts))
        changed("bronze_mcc", bronze.stage_mcc(bronze.dump_at(mcc_ref, ts, key="key"), ts))

        # Only rows that bronze has just taken can differ from their open version.
        card_changes = versions("card_snapshot", silver.card_history, cards, load.replaced["bronze_cards"])
        ids = _ids_of_load(store, appended, previous).persist()
        load.write(ID_TABLE, _id_rows(ids.where(~F.col(REPLACES))), partition_by=[BLOCK_COL])
        marked = ids.where(F.col("copied") | F.col(REPLACES)).persist()
        marked.count()  # from now on Spark knows their size
        enriched = silver.enrich_transactions(appended, load.now("bronze_mcc"), ts, deduplicate=False)
        rows = load.write("silver_transactions", _once_per_id(enriched, marked))
        marked.unpersist()
        ids.unpersist()
        user_changes = versions("user_history", silver.user_history, users, load.replaced["bronze_users"])

        # gold
        dimension("dim_users", gold.dim_users, user_changes)
        dimension("dim_cards", gold.dim_cards, card_changes)
        # Silver rows of earlier loads were already offered to the fact under a mark that only grows, so
        # only this load's can pass.
        mark = previous.get("fact_mark")
        after = to_ts(mark) if mark else None
        with _sized(gold.pair_versions(rows, load.now("user_history"), load.now("card_snapshot"), after)) as pairs:
            load.write("fact_transactions", gold.fact_transactions(rows, pairs, after, deduplicate=False, keep=[REPLACES]),
                       newest=newest)
        load.info["fact_mark"] = later(mark, load.seen.get("newest"))
        return load.info

    return step


# The feeds of the warehouse and the column that says when a row was delivered.
FEEDS = {"card_txns": "landed_at", "user_dumps": "dump_ts", "card_dumps": "dump_ts", "mcc_ref": "dump_ts"}


def delivered_files(spark: SparkSession, source_dir: str) -> dict[dt.datetime, str]:
    """For each delivery time, a checksum of the files that hold its rows (name, size and time of change)."""
    parts = []
    for feed, ts_col in FEEDS.items():
        # Texts and checksums are made once per file and time, not for every row.
        seen = read_source(spark, source_dir, feed).groupBy(
            F.col(ts_col).alias("ts"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("changed")).agg(F.lit(feed).alias("feed"))
        parts.append(seen.select(ts_text("ts").alias("ts"), F.xxhash64("feed", "path", "size", "changed").alias("file")))
    files = functools.reduce(DataFrame.unionByName, parts)
    sums = files.where("ts is not null").groupBy("ts").agg(F.sum(F.col("file").cast("decimal(38,0)")).alias("s"))
    return {to_ts(r["ts"]): str(r["s"]) for r in sums.collect()}


def run_warehouse(spark: SparkSession, source_dir: str, root: str | None = None,
                  load_times: Sequence[dt.datetime] | None = None,
                  stop_after: int | None = None) -> Warehouse:
    """Run every pending load of the warehouse built from ``source_dir``; return its tables.

    Without ``load_times`` there is one load for each delivery time found in the feeds (the usual times for
    empty feeds).  While the source holds the same files as after the last load, none of them is read.
    """
    store = TableStore(spark, root or incremental_root(spark, source_dir))
    listing = source_signature(spark, source_dir)
    log = store.committed(JOB)
    if load_times is None and log and log[-1].get("complete") == listing:
        return Warehouse(store)
    files = delivered_files(spark, source_dir)
    times = list(load_times or sorted(files) or DEFAULT_LOAD_TIMES)
    load = warehouse_step(spark, source_dir)

    def step(st: TableStore, k: int, ts: dt.datetime, previous: dict) -> dict:
        return {**load(st, k, ts, previous), **({"complete": listing} if k == len(times) else {})}

    run_loads(store, JOB, times, step, stop_after=stop_after, inputs=[f"{t.isoformat()} {files.get(t, '')}" for t in times])
    fold(Warehouse(store))
    return Warehouse(store)


# ---- new versions of whole tables

class Rebuild:
    """Writes tables whole beside the stored ones; ``switch`` then makes all of them current in one step."""

    def __init__(self, wh: Warehouse):
        self.wh, self.entry = wh, dict(wh.log[-1])
        for part in ENTRY_PARTS:
            self.entry[part] = dict(self.entry[part])

    def write(self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **metrics) -> DataFrame:
        """Store all rows of a table, by default as rows of the last load, and read them back."""
        if LOAD_COL not in rows.columns:
            rows = rows.withColumn(LOAD_COL, F.lit(self.entry["load_no"]))
        if TABLE_KEYS.get(name) is not None:
            rows = rows.withColumn(REPLACES, F.lit(False))
        folder, self.seen = self.wh.store.write_base(rows, name, metrics, partition_by)
        self.entry["bases"][name] = {"folder": folder, "load": self.entry["load_no"]}
        self.entry["rows"][name], self.entry["replaced"][name] = self.seen["rows"], 0
        self.entry["schemas"][name] = rows.drop(LOAD_COL).schema.jsonValue()
        return self.wh.store.read_rows(name, self.entry).drop(LOAD_COL, REPLACES)

    def switch(self, job: str | None = None) -> Warehouse:
        """Commit the new tables; under another job name they become a version of their own beside the current one."""
        store, job = self.wh.store, job or self.wh.job
        entries = [self.entry] if job == self.wh.job else [*self.wh.log[:-1], self.entry]
        for e in entries:
            info = {k: v for k, v in e.items() if k not in ("load_no", "load_ts")}
            store.commit(job, e["load_no"], to_ts(e["load_ts"]), **info)
        return Warehouse(store, job)


def fold(wh: Warehouse) -> None:
    """Write those tables whole of which many rows have been replaced, so that readers need not look for them."""
    if not wh.log:
        return
    last, rebuild = wh.log[-1], Rebuild(wh)
    worn = [t for t in TABLE_ORDER if last["replaced"].get(t, 0) > FOLD_SHARE * last["rows"][t]]
    for name in worn:
        rebuild.write(name, read_table(wh.store, name, last))
    if worn:
        rebuild.switch()


def full_refresh(spark: SparkSession, source_dir: str, wh: Warehouse, run_ts: dt.datetime,
                 distinct_txns: DataFrame, job: str | None = None) -> Warehouse:
    """Replace bronze, silver and fact transactions by ones built from whole sources with the gates off.

    Both histories stay.  ``distinct_txns`` holds every dated transaction once (money parsed), so no step needs to
    collapse repeats again.  Readers see the old tables until all three are written, and later loads go on from the new ones.
    """
    rebuild = Rebuild(wh)
    newest = ts_text(F.max("transaction_date"))
    staged = rebuild.write("bronze_transactions", bronze.stage_distinct_transactions(distinct_txns, run_ts), newest=newest)
    rebuild.entry["txn_mark"] = rebuild.seen.get("newest")
    codes = latest_codes(read_source(spark, source_dir, "mcc_ref"))
    enriched = rebuild.write("silver_transactions", silver.enrich_transactions(staged, codes, run_ts, deduplicate=False))
    rebuild.write(ID_TABLE, _id_rows(enriched), partition_by=[BLOCK_COL])
    with _sized(gold.pair_versions(enriched, wh.table("user_history"), wh.table("card_snapshot"))) as pairs:
        rebuild.write("fact_transactions", gold.fact_transactions(enriched, pairs, deduplicate=False), newest=newest)
    rebuild.entry["fact_mark"] = rebuild.seen.get("newest")
    return rebuild.switch(job)


def reset_user_history(spark: SparkSession, source_dir: str, wh: Warehouse, run_ts: dt.datetime,
                       job: str | None = None) -> Warehouse:
    """Replace the user history by one open version per user of the dump at ``run_ts``, and the user dimension with it."""
    dump = bronze.dump_at(read_source(spark, source_dir, "user_dumps"), run_ts)
    rebuild = Rebuild(wh)
    history = rebuild.write("user_history", silver.user_history(None, bronze.stage_users(dump, run_ts), run_ts))
    rebuild.write("dim_users", gold.dim_users(history))
    return rebuild.switch(job)


def latest_codes(mcc_ref: DataFrame) -> DataFrame:
    """Each code with the lower-cased value of the latest dump listing it."""
    latest = latest_per_key(mcc_ref.withColumn("mcc_code", F.col("key").try_cast("int")), "mcc_code", "dump_ts")
    return latest.select("mcc_code", F.lower("value").alias("mcc_description"))
