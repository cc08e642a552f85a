"""Erasing users from every layer of the warehouse.

Deleting rows inside stored files would leave them in older versions, so the erased warehouse is a new one: each table is
written whole without the users' rows, and one log entry makes the copy complete.  The old folder can then be dropped
by whoever owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.plans.store import REPLACES, TableStore, path_exists, to_ts
from cardlake.plans.warehouse import ID_TABLE, TABLE_KEYS, TABLE_ORDER, Warehouse, read_table

# The column that names the user in each table that has one; the facts go with their silver rows.
OWNER = {"bronze_transactions": "user_id", "silver_transactions": "user_id", "bronze_users": "user_id",
         "user_history": "user_id_bk", "dim_users": "user_id_bk",
         "bronze_cards": "user_id", "card_snapshot": "user_id", "dim_cards": "user_id"}
BY_TRANSACTION = ("fact_transactions", ID_TABLE)


def erase_users(wh: Warehouse, users: DataFrame, root: str) -> Warehouse:
    """A copy of the warehouse under ``root`` that holds no row of the given users (column ``id``).

    Users go in every version, with their cards and their transactions.  Other users' transactions on an erased card stay.
    Tables that a stopped run has finished are not written again; without the log entry the copy cannot be read yet.
    """
    store, last = TableStore(wh.store.spark, root), wh.log[-1]
    if store.committed(wh.job):
        return Warehouse(store, wh.job)
    gone = users.select(F.col("id").alias("_user")).where("id is not null").distinct()
    silver = wh.table("silver_transactions")
    their = silver.join(gone, silver["user_id"] == gone["_user"], "left_semi").select(F.col("transaction_id").alias("_id"))
    bases, rows = {}, {}
    for name in (*TABLE_ORDER, ID_TABLE):
        table = read_table(wh.store, name, last) if name in TABLE_KEYS else wh.store.read_rows(name, last)
        if name in OWNER:
            table = table.join(gone, table[OWNER[name]] == gone["_user"], "left_anti")
        elif name in BY_TRANSACTION:
            table = table.join(their, table["transaction_id"] == their["_id"], "left_anti")
        folder = f"_bases/{name}"
        if not path_exists(store.spark, f"{root}/{folder}/_SUCCESS"):
            if TABLE_KEYS.get(name) is not None:
                table = table.withColumn(REPLACES, F.lit(False))
            table.write.mode("overwrite").parquet(f"{root}/{folder}")
        bases[name] = {"folder": folder, "load": last["load_no"]}
        rows[name] = store.spark.read.parquet(f"{root}/{folder}").count()
    info = {k: v for k, v in last.items() if k not in ("load_no", "load_ts", "complete")}
    store.commit(wh.job, last["load_no"], to_ts(last["load_ts"]), **{
        **info, "bases": bases, "rows": rows, "replaced": dict.fromkeys(rows, 0)})
    return Warehouse(store, wh.job)
