"""Further deliveries, hard CSV files and results that outlive later runs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.jobs import feed, monitoring
from cardlake.operators.feed import distinct_transactions
from cardlake.plans import erasure, warehouse as W
from cardlake.plans.store import TableStore
from cardlake.plans.warehouse import FEEDS, JOB, run_warehouse
from cardlake.sources.tables import DEFAULT_LOAD_TIMES, read_source


def test_a_further_delivery_runs_its_own_load_only(spark, data_root):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    small = os.path.join(data_root, "sf0.001")
    for name in FEEDS:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = run_warehouse(spark, source, root=root)
    assert before.last == 5
    facts = before.table("fact_transactions").count()

    # Made up for the test: transactions of the last delivery again, under new ids and a year later.
    txns = spark.read.parquet(f"{source}/card_txns.parquet")
    later = dt.datetime(2021, 1, 1)
    new = txns.where((F.col("landed_at") == F.lit(dt.datetime(2020, 1, 1))) & F.col("date").isNotNull()).select(
        *[{"id": -F.col("id"), "date": F.col("date") + F.expr("interval 366 days"),
           "landed_at": F.lit(later)}.get(c, F.col(c)).cast(txns.schema[c].dataType).alias(c) for c in txns.columns])
    new.write.parquet(f"{source}/card_txns.parquet/more/2021")  # in a folder below the feed's
    after = run_warehouse(spark, source, root=root)
    assert after.log[:5] == [{k: v for k, v in e.items()} for e in before.log] and after.last == 6
    attempts = [name for name in os.listdir(TableStore(spark, root).log_path(JOB)) if name.startswith("load=")]
    assert all(sum(name.startswith(f"load=0{k}-") for name in attempts) == 1 for k in range(1, 5))
    assert after.table("fact_transactions").count() > facts
    assert run_warehouse(spark, source, root=root).log == after.log


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """A source of the smallest tables with a warehouse of its own, which the tests below take further: (source, root)."""
    source, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in FEEDS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    run_warehouse(spark, source, root=root)
    return source, root


def _send(spark, source, ids, days, landed, folder):
    """Made up for the test: stored transactions again under the given ids, some days later."""
    txns = read_source(spark, source, "card_txns")
    rows = txns.where(F.col("id").isin(ids) & F.col("date").isNotNull()).dropDuplicates(["id"])
    new = {"date": F.lit(landed - dt.timedelta(days=days)), "landed_at": F.lit(landed)}
    rows.select(*[new.get(c, F.col(c)).cast(txns.schema[c].dataType).alias(c) for c in txns.columns]).coalesce(1).write.mode(
        "overwrite").parquet(f"{source}/card_txns.parquet/{folder}")


def test_a_repeated_load_that_replaces_nothing_loses_nothing(spark, loaded):
    source, root = loaded
    before = run_warehouse(spark, source, root=root).table("fact_transactions")
    rows = {r.transaction_id: r for r in before.collect()}
    ids, landed = sorted(rows)[:5], dt.datetime(2021, 1, 1)
    _send(spark, source, ids, 30, landed, "again")
    replaced = {r.transaction_id: r for r in run_warehouse(spark, source, root=root).table("fact_transactions").collect()}
    assert len(replaced) == len(rows) and {i for i in rows if replaced[i] != rows[i]} == set(ids)
    _send(spark, source, ids, 4000, landed, "again")  # now too old to be taken
    again = run_warehouse(spark, source, root=root)
    assert {r.transaction_id: r for r in again.table("fact_transactions").collect()} == rows
    assert again.log[-1]["rows"]["fact_transactions"] == len(rows)


def test_a_load_that_changes_many_versions_leaves_none_to_look_for(spark, loaded):
    source, root = loaded
    wh = run_warehouse(spark, source, root=root)
    history = wh.table("user_history", 2)
    assert "Join" not in history._jdf.queryExecution().executedPlan().toString()
    assert history.count() == wh.log[1]["rows"]["user_history"] > wh.log[0]["rows"]["user_history"]
    assert history.count() == history.select("user_id_sk").distinct().count()


def test_a_small_load_reads_and_writes_little(spark, loaded, monkeypatch):
    source, root = loaded
    before = run_warehouse(spark, source, root=root)
    ids = [r[0] for r in before.table("silver_transactions").select("transaction_id").orderBy("transaction_id").limit(3).collect()]
    plans, read_rows = {}, TableStore.read_rows

    def spied(self, table, entry):
        plans[table] = read_rows(self, table, entry)
        return plans[table]

    monkeypatch.setattr(TableStore, "read_rows", spied)
    _send(spark, source, ids, 30, dt.datetime(2022, 1, 1), "more")
    after = run_warehouse(spark, source, root=root)
    assert after.last == before.last + 1
    assert W.ID_TABLE in plans and not {"bronze_transactions", "silver_transactions", "fact_transactions"} & set(plans)
    scan = plans[W.ID_TABLE].where(F.col("block") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "block" in scan.split("PartitionFilters")[1].split("]")[0]
    written = {t: after.store.read_snapshot(t, after.last).count() for t in W.TABLE_ORDER}
    assert {t: n for t, n in written.items() if n} == dict.fromkeys(
        ("bronze_transactions", "silver_transactions", "fact_transactions"), 3)


def test_a_refresh_replaces_all_transaction_tables_at_once(spark, loaded, monkeypatch):
    source, root = loaded
    wh = run_warehouse(spark, source, root=root)
    names = ("bronze_transactions", "silver_transactions", "fact_transactions")
    counts = lambda w: [w.table(n).count() for n in names]
    old, every = counts(wh), distinct_transactions(read_source(spark, source, "card_txns"))
    assert old[2] < every.count()  # the date marks keep late rows out
    load = wh.last
    with monkeypatch.context() as stopped:
        stopped.setattr(W.gold, "fact_transactions", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            W.full_refresh(spark, source, wh, DEFAULT_LOAD_TIMES[-1], every)
    assert counts(run_warehouse(spark, source, root=root)) == old
    W.full_refresh(spark, source, wh, DEFAULT_LOAD_TIMES[-1], every)
    refreshed = run_warehouse(spark, source, root=root)
    assert counts(refreshed) == [every.count()] * 3 == [refreshed.log[-1]["rows"][n] for n in names]
    assert refreshed.table("user_history").count() == wh.table("user_history").count()
    assert refreshed.last == load and refreshed.table("fact_transactions", 4).count() == wh.table("fact_transactions", 4).count()


def test_erased_users_leave_no_row(spark, loaded, monkeypatch):
    source, root = loaded
    wh = run_warehouse(spark, source, root=root)
    owners = wh.table("silver_transactions").join(wh.table("user_history").withColumnRenamed("user_id_bk", "user_id"), "user_id", "left_semi")
    gone = [r[0] for r in owners.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    users = spark.createDataFrame([(i,) for i in [*gone, gone[0], -1]], "id long")
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with monkeypatch.context() as stopped:
        stopped.setattr(erasure.TableStore, "commit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_users(wh, users, copy)
    erased = erasure.erase_users(wh, users, copy)
    for name in W.TABLE_ORDER:
        before, after = wh.table(name), erased.table(name)
        owner = erasure.OWNER.get(name)
        if owner:
            before = before.where(~F.col(owner).isin(gone) | F.col(owner).isNull())
        elif name == "fact_transactions":
            before = before.join(erased.table("silver_transactions"), "transaction_id", "left_semi")
        assert after.count() == before.count() == erased.log[-1]["rows"][name]
        assert after.exceptAll(before.select(after.columns)).count() == 0
    assert erased.table("silver_transactions").count() < wh.table("silver_transactions").count()
    nobody = erasure.erase_users(erased, users, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert nobody.log[-1]["rows"] == erased.log[-1]["rows"]


def test_deliveries_between_and_before_the_usual_times_are_loaded(spark, data_root):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in FEEDS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    # Made up for the test: one transaction delivered before all others, one between the last two deliveries.
    txns = spark.read.parquet(f"{source}/card_txns.parquet")
    row = txns.where("date is not null").limit(1)
    early, between = dt.datetime(2009, 6, 1), dt.datetime(2019, 7, 1)
    for key, landed in ((-1, early), (-2, between)):
        new = {"id": F.lit(key), "date": F.lit(landed - dt.timedelta(days=1)), "landed_at": F.lit(landed)}
        row.select(*[new.get(c, F.col(c)).cast(txns.schema[c].dataType).alias(c) for c in txns.columns]).write.mode(
            "append").parquet(f"{source}/card_txns.parquet")
    wh = run_warehouse(spark, source, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert wh.last == 7
    assert {r[0] for r in wh.table("fact_transactions").where("transaction_id < 0").select("transaction_id").collect()} == {-1, -2}


def test_results_of_two_sources_stay_readable(spark, data_root):
    small, large = (os.path.join(data_root, sf) for sf in ("sf0.001", "sf0.01"))
    first = feed.quarantine_invalid_transactions(spark, small)
    rows = first.count()
    assert feed.quarantine_invalid_transactions(spark, large).count() > rows == first.count()


def test_monitoring_laws(spark, sf_dir):
    moves = monitoring.credit_rating_migration(spark, sf_dir)
    shares = moves.groupBy("to_ts", "from_rating").agg(F.sum("share").alias("s")).collect()
    assert len({r["to_ts"] for r in shares}) == 4 and all(abs(r["s"] - 1) < 1e-9 for r in shares)
    cards = monitoring.card_monthly_utilisation(spark, sf_dir)
    assert cards.count() == cards.select("card_id", "month").distinct().count() > 0
    assert cards.where("utilisation is not null").count() > 0
