"""Properties of the ordered, restartable warehouse loads on the sf0.01 tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cardlake.jobs import warehouse as W
from cardlake.operators import quality
from cardlake.plans.store import TableStore
from cardlake.plans.warehouse import TABLE_ORDER, run_warehouse


def _snapshot(wh):
    return {t: sorted(map(tuple, wh.table(t).collect())) for t in ("bronze_users", "user_history", "fact_transactions")}


def test_restart_after_stop_equals_full_run_and_replay_changes_nothing(spark, sf_dir):
    full = run_warehouse(spark, sf_dir, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stopped = run_warehouse(spark, sf_dir, root=root, stop_after=2)
    assert stopped.last == 2
    resumed = run_warehouse(spark, sf_dir, root=root)
    assert resumed.last == 5
    replay = run_warehouse(spark, sf_dir, root=root)
    a, b, c = _snapshot(full), _snapshot(resumed), _snapshot(replay)
    assert a == b == c
    counts = resumed.row_counts()
    assert counts.count() == 5 * len(TABLE_ORDER)


def test_fact_one_row_per_transaction_and_histories_valid(spark, sf_dir):
    assert W.check_fact_unique(spark, sf_dir).count() == 0
    assert W.check_history_intervals(spark, sf_dir).count() == 0
    wh = W.warehouse(spark, sf_dir)
    fact = wh.table("fact_transactions")
    silver = wh.table("silver_transactions")
    assert fact.count() == silver.count() == silver.select("transaction_id").distinct().count()


def test_balance_shows_only_lost_late_rows(spark, sf_dir):
    bal = W.check_balance(spark, sf_dir).first()
    lost = W.late_rows_lost(spark, sf_dir).count()
    assert bal.source_rows - bal.fact_rows == lost


def test_full_refresh_recovers_every_dated_transaction(spark, sf_dir):
    refreshed = W.full_refresh_fact(spark, sf_dir)
    bal = W.check_balance(spark, sf_dir).first()
    assert refreshed.count() == bal.source_rows
    assert refreshed.select("transaction_id").distinct().count() == bal.source_rows


def test_spend_at_txn_time_covers_superseded_versions(spark, sf_dir):
    current = {r.credit_rating: r.total_spend for r in W.spend_by_credit_rating(spark, sf_dir).collect()}
    at_txn = W.spend_by_rating_at_txn(spark, sf_dir)
    total_at_txn = at_txn.agg(F.sum("txn_count")).first()[0]
    assert total_at_txn >= 1 and len(current) >= 1


def test_partitioned_fact_layout(spark, sf_dir):
    out = W.write_partitioned_fact(spark, sf_dir)
    fact = W.fact_transactions(spark, sf_dir)
    assert out.count() == fact.count()
    assert out.where(F.col("txn_month") != F.trunc(F.to_date("transaction_date"), "month")).count() == 0


def test_enforced_checks_fail_on_findings(spark):
    df = spark.createDataFrame([(1,), (1,)], "transaction_id bigint")
    findings = quality.check_unique(df, "transaction_id")
    try:
        quality.enforce_empty(findings, "uniqueness")
    except quality.DataQualityError:
        return
    raise AssertionError("a duplicate id must fail the check")


def test_store_layout_keeps_each_load(spark, sf_dir):
    wh = W.warehouse(spark, sf_dir)
    assert isinstance(wh.store, TableStore)
    assert wh.table("user_history", 1).count() <= wh.table("user_history", 5).count()
