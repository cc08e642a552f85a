"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, load filters pushed to the scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake.jobs import feed, fraud, warehouse
from cardlake.operators.feed import distinct_transactions
from cardlake.operators.incremental import dedupe_keys
from cardlake.operators.joins import lookup_join
from cardlake.plans import bronze
from cardlake.plans.warehouse import _once_per_id
from cardlake.sources.tables import DEFAULT_LOAD_TIMES, read_source, source_schema
from cardlake.streaming import pipelines
from cardlake.streaming.batches import BatchTable

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "fact_natural_keys": warehouse.fact_natural_keys,
    "spend_by_credit_rating": warehouse.spend_by_credit_rating,
    "check_balance": warehouse.check_balance,
    "card_tier_spend": warehouse.card_tier_spend,
    "user_spend_profile": warehouse.user_spend_profile,
    "enrich_latest": feed.enrich_latest,
    "user_rolling_30d_spend": feed.user_rolling_30d_spend,
    "monthly_spend_by_category": feed.monthly_spend_by_category,
    "compromised_card_exposure": feed.compromised_card_exposure,
    "top_merchants_by_spend": feed.top_merchants_by_spend,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_or_nested_loop(name, spark, sf_dir):
    text = plan_text(JOBS[name](spark, sf_dir))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name}: {bad}\n{text}"


def test_point_in_time_join_keeps_equality_key(spark, sf_dir):
    text = plan_text(warehouse.fact_natural_keys(spark, sf_dir))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text


def test_load_batch_filter_reaches_the_scan(spark, sf_dir):
    txns = read_source(spark, sf_dir, "card_txns")
    batch = bronze.transactions_after_mark(txns.where(F.col("landed_at") == F.lit(DEFAULT_LOAD_TIMES[1])),
                                           DEFAULT_LOAD_TIMES[0], DEFAULT_LOAD_TIMES[1])
    text = plan_text(batch)
    assert "PushedFilters" in text and "landed_at" in text.split("PushedFilters")[1].split("]")[0]
    assert "date" in text.split("PushedFilters")[1].split("]")[0]


def test_scan_prunes_columns(spark, sf_dir):
    text = plan_text(feed.approx_distinct_cards_per_merchant(spark, sf_dir))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "merchant_id" in schema and "card_id" in schema and "amount" not in schema


def test_daily_active_cards_deal_out_only_what_they_count(spark, sf_dir):
    text = plan_text(feed.approx_daily_active_cards(spark, sf_dir))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "card_id" in schema and "landed_at" in schema and "merchant" not in schema and "amount" not in schema


@pytest.mark.parametrize("collapse", [
    distinct_transactions, lambda txns: dedupe_keys(txns, "id")])
def test_copies_are_collapsed_only_after_rows_are_dealt_by_key(spark, sf_dir, collapse):
    """An aggregate before the shuffle would sort all that a task reads, and spill it on large feeds."""
    plan = plan_text(collapse(read_source(spark, sf_dir, "card_txns")))
    above, below = plan.split("Exchange ", 1)
    assert "Aggregate" in above and "Aggregate" not in below and "Exchange " not in below


def test_a_load_deals_out_only_copied_transactions_by_id(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d"), (None, "d")], "transaction_id bigint, city string")
    marked = spark.createDataFrame([(2, True, False), (3, False, True), (None, True, False)],
                                   "transaction_id bigint, copied boolean, replaces boolean").persist()
    marked.count()
    out = _once_per_id(rows, marked)
    assert {(r.transaction_id, r.city, r.replaces) for r in out.collect()} == {
        (1, "a", False), (2, "b", False), (3, "c", True), (None, "d", False)} and out.count() == 4
    branches = plan_text(out).split("Union\n")[1].splitlines()
    single = [line for line in branches if line.lstrip().startswith(":")]
    assert single and not any("Exchange hashpartitioning" in line for line in single)
    assert any("Exchange hashpartitioning" in line for line in branches)


def test_batches_hold_one_file_per_small_partition(spark, tmp_path):
    rows = spark.range(0, 1000, numPartitions=8).withColumn("month", F.col("id") % 3)
    BatchTable(spark, str(tmp_path)).write(rows, 1, partition_by="month")
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert spark.read.parquet(str(tmp_path)).count() == 1000


def test_streams_deal_out_only_the_columns_they_use(spark, tmp_path, monkeypatch):
    day = dt.datetime(2019, 5, 1, tzinfo=dt.timezone.utc)
    row = (1, day, 7, 8, "$90.00", "Swipe Transaction", 5, "ONLINE", None, None, 5411, "Bad PIN", day)
    spark.createDataFrame([row], source_schema("card_txns")).write.parquet(f"{tmp_path}/in/arrival=1")
    codes = spark.createDataFrame([(5411, "grocery")], "mcc int, mcc_description string")
    users = spark.createDataFrame([(7, day, None, "u", 700, 1000.0)], "user_id_bk bigint, valid_from timestamp, "
                                  "valid_to timestamp, user_id_sk string, credit_score int, yearly_income double")
    cards = spark.createDataFrame([(8, day, None, "c", False)], "card_id_bk bigint, valid_from timestamp, "
                                  "valid_to timestamp, card_id_sk string, card_on_dark_web boolean")
    dealt, find = [], pipelines.new_distinct_transactions
    monkeypatch.setattr(pipelines, "new_distinct_transactions", lambda batch, seen: dealt.append(set(batch.columns)) or find(batch, seen))
    arrivals = f"{tmp_path}/in/arrival=*"
    facts = pipelines.stream_facts(spark, arrivals, codes, users, cards, f"{tmp_path}/facts", f"{tmp_path}/facts-done")
    spend = pipelines.stream_daily_spend(spark, arrivals, f"{tmp_path}/spend", f"{tmp_path}/spend-done")
    assert [tuple(r) for r in facts.drop("transaction_date").collect()] == [
        (1, 90.0, True, True, "grocery", "u", 700, 1000.0, "c", False, True)]
    assert [tuple(r) for r in spend.collect()] == [(5, day.date(), 1, 90.0, 0)]
    assert dealt == [{"id", "date", "client_id", "card_id", "amount", "mcc", "landed_at", "is_online", "has_error"},
                     {"id", "date", "merchant_id", "amount", "landed_at"}]


def test_fraud_rates_of_codes_are_sent_to_the_transactions(spark):
    train = spark.range(5_000_000).select((F.col("id") % 5).cast("int").alias("mcc"), (F.col("id") % 2).cast("double").alias("label"))
    rates = fraud.code_rates(train, 0.5)
    rows = lookup_join(spark.range(5_000_000).select(F.col("id").cast("int").alias("mcc")), rates, "mcc")
    assert "BroadcastHashJoin" in plan_text(rows) and "SortMergeJoin" not in plan_text(rows)
    assert {r.mcc: round(r.mcc_rate, 6) for r in rates.collect()} == dict.fromkeys(range(5), 0.5)
    rates.unpersist()
