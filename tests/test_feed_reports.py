"""Approximate reports within their error bounds, sampling, and the fraud model's hold-out quality."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardlake.jobs import feed, fraud
from cardlake.operators.feed import distinct_transactions
from cardlake.sources.tables import read_source


def _within(est, exact):
    return abs(est - exact) <= max(0.06 * exact, 2)


def test_approx_distinct_cards_per_merchant(spark, sf_dir):
    txns = read_source(spark, sf_dir, "card_txns")
    exact = txns.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("card_id").alias("d"))
    got = feed.approx_distinct_cards_per_merchant(spark, sf_dir).join(exact, "merchant_id", "full")
    rows = got.collect()
    assert all(r.txns == r.n and _within(r.approx_cards, r.d) for r in rows)


def test_approx_daily_active_cards(spark, sf_dir):
    d = distinct_transactions(read_source(spark, sf_dir, "card_txns"))
    exact = d.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("card_id").alias("c"), F.countDistinct("client_id").alias("u"))
    rows = feed.approx_daily_active_cards(spark, sf_dir).join(exact, "day", "full").collect()
    assert all(r.txns == r.n and _within(r.approx_cards, r.c) and _within(r.approx_users, r.u) for r in rows)


def test_approx_quantiles_rank_error(spark, sf_dir):
    d = distinct_transactions(read_source(spark, sf_dir, "card_txns")).where(F.col("amount").isNotNull())
    groups = {}
    for r in d.select("mcc", "amount").collect():
        groups.setdefault(r.mcc, []).append(r.amount)
    for r in feed.approx_amount_quantiles_by_category(spark, sf_dir).collect():
        vals = sorted(groups[r.mcc])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


def test_sample_rows_fixed_size_and_repeatable(spark, sf_dir):
    a = feed.sample_rows(spark, sf_dir)
    b = feed.sample_rows(spark, sf_dir)
    assert a.count() == 1000
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.subtract(read_source(spark, sf_dir, "card_txns")).count() == 0


def test_rolling_spend_counts_itself(spark, sf_dir):
    out = feed.user_rolling_30d_spend(spark, sf_dir)
    assert out.where(F.col("count_30d") < 1).count() == 0
    assert out.count() == distinct_transactions(read_source(spark, sf_dir, "card_txns")).count()


def test_fraud_scores_beat_chance_on_hold_out(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    scores = fraud.fraud_classifier_scores(spark, sf)
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    metrics = fraud.model_metrics(spark, sf).first()
    if metrics.holdout_fraud >= 100:
        assert metrics.holdout_auc >= 0.70, metrics
