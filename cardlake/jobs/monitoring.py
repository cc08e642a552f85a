"""Monitoring reports: feed skew, credit migration, card utilisation, score drift and stolen-card traces."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.expressions import money
from cardlake.functions.rules import credit_rating
from cardlake.jobs.fraud import fraud_classifier_scores
from cardlake.jobs.warehouse import warehouse
from cardlake.operators.feed import fraud_labels
from cardlake.operators.latest import latest_per_key
from cardlake.plans.store import derived_table
from cardlake.sources.tables import DEFAULT_LOAD_TIMES, read_source


def latest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated transaction as it was delivered last, money parsed; stored once per state of the source."""
    def build() -> DataFrame:
        rows = read_source(spark, source_dir, "card_txns").where("date is not null").select(
            "id", "date", "card_id", "merchant_id", money("amount").alias("amount"), "landed_at")
        return latest_per_key(rows, "id", "landed_at")

    return derived_table(spark, source_dir, "latest_transactions", build)


def merchant_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and share of the delivered feed per merchant, the hottest ranked first."""
    counts = read_source(spark, source_dir, "card_txns").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    # Ranks depend on the count alone: rank the distinct counts, of which there are few.
    sizes = counts.groupBy("row_count").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("row_count"))
    ranked = sizes.select("row_count", (F.sum("n").over(above) - F.col("n") + 1).cast("int").alias("rank"),
                          F.sum(F.col("n") * F.col("row_count")).over(Window.partitionBy()).alias("total"))
    return counts.join(ranked, "row_count").select(
        "merchant_id", "row_count", (F.col("row_count") / F.col("total")).alias("share"), "rank")


def credit_rating_migration(spark: SparkSession, source_dir: str,
                            load_times: Sequence[dt.datetime] = DEFAULT_LOAD_TIMES) -> DataFrame:
    """Users that moved from each credit rating to each other between neighbouring loads."""
    times = F.array(*(F.lit(t) for t in load_times))
    valid = F.filter(F.transform(times, lambda t, k: F.struct(k.alias("k"), t.alias("ts"))), lambda t: (
        (F.col("valid_from") <= t["ts"]) & (F.col("valid_to").isNull() | (t["ts"] < F.col("valid_to")))))
    states = warehouse(spark, source_dir).table("user_history").select(
        "user_id_bk", credit_rating("credit_score").alias("rating"), F.inline(valid))
    before = states.select("user_id_bk", (F.col("k") + 1).alias("k"), F.col("rating").alias("from_rating"))
    moves = states.join(before, ["user_id_bk", "k"]).groupBy(
        F.col("ts").alias("to_ts"), "from_rating", F.col("rating").alias("to_rating")).agg(
        F.count(F.lit(1)).alias("users"))
    start = Window.partitionBy("to_ts", "from_rating")
    return moves.withColumn("share", F.col("users") / F.sum("users").over(start))


def card_monthly_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each card's monthly net spend against the credit limit it had when the month began."""
    spend = latest_transactions(spark, source_dir).where("card_id is not null").groupBy(
        "card_id", F.trunc(F.to_date("date"), "month").alias("month")).agg(
        F.coalesce(F.sum(F.col("amount").cast("decimal(18,2)")), F.lit(0)).cast("double").alias("spend"))
    limits = warehouse(spark, source_dir).table("card_snapshot").select(
        F.col("card_id_bk").alias("card_id"), "credit_limit", "valid_from", "valid_to")
    start = F.col("month").cast("timestamp")
    # The versions of a card do not overlap, so each month keeps its one row.
    held = limits.withColumnRenamed("card_id", "_card")
    joined = spend.join(held, (F.col("card_id") == F.col("_card")) & (F.col("valid_from") <= start)
                        & (F.col("valid_to").isNull() | (start < F.col("valid_to"))), "left")
    return joined.select("card_id", "month", "spend", F.col("credit_limit").cast("double").alias("credit_limit"),
                         F.when(F.col("credit_limit") != 0, F.col("spend") / F.col("credit_limit")).alias("utilisation"))


def fraud_score_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean of the stored model's fraud scores beside the rate of fraud labels."""
    txns = latest_transactions(spark, source_dir).select(
        F.col("id").alias("transaction_id"), F.trunc(F.to_date("date"), "month").alias("month"))
    labels = fraud_labels(read_source(spark, source_dir, "fraud_flags")).select("transaction_id", "is_fraud")
    rows = txns.join(fraud_classifier_scores(spark, source_dir), "transaction_id").join(labels, "transaction_id", "left")
    labelled, fraud = F.count("is_fraud"), F.count_if(F.col("is_fraud"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("txns"), labelled.alias("labelled"), fraud.alias("fraud"),
        F.when(labelled > 0, fraud / labelled).alias("label_rate"), F.avg("fraud_score").alias("mean_score"))


def common_point_of_purchase(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Per merchant, how many cards paid there in the ``days`` days before their first fraud."""
    txns = latest_transactions(spark, source_dir).where("card_id is not null and merchant_id is not null")
    frauds = fraud_labels(read_source(spark, source_dir, "fraud_flags")).where("is_fraud").select(
        F.col("transaction_id").alias("id"))
    first = txns.join(frauds, "id", "left_semi").groupBy("card_id").agg(F.min("date").alias("first_fraud"))
    # One row per card and merchant before anything meets at a merchant.
    paid = F.col("date").between(F.col("first_fraud") - F.make_dt_interval(F.lit(days)), F.col("first_fraud"))
    visits = txns.join(first, "card_id", "left").groupBy("merchant_id", "card_id").agg(
        F.coalesce(F.bool_or(paid & (F.col("date") < F.col("first_fraud"))), F.lit(False)).alias("before_fraud"))
    return visits.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("before_fraud").alias("fraud_cards")).withColumn(
        "fraud_share", F.col("fraud_cards") / F.col("cards"))


# ---- reference SQL (DuckDB) stating what the reports return

MERCHANT_SKEW_SQL = """
SELECT merchant_id, count(*) AS row_count, count(*) / (SELECT count(*) FROM card_txns) AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM card_txns GROUP BY merchant_id"""

POINT_OF_PURCHASE_SQL = """WITH
t AS (SELECT id, unnest(arg_max({'date': date, 'card_id': card_id, 'merchant_id': merchant_id}, landed_at))
      FROM card_txns WHERE date IS NOT NULL GROUP BY id),
u AS (SELECT * FROM t WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL),
f AS (SELECT card_id, min(date) AS first_fraud FROM u
      WHERE id IN (SELECT transaction_id FROM fraud_flags WHERE is_fraud = 'Yes') GROUP BY card_id)
SELECT merchant_id, count(DISTINCT card_id) AS cards,
       count(DISTINCT card_id) FILTER (date >= first_fraud - INTERVAL 30 DAY AND date < first_fraud) AS fraud_cards,
       count(DISTINCT card_id) FILTER (date >= first_fraud - INTERVAL 30 DAY AND date < first_fraud)
         / count(DISTINCT card_id) AS fraud_share
FROM u LEFT JOIN f USING (card_id) GROUP BY merchant_id"""
