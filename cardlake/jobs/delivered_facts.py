"""The transaction fact straight from delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.rules import has_error, is_online, is_suspicious_high_amount
from cardlake.operators.history import VALID_FROM, VALID_TO, latest_version_join
from cardlake.operators.joins import lookup_join
from cardlake.plans.feed_tables import ORIGIN, FeedTables, load_feeds
from cardlake.sources.tables import read_source


def latest_records(rows: DataFrame, *keys: str) -> DataFrame:
    """The latest delivered record of each key, without its origin."""
    values = [c for c in rows.columns if c not in (*keys, *ORIGIN, "load")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*ORIGIN)).alias("_row"))
    return latest.select(*keys, "_row.*")


def _versions(rows: DataFrame) -> DataFrame:
    """Each record from the landing of its file on; of those landed together the latest."""
    starts = rows.withColumn(VALID_FROM, F.col("landed_at"))
    return latest_records(starts, "id", VALID_FROM).withColumn(VALID_TO, F.lit(None).cast("timestamp"))


def facts_from_feeds(feeds: FeedTables) -> DataFrame:
    """One row per transaction with a date: its latest record, with what had been delivered of its user and card by then."""
    transactions = latest_records(feeds.table("transactions_data").where("date is not null"), "id")
    facts = transactions.select(
        F.col("id").alias("transaction_id"), F.col("date").alias("transaction_date"), F.col("client_id").alias("user_id"),
        "card_id", "amount", is_online("merchant_city").alias("is_online"), has_error("errors").alias("has_error"),
        F.col("mcc").alias("mcc_code"))
    facts = latest_version_join(facts, _versions(feeds.table("users_data")), "user_id", "id", "transaction_date", {
        "user_credit_score_at_txn": "credit_score", "user_income_at_txn": "yearly_income"})
    facts = latest_version_join(facts, _versions(feeds.table("cards_data")), "card_id", "id", "transaction_date", {
        "card_brand": "card_brand", "card_type": "card_type", "card_compromised_at_txn": "card_on_dark_web"})
    facts = lookup_join(facts, latest_records(feeds.table("mcc_codes"), "mcc_code"), "mcc_code")
    facts = lookup_join(facts, latest_records(feeds.table("train_fraud_labels"), "transaction_id"), "transaction_id")
    return facts.select(
        "transaction_id", "transaction_date", "user_id", "card_id", "amount", "is_online", "has_error", "mcc_description",
        "user_credit_score_at_txn", "user_income_at_txn", "card_brand", "card_type", "card_compromised_at_txn",
        is_suspicious_high_amount("amount", "user_income_at_txn").alias("is_suspicious_high_amount"), "is_fraud")


def warehouse_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every new delivered file into the table of its feed and build the transaction fact from these tables."""
    return facts_from_feeds(load_feeds(spark, source_dir, read_source(spark, source_dir, "landing_files")))
