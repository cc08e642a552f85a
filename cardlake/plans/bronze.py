"""Bronze layer: typed, fingerprinted copies of the raw feeds, loaded incrementally.

* transactions are appended, gated by a strict high-water mark on their date;
* users, cards and merchant codes are upserted from full dumps, skipping rows
  whose fingerprint of tracked columns equals the stored row's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.expressions import fingerprint, money, require_not_null, yes_no
from cardlake.operators.incremental import (
    after_high_water, changed_rows, dedupe_keys, merge_upsert, unseen_hashes,
)

# Tracked columns of each dump and the text that stands in for NULL in the fingerprint.
USER_FINGERPRINT = (
    ("address", "NA"), ("per_capita_income", "NA"), ("yearly_income", "0"),
    ("total_debt", "0"), ("credit_score", "false"), ("num_credit_cards", "NA"),
)
CARD_FINGERPRINT = (
    ("card_brand", "NA"), ("card_type", "NA"), ("credit_limit", "0"),
    ("num_cards_issued", "0"), ("card_on_dark_web", "false"),
)
MCC_FINGERPRINT = (("key", "NA"), ("value", "NA"))

BRONZE_TXN_COLUMNS = (
    "transaction_id", "transaction_date", "user_id", "card_id", "amount", "use_chip",
    "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors", "bronze_updated_at",
)


def stage_transactions(raw: DataFrame, run_ts) -> DataFrame:
    """Rename the feed's columns, parse money and stamp the load."""
    return raw.select(
        F.col("id").alias("transaction_id"),
        F.col("date").alias("transaction_date"),
        F.col("client_id").alias("user_id"),
        "card_id",
        money("amount").alias("amount"),
        "use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc", "errors",
        F.lit(run_ts).cast("timestamp").alias("bronze_updated_at"),
    )


def stage_distinct_transactions(rows: DataFrame, run_ts) -> DataFrame:
    """Bronze columns for distinct transactions whose money is already parsed."""
    return rows.select(
        F.col("id").alias("transaction_id"),
        F.col("date").alias("transaction_date"),
        F.col("client_id").alias("user_id"),
        "card_id", "amount", "use_chip", "merchant_id", "merchant_city", "merchant_state", "zip", "mcc",
        "errors", F.lit(run_ts).cast("timestamp").alias("bronze_updated_at"),
    )


def stage_users(raw: DataFrame, run_ts) -> DataFrame:
    """Typed user rows with the fingerprint of the raw tracked texts."""
    return raw.select(
        require_not_null("id", "user dump holds a NULL id").alias("user_id"),
        "current_age", "retirement_age", "birth_year", "birth_month", "gender", "address",
        "latitude", "longitude",
        money("per_capita_income").alias("per_capita_income"),
        money("yearly_income").alias("yearly_income"),
        money("total_debt").alias("total_debt"),
        "credit_score", "num_credit_cards", "created_at",
        fingerprint(USER_FINGERPRINT).alias("bronze_row_hash"),
        F.lit(run_ts).cast("timestamp").alias("bronze_updated_at"),
    )


def stage_cards(raw: DataFrame, run_ts) -> DataFrame:
    """Typed card rows with the fingerprint of the raw tracked texts; has_chip stays text."""
    return raw.select(
        require_not_null("id", "card dump holds a NULL id").alias("card_id"),
        F.col("client_id").alias("user_id"),
        "card_brand", "card_type", "card_number", "expires", "has_chip", "num_cards_issued",
        money("credit_limit").alias("credit_limit"),
        "acct_open_date", "year_pin_last_changed",
        yes_no("card_on_dark_web").alias("card_on_dark_web"),
        fingerprint(CARD_FINGERPRINT).alias("bronze_row_hash"),
        F.lit(run_ts).cast("timestamp").alias("bronze_updated_at"),
    )


def stage_mcc(raw: DataFrame, run_ts) -> DataFrame:
    """Code as integer, description lower-cased, fingerprint of key and value."""
    return raw.select(
        require_not_null(F.col("key").try_cast("int"), "merchant code is not a number").alias("mcc_code"),
        F.lower("value").alias("mcc_description"),
        fingerprint(MCC_FINGERPRINT).alias("bronze_row_hash"),
        F.lit(run_ts).cast("timestamp").alias("bronze_updated_at"),
    )


def dump_at(dumps: DataFrame, load_ts, key: str = "id", ts_col: str = "dump_ts") -> DataFrame:
    """The full dump delivered at one load, exact repeats once."""
    return dedupe_keys(dumps.where(F.col(ts_col) == F.lit(load_ts)), key)


def transactions_after_mark(batch: DataFrame, mark, run_ts) -> DataFrame:
    """Staged rows of one delivered batch whose date is strictly above the mark."""
    return stage_transactions(after_high_water(batch, "date", mark), run_ts)


def upsert_changed(stored: DataFrame | None, staged: DataFrame, key: str, gate: str = "per_key") -> DataFrame:
    """Take staged rows that pass the fingerprint gate and upsert them by key.

    ``gate='per_key'`` skips a row only when the stored row of the same key has
    its fingerprint; ``gate='global'`` skips it when any stored row does.
    """
    if gate == "global":
        taken = unseen_hashes(staged, stored, "bronze_row_hash")
    else:
        taken = changed_rows(staged, stored, key, "bronze_row_hash")
    return merge_upsert(stored, taken, key)
