"""Silver layer: enriched transactions and type-2 histories of users and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.rules import has_error, is_online, normalize_gender
from cardlake.operators.history import (
    absent_keys, apply_changes, changes_by_columns, changes_vs_current,
)
from cardlake.operators.incremental import dedupe_keys
from cardlake.operators.joins import lookup_join

SILVER_TXN_COLUMNS = (
    "transaction_id", "transaction_date", "user_id", "card_id", "amount", "use_chip",
    "merchant_id", "merchant_city", "merchant_state", "zip", "errors",
    "mcc_description", "is_online", "has_error", "silver_updated_at",
)
USER_ATTRIBUTES = (
    "current_age", "retirement_age", "birth_year", "birth_month", "gender", "address",
    "latitude", "longitude", "per_capita_income", "yearly_income", "total_debt",
    "credit_score", "num_credit_cards",
)
USER_HISTORY_COLUMNS = (
    "user_id_sk", "user_id_bk", *USER_ATTRIBUTES, "bronze_row_hash", "created_at",
    "updated_at", "valid_from", "valid_to", "is_current",
)
CARD_CHECK_COLUMNS = ("card_brand", "card_type", "credit_limit", "has_chip", "card_on_dark_web")
CARD_HISTORY_COLUMNS = (
    "card_id_sk", "card_id_bk", "user_id", *CARD_CHECK_COLUMNS,
    "valid_from", "valid_to", "is_current", "version_id",
)


def enrich_transactions(bronze_delta: DataFrame, mcc: DataFrame, run_ts, deduplicate: bool = True) -> DataFrame:
    """Category text, online and error flags for newly stamped bronze rows, one row per id.

    Rows of one id in a delta are copies; ``deduplicate=False`` skips collapsing
    them when the caller already holds one row per id.
    """
    delta = dedupe_keys(bronze_delta, "transaction_id") if deduplicate else bronze_delta
    codes = mcc.select(F.col("mcc_code").alias("mcc"), "mcc_description")
    joined = lookup_join(delta, codes, "mcc")
    return joined.select(
        "transaction_id", "transaction_date", "user_id", "card_id", "amount", "use_chip",
        "merchant_id", "merchant_city", "merchant_state", "zip", "errors", "mcc_description",
        is_online("merchant_city").alias("is_online"),
        has_error("errors").alias("has_error"),
        F.lit(run_ts).cast("timestamp").alias("silver_updated_at"),
    )


def user_history(history: DataFrame | None, bronze_changes: DataFrame, run_ts) -> DataFrame:
    """Version users whose bronze fingerprint differs from their open version (or who have none).

    ``bronze_changes`` are the bronze user rows stamped by this load.  Users
    absent from the load keep their open version; a change and a revert make
    three versions.
    """
    src = bronze_changes.select(
        F.col("user_id").alias("user_id_bk"),
        *[normalize_gender("gender").alias("gender") if c == "gender" else F.col(c) for c in USER_ATTRIBUTES],
        "bronze_row_hash", "created_at",
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )
    changes = changes_vs_current(src, history, "user_id_bk", "bronze_row_hash")
    return apply_changes(history, changes, "user_id_bk", run_ts, "user_id_sk", USER_HISTORY_COLUMNS)


def card_history(history: DataFrame | None, bronze_cards: DataFrame, run_ts,
                 present: DataFrame | None = None) -> DataFrame:
    """Version cards whose checked columns differ from the open version (NULL equals NULL).

    With ``present`` (the ids of a full dump), only present cards are compared
    and cards with an open version missing from the dump are closed with no
    successor; a returning card opens a new version after the gap.
    """
    src = bronze_cards.select(
        F.col("card_id").alias("card_id_bk"), "user_id", *CARD_CHECK_COLUMNS,
    )
    deleted = None
    if present is not None:
        ids = present.select(F.col(present.columns[0]).alias("card_id_bk")).distinct()
        src = src.join(ids, "card_id_bk", "left_semi")
        if history is not None:
            deleted = absent_keys(history, ids, "card_id_bk", "card_id_bk")
    changes = changes_by_columns(src, history, "card_id_bk", CARD_CHECK_COLUMNS)
    cols = [c for c in CARD_HISTORY_COLUMNS if c != "version_id"]
    hist = history.drop("version_id") if history is not None else None
    out = apply_changes(hist, changes, "card_id_bk", run_ts, "card_id_sk", cols, deleted_keys=deleted)
    return out.withColumn("version_id", F.col("card_id_sk")).select(*CARD_HISTORY_COLUMNS)
