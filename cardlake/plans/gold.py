"""Gold layer: the star schema (user and card dimensions, transaction fact) and its reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.expressions import exact_sum
from cardlake.functions.rules import (
    card_tier, credit_rating, income_bracket, is_suspicious_high_amount, security_status,
)
from cardlake.operators.history import VALID_TO, current_rows, point_in_time_join, version_at, version_key, versions_per_key
from cardlake.operators.incremental import after_high_water, dedupe_keys
from cardlake.plans.silver import USER_ATTRIBUTES

FACT_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "is_online", "has_error", "mcc_description",
    "merchant_city", "merchant_state", "user_id_sk", "user_credit_score_at_txn",
    "user_income_at_txn", "user_debt_at_txn", "card_id_sk", "card_brand", "card_type",
    "card_compromised_at_txn", "is_suspicious_high_amount",
)
USER_VERSION_TAKE = {
    "user_id_sk": "user_id_sk",
    "user_credit_score_at_txn": "credit_score",
    "user_income_at_txn": "yearly_income",
    "user_debt_at_txn": "total_debt",
}
CARD_VERSION_TAKE = {
    "card_id_sk": "card_id_sk",
    "card_brand": "card_brand",
    "card_type": "card_type",
    "card_compromised_at_txn": "card_on_dark_web",
}


def dim_users(history: DataFrame) -> DataFrame:
    """Current user versions with credit rating and income bracket."""
    return current_rows(history).select(
        "user_id_sk", "user_id_bk", *USER_ATTRIBUTES,
        F.col("updated_at").alias("last_updated_at"),
        credit_rating("credit_score").alias("credit_rating"),
        income_bracket("yearly_income").alias("income_bracket"),
    )


def dim_cards(history: DataFrame) -> DataFrame:
    """Current card versions with tier and security status."""
    return current_rows(history).select(
        "card_id_sk", "card_id_bk", "user_id", "card_brand", "card_type", "credit_limit",
        "has_chip", "card_on_dark_web",
        F.col("valid_from").alias("last_issued_at"),
        card_tier("credit_limit").alias("card_tier"),
        security_status("card_on_dark_web").alias("security_status"),
    )


def dim_natural_keys(dim: DataFrame, entity: str) -> DataFrame:
    """A dimension keyed only by its business id (the version key dropped)."""
    return dim.drop(f"{entity}_id_sk").withColumnRenamed(f"{entity}_id_bk", f"{entity}_id")


def join_versions(txns: DataFrame, user_history: DataFrame, card_history: DataFrame,
                  user_take: dict | None = None, card_take: dict | None = None) -> DataFrame:
    """Each transaction with the user and card versions valid at its date (NULLs when none)."""
    with_user = point_in_time_join(txns, user_history, "user_id", "user_id_bk", "transaction_date",
                                   user_take or USER_VERSION_TAKE, prefix="_u")
    return point_in_time_join(with_user, card_history, "card_id", "card_id_bk", "transaction_date",
                              card_take or CARD_VERSION_TAKE, prefix="_c")


def pair_versions(silver: DataFrame, user_history: DataFrame, card_history: DataFrame, mark=None) -> DataFrame:
    """Each pair of user and card in transactions after ``mark``, with the versions of both (``_users``, ``_cards``).

    A user pays with the same cards again and again, so there are far fewer pairs than transactions.  Versions that ended by
    the mark are left out: no later transaction can meet them.  So are the long version keys, which follow from id and start.
    """
    def versions(history: DataFrame, entity: str, take: dict) -> DataFrame:
        ended = F.lit(False) if mark is None else F.col(VALID_TO).isNotNull() & (F.col(VALID_TO) <= F.lit(mark))
        columns = {out: src for out, src in take.items() if out != f"{entity}_id_sk"}
        return versions_per_key(history.where(~ended), f"{entity}_id_bk", columns, f"{entity}_id", f"_{entity}s")

    pairs = after_high_water(silver, "transaction_date", mark).select("user_id", "card_id").distinct()
    return pairs.join(versions(user_history, "user", USER_VERSION_TAKE), "user_id", "left").join(
        versions(card_history, "card", CARD_VERSION_TAKE), "card_id", "left")


def fact_transactions(silver: DataFrame, pairs: DataFrame, mark=None, deduplicate: bool = True,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Fact rows for silver transactions dated strictly after ``mark`` (all when None).

    ``pairs`` has the versions to choose from (see ``pair_versions``).  Transactions meet those of their user and of their
    card in one join, so they are dealt out once at most.  ``keep`` names further columns of ``silver`` to pass on.

    ``deduplicate=False`` trusts the input to hold one row per transaction id
    (silver does), which saves a shuffle of the rows by id.
    """
    fresh = after_high_water(silver, "transaction_date", mark)
    if deduplicate:
        fresh = dedupe_keys(fresh, "transaction_id")
    found = pairs.withColumnsRenamed({"user_id": "_user", "card_id": "_card"})
    joined = fresh.join(found, F.col("user_id").eqNullSafe(F.col("_user")) & F.col("card_id").eqNullSafe(F.col("_card")), "left")
    versions = {"_u": version_at("_users", "transaction_date"), "_c": version_at("_cards", "transaction_date")}
    taken = {out: F.col(f"{v}.{out}") for v, take in (("_u", USER_VERSION_TAKE), ("_c", CARD_VERSION_TAKE))
             for out in take if not out.endswith("_sk")}
    keys = {f"{entity}_id_sk": F.when(F.col(v).isNotNull(), version_key(f"{entity}_id", f"{v}._from"))
            for entity, v in (("user", "_u"), ("card", "_c"))}
    return joined.withColumns(versions).withColumns({**taken, **keys}).select(
        "transaction_id", "transaction_date", "amount", "is_online", "has_error",
        "mcc_description", "merchant_city", "merchant_state",
        "user_id_sk", "user_credit_score_at_txn", "user_income_at_txn", "user_debt_at_txn",
        "card_id_sk", "card_brand", "card_type", "card_compromised_at_txn",
        is_suspicious_high_amount("amount", "user_income_at_txn").alias("is_suspicious_high_amount"), *keep,
    )


def fact_natural_keys(silver: DataFrame, user_history: DataFrame, card_history: DataFrame) -> DataFrame:
    """Fully rebuilt fact with business ids taken from the matched versions and the rating at that time."""
    txns = dedupe_keys(silver, "transaction_id")
    joined = join_versions(
        txns, user_history, card_history,
        user_take={"_u_bk": "user_id_bk", "user_credit_score_at_txn": "credit_score",
                   "user_income_at_txn": "yearly_income", "user_debt_at_txn": "total_debt"},
        card_take={"_c_bk": "card_id_bk", "card_brand": "card_brand", "card_type": "card_type",
                   "card_compromised_at_txn": "card_on_dark_web"},
    )
    return joined.select(
        "transaction_id", "transaction_date", "amount", "is_online", "has_error",
        "mcc_description", "merchant_city", "merchant_state",
        F.col("_u_bk").alias("user_id"),
        "user_credit_score_at_txn", "user_income_at_txn", "user_debt_at_txn",
        F.when(F.col("_u_bk").isNotNull(), credit_rating("user_credit_score_at_txn")).alias("user_rating_at_txn"),
        F.col("_c_bk").alias("card_id"),
        "card_brand", "card_type", "card_compromised_at_txn",
        is_suspicious_high_amount("amount", "user_income_at_txn").alias("is_suspicious_high_amount"),
    )


def trailing_days(df: DataFrame, col: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Rows strictly after midnight of ``as_of - days``; no upper bound."""
    start = dt.datetime.combine((as_of - dt.timedelta(days=days)).date(), dt.time(), tzinfo=dt.timezone.utc)
    return df.where(F.col(col) > F.lit(start))


def spend_by_credit_rating(fact: DataFrame, users: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Spend of the last ``days`` days per current credit rating (superseded versions drop out)."""
    recent = trailing_days(fact, "transaction_date", as_of, days).select("user_id_sk", "amount")
    joined = recent.join(users.select("user_id_sk", "credit_rating"), "user_id_sk", "inner")
    return joined.groupBy("credit_rating").agg(exact_sum("amount").alias("total_spend"))


def spend_by_rating_at_txn(fact_nk: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Spend of the last ``days`` days per rating the user had at transaction time."""
    recent = trailing_days(fact_nk, "transaction_date", as_of, days)
    return recent.groupBy(F.col("user_rating_at_txn").alias("credit_rating")).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("amount").alias("total_spend"),
    )
