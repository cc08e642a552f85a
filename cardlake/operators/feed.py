"""Views of the raw transaction feed shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.expressions import money, yes_no
from cardlake.operators.latest import latest_per_key


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction id among dated rows, from its earliest delivery, money parsed if ``txns`` has it.

    Redeliveries of an id are equal apart from ``landed_at``; the kept row
    carries the earliest ``landed_at`` and ``deliveries`` counts its rows.
    Rows are dealt out by id first: redeliveries are few, and collapsing them before that would sort all that a task has read.
    """
    others = [c for c in txns.columns if c not in ("id", "landed_at")]
    agg = txns.where(F.col("date").isNotNull()).repartition("id").groupBy("id").agg(
        F.min_by(F.struct(*others), F.col("landed_at")).alias("_row"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    rows = agg.select("id", "_row.*", "landed_at", "deliveries")
    return rows.withColumn("amount", money("amount")) if "amount" in rows.columns else rows


def fraud_labels(flags: DataFrame) -> DataFrame:
    """One label row per transaction id: ``is_fraud`` true for 'Yes', false for 'No'.

    Repeated labels of an id are identical, so any one is kept.  ``labelled``
    is always true; it marks matched rows after a left join.
    """
    return flags.dropDuplicates(["transaction_id"]).select(
        "transaction_id", yes_no("is_fraud").alias("is_fraud"), F.lit(True).alias("labelled"))


def latest_code_values(mcc_ref: DataFrame) -> DataFrame:
    """Each merchant category code (as integer) with its value in the latest dump listing it."""
    coded = mcc_ref.select(F.col("key").try_cast("int").alias("mcc_code"), "value", "dump_ts")
    return latest_per_key(coded.where(F.col("mcc_code").isNotNull()), "mcc_code", "dump_ts") \
        .select("mcc_code", "value")
