"""Structured Streaming versions of the incremental loads.

Every stream reads arriving Parquet files (one file set per delivered batch or
dump) and applies them in a ``foreachBatch`` sink that writes one folder per
micro-batch id (``BatchTable``), so progress lives in the stream checkpoint and
a replayed batch overwrites its own output.  ``trigger(availableNow=True)``
processes whatever has arrived and stops; running again picks up only newly
arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.functions.expressions import exact_sum
from cardlake.functions.rules import has_error, is_online, is_suspicious_high_amount
from cardlake.operators.feed import distinct_transactions
from cardlake.operators.history import point_in_time_join
from cardlake.operators.joins import lookup_join
from cardlake.sources.tables import source_schema
from cardlake.streaming.batches import BatchTable

STREAM_FACT_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "is_online", "has_error", "mcc_description",
    "user_id_sk", "user_credit_score_at_txn", "user_income_at_txn", "card_id_sk",
    "card_compromised_at_txn", "is_suspicious_high_amount",
)


def read_arrivals(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """A stream over Parquet files arriving in ``folder``.

    All files present form one micro-batch, so a delivery of many files that is complete
    when the stream runs is seen whole.
    """
    return spark.readStream.schema(schema).parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every arrived file through ``handler(batch_df, batch_id)`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- transactions to facts

MONTH_COL = "txn_month"


def _month(c: str):
    return F.trunc(F.to_date(F.col(c)), "month")


def new_distinct_transactions(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Distinct dated transactions of a micro-batch whose id no earlier batch wrote.

    ``seen`` holds ``transaction_id`` and ``txn_month`` and is stored partitioned by month.
    A redelivery carries its original date, so only the months present in the batch
    can hold its id: the anti join reads just those month folders (a handful of values,
    collected once per batch), not every id ever written.
    """
    rows = distinct_transactions(batch)
    if seen is not None:
        months = [r[0] for r in batch.where("date is not null").select(_month("date")).distinct().collect()]
        recent = seen.where(F.col(MONTH_COL).isin(months)).select(F.col("transaction_id").alias("id"))
        rows = rows.join(recent, "id", "left_anti")
    return rows


def fact_inputs(batch: DataFrame) -> DataFrame:
    """What facts need of a micro-batch, texts already turned into flags; a batch is read whole, so nothing else drops the rest."""
    return batch.select("id", "date", "client_id", "card_id", "amount", "mcc", "landed_at",
                        is_online("merchant_city").alias("is_online"), has_error("errors").alias("has_error"))


def facts_for(rows: DataFrame, codes: DataFrame, user_history: DataFrame, card_history: DataFrame) -> DataFrame:
    """Fact rows of distinct transactions (columns of ``fact_inputs``): category and the versions valid at their date.

    Descriptions come last, so that they are not shuffled with the rows by user and by card.
    """
    txns = rows.select(
        F.col("id").alias("transaction_id"), F.col("date").alias("transaction_date"),
        F.col("client_id").alias("user_id"), "card_id", "amount", "mcc", "is_online", "has_error")
    u = point_in_time_join(txns, user_history, "user_id", "user_id_bk", "transaction_date",
                           {"user_id_sk": "user_id_sk", "user_credit_score_at_txn": "credit_score",
                            "user_income_at_txn": "yearly_income"}, prefix="_u")
    c = point_in_time_join(u, card_history, "card_id", "card_id_bk", "transaction_date",
                           {"card_id_sk": "card_id_sk", "card_compromised_at_txn": "card_on_dark_web"},
                           prefix="_c")
    return lookup_join(c, codes, "mcc").select(
        *STREAM_FACT_COLUMNS[:-1],
        is_suspicious_high_amount("amount", "user_income_at_txn").alias("is_suspicious_high_amount"))


def stream_facts(spark: SparkSession, arrivals: str, codes: DataFrame, user_history: DataFrame,
                 card_history: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Turn newly arrived transaction files into fact rows; returns the fact table so far.

    ``codes`` holds ``mcc, mcc_description``; the histories are static tables.
    A transaction id already written by an earlier batch is skipped, so a
    redelivery adds nothing and late rows are taken whenever they arrive.
    """
    facts = BatchTable(spark, out_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_distinct_transactions(fact_inputs(batch), facts.before(batch_id))
        out = facts_for(fresh, codes, user_history, card_history).withColumn(MONTH_COL, _month("transaction_date"))
        facts.write(out, batch_id, partition_by=MONTH_COL)

    run_available(read_arrivals(spark, arrivals, source_schema("card_txns")), handle, checkpoint)
    out = facts.read()
    if out is None:
        return spark.createDataFrame([], facts_schema(spark, codes, user_history, card_history))
    return out.select(*STREAM_FACT_COLUMNS)


def facts_schema(spark, codes, user_history, card_history):
    empty = spark.createDataFrame([], source_schema("card_txns"))
    return facts_for(distinct_transactions(fact_inputs(empty)), codes, user_history, card_history).schema


# ---- daily merchant spend

def stream_daily_spend(spark: SparkSession, arrivals: str, out_path: str, checkpoint: str) -> DataFrame:
    """Daily spend per merchant over arrived transactions, each transaction counted once.

    Each batch writes the ids it counted and its partial (merchant, day)
    aggregates; the result adds the partials up.
    """
    ids = BatchTable(spark, f"{out_path}/ids")
    partials = BatchTable(spark, f"{out_path}/partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = ids.before(batch_id)
        fresh = new_distinct_transactions(batch.select("id", "date", "merchant_id", "amount", "landed_at"), seen)
        # Kept for the length of the batch, since both tables below are written from it.
        fresh = fresh.select(F.col("id").alias("transaction_id"), "merchant_id", "date", "amount").persist()
        ids.write(fresh.select("transaction_id", _month("date").alias(MONTH_COL)), batch_id, partition_by=MONTH_COL)
        partials.write(fresh.groupBy("merchant_id", F.to_date("date").alias("day")).agg(
            F.count(F.lit(1)).alias("txns"),
            F.sum(F.col("amount").cast("decimal(18,2)")).alias("spend"),
            F.count_if(F.col("amount") < 0).alias("refunds")), batch_id)
        fresh.unpersist()

    run_available(read_arrivals(spark, arrivals, source_schema("card_txns")), handle, checkpoint)
    parts = partials.read()
    if parts is None:
        parts = spark.createDataFrame(
            [], "merchant_id long, day date, txns long, spend decimal(28,2), refunds long")
    return parts.groupBy("merchant_id", "day").agg(
        F.sum("txns").cast("bigint").alias("txns"),
        F.sum("spend").cast("double").alias("spend"),
        F.sum("refunds").cast("bigint").alias("refunds"))


def daily_spend_exact(txns: DataFrame) -> DataFrame:
    """Batch form of the daily merchant spend (for comparison with the stream)."""
    rows = distinct_transactions(txns)
    return rows.groupBy("merchant_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"), exact_sum("amount").alias("spend"),
        F.count_if(F.col("amount") < 0).alias("refunds"))
