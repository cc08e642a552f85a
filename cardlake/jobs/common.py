"""Stored tables several jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.feed import distinct_transactions
from cardlake.plans.store import derived_table
from cardlake.sources.tables import read_source


def stored_distinct_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct transactions of the feed (dated rows, one per id, money parsed), stored once.

    Collapsing redeliveries shuffles the whole feed by id; storing the result lets every
    report read it with column pruning instead of repeating that shuffle.  Files hold
    ranges of dates, so their number follows the size and a date filter skips most.
    """
    def build() -> DataFrame:
        rows = distinct_transactions(read_source(spark, source_dir, "card_txns"))
        return rows.repartitionByRange("date").sortWithinPartitions("date")

    return derived_table(spark, source_dir, "distinct_transactions", build)
