"""Join helpers: lookups against reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Left join to a lookup table; Spark broadcasts it while its size in bytes allows."""
    return facts.join(lookup, on, how)
