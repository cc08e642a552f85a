"""Data-quality checks; each returns a DataFrame of findings so it can be stored or compared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


FAR_FUTURE = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


class DataQualityError(RuntimeError):
    """Raised when a check that must hold returns findings."""


def enforce_empty(findings: DataFrame, check: str) -> DataFrame:
    """Fail the run when a check returns any row; otherwise hand the (empty) findings back."""
    if findings.limit(1).count() > 0:
        sample = findings.limit(5).collect()
        raise DataQualityError(f"{check} failed, e.g. {sample}")
    return findings


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_balance(source: DataFrame, fact: DataFrame, amount: str = "amount") -> DataFrame:
    """One row reconciling row counts and exact amount totals of a source and a fact.

    Both sides are tagged and unioned, then reduced by a single global aggregate
    with conditional sums, so the check is one scan of each side and no join.
    """
    dec = "decimal(38,2)"
    both = source.select(F.lit(True).alias("_src"), F.col(amount).cast("decimal(18,2)").alias("_a")).unionByName(
        fact.select(F.lit(False).alias("_src"), F.col(amount).cast("decimal(18,2)").alias("_a")))
    agg = both.agg(
        F.count_if(F.col("_src")).alias("source_rows"),
        F.sum(F.when(F.col("_src"), F.col("_a"))).cast(dec).alias("_st"),
        F.count_if(~F.col("_src")).alias("fact_rows"),
        F.sum(F.when(~F.col("_src"), F.col("_a"))).cast(dec).alias("_ft"),
    )
    diff = F.coalesce(F.col("_st"), F.lit(0).cast(dec)) - F.coalesce(F.col("_ft"), F.lit(0).cast(dec))
    return agg.select(
        "source_rows", F.col("_st").cast("double").alias("source_total"),
        "fact_rows", F.col("_ft").cast("double").alias("fact_total"),
        diff.cast("double").alias("difference"),
        ((diff == 0) & (F.col("source_rows") == F.col("fact_rows"))).alias("balanced"),
    )


def check_references(fact: DataFrame, user_sk: str = "user_id_sk", card_sk: str = "card_id_sk") -> DataFrame:
    """Fact rows that found no user version or no card version at their time."""
    u, c = F.col(user_sk).isNull(), F.col(card_sk).isNull()
    out = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(u).alias("missing_user"),
        F.count_if(c).alias("missing_card"),
        F.count_if(u & c).alias("missing_both"),
    )
    return out.select("*", ((F.col("missing_user") == 0) & (F.col("missing_card") == 0)).alias("complete"))


def check_freshness(df: DataFrame, col: str, as_of: dt.datetime, sla_hours: int = 24) -> DataFrame:
    """Whether the newest row lies within ``sla_hours`` of ``as_of`` (false when empty)."""
    limit = as_of - dt.timedelta(hours=sla_hours)
    out = df.agg(F.max(col).alias("newest"))
    return out.select(
        "newest",
        F.lit(as_of).cast("timestamp").alias("as_of"),
        F.lit(sla_hours).cast("int").alias("sla_hours"),
        F.coalesce(F.col("newest") >= F.lit(limit), F.lit(False)).alias("fresh"),
    )


def check_history_intervals(history: DataFrame, key: str, entity: str) -> DataFrame:
    """Problems of a type-2 history: several open versions, overlaps, empty intervals, bad flags."""
    end = F.coalesce(F.col("valid_to"), F.lit(FAR_FUTURE))
    w = Window.partitionBy(key).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    marked = history.select(
        F.col(key).alias("key"), "valid_from", "valid_to", "is_current",
        F.max(end).over(w).alias("_prev_end"),
    )
    problems = marked.select(
        "key",
        F.filter(F.array(
            F.when(F.col("_prev_end") > F.col("valid_from"), F.lit("overlap")),
            F.when(F.col("valid_to") <= F.col("valid_from"), F.lit("empty_interval")),
            F.when(~F.col("is_current").eqNullSafe(F.col("valid_to").isNull()), F.lit("flag_mismatch")),
        ), lambda p: p.isNotNull()).alias("problems"),
    ).select("key", F.explode("problems").alias("problem"))
    several = (history.where(F.col("valid_to").isNull()).groupBy(F.col(key).alias("key"))
               .count().where(F.col("count") > 1).select("key", F.lit("several_open").alias("problem")))
    return (problems.unionByName(several).distinct()
            .select(F.lit(entity).alias("entity"), F.col("key").cast("bigint").alias("key"), "problem"))
