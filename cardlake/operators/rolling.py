"""Trailing-window aggregates per key that stay bounded under a hot key.

A plain ``Window.partitionBy(key).orderBy(ts).rangeBetween(-w, 0)`` puts every
row of a key into one task; a key holding a third of the feed would then be
one task.  Here time is cut into buckets of the window's width and each row is
also copied into the following bucket as context.  A window over
``(key, bucket)`` then sees every row it needs (the trailing window of a row in
bucket b reaches back into b - 1 at most), so a partition holds at most two
buckets of one key's rows, and the shuffle is spread over ``keys x buckets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def trailing_window_aggregates(df: DataFrame, key: str, ts_col: str, days: int,
                               values: dict[str, Column], keep: Sequence[str],
                               row_id: str) -> DataFrame:
    """For each row: sums of ``values`` over rows of the same ``key`` with ts in (ts - days, ts].

    ``values`` maps output name to an exact number (decimal or integer); NULLs are skipped, and a sum of
    NULLs only is NULL.  ``keep`` lists the input columns to carry through.  ``row_id`` is a unique row
    column; rows with a NULL key form their own one-row groups through it (NULL matches no
    other key).  Rows with a NULL timestamp get NULL sums.  Every value is added at its time and
    taken off ``days`` later, so a running sum gives the window: the cost is
    linear in the rows of a key.
    """
    width = days * MICROS_PER_DAY
    base = df.select(*keep, *(v.alias(f"_v_{name}") for name, v in values.items()),
                     F.struct(F.col(key).alias("k"), F.when(F.col(key).isNull(), F.col(row_id)).alias("r")).alias("_k"),
                     F.unix_micros(F.col(ts_col)).alias("_t"))
    base = base.withColumn("_bucket", F.floor(F.col("_t") / F.lit(width)))
    own = base.withColumn("_own", F.lit(True)).withColumn("_sign", F.lit(1))
    before = (base.where(F.col("_t").isNotNull() & F.col("_k.k").isNotNull())
              .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False)))
    events = own.unionByName(before.withColumn("_sign", F.lit(1))).unionByName(
        before.withColumn("_t", F.col("_t") + width).withColumn("_sign", F.lit(-1)))
    w = Window.partitionBy("_k", "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def running(name: str) -> Column:
        value = F.col(f"_v_{name}")
        known = F.sum(F.when(value.isNotNull(), F.col("_sign"))).over(w)
        total = F.sum(F.when(F.col("_sign") > 0, value).otherwise(-value)).over(w)
        return F.when((known > 0) & F.col("_t").isNotNull(), total).alias(name)

    return events.select(*keep, "_own", *(running(name) for name in values)).where("_own").drop("_own")
