"""Working tables, joins with hot keys, and connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to its own new folder under the shared working folder and read it back.

    Cuts the lineage: a lost executor costs a read of the stored files, not a rerun.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cardlake/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``, matched on ``key``; rows without a match go.

    ``table`` has one row per key and a column ``n``, the number of ``rows`` with that key.  Keys that hold
    over a thousandth of all rows, fewer than a thousand, are broadcast, so their rows stay where they
    are; all others are shuffled.  Both inputs are read more than once and should be stored ones.
    """
    limit = rows.count() / 1000
    frequent = F.broadcast(table.where(F.col("n") > limit))
    others = rows.join(frequent.select(*key), key, "left_anti").join(table.where(F.col("n") <= limit), key)
    return rows.join(frequent, key).unionByName(others).drop("n")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a long, b long); component is its smallest id.

    Alternates two linear steps until nothing changes: every node's larger
    neighbours move to its smallest neighbour, then its smaller ones do.  Each step
    is one aggregate and one join, so a node with very many neighbours is never
    gathered in one place.  Loops (a = b) and repeated edges are allowed.
    """
    both_ways = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(both_ways.distinct(), "links")
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        links = stored(small, "links")
        after = _state(links)
        if after == before:
            roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
        before = after


def _state(links: DataFrame) -> tuple:
    """Row count and checksum of a set of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
