"""Contiguous shards of near-equal byte size, from prefix sums over per-partition totals."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import stored


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and rows before each row of the partition, beside the partition's number."""
    part, size_before, rows_before = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        ends = size_before + np.cumsum(sizes)
        rows = rows_before + np.arange(len(sizes))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(ends - sizes), pa.array(rows)],
            [*batch.schema.names, "part", "bytes_before", "rows_before"])
        if len(sizes):
            size_before, rows_before = int(ends[-1]), int(rows[-1]) + 1


def byte_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): all documents in ``shards`` shards of near-equal bytes.

    ``documents`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored.  Size is
    the UTF-8 length plus 1, so a null or empty text has size 1 (and checksum 0).  Rows are
    ordered by a hash of their text, then id: copies lie side by side, and a group of copies
    larger than a shard is cut like everything else.  Shard borders are equal byte targets;
    a row goes where its middle byte falls, so no shard misses its target by more than
    one row.  ``slot`` numbers the rows of a shard from 0.  Only one total per
    partition and one row per shard reach the driver.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("place"))
    ordered = rows.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    schema = ("doc_id long, size long, text_crc32 long, place long, part int, bytes_before long, rows_before long")
    placed = stored(ordered.mapInArrow(_running_totals, schema), "ordered")

    totals = sorted(placed.groupBy("part").agg(F.sum("size"), F.count("*")).collect())
    if not totals:
        return placed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    bytes_at, rows_at = ([0, *accumulate(t[k] for t in totals)] for k in (1, 2))
    bases = placed.sparkSession.createDataFrame(
        [(t[0], bytes_at[i], rows_at[i]) for i, t in enumerate(totals)], "part int, byte_base long, row_base long")
    middle = F.col("byte_base") + F.col("bytes_before") + F.col("size") / 2
    shard = F.least(F.floor(middle * shards / bytes_at[-1]), F.lit(shards - 1)).cast("int")
    dealt = placed.join(F.broadcast(bases), "part").select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("row_base") + F.col("rows_before")).alias("row"))
    heads = dealt.groupBy("shard").agg(F.min("row").alias("head"))
    return dealt.join(F.broadcast(heads), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("head")).alias("slot"))
