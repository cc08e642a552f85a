"""Packing of documents into training sequences of one length, by conflict-constrained best fit.

Pieces of documents are dealt at random to groups of bounded size, so a source or a
group of copies that makes up a third of the corpus is spread over all of them.  In each group the
longest piece goes first, into the fullest bin that can take it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PIECES = 2048


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Bin of each piece.

    Bins stand in order of the room they have left and carry one bitmap of sources and one of duplicate
    clusters.  From the tightest bin upwards the search goes on to the first one that holds neither the piece's
    source nor its cluster; if there is none, a new bin opens.  Null sources and clusters conflict with nothing.
    """
    bits: dict = {}
    bit = lambda kind, value: 0 if value is None else 1 << bits.setdefault((kind, value), len(bits))
    bins: list[tuple[int, int]] = []
    seen_sources: list[int] = []
    seen_clusters: list[int] = []
    place = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source, cluster = bit("source", sources[k]), bit("cluster", clusters[k])
        for at in range(bisect_left(bins, (sizes[k], -1)), len(bins)):
            number = bins[at][1]
            if not (seen_sources[number] & source or seen_clusters[number] & cluster):
                room, number = bins.pop(at)
                break
        else:
            room, number = capacity, len(seen_sources)
            seen_sources.append(0)
            seen_clusters.append(0)
        insort(bins, (room - sizes[k], number))
        seen_sources[number] |= source
        seen_clusters[number] |= cluster
        place[k] = number
    return place


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins = best_fit(*(table.column(c).to_pylist() for c in ("size", "source", "cluster")), capacity)
        return table.select(["doc_id", "piece", "offset", "size", "lot"]).append_column("bin", pa.array(bins, pa.int32()))
    return run


def pack_documents(documents: DataFrame, capacity: int = 32_768, cluster: str | None = None) -> DataFrame:
    """(doc_id, piece, offset, size, sequence): where each piece of each document goes.

    ``documents`` needs ``doc_id`` (unique long), ``text`` and ``source``; other columns are ignored.  Sizes are UTF-8
    bytes plus one for a separator after each piece.  A text longer than a sequence is cut into pieces
    of ``capacity`` bytes; ``offset`` is where a piece starts.  No sequence holds more than ``capacity``, two pieces of one
    source, or two of one duplicate cluster.  Clusters are equal texts, or the values of the column ``cluster``, such as the
    groups that a near-duplicate search finds.  A null or empty text is one piece of size 1 and in no cluster of equal texts.
    """
    room = capacity - 1
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    parts = F.greatest(F.lit(1), F.ceil(length / room)).cast("int")
    pieces = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), length.alias("length"),
        (F.col(cluster) if cluster else F.when(length > 0, F.xxhash64("text"))).alias("cluster"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("piece"))
    lots = max(1, -(-(documents.agg(F.sum(parts)).first()[0] or 0) // GROUP_PIECES))
    sized = pieces.select(
        "doc_id", "piece", (F.col("piece").cast("long") * room).alias("offset"), "source", "cluster",
        (F.least(F.lit(room), F.col("length") - F.col("piece") * room) + 1).cast("int").alias("size"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)).cast("int").alias("lot"))
    packed = sized.groupBy("lot").applyInArrow(
        _pack(capacity), "doc_id long, piece int, offset long, size int, lot int, bin int")
    return packed.select("doc_id", "piece", "offset", "size",
                         (F.col("lot").cast("long") * (1 << 20) + F.col("bin")).alias("sequence"))
