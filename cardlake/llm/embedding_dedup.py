"""Near-duplicate embeddings: an exact similarity join within each label.

Unit vectors with a cosine of c are the square root of 2 (1 - c) apart.  A random rotation spreads that distance
evenly, then the vectors are split into blocks of coordinates.  If a pair is close enough as a whole, it is so in
at least one block, where the allowed squared distance is the block's share of the whole.  So each block is joined by
range, and the pairs found are checked on whole vectors in double precision.

For the range join, vectors are sorted by the first coordinate of a block and cut into ranges of a bounded number
of rows.  A vector visits the earlier ranges that it can reach.  Pairs never leave a task: it sends each
vector's number of links and a spanning forest of what is linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.components import connected_components, look_up, stored

SLACK = 1e-9  # above the rounding of distances between unit vectors
TILE = 1024
FORESTS = 1 << 20


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class Blocks:
    """How vectors of one length are split, and the squared distance allowed in each block."""

    def __init__(self, size: int, blocks: int, cosine: float):
        self.cuts = np.unique(np.linspace(0, size, min(blocks, size) + 1).astype(int))
        self.budgets = 2 * (1 - cosine) * np.diff(self.cuts) / size + SLACK

    def columns(self, block: int) -> slice:
        return slice(self.cuts[block], self.cuts[block + 1])


class Vectors(NamedTuple):
    """Vectors sorted by the coordinate they are joined on."""
    ids: np.ndarray
    copies: np.ndarray
    unit: np.ndarray
    turned: np.ndarray
    at: np.ndarray

    def part(self, rows) -> "Vectors":
        return Vectors(*(values[rows] for values in self))


def _units(column: pa.Array, size: int) -> np.ndarray:
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _places(blocks: int, cosine: float):
    """Adds to every vector its first rotated coordinate of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                cuts = Blocks(size, blocks, cosine).cuts[:-1]
                places = (_units(rows.column("embedding"), size) @ _rotation(size))[:, cuts]
                offsets = pa.array(np.arange(len(places) + 1) * len(cuts), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(offsets, pa.array(places.ravel()))],
                    [*rows.schema.names, "places"])
    return run


def _classes(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links, the first row of its connected component."""
    rows, none = np.arange(len(linked)), len(linked)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0)
        lower = np.minimum(rows, np.where(linked, columns, none).min(axis=1))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id that occurs in the edges (a, b) but the smallest of its component, with that smallest id."""
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = np.split(ends, 2)
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
        if (root == before).all():
            away = root != np.arange(len(ids))
            return ids[away], ids[root[away]]


class Links:
    """Links found in one range: how many each vector has, and which vectors they connect."""

    def __init__(self, split: Blocks, block: int, cosine: float):
        self.split, self.block, self.cosine = split, block, cosine
        self.reach = math.sqrt(split.budgets[block])
        self.counts: list[tuple[np.ndarray, np.ndarray]] = []
        self.edges: list[tuple[np.ndarray, np.ndarray]] = []

    def _near(self, p: Vectors, q: Vectors, block: int) -> np.ndarray:
        """Which pairs are within the allowed distance in a block."""
        a, b = (side.turned[:, self.split.columns(block)] for side in (p, q))
        apart = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
        return apart <= self.split.budgets[block]

    def compare(self, p: Vectors, q: Vectors, first: int | None = None) -> None:
        """Find the links between ``p`` and ``q``; with ``first``, row i of p only meets q from i + first + 1 on."""
        near = self._near(p, q, self.block)
        if first is not None:
            near &= np.arange(len(q.ids)) > np.arange(len(p.ids))[:, None] + first
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            return
        p, q, near = p.part(rows), q.part(columns), near[np.ix_(rows, columns)]
        near &= p.unit @ q.unit.T >= self.cosine
        for earlier in range(self.block):  # a pair counts in the first block that finds it
            near &= ~self._near(p, q, earlier)
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(rows):
            return
        p, q, near = p.part(rows), q.part(columns), near[np.ix_(rows, columns)]
        ones = near.astype(np.float64)
        self.counts += [(p.ids, ones @ q.copies), (q.ids, p.copies @ ones)]
        up, down = _classes(near)
        self.edges += [(p.ids, p.ids[up]), (q.ids, p.ids[down])]
        if sum(len(a) for a, _ in self.edges) > FORESTS:
            self.edges = [_forest(*map(np.concatenate, zip(*self.edges)))]

    def within(self, homes: Vectors) -> None:
        for start in range(0, len(homes.ids), TILE):
            tile = homes.part(slice(start, start + TILE))
            end = np.searchsorted(homes.at, tile.at[-1] + self.reach, side="right")
            for other in range(start, end, 8 * TILE):
                self.compare(tile, homes.part(slice(other, min(end, other + 8 * TILE))), start - other)

    def between(self, visitors: Vectors, homes: Vectors) -> None:
        for start in range(0, len(visitors.ids), TILE):
            tile = visitors.part(slice(start, start + TILE))
            low, high = np.searchsorted(homes.at, [tile.at[0] - self.reach, tile.at[-1] + self.reach])
            for other in range(low, high, 8 * TILE):
                self.compare(tile, homes.part(slice(other, min(high, other + 8 * TILE))))

    def batch(self) -> pa.RecordBatch:
        """(a, b, links): links of vector a where b is null, else an edge of the forest."""
        ids, links = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*self.counts) if self.counts else ((), ())))
        some, of = np.unique(ids, return_inverse=True)
        a, b = _forest(*map(np.concatenate, zip(*self.edges))) if self.edges else (some[:0], some[:0])
        self.counts, self.edges = [], []
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((some, a))), pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(b)]),
             pa.array(np.concatenate((np.bincount(of, links, len(some)).astype(np.int64), np.zeros(len(a), np.int64))))],
            ["a", "b", "links"])


def _linked(blocks: int, cosine: float):
    """Links within each range and between a range and its visitors, from rows sorted by range, homes first."""
    def vectors(batch: pa.RecordBatch, size: int) -> Vectors:
        unit = _units(batch.column("embedding"), size)
        return Vectors(*(batch.column(c).to_numpy() for c in ("vec_id", "copies")), unit, unit @ _rotation(size),
                       batch.column("at").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, homes, links, size = None, [], None, None, 0
        for batch in batches:
            names = batch.column("range")
            news = np.flatnonzero(np.asarray(pc.not_equal(names[1:], names[:-1]))) + 1 if batch.num_rows > 1 else []
            edges = [0, *news, batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                rows = batch.slice(start, end - start)
                if not rows.num_rows:
                    continue
                name = rows.column("range")[0].as_py()
                if name != current:
                    if waiting:
                        links.within(_joined(waiting))
                    if links is not None:
                        yield links.batch()
                    current, waiting, homes, size = name, [], None, rows.column("size")[0].as_py()
                    links = Links(Blocks(size, blocks, cosine), rows.column("block")[0].as_py(), cosine)
                visits = rows.column("visits").to_numpy(zero_copy_only=False)
                at_home = int(np.searchsorted(visits, True))
                if at_home:
                    waiting.append(vectors(rows.slice(0, at_home), size))
                if at_home < rows.num_rows:
                    if homes is None:
                        homes, waiting = _joined(waiting), []
                        links.within(homes)
                    links.between(vectors(rows.slice(at_home), size), homes)
                    yield links.batch()
        if waiting:
            links.within(_joined(waiting))
        if links is not None:
            yield links.batch()
    return run


def _joined(parts: list[Vectors]) -> Vectors:
    return Vectors(*map(np.concatenate, zip(*parts)))


def near_vectors(vectors: DataFrame, cosine: float = 0.98, blocks: int = 4, range_rows: int = 32768) -> DataFrame:
    """Each vector with its links to others of the same label whose cosine is at least ``cosine``.

    ``vectors`` needs vec_id, label and embedding; other columns are ignored.  Returns vec_id, n_links (vectors linked
    directly), component_id (the smallest vec_id that links lead to, itself included) and kept (vec_id =
    component_id).  A vector without a label, or that is null, empty or zero, or has null or non-finite components,
    links with nothing, and neither do vectors of different lengths.  Equal vectors of a label are joined once and counted in full;
    rows that repeat a vec_id count one by one.  An empty table gives no rows.

    ``range_rows`` (rounded down to a power of two) bounds the vectors that a task holds.
    """
    spark = vectors.sparkSession
    usable = ("label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) "
              "and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding",
                          F.coalesce(F.expr(usable), F.lit(False)).alias("usable"))
    good = rows.where("usable").drop("usable")
    different = stored(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")),
                       "different-vectors")

    single = different.select(F.col("first").alias("vec_id"), F.col("n").alias("copies"), "label",
                              F.size("embedding").alias("size"), "embedding")
    placed = single.mapInArrow(_places(blocks, cosine), T.StructType([*single.schema, T.StructField("places", T.ArrayType(T.DoubleType()))]))
    order = ["label", "size", "block", "at"]
    run = F.shiftright(F.monotonically_increasing_id(), int(math.log2(range_rows)))
    homes = stored(placed.select("*", F.posexplode("places").alias("block", "at")).drop("places")
                   .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("run", run)
                   .withColumn("range", F.concat_ws("/", "size", "block", "run", "label")), "vector-ranges")

    allowed = F.lit(2 * (1 - cosine)) / F.least(F.lit(blocks), "size") * (1 + F.lit(blocks) / F.col("size")) + SLACK
    limits = homes.groupBy("label", "size", "block", "run", "range").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    later = limits.select("label", "size", "block", "range", F.col("run").alias("later"), F.col("low").alias("from"))
    reached = (limits.withColumnRenamed("range", "earlier").join(later, ["label", "size", "block"])
               .where((F.col("run") < F.col("later")) & (F.col("from") - F.sqrt(allowed) <= F.col("high")))
               .select("range", "earlier", "high"))
    visitors = (homes.join(reached, "range").where(F.col("at") - F.sqrt(allowed) <= F.col("high"))
                .withColumn("range", F.col("earlier")))
    columns = ["range", "size", "block", "visits", "at", "vec_id", "copies", "embedding"]
    found = stored(homes.withColumn("visits", F.lit(False)).select(columns)
                   .unionByName(visitors.withColumn("visits", F.lit(True)).select(columns))
                   .repartition("range").sortWithinPartitions("range", "visits", "at")
                   .mapInArrow(_linked(blocks, cosine), "a long, b long, links long"), "vector-links")

    links = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("id", "first")
    by_class = stored(different.join(links, "first", "left").join(classes, "first", "left").select(
        "label", "embedding", "n", F.col("first").alias("vec_id"), F.coalesce("component", "first").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector-classes")
    result = ["vec_id", "n_links", "component_id"]
    copies = look_up(good, by_class.where("n > 1").drop("vec_id"), ["label", "embedding"])
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (by_class.where("n = 1").select(result).unionByName(copies.select(result)).unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
