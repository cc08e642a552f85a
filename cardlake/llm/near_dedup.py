"""Near-duplicate documents by bottom-k sketches, inverted lists and exact Jaccard.

Every document becomes the set of its hashed word shingles; the ``SKETCH``
smallest hashes of one hash function are its sketch.

1. Documents with equal shingle sets collapse to their smallest id, so a group of
   copies of any size is one row from here on.
2. Retained values are turned into inverted lists.  Two documents whose sets have
   a Jaccard similarity of 0.8 share at least ``SHARED`` of the ``SKETCH``
   smallest values of their union (it fails for about one linked pair in a
   million), so a document needs to appear only in the lists of its rarest
   ``kept - SHARED + 1`` values, and one with fewer shared values in none.
   A passage that a third of all documents quote is therefore not a list for them.
3. Documents that meet in a list form a family.  A family is compared in blocks of
   bounded size, each pair of blocks in its own task: a union-sketch estimate drops
   unlike pairs, the Jaccard similarity of the full sets confirms the others, and
   only links that join two groups are reported.
4. The confirmed links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import connected_components, stored
from cardlake.llm.text_arrays import LOWER_ASCII, Words, lists, slices, window_hashes

SKETCH = 32
SHARED = 14
BLOCK = 128
MAX_SPLITS = 16
MAX_BLOCK = 50_000

SIGNED = np.int64


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, no words none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(words, min(size, len(words))))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column(1), LOWER_ASCII)
                n, total, parity = (np.zeros(len(words), t) for t in (np.int64, np.uint64, np.uint64))
                kept = []
                for i in range(len(words)):
                    found = shingle_set(words.hashes[words.first[i]: words.first[i + 1]], size)
                    n[i], total[i], parity[i] = len(found), found.sum(), np.bitwise_xor.reduce(found)
                    kept.append(found[:SKETCH])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n), pa.array(total.view(SIGNED)), pa.array(parity.view(SIGNED)),
                     lists(np.concatenate(kept).view(SIGNED), [len(k) for k in kept], pa.int64())],
                    ["doc_id", "n_shingles", "h1", "h2", "sketch"])
    return run


def _sets(size: int):
    """The full sorted shingle set of each text, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column(1), LOWER_ASCII)
                found = [shingle_set(words.hashes[words.first[i]: words.first[i + 1]], size).tobytes()
                         for i in range(len(words))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]],
                                                 ["id", "shingles", *batch.schema.names[2:]])
    return run


def _candidates(documents: DataFrame) -> DataFrame:
    """(a, b) between documents that meet in an inverted list of retained values; b is the list's smallest id."""
    values = documents.select("doc_id", F.size("sketch").alias("m"), F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    need = F.least(F.lit(SHARED), F.ceil(F.col("m") * 0.8)).cast("int")
    # Values that only one document retains come first in the order from rare to frequent and open no list.
    room = need * -1 + 1 + F.size("shared")
    kept = (values.join(counts, "value").groupBy("doc_id", "m")
            .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared"))
            .where(room > 0).select("doc_id", F.explode(F.slice("shared", F.lit(1), room)).alias("entry"))
            .select("doc_id", F.col("entry.value").alias("value")))
    kept = stored(kept, "inverted-lists")
    heads = kept.groupBy("value").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return kept.join(heads, "value").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _block_keys(doc: Column, family: Column, members: Column) -> Column:
    """The pairs of blocks of its family that a document belongs to."""
    splits = F.least(F.ceil(members / BLOCK), F.greatest(F.lit(MAX_SPLITS), F.ceil(members / MAX_BLOCK))).cast("int")
    own = F.pmod(F.xxhash64(doc), splits).cast("int")
    return F.transform(F.sequence(F.lit(0), splits - 1),
                       lambda other: F.struct(family.alias("family"), F.least(own, other).alias("i"),
                                              F.greatest(own, other).alias("j")))


class _Family:
    """Shingle sets of one group of documents as one array of small integers."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)))
        self.codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        self.flags = np.zeros(int(self.codes.max()) + 1, bool)
        short = np.minimum(self.sizes, SKETCH)
        at = np.arange(SKETCH)[None, :]
        self.sketch = np.where(at < short[:, None], self.codes[np.minimum(self.offsets[:-1, None] + at,
                                                                         len(self.codes) - 1)], -1)

    def estimate(self, one: int, others: np.ndarray) -> np.ndarray:
        """Values shared by both sets among the smallest SKETCH of their union (codes keep the hash order)."""
        own = self.sketch[one][self.sketch[one] >= 0]
        theirs = self.sketch[others]
        place = np.searchsorted(own, theirs)
        same = (theirs >= 0) & (own[np.minimum(place, len(own) - 1)] == theirs)
        # rank of a shared value in the union: values before it in either sketch, counted once
        rank = place + np.arange(theirs.shape[1])[None, :] - (np.cumsum(same, axis=1) - same)
        return (same & (rank < SKETCH)).sum(axis=1)

    def similar(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` whose full set reaches the similarity with that of ``one``."""
        a, b = self.sizes[one], self.sizes[others]
        others = others[100 * np.minimum(a, b) >= percent * np.maximum(a, b)]
        if len(others):
            need = np.minimum(SHARED, np.ceil(np.minimum(a, self.sizes[others]) * percent / 100))
            others = others[self.estimate(one, others) >= need]
        if not len(others):
            return others
        mine = self.codes[self.offsets[one]: self.offsets[one + 1]]
        self.flags[mine] = True
        both = np.array([np.count_nonzero(self.flags[self.codes[self.offsets[k]: self.offsets[k + 1]]])
                         for k in others])
        self.flags[mine] = False
        return others[100 * both >= percent * (a + self.sizes[others] - both)]


def _links(percent: int):
    """Links that join the documents of one group into components, each link between similar sets."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = table.column("shingles").combine_chunks()
        family = _Family([np.frombuffer(texts[int(i)].as_buffer(), np.uint64) for i in order])
        ids, rest, a, b = ids[order], np.arange(len(order)), [], []
        while len(rest):
            group, rest = [rest[0]], rest[1:]
            while group and len(rest):
                one = group.pop()
                found = family.similar(one, rest, percent)
                a.extend([ids[one]] * len(found))
                b.extend(ids[found])
                group.extend(found)
                rest = np.setdiff1d(rest, found, assume_unique=True)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``documents`` needs ``doc_id`` (unique long) and ``text``; other columns are
    ignored.  Words split at ASCII white space and A-Z count as a-z.  Documents whose
    sets of ``shingle_words``-word runs have a Jaccard similarity of at least
    ``percent`` / 100 (80 or more) are linked; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks that document.  A text shorter than
    one run is a single shingle.  Null and empty texts have no shingles and no links.
    """
    if percent < 80:
        raise ValueError("sketches of this size find links of 80 percent or more")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(texts.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, h1 long, h2 long, sketch array<long>"), "sketches")
    key = ["h1", "h2", "n_shingles"]
    first = sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    members = (sketches.join(first, key, "left")
               .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"), "sketch"))
    distinct = members.where("n_shingles > 0 and doc_id = first_id")

    families = stored(connected_components(_candidates(distinct)), "families")
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    blocks = families.join(sizes, "component").select(
        F.col("id").alias("doc_id"), _block_keys(F.col("id"), F.col("component"), F.col("members")).alias("keys"))
    sets = (texts.join(blocks.hint("merge"), "doc_id").mapInArrow(
        _sets(shingle_words), "id long, shingles binary, keys array<struct<family:long,i:int,j:int>>"))
    links = (sets.select("id", "shingles", F.explode("keys").alias("key")).groupBy("key")
             .applyInArrow(_links(percent), "a long, b long"))
    found = connected_components(links).withColumnRenamed("id", "first_id")
    return (members.drop("sketch").join(found, "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
