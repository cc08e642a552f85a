"""Prefix trie of conversations: which openings conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are cut into blocks of a fixed number
of turns, and each block gets one digest that also covers everything before it.  Grouping by these
digests finds shared stretches several turns at a time.  Single turns are compared only in blocks whose
parent has several different ones, because the conversations part somewhere inside these.

A conversation *owns* the nodes of which it is the smallest member; they are always the end of its path.
Sums over a subtree are therefore sums over its members of what they own, less what the
smallest member owns above the subtree, so no step walks the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.components import look_up, stored

ROOT, NOTHING = b"root", b""
DIGEST_BYTES = 16
IDS_PER_CHUNK = 12  # two to this power consecutive conversation ids are joined to one text at most
FLUSH_TURNS = 1 << 16

_BLOCKS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent", pa.binary()), ("block", pa.binary()),
                     ("last", pa.bool_()), ("nodes", pa.list_(pa.binary())), ("words", pa.list_(pa.int64()))])
BLOCKS = "conv_id long, depth long, parent binary, block binary, last boolean, nodes array<binary>, words array<long>"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, int] | tuple[int, None, None]]:
    """(conversation, node, words of its last turn) for each turn; (conversation, None, None) opens each one."""
    current = so_far = None
    for batch in batches:
        for conv, there, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current:
                current, so_far = conv, hashlib.sha256()
                yield conv, None, None
            if there:
                so_far.update(b"%d:%b%d:%b" % (len(role), role, len(text), text))
                yield conv, so_far.digest()[:DIGEST_BYTES], len(text.split())


def _in_blocks(size: int):
    """Turns sorted by conversation become one row per block of ``size`` turns, after one for the root."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns = [], 0
        for conv, node, words in _paths(batches):
            if node is None:
                if turns > FLUSH_TURNS:  # the row before this one is known to be its conversation's last
                    yield pa.RecordBatch.from_pylist(rows, _BLOCKS)
                    rows, turns = [], 0
                rows.append({"conv_id": conv, "depth": 0, "parent": NOTHING, "block": ROOT, "last": True,
                             "nodes": [ROOT], "words": [0]})
                continue
            before = rows[-1]
            if before["depth"] == 0 or len(before["nodes"]) == size:
                before["last"] = False
                if turns > FLUSH_TURNS:
                    yield pa.RecordBatch.from_pylist(rows, _BLOCKS)
                    rows, turns = [], 0
                rows.append({"conv_id": conv, "depth": before["depth"] + len(before["nodes"]),
                             "parent": before["block"], "last": True, "nodes": [], "words": []})
            rows[-1]["nodes"].append(node)
            rows[-1]["words"].append(words)
            rows[-1]["block"] = node
            turns += 1
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _BLOCKS)
    return run


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks of text, joined by commas; rows come sorted by node and chunk."""
    current = digest = None
    for batch in batches:
        done = []
        for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(text.encode())
        yield _digest_batch(done)
    if current is not None:
        yield _digest_batch([(current, digest.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.binary()),
                                       pa.array([d for _, d in rows], pa.string())], ["node", "ends_sha256"])


def _ends(blocks: DataFrame) -> DataFrame:
    """Per node where conversations end: digest of their ids, ascending and joined by commas.

    Ids meet in chunks of bounded size; only the digest itself reads a node's chunks one after the other.
    """
    chunks = (blocks.where("last").groupBy(F.col("block").alias("node"), F.shiftright("conv_id", IDS_PER_CHUNK).alias("chunk"))
              .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select("node", "chunk", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids")))
    return (chunks.repartition("node").sortWithinPartitions("node", "chunk")
            .mapInArrow(_list_digests, "node binary, ends_sha256 string"))


def _per_node(blocks: DataFrame, known: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Distinct blocks opened into their turns; turns are compared only where blocks of one parent differ."""
    turn = F.posexplode(F.arrays_zip("nodes", "words")).alias("place", "turn")
    rows = blocks.select("*", turn).select(
        "alone", F.col("turn.nodes").alias("node"), *known, *(value.alias(name) for name, value in sums.items()))
    names = [c for c in rows.columns if c not in ("alone", "node", *sums)]
    shared = (rows.where("not alone").groupBy("node")
              .agg(*(F.min(c).alias(c) for c in names), *(F.sum(c).alias(c) for c in sums)))
    return rows.where("alone").drop("alone").unionByName(shared)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (depth 0) included.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Null roles and texts count as empty.
    Turns are taken by number (null first), equal numbers by role and text.  ``conversations`` lists, in conv_id,
    conversations that count even without a turn.  Rows without a conv_id are left out; an empty table gives no rows.

    Returns conv_id (the smallest conversation that starts so, which with ``depth`` names the node), parent_conv_id
    (the same of the parent; null for the root), n_convs (conversations that start so), n_children, n_leaves
    (nodes without children in the subtree), saved_tokens (words that need not be processed again if every shared
    turn of the subtree is processed once) and ends_sha256 (digest of the conversations that end here).

    A conversation is read as a stream, and hot openings meet only in partial sums, so no task holds a whole
    conversation or all members of a node.
    """
    said = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(True).alias("there"), F.col("turn").cast("long"),
                        said("role"), said("text"))
    if conversations is not None:
        empty = F.lit(b"")
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long"), F.lit(False).alias("there"), F.lit(None).cast("long").alias("turn"),
            empty.alias("role"), empty.alias("text")))
    blocks = stored(rows.where("conv_id is not null").repartition("conv_id")
                    .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
                    .select("conv_id", "there", "role", "text").mapInArrow(_in_blocks(block_turns), BLOCKS), "turn-blocks")

    different = stored(blocks.groupBy("parent", "block").agg(
        F.min(F.struct("conv_id", "depth", "nodes", "words")).alias("first"), F.count("*").alias("members"))
        .select("parent", "block", "members", "first.*"), "different-blocks")
    siblings = different.groupBy("parent").agg(F.count("*").alias("n")).withColumn("alone", F.col("n") == 1)
    different = stored(look_up(different, siblings, ["parent"]), "blocks-with-siblings")

    place = F.col("place")
    above = F.when(place == 0, F.col("parent")).otherwise(F.element_at("nodes", F.greatest(place, F.lit(1))))
    nodes = _per_node(different, [F.col("conv_id"), (F.col("depth") + place).alias("depth"), above.alias("above"),
                                  F.col("turn.words").alias("words")], {"n_convs": F.col("members")})
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes-with-children")

    owned = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    by_block = (blocks.select("conv_id", "block").join(owned.where("saved > 0 or leaves > 0"), "conv_id")
                .groupBy("block").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    below = _per_node(different.join(by_block, "block"), [], {"below": F.col("saved"), "n_leaves": F.col("leaves")})

    upwards = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    result = (nodes.withColumn("higher", F.coalesce(F.sum("saved").over(upwards), F.lit(0)))
              .join(below, "node", "left").join(_ends(blocks), "node", "left")
              .select("node", "above", "conv_id", "depth", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
                      (F.coalesce("below", F.lit(0)) - F.col("higher")).alias("saved_tokens"),
                      F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
    result = stored(result, "trie")
    parents = result.where("n_children > 0").select(
        F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    root = result.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return look_up(result, parents, ["above"]).unionByName(root).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
