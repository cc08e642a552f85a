"""Removal of passages that repeat earlier text, by sharded full-text indexes.

A passage is a repeat when a window of ``window`` words also starts earlier: in a
document of a smaller id, or earlier in the same one.  Searching every document
against an index of every other shard would cost the square of the corpus, so the
text is dealt to shards by content:

1. Word-for-word copies of a document follow their first copy.
2. Each window has an anchor: the smallest hash among its runs of ``ANCHOR`` words.
   Equal windows have equal anchors, and neighbouring windows mostly share one.
   Windows whose anchor occurs in one place only are unique and go no further.
3. The other windows travel as segments (neighbours with one anchor) to the shard of
   their anchor.  Equal segments merge on the way, so a passage quoted by a third of
   all documents arrives once, and one that a document repeats is one row with many places.  Very frequent anchors are dealt window by window, so
   that their many different surroundings spread out too.
4. Each shard indexes its segments and searches every window backwards in the index;
   a window that occurs earlier marks its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.llm.components import look_up, stored
from cardlake.llm.fm_index import FmIndex
from cardlake.llm.text_arrays import Words, by_row, digests, lists, ragged, run_hashes, slices, window_hashes

ANCHOR = 8
SHARD_WORDS = 1 << 16
FREQUENT = 4000


def anchored_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, windows, anchor hash) of each run of neighbouring windows with one anchor."""
    none = np.zeros(0, np.int64)
    if len(words.hashes) < window:
        return none, none, none, none.view(np.uint64)
    runs = window_hashes(words.hashes, ANCHOR)
    row = np.repeat(np.arange(len(words)), words.counts())[: len(words.hashes) - window + 1]
    start = np.arange(len(row))
    inside = start + window <= words.first[row + 1]
    width = window - ANCHOR + 1
    best, place = runs[: len(row)].copy(), start.copy()
    for k in range(1, width):
        other = runs[k: k + len(row)]
        lower = other < best
        best[lower] = other[lower]
        place[lower] = start[lower] + k
    row, start, best, place = row[inside], start[inside], best[inside], place[inside]
    if not len(row):
        return none, none, none, none.view(np.uint64)
    fresh = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (row[1:] != row[:-1]))))
    return row[fresh], start[fresh], np.diff(np.append(fresh, len(row))), best[fresh]


def _profiles(window: int):
    """Per text: word count, digest of the word sequence, distinct anchors, whether one recurs inside."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column(1))
                row, _, _, anchor = anchored_runs(words, window)
                distinct, shared = by_row(row, anchor)
                recurs = np.bincount(row[shared], minlength=len(words)) > 0
                row, anchor = row[distinct], anchor[distinct]
                counts, first = words.counts(), words.first[:-1]
                halves = digests(words.hashes, first, counts).view(np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), *(pa.array(h) for h in halves),
                     lists(anchor.view(np.int64), np.bincount(row, minlength=len(words)), pa.int64()),
                     pa.array(recurs)], ["doc_id", "n_words", "h1", "h2", "anchors", "recurs"])
    return run


def _segments(window: int):
    """The segments of each text whose anchors occur elsewhere too, in this text or another.

    Equal segments of a text are one row with all their places in ``starts``.  A segment equal to an
    earlier one of the same batch leaves its words out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column(1))
                row, start, count, anchor = anchored_runs(words, window)
                repeated = batch.column(2)
                ids = batch.column(0).to_numpy()
                known = repeated.flatten()
                owner = np.repeat(np.arange(len(words)), np.diff(repeated.offsets.to_numpy()))
                value = known.field("anchor").to_numpy().view(np.uint64)
                frequent = known.field("frequent").to_numpy(zero_copy_only=False)
                order = np.lexsort((value, owner))
                pair = np.rec.fromarrays((owner[order], value[order]))
                at = np.minimum(np.searchsorted(pair, np.rec.fromarrays((row, anchor))), max(len(pair) - 1, 0))
                hit = (pair[at] == np.rec.fromarrays((row, anchor))) if len(pair) else np.zeros(len(row), bool)
                spread = hit & frequent[order][at] if len(pair) else hit
                hit |= by_row(row, anchor)[1]
                row, start, count, anchor, spread = (x[hit] for x in (row, start, count, anchor, spread))
                times = np.where(spread, count, 1)
                row, anchor, single = (np.repeat(x, times) for x in (row, anchor, spread))
                start, count = np.where(single, ragged(start, times), np.repeat(start, times)), np.where(
                    single, 1, np.repeat(count, times))
                length = count + window - 1
                digest = run_hashes(words.hashes, start, length)
                key = np.where(single, digest, anchor)
                order = np.lexsort((start, digest, row))
                start, row, digest = start[order], row[order], digest[order]
                fresh = np.flatnonzero(np.concatenate((
                    [True], (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])))[: len(order)])
                places = lists(start - words.first[row], np.diff(np.append(fresh, len(order))), pa.int32())
                start, row, digest = start[fresh], row[fresh], digest[fresh]
                length, key = length[order[fresh]], key[order[fresh]]
                first = np.zeros(len(digest), bool)
                first[np.unique(digest, return_index=True)[1]] = True
                text = words.hashes[ragged(start[first], length[first])].view(np.int64)
                offsets = np.concatenate(([0], np.cumsum(np.where(first, length, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), places, pa.array(length, pa.int32()),
                     pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(text), mask=pa.array(~first))],
                    ["doc_id", "starts", "length", "key", "digest", "words"])
    return run


def _spans(hit: np.ndarray, window: int) -> list[dict]:
    """Words covered by the marked windows, as half-open intervals."""
    edge = np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))
    return [{"a": int(a), "b": int(b) + window - 1} for a, b in
            zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


def _search(window: int):
    """Index the segments of one shard and mark the windows that also start earlier in it.

    Returns the segments with a marked window or a second place.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        column = table.column("words").combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        first = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(int((sizes + 1).sum()), np.int64)
        vocabulary, codes = np.unique(column.flatten().to_numpy(), return_inverse=True)
        text[ragged(first, sizes)] = codes + 1
        windows = sizes - window + 1
        starts = ragged(first, windows)
        earlier = FmIndex(text, len(vocabulary) + 1, window).first_occurrence(starts, window) < starts
        ends = np.cumsum(windows)
        marked = np.add.reduceat(earlier, ends - windows, dtype=np.int64) > 0
        some = np.flatnonzero(marked | (table.column("places").to_numpy() > 1))
        found = [_spans(earlier[ends[i] - windows[i]: ends[i]], window) for i in some]
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
        return (table.select(["key", "digest", "n", "doc_id", "start"]).take(pa.array(some, pa.int64()))
                .append_column("spans", pa.array(found, kind)))
    return run


def repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, spans): the word intervals [a, b) of each document that repeat earlier text.

    ``documents`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored.
    ``spans`` may touch or overlap, and is empty for texts without repeats, for texts
    shorter than a window and for null and empty ones.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(texts.mapInArrow(
        _profiles(window), "doc_id long, n_words long, h1 long, h2 long, anchors array<long>, recurs boolean"), "profiles")
    key = ["h1", "h2", "n_words"]
    copies = (profiles.where(F.col("n_words") >= window).groupBy(*key)
              .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    profiles = profiles.join(copies.drop("n"), key, "left").withColumn(
        "copied", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))

    anchors = profiles.where("not copied").select("doc_id", F.explode("anchors").alias("anchor"))
    counts = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    repeated = (anchors.join(counts, "anchor").groupBy("doc_id")
                .agg(F.collect_set(F.struct("anchor", (F.col("n") > FREQUENT).alias("frequent"))).alias("repeated")))
    recurring = profiles.where("recurs and not copied").select("doc_id")
    repeated = repeated.join(recurring, "doc_id", "full").select("doc_id", F.coalesce(
        "repeated", F.array().cast("array<struct<anchor:long,frequent:boolean>>")).alias("repeated"))
    segments = stored(texts.join(repeated.hint("merge"), "doc_id").mapInArrow(
        _segments(window), "doc_id long, starts array<int>, length int, key long, digest long, words array<long>"),
        "segments")

    contents = segments.groupBy("key", "digest").agg(
        F.min(F.struct("doc_id", F.col("starts")[0].alias("start"))).alias("origin"), F.count("*").alias("n"),
        F.sum(F.size("starts")).alias("places"), F.first("words", ignorenulls=True).alias("words"))
    total = segments.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = max(1, -(-total // SHARD_WORDS))
    searched = stored(
        contents.select("key", "digest", "n", "places", "origin.*", "words",
                        F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
        .groupBy("shard").applyInArrow(
            _search(window), "key long, digest long, n long, doc_id long, start int, spans array<struct<a:int,b:int>>"),
        "searched").withColumnsRenamed({"doc_id": "first_id", "start": "first_start"})
    # The first place of a segment keeps what is new in it; all others repeat it throughout.
    everything = F.array(F.struct(F.lit(0).alias("a"), F.col("length").alias("b")))
    marks = (look_up(segments.drop("words"), searched, ["key", "digest"])
             .select("doc_id", F.flatten(F.transform("starts", lambda start: F.transform(
                 F.when((F.col("doc_id") == F.col("first_id")) & (start == F.col("first_start")), F.col("spans"))
                 .otherwise(everything),
                 lambda s: F.struct((s["a"] + start).alias("a"), (s["b"] + start).alias("b"))))).alias("spans"))
             .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("n_words").cast("int").alias("b")))
    none = F.array().cast("array<struct<a:int,b:int>>")
    return profiles.join(marks, "doc_id", "left").select(
        "doc_id", "n_words", F.when(F.col("copied"), whole).otherwise(F.coalesce("spans", none)).alias("spans"))


def _keep(joined: bool):
    """Texts without the marked words: joined by one space, or with their own white space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column(1))
                spans = batch.column(2)
                rows = np.repeat(np.arange(len(words)), np.diff(spans.offsets.to_numpy()))
                parts = spans.flatten()
                step = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(step, parts.field("a").to_numpy() + words.first[rows], 1)
                np.add.at(step, parts.field("b").to_numpy() + words.first[rows], -1)
                kept = np.cumsum(step)[:-1] == 0
                row = np.repeat(np.arange(len(words)), words.counts())
                n_removed = np.bincount(row[~kept], minlength=len(words))
                tail = np.append(words.starts[1:], len(words.raw)) if len(row) else words.starts
                tail = np.minimum(tail, words.offsets[row + 1])
                if joined:
                    last = np.zeros(len(row), bool)
                    rest = np.flatnonzero(kept)
                    last[rest[np.append(row[rest][1:] != row[rest][:-1], True)] if len(rest) else rest] = True
                    tail = np.where(last, words.ends, words.ends + 1)
                edge = np.zeros(len(words.raw) + 1, np.int32)
                np.add.at(edge, words.starts[kept], 1)
                np.add.at(edge, tail[kept], -1)
                take = np.cumsum(edge)[:-1] > 0
                raw = words.raw.copy() if joined else words.raw
                if joined:
                    raw[(raw >= 9) & (raw <= 13)] = 32
                lengths = np.concatenate(([0], np.cumsum(take)))[words.offsets]
                text = pa.LargeStringArray.from_buffers(
                    len(words), pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(raw[take].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), text.cast(pa.string()), pa.array(n_removed, pa.int64()),
                     pa.array(words.counts(), pa.int64()), *batch.columns[3:]],
                    ["doc_id", "text", "n_removed", "n_words", *batch.schema.names[3:]])
    return run


def without_repeats(documents: DataFrame, window: int = 20, joined: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text, n_removed, n_words, *keep): every document without the words that repeat earlier text.

    Kept words keep the white space after them, or are joined by single spaces with
    ``joined``; the columns named in ``keep`` stay as they are.  Every document is returned; null and empty texts become empty, and a
    document that repeats earlier ones throughout becomes empty too.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", *keep)
    spans = repeated_spans(documents, window).select("doc_id", "spans")
    schema = StructType([*StructType.fromDDL("doc_id long, text string, n_removed long, n_words long").fields,
                         *(documents.schema[name] for name in keep)])
    return (texts.join(spans.hint("merge"), "doc_id").select("doc_id", "text", "spans", *keep)
            .mapInArrow(_keep(joined), schema))
