"""Benchmark questions inside training documents, also when their numbers or names were changed.

Texts are reduced to templates: numbers, names and units become typed placeholders.  Windows
of template words are hashed and joined between documents and benchmark items.  Where enough
of an item lines up with a stretch of a document, words put in or left out on the way included, the
values behind the placeholders are compared: a re-parameterised question replaces each value by one
other value throughout, a chance match does not.  Long shared wording is no chance match, whatever the values.
Items too short or too full of numbers for such windows are looked for word for word.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text_arrays import (
    LOWER_ASCII, lists, ragged, run_hashes, slices, span_hashes, text_buffer, window_hashes, word_spans,
)

WINDOW = 8
# So many shared words besides the placeholders show a copy even where values do not map one to one.
SURE_WORDS = 20
SURE_COVERAGE = 0.8
MAX_FILTER = 4_000_000

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs hz khz mhz ghz w kw kwh v a j kj cal kcal "
         "pa kpa bar psi c f k % percent usd eur gbp dollars dollar euros euro pounds pound cents cent meters metres "
         "meter metre miles mile inches inch feet foot yards yard grams gram liters litres liter litre seconds second "
         "minutes minute hours hour days day weeks week months month years year degrees degree").split()

NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 37]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:;|\"")] = True


def _unit_hashes() -> np.ndarray:
    raw, offsets = text_buffer(pa.array([" ".join(UNITS)]))
    return np.sort(span_hashes(raw, *word_spans(raw, offsets)))


def template_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words with their values, the first one of each row, the word each begins at (and the end), and doubts.

    Punctuation around a word does not count, nor does the case of A-Z.  A word with a digit and no more than two
    letters is a number; a listed unit right after a number is a unit; a word with one leading
    capital inside a sentence is a name.  Names in a row ('Mary Ann') are one template word, and so are the
    parts of a number ('5 000').  The last result marks words that may be names too: capitalised ones that open a sentence.
    """
    raw, offsets = text_buffer(column)
    starts, ends = word_spans(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(1, np.int64), np.zeros(0, bool)
    spot = np.arange(len(raw))
    inner = _WORD_BYTE[raw]
    last = np.maximum.accumulate(np.where(inner, spot, -1))[ends - 1]
    first = np.minimum.accumulate(np.where(inner, spot, len(raw))[::-1])[::-1][starts]
    full = (last >= starts) & (first < ends)
    tail = raw[ends - 1][full]
    row_start = np.zeros(len(raw) + 1, bool)
    row_start[offsets] = True
    newline = np.concatenate(([0], np.cumsum(raw == 10)))
    opens = row_start[starts[full]].copy()
    opens[0] = True
    opens[1:] |= _SENTENCE_END[tail[:-1]] | (newline[starts[full][1:]] > newline[starts[full][:-1]])
    a, b = first[full], last[full] + 1
    rows = np.searchsorted(a, offsets)
    values = span_hashes(raw, a, b, LOWER_ASCII)
    edges = np.column_stack((a, b)).ravel()
    digits, uppers = (np.concatenate(([0], np.cumsum(f)))[edges].reshape(-1, 2) for f in
                      (_DIGIT[raw], (raw >= 65) & (raw <= 90)))
    digits, uppers = digits[:, 1] - digits[:, 0], uppers[:, 1] - uppers[:, 0]
    number = (digits > 0) & (b - a - digits <= 2)
    units = _unit_hashes()
    unit = units[np.minimum(np.searchsorted(units, values), len(units) - 1)] == values
    unit[1:] &= number[:-1]
    unit[0] = False
    capital = (uppers == 1) & (raw[a] >= 65) & (raw[a] <= 90) & (b - a > 1)
    name = capital & ~opens
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, values)))
    follows = np.zeros(len(a), bool)
    follows[1:] = (b[:-1] == ends[full][:-1]) & (a[1:] == starts[full][1:])
    follows[rows[rows < len(a)]] = False
    whole = digits == b - a
    follows[1:] &= (name[1:] & name[:-1]) | (whole & (digits == 3))[1:] & (whole & (digits <= 3))[:-1]
    begin = np.flatnonzero(~follows)
    edge = np.append(begin, len(a))
    size = np.diff(edge)
    values = np.where(size == 1, values[begin], run_hashes(values, begin, size))
    return template[begin], values, np.searchsorted(begin, rows), edge, (capital & opens & ~number & ~unit)[begin]


def _windows(known: np.ndarray | None):
    """Template windows with their position, the words they span and the values behind their placeholders.

    Windows in which most words are placeholders say too little and are left out.  Where a sentence opens, nothing tells
    a name from another word, so such windows come twice, with the word and with a name in its place.  ``known`` limits
    the output to windows that a benchmark item has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                template, values, first, word, doubtful = template_words(batch.column(1))
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                doubts = np.concatenate(([0], np.cumsum(doubtful)))
                for words in (template, np.where(doubtful, NAME, template)):
                    found = window_hashes(words, WINDOW)
                    start = np.arange(len(found))
                    slot = words <= NAME
                    filled = np.concatenate(([0], np.cumsum(slot)))
                    use = (start + WINDOW <= first[row[start] + 1]) & (2 * (filled[start + WINDOW] - filled[start]) <= WINDOW)
                    if words is not template:
                        use &= doubts[start + WINDOW] > doubts[start]
                    if known is not None and len(known):
                        use &= known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
                    elif known is not None:
                        use[:] = False
                    start = start[use]
                    inside = ragged(start, np.full(len(start), WINDOW))
                    mask = slot[inside]
                    counts = mask.reshape(-1, WINDOW).sum(axis=1)
                    before = word[first[row[start]]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row[start])), pa.array(found[use].view(np.int64)),
                         pa.array(start - first[row[start]], pa.int32()), pa.array(word[start] - before, pa.int32()),
                         pa.array(word[start + WINDOW] - before, pa.int32()),
                         lists(np.tile(np.arange(WINDOW), len(start))[mask], counts, pa.int32()),
                         lists(values[inside[mask]].view(np.int64), counts, pa.int64())],
                        ["id", "window", "place", "begin", "end", "slot_places", "slots"])
    return run


def _exact_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word without the signs around it, signs that stand alone as they are, with the first one of each row.

    The last result counts the words with a letter or digit before each one.
    """
    raw, offsets = text_buffer(column)
    starts, ends = word_spans(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(1, np.int64)
    spot, inner = np.arange(len(raw)), _WORD_BYTE[raw]
    last = np.maximum.accumulate(np.where(inner, spot, -1))[ends - 1]
    first = np.minimum.accumulate(np.where(inner, spot, len(raw))[::-1])[::-1][starts]
    full = last >= starts
    words = span_hashes(raw, np.where(full, first, starts), np.where(full, last + 1, ends), LOWER_ASCII)
    return words, np.searchsorted(starts, offsets), np.concatenate(([0], np.cumsum(full)))


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and length of the exact words of every item that has any."""
    for batch in batches:
        words, first, _ = _exact_words(batch.column(1))
        size = np.diff(first)
        some = np.flatnonzero(size)
        keys = run_hashes(words, first[some], size[some])
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(some)), pa.array(keys.view(np.int64)),
                                          pa.array(size[some], pa.int32())], ["item_id", "key", "size"])


def _exact_runs(sizes: list[int], known: np.ndarray | None):
    """Runs of ``sizes`` exact words; ``known`` limits them to those that a benchmark item has.

    One or two words are everywhere, so they count only where a text says nothing else.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words, first, before = _exact_words(batch.column(1))
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for size in sizes:
                    start = np.flatnonzero(np.arange(len(words)) + size <= first[row + 1])
                    if size < 3:
                        start = start[np.diff(first)[row[start]] == size]
                    keys = run_hashes(words, start, np.full(len(start), size))
                    if known is not None:
                        use = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
                        start, keys = start[use], keys[use]
                    at = before[start] - before[first[row[start]]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row[start])), pa.array(keys.view(np.int64)), pa.array(at, pa.int32()),
                         pa.array(before[start + size] - before[start], pa.int32())],
                        ["doc_id", "key", "first_word", "n_words"])
    return run


def _whole_copies(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where ``documents`` hold ``items`` word for word, in the columns of ``contaminated_documents``; None without items."""
    keys = items.mapInArrow(_whole_items, "item_id long, key long, size int")
    lengths = {r["size"]: r["count"] for r in keys.groupBy("size").count().collect()}
    if not lengths:
        return None
    small = sum(lengths.values()) <= MAX_FILTER
    known = None
    if small:
        known = np.sort(keys.select("key").distinct().toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    runs = documents.mapInArrow(_exact_runs(sorted(lengths), known), "doc_id long, key long, first_word int, n_words int")
    place = F.min(F.struct("first_word", "n_words")).alias("place")
    return (runs.join(F.broadcast(keys) if small else keys, "key").groupBy("doc_id", "item_id").agg(place)
            .select("doc_id", "item_id", "place.*", F.lit(1.0).alias("coverage"), F.lit(0).alias("changed_slots")))


def _same_question(values: dict[int, tuple[int, int]], n_words: int, share: float) -> bool:
    """Whether the values at an item's placeholders, and its ``n_words`` matched words, speak for a copy.

    Values that map one to one do.  Otherwise long wording does, alone if most of the item is there and
    with a consistent majority of the placeholders if less is.
    """
    pairs = Counter(values.values())
    if len({b for b, _ in pairs}) == len({d for _, d in pairs}) == len(pairs):
        return True
    if n_words - len(values) < SURE_WORDS:
        return False
    ranked = pairs.most_common()
    to, back = dict((p for p, _ in reversed(ranked))), {d: b for (b, d), _ in reversed(ranked)}
    agree = sum(n for (b, d), n in ranked if to[b] == d and back[d] == b)
    return share >= SURE_COVERAGE or 2 * agree > len(values)


def _best_stretch(hits: list[dict], windows: int, words: int, coverage: float) -> tuple | None:
    """(first word, words, coverage, changed values) of the stretch that holds most of an item, the first of equals.

    Each word put in or left out shifts what follows, so hits count together while their shifts differ by up to
    a quarter of the item's ``words``; two copies in a row are further apart.  Each window counts once, at the shift
    that most windows share.
    """
    lined: dict[int, list[dict]] = {}
    for h in hits:
        lined.setdefault(h["place"] - h["item_place"], []).append(h)
    shifts, best = sorted(lined), None
    for middle, reach in ((s, r) for s in shifts for r in (0, words // 4)):
        near = shifts[bisect_left(shifts, middle - reach): bisect_right(shifts, middle + reach)]
        if sum(len(lined[s]) for s in near) < coverage * windows:
            continue
        taken, used = {}, set()
        for s in sorted(near, key=lambda s: (-len(lined[s]), abs(s - middle), s)):
            for h in lined[s]:
                if h["item_place"] not in taken and h["place"] not in used:
                    taken[h["item_place"]] = h
                    used.add(h["place"])
        values = {place + at: (b, d) for place, h in taken.items()
                  for at, b, d in zip(h["slot_places"], h["item_slots"], h["slots"])}
        n_words = len({place + k for place in taken for k in range(WINDOW)})
        share = len(taken) / windows
        if share >= coverage and _same_question(values, n_words, share):
            first = min(h["begin"] for h in taken.values())
            found = (first, max(h["end"] for h in taken.values()) - first, share,
                     sum(b != d for b, d in set(values.values())))
            if best is None or (share, -first) > (best[2], -best[0]):
                best = found
    return best


def _stretches(coverage: float):
    """The best stretch of every (document, item) that has one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                best = _best_stretch(r["hits"], r["item_windows"], r["item_words"], coverage)
                if best is not None:
                    found.append((r["doc_id"], r["item_id"], *best))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int32())
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "first_word", "n_words", "coverage", "changed_slots"])
    return run


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, coverage, changed_slots): benchmark items found in documents.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``benchmark`` ``item_id`` (long) and ``text``; other columns are
    ignored.  An item is found where at least ``coverage`` of its template windows line up in one stretch of
    a document, give or take some words, and its placeholders map one to one or at least ``SURE_WORDS`` other words
    are shared.  ``first_word`` and ``n_words`` give the stretch (in words with a letter or digit), ``changed_slots``
    counts replaced values.  Items without a usable window (fewer than ``WINDOW`` words, or mostly numbers) are found
    where all their words and signs stand in a row unchanged; those of one or two words only where a document says
    nothing else.  Null and empty texts match nothing; clean documents have no row.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text")
    schema = "id long, window long, place int, begin int, end int, slot_places array<int>, slots array<long>"
    items = benchmark.mapInArrow(_windows(None), schema)
    items = items.select(F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"),
                         F.col("slots").alias("item_slots"))
    sizes = items.groupBy("item_id").agg(
        F.count_distinct("item_place").cast("int").alias("item_windows"), (F.max("item_place") + WINDOW).alias("item_words"))
    # A benchmark of bounded size also filters windows before they leave their task; a larger one only joins.
    small = items.count() <= MAX_FILTER
    known = None
    if small:
        known = np.sort(items.select("window").distinct().toPandas()["window"].to_numpy(np.int64).view(np.uint64))
    windows = documents.mapInArrow(_windows(known), schema)
    hits = windows.join(F.broadcast(items) if small else items, "window").withColumnRenamed("id", "doc_id")
    grouped = (hits.groupBy("doc_id", "item_id")
               .agg(F.collect_list(F.struct("place", "item_place", "begin", "end", "slot_places", "item_slots", "slots")).alias("hits"))
               .join(F.broadcast(sizes) if small else sizes, "item_id")
               .where(F.size(F.array_distinct("hits.item_place")) >= coverage * F.col("item_windows")))
    found = grouped.select("doc_id", "item_id", "item_windows", "item_words", "hits").mapInArrow(
        _stretches(coverage), "doc_id long, item_id long, first_word int, n_words int, coverage double, changed_slots int")
    whole = _whole_copies(documents, benchmark.join(sizes, "item_id", "left_anti"))
    return found if whole is None else found.unionByName(whole)
