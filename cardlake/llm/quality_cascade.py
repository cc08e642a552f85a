"""Quality rules applied as a short-circuit cascade, the most rejections per second first.

A rule looks at a batch of texts and says which ones fail.  Before the run, each rule is
timed on a sample; the cascade then orders the rules by rejected texts per second of work,
and a text that fails one rule is not shown to the next.  The order changes the
cost only: a text is kept if it passes every rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text_arrays import GAP, Words, by_row, covered, per_row, slices, span_hashes, window_hashes

SAMPLE_ROWS = 2000

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = UPPER.copy()
LETTER[97:123] = True
WIDE = np.zeros(256, bool)
WIDE[128:] = True


def word_characters(words: Words) -> np.ndarray:
    """Code points in the words of each text."""
    return per_row(~GAP[words.raw] & ((words.raw & 0xC0) != 0x80), words.offsets)


def repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text that hold a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(words.raw == 10)
    starts = np.unique(np.concatenate((words.offsets[:-1], breaks + 1)))
    starts = starts[starts < len(words.raw)]
    row = np.searchsorted(words.offsets, starts, side="right") - 1
    ends = np.minimum(np.append(breaks, len(words.raw))[np.searchsorted(breaks, starts)], words.offsets[row + 1])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    row, starts, ends = row[full], starts[full], ends[full]
    distinct, _ = by_row(row, span_hashes(words.raw, starts, ends))
    lines = np.bincount(row, minlength=len(words))
    return lines, lines - np.bincount(row[distinct], minlength=len(words))


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text inside a run of ``size`` words that the text holds more than once."""
    runs = window_hashes(words.hashes, size)
    row = np.repeat(np.arange(len(words)), words.counts())[: len(runs)]
    start = np.flatnonzero(np.arange(len(runs)) + size <= words.first[row + 1])
    start = start[by_row(row[start], runs[start])[1]]
    return per_row(covered(start, start + size, len(words.hashes)), words.first)


def _few_words(words: Words) -> np.ndarray:
    return words.counts() < 50


def _repetitive(words: Words) -> np.ndarray:
    return 100 * repeated_words(words) > 50 * words.counts()


def _symbols(words: Words) -> np.ndarray:
    return per_row(SYMBOL[words.raw], words.offsets) > 0.25 * words.counts()


def _copied_lines(words: Words) -> np.ndarray:
    lines, copies = repeated_lines(words)
    return copies > 0.3 * lines


def _word_length(words: Words) -> np.ndarray:
    mean = word_characters(words) / np.maximum(words.counts(), 1)
    return (mean < 2) | (mean > 20)


def _capitals(words: Words) -> np.ndarray:
    return per_row(UPPER[words.raw], words.offsets) > 0.5 * per_row(LETTER[words.raw], words.offsets)


def _few_letters(words: Words) -> np.ndarray:
    solid = per_row(~GAP[words.raw], words.offsets)
    return per_row(LETTER[words.raw] | WIDE[words.raw], words.offsets) < 0.5 * solid


Rule = Callable[[Words], np.ndarray]
RULES: dict[str, Rule] = {
    "few_words": _few_words, "repetitive": _repetitive, "symbols": _symbols, "copied_lines": _copied_lines,
    "word_length": _word_length, "capitals": _capitals, "few_letters": _few_letters,
}


def _trials(rules: dict[str, Rule]):
    """Seconds, texts and rejections of every rule on the given texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words, seen = Words(batch.column(1)), []
                for name, rule in rules.items():
                    began = time.perf_counter()
                    failed = int(rule(words).sum())
                    seen.append((name, time.perf_counter() - began, batch.num_rows, failed))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*seen)],
                                                 ["rule", "seconds", "texts", "failed"])
    return run


def cascade_order(documents: DataFrame, rules: dict[str, Rule] = RULES) -> list[str]:
    """The rules by rejections per second on about ``SAMPLE_ROWS`` texts; ties by name."""
    share = min(1.0, SAMPLE_ROWS / max(1, documents.count()))
    trials = (documents.select("doc_id", "text").sample(share, seed=7)
              .mapInArrow(_trials(rules), "rule string, seconds double, texts long, failed long")
              .groupBy("rule").agg(F.sum("failed").alias("failed"), F.sum("seconds").alias("seconds")).collect())
    worth = {t["rule"]: t["failed"] / max(t["seconds"], 1e-9) for t in trials}
    return sorted(rules, key=lambda name: (-worth.get(name, 0.0), name))


def _cascade(rules: list[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words(batch.column(1))
                lines, copies = repeated_lines(words)
                alive = np.arange(batch.num_rows)
                for rule in rules:
                    rest = words if len(alive) == batch.num_rows else Words(batch.column(1).take(pa.array(alive)))
                    alive = alive[~rule(rest)]
                    if not len(alive):
                        break
                kept = np.zeros(batch.num_rows, bool)
                kept[alive] = True
                columns = {
                    "doc_id": batch.column(0), "n_words": words.counts(), "word_chars": word_characters(words),
                    "n_symbols": per_row(SYMBOL[words.raw], words.offsets), "n_lines": lines, "n_dup_lines": copies,
                    "n_repeat_words": repeated_words(words), "kept": kept}
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c
                                                  for c in columns.values()], list(columns))
    return run


def quality_verdicts(documents: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Text statistics of every document and whether it passes every rule.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns doc_id, n_words,
    word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and kept.  Null and
    empty texts count 0 throughout and fail for too few words.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    order = [rules[name] for name in cascade_order(texts, rules)]
    return texts.mapInArrow(_cascade(order), (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
        "n_repeat_words long, kept boolean"))
