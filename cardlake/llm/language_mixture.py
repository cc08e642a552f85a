"""Language identification as inference of a mixture of languages.

Each language is a table of byte-trigram likelihoods counted over all labelled texts.
A document is a mixture: every word comes from one of the languages, with unknown
proportions.  Expectation-maximisation estimates the proportions; the set of languages
is the one with the best likelihood after a penalty per language, tried in order of
proportion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.text_arrays import LOWER_ASCII, slices, text_buffer

BUCKETS = 1 << 14
ROUNDS = 6
UNDETERMINED = "und"

# Letters keep their byte (A-Z as a-z), bytes of other characters too; the rest separates words.
_LETTERS = LOWER_ASCII.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of every letter byte, the row and the first trigram of every word."""
    raw, offsets = text_buffer(column)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none, none, none
    text = _LETTERS[raw].astype(np.uint32)
    solid = text != 32
    head = np.zeros(len(text), bool)
    head[offsets[:-1][offsets[:-1] < len(text)]] = True
    begins = solid & (head | np.concatenate(([True], ~solid[:-1])))
    before = np.roll(text, 1)
    before[begins] = 32
    after = np.roll(text, -1)
    after[np.append(head[1:], True)] = 32
    code = (before * np.uint32(0x9E3779B1) ^ text * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D))
    code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(18)
    starts = np.flatnonzero(begins)
    place = np.cumsum(solid) - 1
    return code[solid], np.searchsorted(offsets, starts, side="right") - 1, place[starts]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over all texts of a partition."""
    totals: dict[str, np.ndarray] = {}
    for whole in batches:
        for batch in slices(whole):
            langs = batch.column(1).dictionary_encode()
            names, owner = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            codes, row, first = _trigrams(batch.column(0))
            word = np.repeat(owner[row], np.diff(np.append(first, len(codes))))
            found = np.bincount(word * BUCKETS + codes, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, count in zip(names, found):
                totals[name] = totals.get(name, 0) + count
    for name, count in totals.items():
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some, pa.int32()),
                                          pa.array(count[some], pa.int64())], ["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and log likelihood of every trigram bucket (buckets x languages).

    ``labelled`` needs ``text`` and ``lang``; every row with a language counts.  What reaches the driver
    is one number per language and bucket, whatever the size of the corpus.
    """
    counts = (labelled.where("lang is not null and text is not null").select("text", "lang")
              .mapInArrow(_counts, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"], np.searchsorted(names, counts["lang"])] += counts["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _mixture(like: np.ndarray, base: np.ndarray, row: np.ndarray, first: np.ndarray, allowed: np.ndarray,
             rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (rows x languages) over the allowed languages, and the log likelihood of each row."""
    n = np.diff(np.append(first, len(row)))[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        part = like * share[row]
        total = np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
        share = np.add.reduceat(part / total, first, axis=0) / n
        share /= share.sum(axis=1, keepdims=True)
    total = np.maximum((like * share[row]).sum(axis=1), 1e-30)
    return share, np.add.reduceat(np.log(total) + base, first)


def infer(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Estimated proportion of every language in every text (zeros for a text without letters)."""
    found = np.zeros((len(column), table.shape[1]), np.float32)
    codes, row, first = _trigrams(column)
    if not len(codes) or not table.shape[1]:
        return found
    score = np.add.reduceat(table[codes], first, axis=0)
    base = score.max(axis=1)
    like = np.exp(score - base[:, None])
    texts, head = np.unique(row, return_index=True)
    local = np.repeat(np.arange(len(texts)), np.diff(np.append(head, len(row))))
    every = np.ones((len(texts), table.shape[1]), np.float32)
    order = np.argsort(-_mixture(like, base, local, head, every, ROUNDS)[0], axis=1, kind="stable")
    penalty = 2 * np.log(np.diff(np.append(head, len(row))) + 1.0) + 2
    best, result, open_rows = np.full(len(texts), -np.inf), np.zeros_like(every), np.arange(len(texts))
    for size in range(1, table.shape[1] + 1):
        take = np.isin(local, open_rows) if len(open_rows) < len(texts) else slice(None)
        part = np.searchsorted(open_rows, local[take])
        allowed = np.zeros((len(open_rows), table.shape[1]), np.float32)
        np.put_along_axis(allowed, order[open_rows][:, :size], 1, axis=1)
        share, fit = _mixture(like[take], base[take], part, np.searchsorted(part, np.arange(len(open_rows))),
                              allowed, ROUNDS if size > 1 else 0)
        fit = fit - size * penalty[open_rows]
        better = fit > best[open_rows]
        open_rows, share, fit = open_rows[better], share[better], fit[better]
        best[open_rows], result[open_rows] = fit, share
        if not len(open_rows):
            break
    found[texts] = result
    return found


def _predict(names: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, target=2 << 20):
                share = infer(batch.column(1), table)
                letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
                score = share.max(axis=1, initial=0) * letters
                top = share.argmax(axis=1) if len(names) else np.zeros(len(share), int)
                langs = [names[k] if s > 0 else UNDETERMINED for k, s in zip(top, score)]
                mixed = [{names[k]: float(r[k]) for k in np.flatnonzero(r)} if s > 0 else {} for r, s in zip(share, score)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(langs, pa.string()), pa.array(np.minimum(score, 1), pa.float64()),
                     pa.array([list(m.items()) for m in mixed], pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "languages"])
    return run


def identify_languages(documents: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, lang_pred, score, languages) for every document.

    ``documents`` needs ``doc_id`` (long), ``text`` and ``lang``.  Languages are learned from the rows where
    ``learn_from`` holds and ``lang`` is given; a prediction sees the text alone.
    ``languages`` maps each selected language to its share of the words, ``score`` is the largest
    share.  Null texts and texts without a letter get ``und`` and score 0.
    """
    names, table = learn_languages(documents.where(learn_from))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(F.col("doc_id").cast("long"), "text", letters.alias("letters")).mapInArrow(
        _predict(names, table), "doc_id long, lang_pred string, score double, languages map<string,double>")
