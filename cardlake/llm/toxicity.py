"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The lexicon is learned from the labelled texts: words and word beginnings that toxic texts
hold far more often than others, so inflected and compounded insults count too.  The trees
then see dense features only: lexicon density and strength, how near hits stand to second-person words,
and rates of capitals, exclamation and obfuscated spelling.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.components import stored
from cardlake.llm.text_arrays import (
    LOWER_ASCII, by_row, covered, mix, per_row, slices, span_hashes, text_buffer, word_spans,
)

TRAINING_ROWS = 10_000
FOLDS = 4
STEMS = (4, 5, 6)
NEAR = 5
FEATURES = ("density", "strongest", "hits", "near_second_person", "capitals", "exclamation", "obfuscated", "length")

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()

_PLAIN = LOWER_ASCII.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32
# Signs that stand in for a letter of similar shape.
_DISGUISED = _PLAIN.copy()
_DISGUISED[list(b"013457@$!|")] = list(b"oieastasii")


def _terms(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of every word and of its beginnings (words x kinds; a short word repeats as its own beginning)."""
    kinds = [span_hashes(text, starts, ends)]
    for size in STEMS:
        kinds.append(mix(span_hashes(text, starts, np.minimum(starts + size, ends)) + np.uint64(size)))
    return np.column_stack(kinds)


def _hash_words(words: list[str]) -> np.ndarray:
    raw, offsets = text_buffer(pa.array([" ".join(words)]))
    return np.sort(span_hashes(raw, *word_spans(raw, offsets)))


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(values.shape, -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each fold and label hold each term."""
    for whole in batches:
        for batch in slices(whole, target=2 << 20):
            raw, offsets = text_buffer(batch.column(0))
            text = _PLAIN[raw]
            starts, ends = word_spans(text, offsets)
            terms = _terms(text, starts, ends)
            row = np.repeat(np.searchsorted(offsets, starts, side="right") - 1, terms.shape[1])
            distinct, _ = by_row(row, terms.ravel())
            group = batch.column(1).to_numpy() * 2 + batch.column(2).to_numpy()
            term, where = np.unique(terms.ravel()[distinct], return_inverse=True)
            count = np.zeros((len(term), 2 * FOLDS), np.int32)
            np.add.at(count, (where, group[row[distinct]]), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(term.view(np.int64)), *(pa.array(count[:, k]) for k in range(2 * FOLDS))],
                ["term", *(f"c{k}" for k in range(2 * FOLDS))])


def _strength(toxic, clean, n_toxic, n_clean, log=np.log, sqrt=np.sqrt):
    """Cautious log odds of a term (numbers, arrays or columns): the estimate less 1.64 standard errors."""
    return (log((toxic + 0.5) / (n_toxic + 1)) - log((clean + 0.5) / (n_clean + 1))
            - 1.64 * sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)))


def learn_lexicons(labelled: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """(term hashes, strengths) without each fold, then over all folds.

    ``labelled`` has text, fold and toxic.  Only terms that mark toxic texts in one of these lexicons come to the
    driver: the insults of the vocabulary, however many texts there are.
    """
    names = [f"c{k}" for k in range(2 * FOLDS)]
    sizes = np.zeros(2 * FOLDS)
    for r in labelled.groupBy("fold", "toxic").count().collect():
        sizes[r["fold"] * 2 + r["toxic"]] = r["count"]
    folds = [np.repeat(np.arange(FOLDS) != fold, 2) for fold in range(FOLDS + 1)]
    marks = [_strength(*(sum(F.col(n) for n, used in list(zip(names, use))[k::2] if used) for k in (1, 0)),
                       *(float(sizes[use][k::2].sum()) for k in (1, 0)), F.log, F.sqrt) > 1 for use in folds]
    top = (labelled.select("text", "fold", "toxic")
           .mapInArrow(_term_counts, "term long, " + ", ".join(f"{n} int" for n in names))
           .groupBy("term").agg(*(F.sum(n).alias(n) for n in names))
           .where(sum(F.col(n) for n in names[1::2]) >= 3).where(functools.reduce(Column.__or__, marks)).toPandas())
    terms = top["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    counts, terms = top[names].to_numpy(float)[order], terms[order]
    found = []
    for use in folds:
        clean_n, toxic_n = (counts[:, use][:, k::2].sum(axis=1) for k in (0, 1))
        strength = _strength(toxic_n, clean_n, sizes[use][1::2].sum(), sizes[use][::2].sum())
        found.append((terms[strength > 1], strength[strength > 1]))
    return found


def _weights(text: np.ndarray, offsets: np.ndarray, lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every word, its hash and its strongest lexicon entry (0 without one)."""
    starts, ends = word_spans(text, offsets)
    terms = _terms(text, starts, ends)
    place = _member(terms, lexicon[0])
    return starts, terms[:, 0], np.where(place >= 0, np.append(lexicon[1], 0.0)[place], 0.0).max(axis=1, initial=0)


def features(column: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text; zeros for null and empty texts."""
    raw, offsets = text_buffer(column)
    n = len(offsets) - 1
    if not len(raw):
        return np.zeros((n, len(FEATURES)))
    starts, words, weight = _weights(_PLAIN[raw], offsets, lexicon)
    first = np.searchsorted(starts, offsets)
    size = np.maximum(np.diff(first), 1)
    row = np.repeat(np.arange(n), np.diff(first))
    hit = weight > 0
    you = np.flatnonzero(_member(words, _hash_words(SECOND_PERSON)) >= 0)
    near = covered(np.maximum(you - NEAR, first[row[you]]), np.minimum(you + NEAR + 1, first[row[you] + 1]), len(words))
    hits = per_row(hit, first)
    strongest = np.zeros(n)
    np.maximum.at(strongest, row, weight)
    hidden_starts, _, hidden = _weights(_DISGUISED[raw], offsets, lexicon)
    disguised = per_row(hidden > 0, np.searchsorted(hidden_starts, offsets))
    upper = per_row((raw >= 65) & (raw <= 90), offsets)
    letters = per_row(_PLAIN[raw] != 32, offsets)
    return np.column_stack((
        np.bincount(row, weight, minlength=n) / size, strongest, np.log1p(hits), per_row(hit & near, first) / size,
        upper / np.maximum(letters, 1), per_row((raw == 33) | (raw == 63), offsets) / size,
        np.maximum(disguised - hits, 0) / size, np.log1p(np.diff(first))))


def _featurize(lexicons: list):
    """Adds the feature list; column 1 names the lexicon that a text may be judged by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, target=2 << 20):
                which = batch.column(1).to_numpy()
                table = np.zeros((batch.num_rows, len(FEATURES)))
                for fold in np.unique(which):
                    rows = np.flatnonzero(which == fold)
                    table[rows] = features(batch.column(0).take(pa.array(rows)), lexicons[fold])
                flat = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), len(FEATURES))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], flat.cast(pa.list_(pa.float64()))],
                                                 [*batch.schema.names[1:], "features"])
    return run


def toxicity_scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score) for every document; score is the calibrated probability of a toxic text.

    ``documents`` needs ``doc_id`` (long) and ``text``; ``labelled`` needs ``text`` and ``toxic`` (0 or 1) and is the only
    source of labels.  The lexicon is learned from all its rows.  About ``TRAINING_ROWS`` of them, half of each class
    where there are enough, chosen by a hash of the text and weighted back to their numbers, fit the model: three
    quarters the trees, the rest the calibration, each judged by a lexicon learned without its own quarter.  Null and empty texts are scored from zero features.
    With one class of labels only, every score is that class.  If all labelled texts fall in one quarter, as few or equal
    ones do, the trees see them all and their score is not calibrated.
    """
    spread = F.xxhash64(F.lit("sample"), "text")
    usable = labelled.where("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    classes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    texts = documents.select("text", F.lit(FOLDS).alias("fold"), F.col("doc_id").cast("long"))
    if len(classes) < 2:
        return texts.select("doc_id", F.lit(float(max(classes, default=0))).alias("score"))
    known = stored(usable.select("text", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"), "toxic"), "labelled")
    lexicons = learn_lexicons(known)
    # A class with less than its half leaves the rest to the other one.
    share = [min(1.0, max(TRAINING_ROWS / 2, TRAINING_ROWS - classes[1 - c]) / classes[c]) for c in (0, 1)]
    kept = F.when(F.col("toxic") == 1, F.lit(share[1])).otherwise(F.lit(share[0]))
    sample = known.where(F.pmod(spread, F.lit(1 << 40)) < kept * (1 << 40)).select("text", "fold", "toxic", (1 / kept).alias("weight"))
    train = stored(sample.mapInArrow(_featurize(lexicons), "fold int, toxic int, weight double, features array<double>"), "features")
    train = train.withColumn("features", array_to_vector("features"))

    parts = train.select((F.col("fold") > 0)).distinct().collect()
    trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, seed=11).fit(
        train.where("fold > 0") if len(parts) > 1 else train)
    raw = F.round(vector_to_array("probability")[1], 3)
    scored = texts.mapInArrow(_featurize(lexicons), "fold int, doc_id long, features array<double>")
    judged = trees.transform(scored.withColumn("features", array_to_vector("features"))).select("doc_id", raw.alias("raw"))
    if len(parts) < 2:
        return judged.select("doc_id", F.col("raw").alias("score"))
    steps = (trees.transform(train.where("fold = 0")).groupBy(raw.alias("raw"))
             .agg((F.sum(F.col("toxic") * F.col("weight")) / F.sum("weight")).alias("label"), F.sum("weight").alias("weight")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score").fit(steps)
    return calibration.transform(judged).select(
        "doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
