"""From raw documents to packed training sequences, one stored table per stage.

Every stage but the last returns the columns of ``documents``.  A stage reads the Parquet
files of the one before it, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.components import stored
from cardlake.llm.decontamination import contaminated_documents
from cardlake.llm.near_dedup import near_duplicates
from cardlake.llm.packing import pack_documents
from cardlake.llm.queries import learned_toxicity, read_table
from cardlake.llm.substring_dedup import without_repeats

TOXIC_FROM = 0.7
PASSAGE_WORDS = 50


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rejected ids; both sides are dealt by id, whatever their size."""
    return docs.join(rejected.select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose calibrated toxicity is below ``TOXIC_FROM``."""
    return _without(docs, learned_toxicity(spark, sf_dir, docs).where(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``PASSAGE_WORDS`` words that repeat earlier text; emptied ones go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = without_repeats(docs, window=PASSAGE_WORDS, keep=others).where("n_removed < n_words or n_words = 0")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
