"""Corpus jobs: each applies one operator to a whole table of the given folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (
    byte_shards, decontamination, embedding_dedup, language_mixture, near_dedup, packing, quality_cascade,
    substring_dedup, toxicity,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(doc_id: Column, divisor: int) -> Column:
    """Which fold of a hold-out split a document is in."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id it is linked to through near copies (four-word shingles)."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word counts and digest after passages of 20 words that repeat earlier text are removed."""
    kept = substring_dedup.without_repeats(read_table(spark, folder, "documents"), window=20, joined=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = _remainder(F.col("doc_id"), 5) == 0
    found = language_mixture.identify_languages(documents, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return decontamination.contaminated_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def learned_toxicity(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Scores of ``documents`` by a model fitted to two thirds of the labelled documents of the folder.

    Texts and labels are both dealt by id at every size: the labels grow with the documents, so they are not broadcast.
    """
    known = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where("toxic is not null")
    labels = labels.where(_remainder(F.col("doc_id"), 3) != 1)
    return toxicity.toxicity_scores(documents, known.join(labels.hint("merge"), "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, and the verdict at 0.7."""
    scored = learned_toxicity(spark, folder, read_table(spark, folder, "documents"))
    return scored.select("doc_id", (_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, the two basic rules and the verdict of the whole cascade."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_cascade.quality_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence that each piece of each document goes to."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 contiguous shards of near-equal bytes."""
    return byte_shards.byte_shards(read_table(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector with its number of near copies of the same label and the smallest id they lead to."""
    return embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.98)
