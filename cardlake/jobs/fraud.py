"""Fraud scoring: learn from labelled transactions, score every transaction.

Features come from the transaction itself and from the user and card rows of
the latest dump at or before the transaction date (a point-in-time join on
the dump history, so no later dump leaks in; ``landed_at`` is never used).
Labels of the hold-out (transaction id divisible by 5) are kept out of fitting
and of every fitted statistic, and only score the model afterwards.

Training and scoring are Spark ML stages (vector assembly, gradient-boosted
trees), so both run distributed over the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.expressions import money, strip_blanks
from cardlake.functions.rules import has_error
from cardlake.jobs.history_variants import dump_versions
from cardlake.jobs.common import stored_distinct_transactions
from cardlake.operators.feed import fraud_labels
from cardlake.operators.joins import lookup_join
from cardlake.plans.store import derived_table, path_exists, warehouse_root
from cardlake.sources.tables import read_source

FITTING_ROWS = 1_000_000
HOLDOUT_MODULUS = 5
SEED = 42
# Prior strength of the smoothed per-code fraud rate (pseudo-count of training rows).
RATE_PRIOR = 50.0
NUMERIC_FEATURES = (
    "amount", "abs_amount", "is_refund", "online_entry", "swipe_entry", "online_merchant", "has_error",
    "error_count", "hour", "weekday", "mcc_rate", "credit_score", "yearly_income", "total_debt",
    "current_age", "amount_to_income", "credit_limit", "amount_to_limit", "dark_web", "is_credit",
    "has_chip", "card_known", "user_known",
)


def pit_dump(txns: DataFrame, versions: DataFrame, txn_key: str, cols: dict) -> DataFrame:
    """Left join each transaction to the dump row of its key valid at its date."""
    v = versions.select(F.col("id").alias("_vid"), "_from", "_to",
                        *[expr.alias(name) for name, expr in cols.items()])
    cond = ((F.col(txn_key) == F.col("_vid")) & (F.col("_from") <= F.col("date"))
            & (F.col("_to").isNull() | (F.col("date") < F.col("_to"))))
    return txns.join(v, cond, "left").drop("_vid", "_from", "_to")


def fraud_features(txns: DataFrame, user_dumps: DataFrame, card_dumps: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Feature rows of distinct transactions (id, label-free columns only); ``keep`` names further columns to pass on."""
    t = txns.select(
        "id", "date", "client_id", "card_id", "mcc", "amount",
        (F.col("use_chip") == "Online Transaction").cast("double").alias("online_entry"),
        (F.col("use_chip") == "Swipe Transaction").cast("double").alias("swipe_entry"),
        (F.col("merchant_city") == "ONLINE").cast("double").alias("online_merchant"),
        has_error("errors").cast("double").alias("has_error"),
        F.size(F.filter(F.split(F.coalesce("errors", F.lit("")), ","),
                        lambda p: strip_blanks(p) != "")).cast("double").alias("error_count"),
        F.hour("date").cast("double").alias("hour"),
        F.dayofweek("date").cast("double").alias("weekday"), *keep,
    )
    users = dump_versions(user_dumps, "id")
    cards = dump_versions(card_dumps, "id")
    t = pit_dump(t, users, "client_id", {
        "credit_score": F.col("credit_score").cast("double"),
        "yearly_income": money("yearly_income"),
        "total_debt": money("total_debt"),
        "current_age": F.col("current_age").cast("double"),
        "user_known": F.lit(1.0),
    })
    t = pit_dump(t, cards, "card_id", {
        "credit_limit": money("credit_limit"),
        "dark_web": (F.lower(strip_blanks("card_on_dark_web")) == "yes").cast("double"),
        "is_credit": (F.col("card_type") == "Credit").cast("double"),
        "has_chip": (F.upper(strip_blanks("has_chip")) == "YES").cast("double"),
        "card_known": F.lit(1.0),
    })
    return t.select(
        "id", "mcc", "online_entry", "swipe_entry", "online_merchant", "has_error", "error_count",
        "hour", "weekday", "credit_score", "yearly_income", "total_debt", "current_age", "credit_limit",
        "dark_web", "is_credit", "has_chip",
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.abs(F.coalesce("amount", F.lit(0.0))).alias("abs_amount"),
        (F.col("amount") < 0).cast("double").alias("is_refund"),
        F.when(F.col("yearly_income") > 0, F.col("amount") / F.col("yearly_income")).alias("amount_to_income"),
        F.when(F.col("credit_limit") > 0, F.col("amount") / F.col("credit_limit")).alias("amount_to_limit"),
        F.coalesce("card_known", F.lit(0.0)).alias("card_known"),
        F.coalesce("user_known", F.lit(0.0)).alias("user_known"), *keep,
    )


def code_rates(train: DataFrame, prior: float) -> DataFrame:
    """Smoothed fraud rate per merchant category code, kept in memory (the caller frees it).

    There are few codes.  Spark knows it once they are counted, and sends them to the transactions instead of
    shuffling those by code.
    """
    rates = train.groupBy("mcc").agg(
        ((F.sum("label") + F.lit(RATE_PRIOR * prior)) / (F.count(F.lit(1)) + F.lit(RATE_PRIOR))).alias("mcc_rate")).persist()
    rates.count()
    return rates


def _folder(spark: SparkSession, source_dir: str) -> str:
    return f"{warehouse_root(spark, source_dir)}/fraud"


def model_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row about the stored model: hold-out area under the ROC curve, hold-out rows and frauds."""
    return spark.read.parquet(f"{_folder(spark, source_dir)}/metrics")


def _fit_and_score(spark: SparkSession, source_dir: str, fitting_rows: int) -> None:
    """Fit the model and store it with its scores and metrics; the metrics are written last."""
    labels = fraud_labels(read_source(spark, source_dir, "fraud_flags")).select(
        F.col("transaction_id").alias("id"), F.col("is_fraud").cast("double").alias("label"))
    # Both point-in-time joins run once; fitting and scoring read the stored features.  Labels join before them, while rows are narrow.
    rows = derived_table(spark, source_dir, "fraud_features", lambda: fraud_features(
        stored_distinct_transactions(spark, source_dir).join(labels, "id", "left"), read_source(spark, source_dir, "user_dumps"),
        read_source(spark, source_dir, "card_dumps"), keep=["label"]))
    holdout = (F.col("id") % HOLDOUT_MODULUS) == 0
    train = rows.where(F.col("label").isNotNull() & ~holdout)
    known = train.agg(F.avg("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    prior = known["p"] or 0.0
    rates = code_rates(train, prior)
    scored_in = lookup_join(rows, rates, "mcc").withColumn(
        "mcc_rate", F.coalesce("mcc_rate", F.lit(prior)))
    scored_in = scored_in.na.fill(-1.0, [c for c in NUMERIC_FEATURES if c != "mcc_rate"])
    share = int(1_000_000 * min(1.0, fitting_rows / max(1, known["n"])))
    train = scored_in.where(F.col("label").isNotNull() & ~holdout
                            & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share))
    train = train.select("label", *NUMERIC_FEATURES).persist()  # fitting reads these rows several times
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=5,
                        stepSize=0.1, subsamplingRate=0.8, seed=SEED)
    base = _folder(spark, source_dir)
    if known["n"]:
        model = Pipeline(stages=[assembler, gbt]).fit(train)
        model.write().overwrite().save(f"{base}/model")
        train.unpersist()
        scores = model.transform(scored_in).withColumn("fraud_score", vector_to_array("probability")[1])
    else:  # nothing to learn from
        scores = scored_in.withColumn("fraud_score", F.lit(prior))
    scores.select("id", "label", "fraud_score").write.mode("overwrite").parquet(f"{base}/scores")
    rates.unpersist()
    test = spark.read.parquet(f"{base}/scores").where(F.col("label").isNotNull() & holdout)
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("f")).first()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score",
                                        metricName="areaUnderROC").evaluate(test) if counts["n"] else float("nan")
    spark.createDataFrame([(float(auc), int(counts["n"]), int(counts["f"]))],
                          "holdout_auc double, holdout_rows bigint, holdout_fraud bigint") \
        .write.mode("overwrite").parquet(f"{base}/metrics")


def fraud_classifier_scores(spark: SparkSession, source_dir: str, fitting_rows: int = FITTING_ROWS) -> DataFrame:
    """Fraud probability for every distinct transaction, from a model fitted without the hold-out.

    The model is fitted once per state of the source folder, on at most about ``fitting_rows``
    labelled rows; it, its scores and its metrics are stored and later calls read them.
    """
    if not path_exists(spark, f"{_folder(spark, source_dir)}/metrics/_SUCCESS"):
        _fit_and_score(spark, source_dir, fitting_rows)
    scored = spark.read.parquet(f"{_folder(spark, source_dir)}/scores")
    return scored.select(F.col("id").alias("transaction_id"), "fraud_score",
                         F.col("label").isNotNull().alias("labelled"))
