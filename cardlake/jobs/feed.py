"""Reports over the raw feeds (no warehouse load needed).

Most reports start from the *distinct transactions*: feed rows with a date,
one per id (redeliveries of an id are equal apart from ``landed_at``), money
parsed.  They are hash aggregates with map-side partial aggregation, so the
hot online merchant collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.expressions import (
    money, money_decimal, exact_sum, month_start, strip_blanks,
)
from cardlake.functions.rules import has_error
from cardlake.jobs.sql_fragments import CODES_CTE, LABEL_CTE, TXN_CTE, money_sql
from cardlake.jobs.common import stored_distinct_transactions
from cardlake.operators.feed import distinct_transactions, fraud_labels, latest_code_values
from cardlake.operators.joins import lookup_join
from cardlake.operators.latest import latest_per_key
from cardlake.operators.rolling import trailing_window_aggregates
from cardlake.plans.bronze import dump_at
from cardlake.plans.store import result_path
from cardlake.sources.tables import DEFAULT_LOAD_TIMES, read_source

# Columns whose staged values make up the row fingerprint of the decimal user staging.
DECIMAL_HASH_COLUMNS = ("address", "per_capita_income", "yearly_income", "total_debt",
                        "credit_score", "num_credit_cards")
# Accuracy settings of the approximate reports.
DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000   # percentile_approx: rank error at most 1/accuracy of the group


def _txns(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_distinct_transactions(spark, source_dir)


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, within a batch or across batches."""
    txns = read_source(spark, source_dir, "card_txns")
    return (txns.groupBy(F.col("id").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("landed_at").alias("batches"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).where(F.col("deliveries") > 1))


def attach_fraud_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct transaction with its fraud label (NULL when unlabelled)."""
    labels = fraud_labels(read_source(spark, source_dir, "fraud_flags"))
    txns = _txns(spark, source_dir).select(
        F.col("id").alias("transaction_id"), F.col("date").alias("transaction_date"), "amount")
    return txns.join(labels.select("transaction_id", "is_fraud"), "transaction_id", "left")


def fraud_rate_by_entry_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud rate among labelled transactions per entry mode and error presence."""
    labels = fraud_labels(read_source(spark, source_dir, "fraud_flags"))
    txns = _txns(spark, source_dir).select(F.col("id").alias("transaction_id"), "use_chip", "errors")
    labelled = txns.join(labels, "transaction_id", "inner")
    out = labelled.groupBy("use_chip", has_error("errors").alias("has_error")).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
    )
    return out.withColumn("fraud_rate", F.col("fraud") / F.col("labelled"))


def label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: transactions, labelled ones and fraud; plus labels of unknown transactions."""
    raw_labels = read_source(spark, source_dir, "fraud_flags")
    labels = fraud_labels(raw_labels)
    txns = _txns(spark, source_dir).select(F.col("id").alias("transaction_id"), "date")
    per_year = txns.join(labels, "transaction_id", "left").groupBy(
        F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count("labelled").alias("labelled"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
    )
    all_ids = read_source(spark, source_dir, "card_txns").select(F.col("id").alias("transaction_id"))
    orphans = labels.join(all_ids, "transaction_id", "left_anti").agg(
        F.lit(None).cast("int").alias("year"),
        F.lit(0).cast("bigint").alias("txns"),
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("is_fraud")).alias("fraud"),
    )
    return per_year.unionByName(orphans)


def monthly_spend_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly spend, refunds and counts per merchant category (latest description, trimmed)."""
    codes = latest_code_values(read_source(spark, source_dir, "mcc_ref")).select(
        F.col("mcc_code").alias("mcc"), strip_blanks("value").alias("category"))
    txns = lookup_join(_txns(spark, source_dir).select("date", "mcc", "amount"), codes, "mcc")
    return txns.groupBy(month_start("date").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("amount") < 0).alias("refund_count"),
        exact_sum("amount").alias("total_amount"),
    )


def compromised_card_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend on each card from the first dump that reported it on the dark web."""
    cards = read_source(spark, source_dir, "card_dumps")
    flagged = cards.where(F.lower(strip_blanks("card_on_dark_web")) == "yes").groupBy(
        F.col("id").alias("card_id")).agg(
        F.min_by("client_id", "dump_ts").alias("client_id"),
        F.min("dump_ts").alias("flagged_at"),
    )
    txns = _txns(spark, source_dir).select("card_id", "date", "amount")
    after = (txns.join(flagged.select("card_id", "flagged_at"), "card_id")
             .where(F.col("date") >= F.col("flagged_at"))
             .groupBy("card_id").agg(F.count(F.lit(1)).alias("txns_after"),
                                     exact_sum("amount").alias("amount_after")))
    return flagged.join(after, "card_id", "left").select(
        "card_id", "client_id", "flagged_at",
        F.coalesce("txns_after", F.lit(0)).cast("bigint").alias("txns_after"),
        F.coalesce("amount_after", F.lit(0.0)).alias("amount_after"),
    )


def top_merchants_by_spend(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` merchants with the highest net spend (ties by merchant id)."""
    per = _txns(spark, source_dir).groupBy("merchant_id").agg(
        exact_sum("amount").alias("total"),
        F.count(F.lit(1)).alias("txn_count"),
        F.countDistinct("card_id").alias("distinct_cards"),
    )
    order = [F.col("total").desc_nulls_last(), F.col("merchant_id").asc_nulls_last()]
    top = per.orderBy(*order).limit(n)  # distributed top-k: each task keeps n rows
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "merchant_id", "total", "txn_count", "distinct_cards")


def user_rolling_30d_spend(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """For each transaction, the user's spend and count over the ``days`` days ending at it."""
    txns = _txns(spark, source_dir).select(
        F.col("id").alias("transaction_id"), "client_id", F.col("date").alias("transaction_date"),
        F.col("amount").cast("decimal(18,2)").alias("_amt"))
    out = trailing_window_aggregates(
        txns, "client_id", "transaction_date", days,
        {"spend_30d": F.col("_amt"), "count_30d": F.lit(1)},
        keep=["transaction_id", "client_id", "transaction_date"], row_id="transaction_id")
    return out.select("transaction_id", "client_id", "transaction_date",
                      F.col("spend_30d").cast("double").alias("spend_30d"),
                      F.col("count_30d").cast("bigint").alias("count_30d"))


def error_counts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly counts of each authorisation error name (comma-separated, trimmed, once per list)."""
    txns = _txns(spark, source_dir).select("date", "amount", "errors")
    names = F.array_distinct(F.filter(
        F.transform(F.split(F.col("errors"), ","), lambda p: strip_blanks(p)),
        lambda p: p != F.lit("")))
    exploded = txns.where(F.col("errors").isNotNull()).select(
        F.year("date").alias("year"), "amount", F.explode(names).alias("error"))
    return exploded.groupBy("year", "error").agg(
        F.count(F.lit(1)).alias("txns"), exact_sum("amount").alias("amount"))


def state_spend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly in-person spend per merchant state or country, with its share of the year."""
    txns = _txns(spark, source_dir).where(F.col("merchant_state").isNotNull())
    per = txns.groupBy(F.year("date").alias("year"), "merchant_state").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum(F.col("amount").cast("decimal(18,2)")).alias("_spend"),
    )
    # The window runs over the aggregated (year, state) rows only.
    year_total = F.sum("_spend").over(Window.partitionBy("year"))
    return per.select(
        "year", "merchant_state", "txns", F.col("_spend").cast("double").alias("spend"),
        F.when(year_total != 0, (F.col("_spend") / year_total).cast("double")).alias("share"),
    )


def merchant_category_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes whose description changed between dumps, with transactions landed before the change."""
    mcc = read_source(spark, source_dir, "mcc_ref").dropDuplicates(["dump_ts", "key"])
    w = Window.partitionBy("key").orderBy("dump_ts")
    changes = (mcc.select("key", "dump_ts", "value", F.lag("value").over(w).alias("old_value"))
               .where(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("value")))
               .select(F.col("key").try_cast("int").alias("mcc_code"), F.col("dump_ts").alias("changed_at"),
                       "old_value", F.col("value").alias("new_value")))
    # Count distinct transactions per (code, first landing) first: a few rows per code.
    landed = _txns(spark, source_dir).groupBy(F.col("mcc").alias("mcc_code"), "landed_at").agg(
        F.count(F.lit(1)).alias("n"))
    cond = (changes.mcc_code == landed.mcc_code) & (landed.landed_at < changes.changed_at)
    joined = changes.join(landed, cond, "left").groupBy(
        changes.mcc_code, "changed_at", "old_value", "new_value").agg(F.sum("n").alias("n"))
    return joined.select("mcc_code", "changed_at", "old_value", "new_value",
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("txns_before"))


def enrich_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct transaction with the latest known user, card and category values."""
    users = latest_per_key(read_source(spark, source_dir, "user_dumps"), "id", "dump_ts").select(
        F.col("id").alias("client_id"), "credit_score", money("yearly_income").alias("yearly_income"))
    cards = latest_per_key(read_source(spark, source_dir, "card_dumps"), "id", "dump_ts").select(
        F.col("id").alias("card_id"), "card_brand")
    codes = latest_code_values(read_source(spark, source_dir, "mcc_ref")).select(
        F.col("mcc_code").alias("mcc"), F.lower("value").alias("mcc_description"))
    txns = _txns(spark, source_dir).select("id", "client_id", "card_id", "mcc", "amount", "date")
    joined = lookup_join(txns.join(users, "client_id", "left").join(cards, "card_id", "left"), codes, "mcc")
    return joined.select(
        F.col("id").alias("transaction_id"), F.col("client_id").alias("user_id"), "amount",
        F.col("date").alias("transaction_date"), "credit_score", "yearly_income", "card_brand",
        "mcc_description")


def quarantine_rules(txns: DataFrame, user_dumps: DataFrame, card_dumps: DataFrame,
                     mcc_ref: DataFrame) -> DataFrame:
    """One row per (id, landed_at, rule) a delivered transaction breaks."""
    rows = txns.dropDuplicates(["id", "landed_at"])
    users = user_dumps.select(F.col("id").alias("client_id")).distinct().withColumn("_user", F.lit(True))
    cards = latest_per_key(card_dumps.select("id", "client_id", "dump_ts"), "id", "dump_ts").select(
        F.col("id").alias("card_id"), F.col("client_id").alias("_owner"), F.lit(True).alias("_card"))
    codes = mcc_ref.select(F.col("key").try_cast("int").alias("mcc")).where(F.col("mcc").isNotNull()) \
        .distinct().withColumn("_code", F.lit(True))
    j = (rows.select("id", "landed_at", "date", "amount", "client_id", "card_id", "mcc")
         .join(users, "client_id", "left").join(cards, "card_id", "left"))
    j = lookup_join(j, codes, "mcc")
    broken = F.array(
        F.when(F.col("date").isNull(), F.lit("no_date")),
        F.when(money("amount").isNull(), F.lit("bad_amount")),
        F.when(F.col("_user").isNull(), F.lit("unknown_user")),
        F.when(F.col("_card").isNull(), F.lit("unknown_card")),
        F.when(F.col("_card").isNotNull() & ~F.col("client_id").eqNullSafe(F.col("_owner")),
               F.lit("card_owner_mismatch")),
        F.when(F.col("_code").isNull(), F.lit("unknown_mcc")),
    )
    return j.select("id", "landed_at", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))


def quarantine_invalid_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered transaction rows that break a rule, one row per broken rule.

    The findings are stored as their own table (a new one for each run,
    in the shared folder) and read back; the feed itself is left unchanged.
    """
    rules = quarantine_rules(
        read_source(spark, source_dir, "card_txns"), read_source(spark, source_dir, "user_dumps"),
        read_source(spark, source_dir, "card_dumps"), read_source(spark, source_dir, "mcc_ref"))
    path = result_path(spark, "invalid-transactions")
    rules.write.parquet(path)
    return spark.read.parquet(path)


def approx_distinct_cards_per_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count and an HLL++ estimate of distinct cards per merchant."""
    txns = read_source(spark, source_dir, "card_txns")
    return txns.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.approx_count_distinct("card_id", DISTINCT_RSD).alias("approx_cards"))


def approx_amount_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per merchant category code (approximate ranks)."""
    txns = _txns(spark, source_dir).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = txns.groupBy("mcc").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("mcc", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_daily_active_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: exact transaction count and estimated distinct cards and users.

    Copies are collapsed over the four columns that count, which moves less than storing all distinct transactions first.
    """
    txns = distinct_transactions(read_source(spark, source_dir, "card_txns").select("id", "date", "card_id", "client_id", "landed_at"))
    return txns.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.approx_count_distinct("card_id", DISTINCT_RSD).alias("approx_cards"),
        F.approx_count_distinct("client_id", DISTINCT_RSD).alias("approx_users"))


def sample_rows(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) feed rows, repeatable for a seed, without replacement.

    Rows are ranked by a seeded hash of their whole content and the first
    ``n`` kept: a distributed top-k, so no task holds more than ``n`` rows.
    Identical rows hash alike, so which of them is taken cannot change the output.
    """
    txns = read_source(spark, source_dir, "card_txns")
    cols = txns.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return txns.orderBy(h, *[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def distinct_card_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw card state across all dumps, first seen and in how many dumps."""
    cards = read_source(spark, source_dir, "card_dumps")
    return cards.groupBy(
        F.col("id").alias("card_id"), F.col("client_id").alias("user_id"), "card_brand", "card_type",
        "credit_limit", "has_chip", "card_on_dark_web",
    ).agg(F.min("dump_ts").alias("first_seen"), F.countDistinct("dump_ts").alias("dumps"))


def stage_users_decimal(spark: SparkSession, source_dir: str,
                        run_ts: dt.datetime = DEFAULT_LOAD_TIMES[-1]) -> DataFrame:
    """The latest user dump with exact decimal money and coordinates and a row fingerprint."""
    dump = dump_at(read_source(spark, source_dir, "user_dumps"), run_ts)
    staged = dump.select(
        F.col("id").alias("user_id"), "current_age", "retirement_age", "birth_year", "birth_month",
        "gender", "address",
        F.col("latitude").cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").cast("decimal(9,6)").alias("longitude"),
        money_decimal("per_capita_income").alias("per_capita_income"),
        money_decimal("yearly_income").alias("yearly_income"),
        money_decimal("total_debt").alias("total_debt"),
        "credit_score", "num_credit_cards",
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )
    # Digest of the six staged values; NULL stays distinct from every text.
    hashed = F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in DECIMAL_HASH_COLUMNS])))
    return staged.select(*[c for c in staged.columns if c != "updated_at"],
                         hashed.alias("row_hash"), "updated_at")


# ---- reference SQL (DuckDB) stating what the reports above return

_EXACT = "CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"

DUPLICATE_DELIVERIES_SQL = f"""WITH {TXN_CTE}
SELECT id AS transaction_id, count(*) AS deliveries, count(DISTINCT landed_at) AS batches,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM txn GROUP BY id HAVING count(*) > 1"""

ATTACH_FRAUD_LABELS_SQL = f"""WITH {TXN_CTE}, {LABEL_CTE}
SELECT d.id AS transaction_id, d.date AS transaction_date, d.amount,
       CASE lower(l.is_fraud) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
FROM dtx d LEFT JOIN lab l ON l.transaction_id = d.id"""

FRAUD_RATE_BY_ENTRY_MODE_SQL = f"""WITH {TXN_CTE}, {LABEL_CTE}
SELECT use_chip, (errors IS NOT NULL AND errors <> '') AS has_error, count(*) AS labelled,
       count(*) FILTER (WHERE lower(l.is_fraud) = 'yes') AS fraud,
       count(*) FILTER (WHERE lower(l.is_fraud) = 'yes') / count(*) AS fraud_rate
FROM dtx d JOIN lab l ON l.transaction_id = d.id GROUP BY 1, 2"""

LABEL_COVERAGE_SQL = f"""WITH {TXN_CTE}, {LABEL_CTE}
SELECT CAST(year(d.date) AS INTEGER) AS year, count(*) AS txns, count(l.transaction_id) AS labelled,
       count(*) FILTER (WHERE lower(l.is_fraud) = 'yes') AS fraud
FROM dtx d LEFT JOIN lab l ON l.transaction_id = d.id GROUP BY 1
UNION ALL
SELECT NULL, 0, count(*), count(*) FILTER (WHERE lower(is_fraud) = 'yes')
FROM lab WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.id = lab.transaction_id)"""

MONTHLY_SPEND_BY_CATEGORY_SQL = f"""WITH {TXN_CTE}, {CODES_CTE}
SELECT CAST(date_trunc('month', d.date) AS DATE) AS month,
       regexp_replace(c.value, '^\\s+|\\s+$', '', 'g') AS category,
       count(*) AS txn_count, count(*) FILTER (WHERE amount < 0) AS refund_count,
       {_EXACT.format(c='amount')} AS total_amount
FROM dtx d LEFT JOIN codes c ON c.k = d.mcc GROUP BY 1, 2"""

COMPROMISED_CARD_EXPOSURE_SQL = f"""WITH {TXN_CTE},
fl AS (SELECT id AS card_id, arg_min(client_id, dump_ts) AS client_id,
              min(timezone('UTC', dump_ts)) AS flagged_at
       FROM card_dumps WHERE lower(regexp_replace(card_on_dark_web, '^\\s+|\\s+$', '', 'g')) = 'yes'
       GROUP BY id)
SELECT f.card_id, f.client_id, f.flagged_at, count(d.id) AS txns_after,
       coalesce({_EXACT.format(c='d.amount')}, 0.0) AS amount_after
FROM fl f LEFT JOIN dtx d ON d.card_id = f.card_id AND d.date >= f.flagged_at
GROUP BY f.card_id, f.client_id, f.flagged_at"""

TOP_MERCHANTS_BY_SPEND_SQL = f"""WITH {TXN_CTE},
per AS (SELECT merchant_id, {_EXACT.format(c='amount')} AS total, count(*) AS txn_count,
               count(DISTINCT card_id) AS distinct_cards FROM dtx GROUP BY merchant_id)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, merchant_id) AS INTEGER) AS rank,
       merchant_id, total, txn_count, distinct_cards
FROM per ORDER BY rank LIMIT 100"""

USER_ROLLING_30D_SPEND_SQL = f"""WITH {TXN_CTE}
SELECT id AS transaction_id, client_id, date AS transaction_date,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) OVER w AS DOUBLE) AS spend_30d, count(*) OVER w AS count_30d
FROM dtx
WINDOW w AS (PARTITION BY client_id, CASE WHEN client_id IS NULL THEN id END ORDER BY epoch_us(date)
             RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)"""

ERROR_COUNTS_BY_TYPE_SQL = f"""WITH {TXN_CTE},
names AS (SELECT date, amount,
                 unnest(list_distinct(list_filter(
                   list_transform(string_split(errors, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                   lambda x: x <> ''))) AS error
          FROM dtx WHERE errors IS NOT NULL)
SELECT CAST(year(date) AS INTEGER) AS year, error, count(*) AS txns, {_EXACT.format(c='amount')} AS amount
FROM names GROUP BY 1, 2"""

STATE_SPEND_BY_YEAR_SQL = f"""WITH {TXN_CTE},
per AS (SELECT CAST(year(date) AS INTEGER) AS year, merchant_state, count(*) AS txns,
               sum(CAST(amount AS DECIMAL(18,2))) AS spend
        FROM dtx WHERE merchant_state IS NOT NULL GROUP BY 1, 2)
SELECT year, merchant_state, txns, CAST(spend AS DOUBLE) AS spend,
       CASE WHEN sum(spend) OVER (PARTITION BY year) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM per"""

MERCHANT_CATEGORY_DRIFT_SQL = f"""WITH {TXN_CTE},
m AS (SELECT DISTINCT ON (key, dump_ts) key, value, timezone('UTC', dump_ts) AS dump_ts FROM mcc_ref),
ch AS (SELECT TRY_CAST(key AS INTEGER) AS mcc_code, dump_ts AS changed_at,
              lag(value) OVER (PARTITION BY key ORDER BY dump_ts) AS old_value, value AS new_value FROM m)
SELECT c.mcc_code, c.changed_at, c.old_value, c.new_value,
       (SELECT count(*) FROM dtx d WHERE d.mcc = c.mcc_code AND d.landed_at < c.changed_at) AS txns_before
FROM ch c WHERE c.old_value IS NOT NULL AND c.old_value <> c.new_value"""

ENRICH_LATEST_SQL = f"""WITH {TXN_CTE}, {CODES_CTE},
lu AS (SELECT DISTINCT ON (id) id, credit_score, {money_sql('yearly_income')} AS yearly_income
       FROM user_dumps ORDER BY id, dump_ts DESC),
lc AS (SELECT DISTINCT ON (id) id, card_brand FROM card_dumps ORDER BY id, dump_ts DESC)
SELECT d.id AS transaction_id, d.client_id AS user_id, d.amount, d.date AS transaction_date,
       u.credit_score, u.yearly_income, c.card_brand, lower(m.value) AS mcc_description
FROM dtx d LEFT JOIN lu u ON u.id = d.client_id LEFT JOIN lc c ON c.id = d.card_id
LEFT JOIN codes m ON m.k = d.mcc"""

DISTINCT_CARD_STATES_SQL = """
SELECT id AS card_id, client_id AS user_id, card_brand, card_type, credit_limit, has_chip, card_on_dark_web,
       min(timezone('UTC', dump_ts)) AS first_seen, count(DISTINCT dump_ts) AS dumps
FROM card_dumps GROUP BY ALL"""

QUARANTINE_INVALID_TRANSACTIONS_SQL = f"""WITH {TXN_CTE},
r AS (SELECT DISTINCT ON (id, landed_at) * FROM txn),
lu AS (SELECT DISTINCT id FROM user_dumps),
lc AS (SELECT DISTINCT ON (id) id, client_id FROM card_dumps ORDER BY id, dump_ts DESC),
mk AS (SELECT DISTINCT TRY_CAST(key AS INTEGER) AS k FROM mcc_ref WHERE TRY_CAST(key AS INTEGER) IS NOT NULL),
rules AS (
  SELECT r.id, r.landed_at, unnest(list_filter([
      CASE WHEN r.date IS NULL THEN 'no_date' END,
      CASE WHEN r.amount IS NULL THEN 'bad_amount' END,
      CASE WHEN u.id IS NULL THEN 'unknown_user' END,
      CASE WHEN c.id IS NULL THEN 'unknown_card' END,
      CASE WHEN c.id IS NOT NULL AND r.client_id IS DISTINCT FROM c.client_id THEN 'card_owner_mismatch' END,
      CASE WHEN m.k IS NULL THEN 'unknown_mcc' END], lambda x: x IS NOT NULL)) AS rule
  FROM r LEFT JOIN lu u ON u.id = r.client_id LEFT JOIN lc c ON c.id = r.card_id LEFT JOIN mk m ON m.k = r.mcc)
SELECT id, landed_at, rule FROM rules"""

MCC_INSERT_ONLY_DIM_SQL = """
SELECT TRY_CAST(key AS INTEGER) AS mcc_code, arg_min(value, dump_ts) AS mcc_description,
       min(timezone('UTC', dump_ts)) AS first_loaded
FROM mcc_ref WHERE TRY_CAST(key AS INTEGER) IS NOT NULL GROUP BY 1"""

STAGE_USERS_DECIMAL_SQL = f"""WITH
d AS (SELECT DISTINCT ON (id) * FROM user_dumps WHERE timezone('UTC', dump_ts) = TIMESTAMP '2020-01-01 00:00:00'),
s AS (
  SELECT id AS user_id, current_age, retirement_age, birth_year, birth_month, gender, address,
         CAST(latitude AS DECIMAL(9,6)) AS latitude, CAST(longitude AS DECIMAL(9,6)) AS longitude,
         CAST({money_sql('per_capita_income').replace('AS DOUBLE', 'AS DECIMAL(18,2)')} AS DECIMAL(18,2)) AS per_capita_income,
         CAST({money_sql('yearly_income').replace('AS DOUBLE', 'AS DECIMAL(18,2)')} AS DECIMAL(18,2)) AS yearly_income,
         CAST({money_sql('total_debt').replace('AS DOUBLE', 'AS DECIMAL(18,2)')} AS DECIMAL(18,2)) AS total_debt,
         credit_score, num_credit_cards
  FROM d)
SELECT *, md5(to_json([address, CAST(per_capita_income AS VARCHAR), CAST(yearly_income AS VARCHAR),
                       CAST(total_debt AS VARCHAR), CAST(credit_score AS VARCHAR),
                       CAST(num_credit_cards AS VARCHAR)])) AS row_hash,
       TIMESTAMP '2020-01-01 00:00:00' AS updated_at
FROM s"""
