"""Jobs over the warehouse tables after all loads have run."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.expressions import exact_sum, month_start
from cardlake.functions.rules import card_tier
from cardlake.operators import quality
from cardlake.jobs.common import stored_distinct_transactions
from cardlake.operators.history import as_of
from cardlake.plans import gold, silver
from cardlake.plans.store import result_path, to_ts
from cardlake.plans.warehouse import (
    Warehouse, full_refresh, reset_user_history, run_warehouse,
)
from cardlake.sources.sinks import write_by_month
from cardlake.jobs.sql_fragments import (
    BRONZE_TXN_CTE, CARD_HISTORY_CTE, CREDIT_RATING_SQL, FACT_CTE, INCOME_BRACKET_SQL, LOADS_SQL, SILVER_CTE, TXN_CTE,
    USER_HISTORY_CTE, money_sql,
)
from cardlake.sources.tables import DEFAULT_LOAD_TIMES, read_source

FLAGSHIP_AS_OF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
USERS_AS_OF = dt.datetime(2018, 6, 30, tzinfo=dt.timezone.utc)


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of ``source_dir`` with every load applied (pending loads run first)."""
    return run_warehouse(spark, source_dir)


# ---- tables as stored after the last load

def bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("bronze_transactions")


def bronze_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("bronze_users")


def bronze_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("bronze_cards")


def bronze_mcc(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("bronze_mcc")


def card_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = warehouse(spark, source_dir).table("card_snapshot")
    hist.createOrReplaceTempView("card_history")
    return hist


def user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("user_history")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("silver_transactions")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("dim_users")


def dim_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("dim_cards")


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).table("fact_transactions")


def warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each of the ten tables holds right after each load."""
    return warehouse(spark, source_dir).row_counts()


def dim_users_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_natural_keys(dim_users(spark, source_dir), "user")


def dim_cards_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_natural_keys(dim_cards(spark, source_dir), "card")


def fact_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    return gold.fact_natural_keys(wh.table("silver_transactions"), wh.table("user_history"),
                                  wh.table("card_snapshot"))


def full_refresh_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact of a full refresh: rebuilt from the whole feed with the gates off, both histories kept.

    The refresh is a version of its own beside the loaded tables, which the other jobs go on reading.
    """
    refreshed = full_refresh(spark, source_dir, warehouse(spark, source_dir), DEFAULT_LOAD_TIMES[-1],
                             stored_distinct_transactions(spark, source_dir), job=f"refresh-{uuid.uuid4().hex}")
    return refreshed.table("fact_transactions")


def full_refresh_reset_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User history erased and rebuilt, in a version of its own: one open version per user of the current dump."""
    reset = reset_user_history(spark, source_dir, warehouse(spark, source_dir), DEFAULT_LOAD_TIMES[-1],
                               job=f"reset-{uuid.uuid4().hex}")
    return reset.table("user_history").select(
        "user_id_sk", "user_id_bk", "gender", "credit_score", "yearly_income", "total_debt", "valid_from", "valid_to",
        "is_current")


# ---- reports on the star schema

def spend_by_credit_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: last-30-day spend per current credit rating."""
    wh = warehouse(spark, source_dir)
    return gold.spend_by_credit_rating(wh.table("fact_transactions"), wh.table("dim_users"), FLAGSHIP_AS_OF)


def spend_by_rating_at_txn(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.spend_by_rating_at_txn(fact_natural_keys(spark, source_dir), FLAGSHIP_AS_OF)


def users_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = user_history(spark, source_dir)
    return as_of(hist, USERS_AS_OF).select(
        "user_id_bk", "credit_score", "yearly_income", "total_debt", "gender", "valid_from")


def cards_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-in-time view of all cards as they were at ``USERS_AS_OF`` (the card snapshot's versions)."""
    hist = warehouse(spark, source_dir).table("card_snapshot")
    return as_of(hist, USERS_AS_OF).select(
        "card_id_bk", "user_id", "card_brand", "card_type", "credit_limit", "card_on_dark_web", "valid_from")


def suspicious_spend_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    flagged = wh.table("fact_transactions").where(F.col("is_suspicious_high_amount"))
    versions = wh.table("user_history").select("user_id_sk", F.col("user_id_bk").alias("user_id"))
    return flagged.join(versions, "user_id_sk").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("suspicious_count"),
        exact_sum("amount").alias("suspicious_amount"),
        F.max("amount").alias("largest"),
        F.min("transaction_date").alias("first_at"),
    )


def card_tier_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly spend per tier the card had at transaction time, online and in person."""
    wh = warehouse(spark, source_dir)
    versions = wh.table("card_snapshot").select(
        "card_id_sk", card_tier("credit_limit").alias("card_tier"))
    # Summed per version first: the many facts without a version are one row per year in the join.
    per_version = wh.table("fact_transactions").groupBy(
        F.year("transaction_date").alias("year"), "is_online", "card_id_sk",
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(18,2)")).alias("s"))
    return per_version.join(versions, "card_id_sk", "left").groupBy("year", "card_tier", "is_online").agg(
        F.sum("n").alias("txns"), F.sum("s").cast("double").alias("spend"))


def user_version_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    per_version = wh.table("fact_transactions").where(F.col("user_id_sk").isNotNull()).groupBy("user_id_sk").agg(
        F.count(F.lit(1)).alias("txns"), exact_sum("amount").alias("spend"))
    hist = wh.table("user_history").select("user_id_sk", "user_id_bk", "valid_from", "credit_score")
    return hist.join(per_version, "user_id_sk", "left").select(
        "user_id_bk", "valid_from", "credit_score",
        F.coalesce("txns", F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )


def user_spend_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    users = wh.table("dim_users").select(F.col("user_id_bk").alias("user_id"), "credit_rating", "income_bracket")
    cards = wh.table("dim_cards").groupBy("user_id").agg(F.count(F.lit(1)).alias("current_cards"))
    txns = stored_distinct_transactions(spark, source_dir)
    spend = txns.groupBy(F.col("client_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("txns"),
        exact_sum("amount").alias("spend"),
        F.min("date").alias("first_txn"),
        F.max("date").alias("last_txn"),
        F.avg(F.when(F.col("merchant_city") == "ONLINE", 1.0).otherwise(0.0)).alias("online_share"),
    )
    return users.join(cards, "user_id", "left").join(spend, "user_id", "left").select(
        "user_id", "credit_rating", "income_bracket",
        F.coalesce("current_cards", F.lit(0)).cast("bigint").alias("current_cards"),
        F.coalesce("txns", F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        "first_txn", "last_txn", "online_share",
    )


def rating_income_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    users = dim_users(spark, source_dir)
    return users.cube("credit_rating", "income_bracket").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("yearly_income").alias("total_income"),
        F.avg("credit_score").alias("avg_score"),
    )


def debt_to_income_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    users = dim_users(spark, source_dir)
    ratio = F.when(F.col("yearly_income") > 0, F.col("total_debt") / F.col("yearly_income"))
    return users.withColumn("_ratio", ratio).groupBy("credit_rating").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_ratio").alias("with_ratio"),
        F.avg("_ratio").alias("avg_ratio"),
        F.count_if(F.col("_ratio") > 1).alias("over_one"),
    )


def write_partitioned_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact by transaction month, sorted by date, and read the layout back."""
    wh = warehouse(spark, source_dir)
    fact = wh.table("fact_transactions").select(
        "transaction_id", "transaction_date", "amount", "user_id_sk", "card_id_sk",
        "is_suspicious_high_amount", month_start("transaction_date").alias("txn_month"))
    path = result_path(spark, "fact_by_month")
    write_by_month(fact, path, "txn_month", "transaction_date")
    return spark.read.parquet(path).select(
        "transaction_id", "transaction_date", "amount", "user_id_sk", "card_id_sk",
        "is_suspicious_high_amount", "txn_month")


# ---- checks

def check_fact_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    findings = quality.check_unique(fact_transactions(spark, source_dir), "transaction_id")
    return quality.enforce_empty(findings, "fact uniqueness")


def check_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    source = stored_distinct_transactions(spark, source_dir)
    return quality.check_balance(source, fact_transactions(spark, source_dir))


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_references(fact_transactions(spark, source_dir))


def check_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_freshness(fact_transactions(spark, source_dir), "transaction_date", FLAGSHIP_AS_OF, 24)


def check_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    findings = quality.check_history_intervals(wh.table("user_history"), "user_id_bk", "user").unionByName(
        quality.check_history_intervals(wh.table("card_snapshot"), "card_id_bk", "card"))
    return quality.enforce_empty(findings, "history intervals")


# ---- the transaction gate

def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load: the mark that gated it and how many delivered rows it kept or dropped."""
    wh = warehouse(spark, source_dir)
    marks, before = [], None
    for entry in wh.log:
        marks.append((to_ts(entry["load_ts"]), to_ts(before) if before else None))
        before = entry["txn_mark"]
    loads = spark.createDataFrame(marks, "load_ts timestamp, mark timestamp")
    txns = read_source(spark, source_dir, "card_txns").select("landed_at", "date")
    counted = txns.groupBy(F.col("landed_at").alias("load_ts")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("date").isNull()).alias("dropped_no_date"),
        F.max("date").alias("_max"),
    )
    # kept needs the mark of each load: join the (few) load rows, then count per load.
    gated = txns.join(F.broadcast(loads), txns.landed_at == loads.load_ts).groupBy("load_ts").agg(
        F.count_if(F.col("date").isNotNull() & (F.col("mark").isNull() | (F.col("date") > F.col("mark"))))
        .alias("kept"))
    out = loads.join(counted, "load_ts", "left").join(gated, "load_ts", "left")
    delivered = F.coalesce("delivered", F.lit(0))
    kept = F.coalesce("kept", F.lit(0))
    no_date = F.coalesce("dropped_no_date", F.lit(0))
    return out.select(
        "load_ts", "mark",
        delivered.cast("bigint").alias("delivered"), kept.cast("bigint").alias("kept"),
        no_date.cast("bigint").alias("dropped_no_date"),
        (delivered - kept - no_date).cast("bigint").alias("dropped_late"),
    )


def late_rows_lost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated transactions the strict mark kept out of the warehouse."""
    txns = stored_distinct_transactions(spark, source_dir)
    appended = bronze_transactions(spark, source_dir).select(F.col("transaction_id").alias("id"))
    return txns.join(appended, "id", "left_anti").select(
        F.col("id").alias("transaction_id"), F.col("date").alias("transaction_date"),
        F.col("landed_at").alias("first_landed"), "deliveries")


# ---- reference SQL (DuckDB) stating what the warehouse jobs return

BRONZE_TRANSACTIONS_SQL = f"""WITH {TXN_CTE}, {BRONZE_TXN_CTE}
SELECT id AS transaction_id, date AS transaction_date, client_id AS user_id, card_id, amount, use_chip,
       merchant_id, merchant_city, merchant_state, zip, mcc, errors, landed_at AS bronze_updated_at
FROM bronze"""

HIGH_WATER_MARKS_SQL = f"""WITH {TXN_CTE}, {BRONZE_TXN_CTE}
SELECT loads.load_ts, m.mark,
       count(t.id) AS delivered,
       count(t.id) FILTER (WHERE t.date IS NOT NULL AND (m.mark IS NULL OR t.date > m.mark)) AS kept,
       count(t.id) FILTER (WHERE t.date IS NULL) AS dropped_no_date,
       count(t.id) FILTER (WHERE t.date IS NOT NULL AND m.mark IS NOT NULL AND t.date <= m.mark) AS dropped_late
FROM {LOADS_SQL} LEFT JOIN marks m ON m.load_ts = loads.load_ts LEFT JOIN txn t ON t.landed_at = loads.load_ts
GROUP BY loads.load_ts, m.mark"""

LATE_ROWS_LOST_SQL = f"""WITH {TXN_CTE}, {BRONZE_TXN_CTE}
SELECT id AS transaction_id, min(date) AS transaction_date, min(landed_at) AS first_landed,
       count(*) AS deliveries
FROM txn WHERE date IS NOT NULL AND id NOT IN (SELECT id FROM bronze) GROUP BY id"""

USER_HISTORY_SQL = f"""WITH {USER_HISTORY_CTE}
SELECT *, valid_to IS NULL AS is_current FROM uhist"""

DIM_USERS_SQL = f"""WITH {USER_HISTORY_CTE}
SELECT user_id_sk, user_id_bk, current_age, retirement_age, birth_year, birth_month, gender, address,
       latitude, longitude, per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards,
       updated_at AS last_updated_at, {CREDIT_RATING_SQL.format(c='credit_score')} AS credit_rating,
       {INCOME_BRACKET_SQL.format(c='yearly_income')} AS income_bracket
FROM uhist WHERE valid_to IS NULL"""

USERS_AS_OF_SQL = f"""WITH {USER_HISTORY_CTE}
SELECT user_id_bk, credit_score, yearly_income, total_debt, gender, valid_from FROM uhist
WHERE valid_from <= TIMESTAMP '2018-06-30 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2018-06-30 00:00:00')"""

SPEND_BY_CREDIT_RATING_SQL = f"""WITH {TXN_CTE}, {BRONZE_TXN_CTE}, {USER_HISTORY_CTE},
matched AS (
  SELECT f.amount, u.valid_to IS NULL AS is_current, u.credit_score
  FROM fact_rows f JOIN uhist u ON u.user_id_bk = f.client_id AND u.valid_from <= f.date
       AND (u.valid_to IS NULL OR f.date < u.valid_to)
  WHERE f.date > TIMESTAMP '2019-12-02 00:00:00')
SELECT {CREDIT_RATING_SQL.format(c='credit_score')} AS credit_rating,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend
FROM matched WHERE is_current GROUP BY 1"""

CHECK_BALANCE_SQL = f"""WITH {TXN_CTE}, {BRONZE_TXN_CTE},
s AS (SELECT count(*) AS source_rows, sum(CAST(amount AS DECIMAL(18,2))) AS source_total FROM dtx),
f AS (SELECT count(*) AS fact_rows, sum(CAST(amount AS DECIMAL(18,2))) AS fact_total FROM fact_rows)
SELECT source_rows, CAST(source_total AS DOUBLE) AS source_total, fact_rows, CAST(fact_total AS DOUBLE) AS fact_total,
       CAST(coalesce(source_total, 0) - coalesce(fact_total, 0) AS DOUBLE) AS difference,
       (coalesce(source_total, 0) - coalesce(fact_total, 0) = 0 AND source_rows = fact_rows) AS balanced
FROM s, f"""

CARD_SNAPSHOT_SQL = f"""WITH {CARD_HISTORY_CTE}
SELECT *, valid_to IS NULL AS is_current, card_id_sk AS version_id FROM chist"""

DIM_CARDS_SQL = f"""WITH {CARD_HISTORY_CTE}
SELECT card_id_sk, card_id_bk, user_id, card_brand, card_type, credit_limit, has_chip, card_on_dark_web,
       valid_from AS last_issued_at,
       CASE WHEN credit_limit >= 20000 THEN 'Premium' WHEN credit_limit >= 10000 THEN 'Gold'
            ELSE 'Standard' END AS card_tier,
       CASE WHEN card_on_dark_web THEN 'CRITICAL - REISSUE REQUIRED' ELSE 'Safe' END AS security_status
FROM chist WHERE valid_to IS NULL"""

SILVER_TRANSACTIONS_SQL = f"""WITH {TXN_CTE}, {BRONZE_TXN_CTE}, {SILVER_CTE}
SELECT id AS transaction_id, date AS transaction_date, client_id AS user_id, card_id, amount, use_chip,
       merchant_id, merchant_city, merchant_state, zip, errors, mcc_description,
       coalesce(merchant_city = 'ONLINE', false) AS is_online,
       (errors IS NOT NULL AND errors <> '') AS has_error, landed_at AS silver_updated_at
FROM silver"""

FACT_TRANSACTIONS_SQL = f"""WITH {TXN_CTE}, {BRONZE_TXN_CTE}, {SILVER_CTE}, {USER_HISTORY_CTE}, {CARD_HISTORY_CTE}
SELECT s.id AS transaction_id, s.date AS transaction_date, s.amount,
       coalesce(s.merchant_city = 'ONLINE', false) AS is_online,
       (s.errors IS NOT NULL AND s.errors <> '') AS has_error, s.mcc_description, s.merchant_city,
       s.merchant_state, u.user_id_sk, u.credit_score AS user_credit_score_at_txn,
       u.yearly_income AS user_income_at_txn, u.total_debt AS user_debt_at_txn,
       c.card_id_sk, c.card_brand, c.card_type, c.card_on_dark_web AS card_compromised_at_txn,
       coalesce(s.amount > u.yearly_income / 12, false) AS is_suspicious_high_amount
FROM silver s
LEFT JOIN uhist u ON u.user_id_bk = s.client_id AND u.valid_from <= s.date
     AND (u.valid_to IS NULL OR s.date < u.valid_to)
LEFT JOIN chist c ON c.card_id_bk = s.card_id AND c.valid_from <= s.date
     AND (c.valid_to IS NULL OR s.date < c.valid_to)"""

_FACT_WITH = f"WITH {TXN_CTE}, {BRONZE_TXN_CTE}, {SILVER_CTE}, {USER_HISTORY_CTE}, {CARD_HISTORY_CTE}, {FACT_CTE}"

FACT_NATURAL_KEYS_SQL = f"""{_FACT_WITH}
SELECT transaction_id, transaction_date, amount, is_online, has_error, mcc_description, merchant_city,
       merchant_state, user_id_bk AS user_id, user_credit_score_at_txn, user_income_at_txn, user_debt_at_txn,
       CASE WHEN user_id_bk IS NOT NULL THEN {CREDIT_RATING_SQL.format(c='user_credit_score_at_txn')} END
         AS user_rating_at_txn,
       card_id_bk AS card_id, card_brand, card_type, card_compromised_at_txn, is_suspicious_high_amount
FROM fact"""

SPEND_BY_RATING_AT_TXN_SQL = f"""{_FACT_WITH}
SELECT CASE WHEN user_id_bk IS NOT NULL THEN {CREDIT_RATING_SQL.format(c='user_credit_score_at_txn')} END
         AS credit_rating,
       count(*) AS txn_count, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend
FROM fact WHERE transaction_date > TIMESTAMP '2019-12-02 00:00:00' GROUP BY 1"""

CHECK_REFERENCES_SQL = f"""{_FACT_WITH}
SELECT count(*) AS fact_rows, count(*) FILTER (WHERE user_id_sk IS NULL) AS missing_user,
       count(*) FILTER (WHERE card_id_sk IS NULL) AS missing_card,
       count(*) FILTER (WHERE user_id_sk IS NULL AND card_id_sk IS NULL) AS missing_both,
       count(*) FILTER (WHERE user_id_sk IS NULL) = 0 AND count(*) FILTER (WHERE card_id_sk IS NULL) = 0
         AS complete
FROM fact"""

CARD_TIER_SPEND_SQL = f"""{_FACT_WITH}
SELECT CAST(year(transaction_date) AS INTEGER) AS year,
       CASE WHEN card_id_sk IS NULL THEN NULL WHEN card_limit_at_txn >= 20000 THEN 'Premium'
            WHEN card_limit_at_txn >= 10000 THEN 'Gold' ELSE 'Standard' END AS card_tier,
       is_online, count(*) AS txns, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS spend
FROM fact GROUP BY 1, 2, 3"""

SUSPICIOUS_SPEND_BY_USER_SQL = f"""{_FACT_WITH}
SELECT user_id_bk AS user_id, count(*) AS suspicious_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS suspicious_amount, max(amount) AS largest,
       min(transaction_date) AS first_at
FROM fact WHERE is_suspicious_high_amount GROUP BY user_id_bk"""

USER_VERSION_SPEND_SQL = f"""{_FACT_WITH}
SELECT u.user_id_bk, u.valid_from, u.credit_score, count(f.transaction_id) AS txns,
       coalesce(CAST(sum(CAST(f.amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS spend
FROM uhist u LEFT JOIN fact f ON f.user_id_sk = u.user_id_sk
GROUP BY u.user_id_sk, u.user_id_bk, u.valid_from, u.credit_score"""

RATING_INCOME_CUBE_SQL = f"""WITH {USER_HISTORY_CTE},
d AS (SELECT {CREDIT_RATING_SQL.format(c='credit_score')} AS credit_rating,
             {INCOME_BRACKET_SQL.format(c='yearly_income')} AS income_bracket, yearly_income, credit_score
      FROM uhist WHERE valid_to IS NULL)
SELECT credit_rating, income_bracket, count(*) AS users, sum(yearly_income) AS total_income,
       avg(credit_score) AS avg_score
FROM d GROUP BY CUBE (credit_rating, income_bracket)"""

DEBT_TO_INCOME_BY_RATING_SQL = f"""WITH {USER_HISTORY_CTE},
d AS (SELECT {CREDIT_RATING_SQL.format(c='credit_score')} AS credit_rating,
             CASE WHEN yearly_income > 0 THEN total_debt / yearly_income END AS ratio
      FROM uhist WHERE valid_to IS NULL)
SELECT credit_rating, count(*) AS users, count(ratio) AS with_ratio, avg(ratio) AS avg_ratio,
       count(*) FILTER (WHERE ratio > 1) AS over_one
FROM d GROUP BY credit_rating"""

BRONZE_USERS_SQL = f"""WITH {USER_HISTORY_CTE}
SELECT DISTINCT ON (id) id AS user_id, current_age, retirement_age, birth_year, birth_month, gender, address,
       latitude, longitude, {money_sql('per_capita_income')} AS per_capita_income,
       {money_sql('yearly_income')} AS yearly_income, {money_sql('total_debt')} AS total_debt, credit_score,
       num_credit_cards, timezone('UTC', created_at) AS created_at, fp AS bronze_row_hash,
       dump_ts AS bronze_updated_at
FROM uchg WHERE prev_fp IS NULL OR prev_fp <> fp ORDER BY id, dump_ts DESC"""

BRONZE_CARDS_SQL = f"""WITH {CARD_HISTORY_CTE}
SELECT DISTINCT ON (id) id AS card_id, client_id AS user_id, card_brand, card_type, card_number, expires,
       has_chip, num_cards_issued, {money_sql('credit_limit')} AS credit_limit, acct_open_date,
       year_pin_last_changed,
       CASE lower(card_on_dark_web) WHEN 'yes' THEN true WHEN 'no' THEN false END AS card_on_dark_web,
       fp AS bronze_row_hash, dump_ts AS bronze_updated_at
FROM ctaken ORDER BY id, dump_ts DESC"""

BRONZE_MCC_SQL = f"""WITH
m AS (SELECT DISTINCT ON (key, dump_ts) key, value, timezone('UTC', dump_ts) AS dump_ts FROM mcc_ref
      WHERE timezone('UTC', dump_ts) IN (SELECT load_ts FROM {LOADS_SQL})),
f AS (SELECT *, md5(concat_ws(chr(31), coalesce(key, 'NA'), coalesce(value, 'NA'))) AS fp FROM m),
t AS (SELECT *, lag(fp) OVER (PARTITION BY TRY_CAST(key AS INTEGER) ORDER BY dump_ts) AS prev_fp FROM f)
SELECT DISTINCT ON (TRY_CAST(key AS INTEGER)) TRY_CAST(key AS INTEGER) AS mcc_code,
       lower(value) AS mcc_description, fp AS bronze_row_hash, dump_ts AS bronze_updated_at
FROM t WHERE prev_fp IS NULL OR prev_fp <> fp ORDER BY TRY_CAST(key AS INTEGER), dump_ts DESC"""

DIM_USERS_NATURAL_KEYS_SQL = f"""WITH {USER_HISTORY_CTE}
SELECT user_id_bk AS user_id, current_age, retirement_age, birth_year, birth_month, gender, address,
       latitude, longitude, per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards,
       updated_at AS last_updated_at, {CREDIT_RATING_SQL.format(c='credit_score')} AS credit_rating,
       {INCOME_BRACKET_SQL.format(c='yearly_income')} AS income_bracket
FROM uhist WHERE valid_to IS NULL"""

DIM_CARDS_NATURAL_KEYS_SQL = f"""WITH {CARD_HISTORY_CTE}
SELECT card_id_bk AS card_id, user_id, card_brand, card_type, credit_limit, has_chip, card_on_dark_web,
       valid_from AS last_issued_at,
       CASE WHEN credit_limit >= 20000 THEN 'Premium' WHEN credit_limit >= 10000 THEN 'Gold'
            ELSE 'Standard' END AS card_tier,
       CASE WHEN card_on_dark_web THEN 'CRITICAL - REISSUE REQUIRED' ELSE 'Safe' END AS security_status
FROM chist WHERE valid_to IS NULL"""

CHECK_FRESHNESS_SQL = f"""{_FACT_WITH}
SELECT max(transaction_date) AS newest, TIMESTAMP '2020-01-01 00:00:00' AS as_of, CAST(24 AS INTEGER) AS sla_hours,
       coalesce(max(transaction_date) >= TIMESTAMP '2019-12-31 00:00:00', false) AS fresh
FROM fact"""

CARDS_AS_OF_SQL = f"""WITH {CARD_HISTORY_CTE}
SELECT card_id_bk, user_id, card_brand, card_type, credit_limit, card_on_dark_web, valid_from FROM chist
WHERE valid_from <= TIMESTAMP '2018-06-30 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2018-06-30 00:00:00')"""

USER_SPEND_PROFILE_SQL = f"""WITH {TXN_CTE}, {USER_HISTORY_CTE}, {CARD_HISTORY_CTE},
cc AS (SELECT user_id, count(*) AS n FROM chist WHERE valid_to IS NULL GROUP BY user_id),
sp AS (SELECT client_id, count(*) AS txns, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS spend,
              min(date) AS first_txn, max(date) AS last_txn,
              avg(CASE WHEN merchant_city = 'ONLINE' THEN 1.0 ELSE 0.0 END) AS online_share
       FROM dtx GROUP BY client_id)
SELECT u.user_id_bk AS user_id, {CREDIT_RATING_SQL.format(c='u.credit_score')} AS credit_rating,
       {INCOME_BRACKET_SQL.format(c='u.yearly_income')} AS income_bracket,
       coalesce(cc.n, 0) AS current_cards, coalesce(sp.txns, 0) AS txns, coalesce(sp.spend, 0.0) AS spend,
       sp.first_txn, sp.last_txn, sp.online_share
FROM uhist u LEFT JOIN cc ON cc.user_id = u.user_id_bk LEFT JOIN sp ON sp.client_id = u.user_id_bk
WHERE u.valid_to IS NULL"""
