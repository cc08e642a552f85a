"""Shared pieces of the reference SQL (DuckDB dialect) that states what some jobs return.

The reference SQL runs over the raw feeds registered as views under their
names; it is used by the test suite to check the Spark jobs independently.
Timestamps are turned into UTC wall-clock values first.
"""

# Money text as a number: '$', ',' and surrounding blanks dropped, then an optional minus,
# digits and an optional fraction; anything else is NULL.
def money_sql(col: str) -> str:
    stripped = f"regexp_replace(replace(replace({col}, '$', ''), ',', ''), '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({stripped}, '^-?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST({stripped} AS DOUBLE) END")


# The five load times.
LOADS_SQL = ("(VALUES (TIMESTAMP '2016-01-01 00:00:00'), (TIMESTAMP '2017-01-01 00:00:00'), "
             "(TIMESTAMP '2018-01-01 00:00:00'), (TIMESTAMP '2019-01-01 00:00:00'), "
             "(TIMESTAMP '2020-01-01 00:00:00')) AS loads(load_ts)")

# Delivered transactions with money parsed, and the distinct transactions (earliest delivery per id).
TXN_CTE = f"""
txn AS (
  SELECT id, timezone('UTC', date) AS date, client_id, card_id, {money_sql('amount')} AS amount,
         use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors,
         timezone('UTC', landed_at) AS landed_at
  FROM card_txns),
dtx AS (SELECT DISTINCT ON (id) * FROM txn WHERE date IS NOT NULL ORDER BY id, landed_at)"""

# One label per transaction id.
LABEL_CTE = """
lab AS (SELECT DISTINCT ON (transaction_id) transaction_id, is_fraud FROM fraud_flags)"""

# Latest value of every merchant category code.
CODES_CTE = """
codes AS (SELECT DISTINCT ON (k) TRY_CAST(key AS INTEGER) AS k, value
          FROM mcc_ref WHERE TRY_CAST(key AS INTEGER) IS NOT NULL ORDER BY k, dump_ts DESC)"""

# Bronze transactions: a row loads when its date is above every date delivered by earlier loads.
BRONZE_TXN_CTE = f"""
marks AS (
  SELECT landed_at AS load_ts,
         max(max(date)) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM txn WHERE landed_at IN (SELECT load_ts FROM {LOADS_SQL}) GROUP BY landed_at),
bronze AS (
  SELECT t.* FROM txn t JOIN marks m ON m.load_ts = t.landed_at
  WHERE t.date IS NOT NULL AND (m.mark IS NULL OR t.date > m.mark)),
fact_rows AS (SELECT DISTINCT ON (id) * FROM bronze ORDER BY id)"""

# User history: a version starts whenever a user's fingerprint differs from its previous dump row.
USER_HISTORY_CTE = f"""
udump AS (
  SELECT DISTINCT ON (id, dump_ts) * REPLACE (timezone('UTC', dump_ts) AS dump_ts)
  FROM user_dumps WHERE timezone('UTC', dump_ts) IN (SELECT load_ts FROM {LOADS_SQL})),
ufp AS (
  SELECT *, md5(concat_ws(chr(31), coalesce(address, 'NA'), coalesce(per_capita_income, 'NA'),
                coalesce(yearly_income, '0'), coalesce(total_debt, '0'),
                coalesce(CAST(credit_score AS VARCHAR), 'false'),
                coalesce(CAST(num_credit_cards AS VARCHAR), 'NA'))) AS fp
  FROM udump),
uchg AS (SELECT *, lag(fp) OVER (PARTITION BY id ORDER BY dump_ts) AS prev_fp FROM ufp),
uhist AS (
  SELECT md5(CAST(id AS VARCHAR) || '-' || strftime(dump_ts, '%Y-%m-%d %H:%M:%S.%f')) AS user_id_sk,
         id AS user_id_bk, current_age, retirement_age, birth_year, birth_month,
         CASE WHEN gender IN ('M', 'Male') THEN 'Male' WHEN gender IN ('F', 'Female') THEN 'Female'
              ELSE 'Other' END AS gender,
         address, latitude, longitude, {money_sql('per_capita_income')} AS per_capita_income,
         {money_sql('yearly_income')} AS yearly_income, {money_sql('total_debt')} AS total_debt,
         credit_score, num_credit_cards, fp AS bronze_row_hash, timezone('UTC', created_at) AS created_at,
         dump_ts AS updated_at, dump_ts AS valid_from,
         lead(dump_ts) OVER (PARTITION BY id ORDER BY dump_ts) AS valid_to
  FROM uchg WHERE prev_fp IS NULL OR prev_fp <> fp)"""

CREDIT_RATING_SQL = ("CASE WHEN {c} >= 800 THEN 'Excellent' WHEN {c} >= 740 THEN 'Very Good' "
                     "WHEN {c} >= 670 THEN 'Good' WHEN {c} >= 580 THEN 'Fair' ELSE 'Poor' END")
INCOME_BRACKET_SQL = ("CASE WHEN {c} > 100000 THEN 'High Income' WHEN {c} > 50000 THEN 'Middle Income' "
                      "ELSE 'Low Income' END")

# Card snapshot: bronze takes a dump row when its fingerprint differs from the card's previous
# dump row; a version opens whenever a taken row's five checked values differ from the last one.
CARD_HISTORY_CTE = f"""
cdump AS (
  SELECT DISTINCT ON (id, dump_ts) * REPLACE (timezone('UTC', dump_ts) AS dump_ts)
  FROM card_dumps WHERE timezone('UTC', dump_ts) IN (SELECT load_ts FROM {LOADS_SQL})),
cfp AS (
  SELECT *, md5(concat_ws(chr(31), coalesce(card_brand, 'NA'), coalesce(card_type, 'NA'),
                coalesce(credit_limit, '0'), coalesce(CAST(num_cards_issued AS VARCHAR), '0'),
                coalesce(card_on_dark_web, 'false'))) AS fp
  FROM cdump),
ctaken AS (
  SELECT * FROM (SELECT *, lag(fp) OVER (PARTITION BY id ORDER BY dump_ts) AS prev_fp FROM cfp)
  WHERE prev_fp IS NULL OR prev_fp <> fp),
cstate AS (
  SELECT id, client_id, card_brand, card_type, {money_sql('credit_limit')} AS credit_limit, has_chip,
         CASE lower(card_on_dark_web) WHEN 'yes' THEN true WHEN 'no' THEN false END AS card_on_dark_web,
         dump_ts
  FROM ctaken),
cchg AS (
  SELECT *, lag(struct_pack(card_brand, card_type, credit_limit, has_chip, card_on_dark_web))
              OVER (PARTITION BY id ORDER BY dump_ts) AS prev_state,
         row_number() OVER (PARTITION BY id ORDER BY dump_ts) AS n
  FROM cstate),
chist AS (
  SELECT md5(CAST(id AS VARCHAR) || '-' || strftime(dump_ts, '%Y-%m-%d %H:%M:%S.%f')) AS card_id_sk,
         id AS card_id_bk, client_id AS user_id, card_brand, card_type, credit_limit, has_chip,
         card_on_dark_web, dump_ts AS valid_from,
         lead(dump_ts) OVER (PARTITION BY id ORDER BY dump_ts) AS valid_to
  FROM cchg
  WHERE n = 1 OR prev_state IS DISTINCT FROM
        struct_pack(card_brand, card_type, credit_limit, has_chip, card_on_dark_web))"""

# Category text of a bronze transaction: the lower-cased value of the latest code dump up to its load.
SILVER_CTE = f"""
mcc_at AS (
  SELECT DISTINCT ON (m.k, loads.load_ts) m.k, loads.load_ts, lower(m.value) AS mcc_description
  FROM (SELECT TRY_CAST(key AS INTEGER) AS k, value, timezone('UTC', dump_ts) AS dump_ts FROM mcc_ref) m
  JOIN {LOADS_SQL} ON m.dump_ts <= loads.load_ts
  ORDER BY m.k, loads.load_ts, m.dump_ts DESC),
silver AS (
  SELECT f.*, c.mcc_description FROM fact_rows f LEFT JOIN mcc_at c ON c.k = f.mcc AND c.load_ts = f.landed_at)"""

# The fact as loaded: every silver row with the user and card versions valid at its date.
FACT_CTE = """
fact AS (
  SELECT s.id AS transaction_id, s.date AS transaction_date, s.amount,
         coalesce(s.merchant_city = 'ONLINE', false) AS is_online,
         (s.errors IS NOT NULL AND s.errors <> '') AS has_error, s.mcc_description, s.merchant_city,
         s.merchant_state, u.user_id_sk, u.user_id_bk, u.credit_score AS user_credit_score_at_txn,
         u.yearly_income AS user_income_at_txn, u.total_debt AS user_debt_at_txn,
         c.card_id_sk, c.card_id_bk, c.credit_limit AS card_limit_at_txn, c.card_brand, c.card_type,
         c.card_on_dark_web AS card_compromised_at_txn,
         coalesce(s.amount > u.yearly_income / 12, false) AS is_suspicious_high_amount
  FROM silver s
  LEFT JOIN uhist u ON u.user_id_bk = s.client_id AND u.valid_from <= s.date
       AND (u.valid_to IS NULL OR s.date < u.valid_to)
  LEFT JOIN chist c ON c.card_id_bk = s.card_id AND c.valid_from <= s.date
       AND (c.valid_to IS NULL OR s.date < c.valid_to))"""
