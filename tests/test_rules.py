"""Business rules and value parsing on hand-picked edge values."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardlake.functions import expressions as X
from cardlake.functions import rules as R


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def _apply(spark, values, fn, ddl="v string"):
    return [r[0] for r in _one_col(spark, values, ddl).select(fn(F.col("v"))).collect()]


def test_gender(spark):
    assert _apply(spark, ["M", "Male", "F", "Female", "male", "", None], R.normalize_gender) == \
        ["Male", "Male", "Female", "Female", "Other", "Other", "Other"]


def test_online_and_errors(spark):
    assert _apply(spark, ["ONLINE", "Online", " ONLINE", None], R.is_online) == [True, False, False, False]
    assert _apply(spark, ["Bad PIN", " ", "", None], R.has_error) == [True, True, False, False]


def test_credit_rating_bands(spark):
    got = _apply(spark, [800, 799, 740, 739, 670, 669, 580, 579, None], R.credit_rating, "v int")
    assert got == ["Excellent", "Very Good", "Very Good", "Good", "Good", "Fair", "Fair", "Poor", "Poor"]


def test_income_bracket_is_strict(spark):
    got = _apply(spark, [100000.01, 100000.0, 50000.01, 50000.0, None], R.income_bracket, "v double")
    assert got == ["High Income", "Middle Income", "Middle Income", "Low Income", "Low Income"]


def test_card_tier_and_security(spark):
    assert _apply(spark, [20000.0, 19999.99, 10000.0, 9999.99, None], R.card_tier, "v double") == \
        ["Premium", "Gold", "Gold", "Standard", "Standard"]
    assert _apply(spark, [True, False, None], R.security_status, "v boolean") == \
        ["CRITICAL - REISSUE REQUIRED", "Safe", "Safe"]


def test_suspicious_high_amount(spark):
    df = spark.createDataFrame([(5000.01, 60000.0), (1.0, 0.0), (5000.0, 60000.0), (-9000.0, 60000.0),
                                (9000.0, None), (None, 60000.0)], "a double, i double")
    got = [r[0] for r in df.select(R.is_suspicious_high_amount("a", "i")).collect()]
    assert got == [True, True, False, False, False, False]


def test_money_text(spark):
    got = _apply(spark, ["$12.50", "$-7.00", "$1,204.00", " $35189 ", "12", "abc", "$", "", None, "1.2.3"],
                 X.money)
    assert got == [12.5, -7.0, 1204.0, 35189.0, 12.0, None, None, None, None, None]


def test_fingerprint_stand_ins(spark):
    df = spark.createDataFrame([(None, "x"), ("0", "x"), ("0", "y"), ("0|", "x")], "a string, b string")
    fp = [r[0] for r in df.select(X.fingerprint({"a": "0", "b": "NA"})).collect()]
    assert fp[0] == fp[1]          # a NULL hashes like its stand-in
    assert len({fp[1], fp[2], fp[3]}) == 3


def test_yes_no_and_boolean(spark):
    assert _apply(spark, ["Yes", "no", "YES", "maybe", None], X.yes_no) == [True, False, True, None, None]
    assert _apply(spark, ["on", "OFF", " y ", "0", "t", "x"], X.to_boolean) == [True, False, True, False, True, None]
