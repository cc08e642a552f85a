"""Type-2 history, gates and point-in-time joins on small made-up loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardlake.operators.history import point_in_time_join, version_key
from cardlake.operators.incremental import after_high_water, from_high_water
from cardlake.plans import bronze, gold, silver
from cardlake.sources.tables import source_schema

T1, T2, T3 = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2016, 2017, 2018))


def _user(uid, score, ts, age=40, income="$60000"):
    return (uid, age, 65, 1980, 1, "M", "1 Main St", 1.0, 2.0, "$20000", income, "$1000", score, 2,
            dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc), ts)


def _card(cid, limit, ts, chip="YES", dark="No", owner=1):
    return (cid, owner, "Visa", "Debit", "4000", "01/2020", chip, 1, limit, "01/2010", 2012, dark, ts)


def _run_users(spark, dumps):
    stored, hist = None, None
    for ts in (T1, T2, T3):
        rows = [r for r in dumps if r[-1] == ts]
        if not rows:
            continue
        raw = spark.createDataFrame(rows, source_schema("user_dumps"))
        stored = bronze.upsert_changed(stored, bronze.stage_users(raw, ts), "user_id")
        stamped = stored.where(F.col("bronze_updated_at") == F.lit(ts))
        hist = silver.user_history(hist, stamped, ts)
    return stored, hist


def test_change_and_revert_makes_three_versions(spark):
    _, hist = _run_users(spark, [_user(1, 700, T1), _user(1, 650, T2), _user(1, 700, T3)])
    rows = hist.orderBy("valid_from").select("credit_score", "valid_from", "valid_to", "is_current").collect()
    assert [r.credit_score for r in rows] == [700, 650, 700]
    assert rows[0].valid_to == rows[1].valid_from and rows[1].valid_to == rows[2].valid_from
    assert [r.is_current for r in rows] == [False, False, True]
    assert hist.select("user_id_sk").distinct().count() == 3


def test_untracked_change_and_absence(spark):
    stored, hist = _run_users(spark, [_user(1, 700, T1), _user(2, 700, T1), _user(1, 700, T2, age=41)])
    assert hist.count() == 2                              # age is not tracked; user 2 absent at T2
    assert hist.where("is_current").count() == 2
    assert stored.where("user_id = 1").first().current_age == 40


def _cards_hist(spark, dumps, deletes):
    stored, hist = None, None
    for ts in (T1, T2, T3):
        raw = spark.createDataFrame([r for r in dumps if r[-1] == ts], source_schema("card_dumps"))
        stored = bronze.upsert_changed(stored, bronze.stage_cards(raw, ts), "card_id")
        hist = silver.card_history(hist, stored, ts, present=raw.select("id") if deletes else None)
    return hist


def test_delete_and_return_leaves_a_gap(spark):
    dumps = [_card(10, "$100", T1), _card(11, "$100", T1), _card(11, "$100", T2),
             _card(10, "$100", T3), _card(11, "$100", T3)]
    hist = _cards_hist(spark, dumps, deletes=True)
    rows = hist.where("card_id_bk = 10").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to) for r in rows] == [(T1.replace(tzinfo=None), T2.replace(tzinfo=None)),
                                                          (T3.replace(tzinfo=None), None)]
    plain = _cards_hist(spark, dumps, deletes=False)
    assert plain.where("card_id_bk = 10").count() == 1    # bronze never deletes


def test_chip_change_versions_card_and_null_limit_is_a_change(spark):
    dumps = [_card(10, "$100", T1, chip="NO"), _card(10, "$100", T2, chip="YES"),
             _card(12, None, T1), _card(12, "0", T2), _card(13, None, T1), _card(13, "$0", T2)]
    hist = _cards_hist(spark, dumps, deletes=False)
    # has_chip alone does not pass the bronze fingerprint, so no new version arrives
    assert hist.where("card_id_bk = 10").count() == 1
    # a NULL limit fingerprints like the raw text '0', so bronze keeps the NULL and no version opens;
    # the raw text '$0' differs from the stand-in, so that card gets a second version
    assert hist.where("card_id_bk = 12").count() == 1
    assert hist.where("card_id_bk = 13").count() == 2


def test_lookalike_card_passes_per_card_gate_only(spark):
    t1 = spark.createDataFrame([_card(20, "$500", T1)], source_schema("card_dumps"))
    t2 = spark.createDataFrame([_card(21, "$500", T2)], source_schema("card_dumps"))
    stored = bronze.upsert_changed(None, bronze.stage_cards(t1, T1), "card_id")
    per_card = bronze.upsert_changed(stored, bronze.stage_cards(t2, T2), "card_id")
    global_ = bronze.upsert_changed(stored, bronze.stage_cards(t2, T2), "card_id", gate="global")
    assert per_card.count() == 2 and global_.count() == 1


def test_point_in_time_edges(spark):
    hist = spark.createDataFrame(
        [(1, "v1", T1, T2), (1, "v2", T2, None)],
        "k bigint, sk string, valid_from timestamp, valid_to timestamp")
    before = dt.datetime(2015, 6, 1, tzinfo=dt.timezone.utc)
    txns = spark.createDataFrame([(100, 1, before), (101, 1, T1), (102, 1, T2)], "id bigint, k bigint, ts timestamp")
    out = point_in_time_join(txns, hist, "k", "k", "ts", {"sk": "sk"}).orderBy("id").collect()
    assert [r.sk for r in out] == [None, "v1", "v2"]


def test_facts_meet_the_versions_of_their_user_and_card_in_one_join(spark):
    """Same versions as by joining users and then cards, also for missing ids, gaps and pairs seen once."""
    def history(entity, columns):
        rows = [(1, T1, T2), (1, T2, None), (2, T1, T2), (3, T2, None)]
        versions = spark.createDataFrame(rows, f"{entity}_id_bk long, valid_from timestamp, valid_to timestamp")
        return versions.withColumns({f"{entity}_id_sk": version_key(f"{entity}_id_bk", "valid_from"), **columns})

    year = F.year("valid_from")
    users = history("user", {"credit_score": year, "yearly_income": year * 1.0, "total_debt": year * 2.0})
    cards = history("card", {"card_brand": year.cast("string"), "card_type": F.lit("Debit"), "card_on_dark_web": F.lit(False)})
    ids, times = (None, 1, 2, 3, 4), (T1 - dt.timedelta(days=1), T1, T2 - dt.timedelta(days=1), T2, T2 + dt.timedelta(days=1))
    rows = [(u, c, t) for u in ids for c in ids for t in times]
    txns = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)],
                                 "transaction_id long, user_id long, card_id long, transaction_date timestamp").selectExpr(
        "*", "5.0D amount", "false is_online", "false has_error", "'a' mcc_description", "'b' merchant_city", "'c' merchant_state")
    taken = ["transaction_id", *gold.USER_VERSION_TAKE, *gold.CARD_VERSION_TAKE]
    for mark in (None, T1, T2):
        pairs = gold.pair_versions(txns, users, cards, mark)
        facts = gold.fact_transactions(txns, spark.createDataFrame(pairs.collect(), pairs.schema), mark, deduplicate=False)
        plain = gold.join_versions(txns if mark is None else txns.where(F.col("transaction_date") > F.lit(mark)), users, cards)
        assert sorted(map(str, facts.select(taken).collect())) == sorted(map(str, plain.select(taken).collect()))
        assert facts._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_marks(spark):
    def jan(d):
        return dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc)
    src = spark.createDataFrame([(1, jan(9)), (2, jan(10)), (3, jan(11)), (4, None)], "id int, d timestamp")
    assert [r.id for r in after_high_water(src, "d", jan(10)).collect()] == [3]
    assert sorted(r.id for r in from_high_water(src, "d", jan(10)).collect()) == [2, 3]
    assert sorted(r.id for r in after_high_water(src, "d", None).collect()) == [1, 2, 3]
