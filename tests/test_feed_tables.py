"""Feed tables and the fact built from them, against a plain-Python reading of the same files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlake.jobs.delivered_facts import warehouse_from_files

UTC = dt.timezone.utc
FILES = "path string, body string, landed_at timestamp"


def _money(text):
    t = (text or "").replace("$", "").replace(",", "").strip()
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"\s*-?[0-9]+\s*", str(text)) else None


def _csv(body):
    head, *lines = [r for r in csv.reader(io.StringIO(body)) if r]
    head = [h.strip().lower().replace(" ", "_").replace("-", "_") for h in head]
    return [dict(zip(head, [v or None for v in r] + [None] * len(head))) for r in lines if len(r) <= len(head)]


def _json(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _truth(label):
    return {"yes": True, "no": False}.get(label.strip().lower())


def expected_facts(files):
    """``files`` holds (path, body, landed_at); the latest record of a key is the last in order of landing and path."""
    users, cards, transactions, codes, labels = {}, {}, {}, {}, {}
    for path, body, landed in sorted(files, key=lambda f: (f[2], f[0])):
        name = path.split("/")[-1]
        if re.match(r"(users|cards)_data.*\.csv$", name):
            into = users if name.startswith("users") else cards
            for r in _csv(body):
                if _int(r["id"]) is not None:
                    into.setdefault(_int(r["id"]), []).append((landed, r))
        elif re.match(r"transactions_data.*\.json$", name):
            records = _json(body)
            for r in records if isinstance(records, list) else []:
                if _int(r["id"]) is not None and r["date"]:
                    transactions[r["id"]] = r
        elif re.match(r"mcc_codes.*\.(csv|json)$", name):
            pairs = [(r["key"], r["value"]) for r in _csv(body)] if name.endswith("csv") else _json(body).items()
            codes |= {int(k): v.lower() for k, v in pairs}
        elif re.match(r"train_fraud_labels.*\.(csv|json)$", name):
            pairs = re.findall(r"'(\d+)': '(\w+)'", body) if name.endswith("csv") else _json(body)["target"].items()
            labels |= {int(k): _truth(v) for k, v in pairs}
    found = {}
    for i, t in transactions.items():
        date = dt.datetime.fromisoformat(t["date"]).replace(tzinfo=UTC)
        at = lambda rows: ([r for landed, r in rows if landed <= date] or [{}])[-1]
        user, card = at(users.get(t["client_id"], [])), at(cards.get(t["card_id"], []))
        amount, income = _money(t["amount"]), _money(user.get("yearly_income"))
        found[i] = (date.replace(tzinfo=None), t["client_id"], t["card_id"], amount, t["merchant"]["city"] == "ONLINE",
                    bool(t["errors"]), codes.get(t["mcc"]), _int(user.get("credit_score")), income, card.get("card_brand"),
                    card.get("card_type"), {"yes": True, "no": False}.get((card.get("card_on_dark_web") or "").lower()),
                    amount is not None and income is not None and amount > income / 12, labels.get(i))
    return found


def rows_of(facts):
    """Dates as UTC, whatever the time zone of this machine."""
    rows = facts.withColumn("transaction_date", F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss")).collect()
    found = {r[0]: (dt.datetime.fromisoformat(r[1]), *r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_facts_from_files_equal_a_plain_reading(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "landing_files.parquet")).to_pylist()
    files = [(r["path"], r["body"], r["landed_at"].replace(tzinfo=UTC)) for r in table]
    expected = expected_facts(files)
    assert expected and rows_of(warehouse_from_files(spark, folder)) == expected


def made_up_files():
    """Deliveries made up for these tests."""
    at = lambda year: dt.datetime(year, 1, 1, tzinfo=UTC)
    sale = lambda i, date, amount="$9000": {"id": i, "date": date, "client_id": 1, "card_id": 2, "amount": amount,
                                            "merchant": {"city": "ONLINE"}, "mcc": 7, "errors": ""}
    first = [("in/users_data_1.csv", "Id, Yearly-Income,Credit Score\n1,$1200,700\nx,$1,1\n", at(2016)),
             ("in/cards_data_1.csv", "id,Card Brand,card_type,card_on_dark_web\n2,Visa,Debit,No\n", at(2018)),
             ("in/transactions_data_1.json", json.dumps([sale(5, "2017-05-01 10:00:00"), sale(6, None), sale(None, "2017-01-01")]), at(2018)),
             ("in/transactions_data_2.json", '[{"id": 1, "da', at(2018)), ("in/notes.txt", "users_data", at(2018))]
    later = [("in/new/deep/transactions_data_3.json", json.dumps([sale(5, "2019-05-01 10:00:00", "$3"), sale(8, "2015-01-01 00:00:00")]), at(2017)),
             ("in/transactions_data_4.json", json.dumps([sale(9, "2018-01-01 00:00:00", "?")]), at(2019)),
             ("labels/train_fraud_labels_1.json", '{"target": {"9": "Yes", "5": "No", "8": "Ye', at(2019)),
             ("mcc_codes.json", '{"7": "Wine Repair"}', at(2019))]
    return first, later
