"""Full dumps that arrive in parts are applied once whole, whatever the order of the parts."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.sources.tables import source_schema
from cardlake.streaming import dumps

TIMES = [dt.datetime(2020, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3)]
# Cards made up for the test: 1 stays, 2 leaves with the second dump and returns, 3 changes its brand.
CARDS = {0: {1: "Visa", 2: "Visa", 3: "Visa"}, 1: {1: "Visa", 3: "Amex"}, 2: {1: "Visa", 2: "Visa", 3: "Amex"}}
HISTORY = {(1, TIMES[0], None), (2, TIMES[0], TIMES[1]), (2, TIMES[2], None), (3, TIMES[0], TIMES[1]), (3, TIMES[1], None)}


class Sender:
    def __init__(self, spark):
        self.spark, self.folder = spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def send(self, dump: int, part: int) -> None:
        schema = source_schema("card_dumps")
        rows = [{"id": card, "client_id": card, "card_brand": brand, "dump_ts": TIMES[dump]}
                for card, brand in CARDS[dump].items() if card % 2 == part]
        data = self.spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        data.coalesce(1).withColumn("part", F.lit(part)).write.mode("append").parquet(f"{self.folder}/in")
        self.spark.createDataFrame([(TIMES[dump], part, 2, len(rows))], dumps.MANIFEST_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/manifest")

    def run(self):
        history = dumps.stream_dumps(self.spark, "card_dumps", dumps.apply_card_dump, f"{self.folder}/in",
                                     f"{self.folder}/manifest", f"{self.folder}/out", f"{self.folder}/checkpoint")
        utc = lambda c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssXXX")
        parse = lambda t: t and dt.datetime.fromisoformat(t)
        return {(card, parse(a), parse(b)) for card, a, b in history.select("card_id_bk", utc("valid_from"), utc("valid_to")).collect()}


def test_a_dump_in_three_runs_is_applied_after_its_last_part(spark):
    sender = Sender(spark)
    sender.send(0, 0)
    assert sender.run() == set()
    sender.send(0, 0)
    assert sender.run() == set()
    sender.send(0, 1)
    assert sender.run() == {(card, TIMES[0], None) for card in (1, 2, 3)} == sender.run()


@pytest.mark.parametrize("order", [[(2, 0), (0, 1), (2, 1), (1, 0), (0, 0), (1, 1)]])
def test_the_order_of_parts_does_not_matter(spark, order):
    assert sorted(order) == list(itertools.product(range(3), range(2)))
    sender = Sender(spark)
    for dump, part in order:
        sender.send(dump, part)
        found = sender.run()
    assert found == HISTORY == sender.run()


def test_nothing_arrived(spark):
    sender = Sender(spark)
    empty = spark.createDataFrame([], source_schema("card_dumps")).withColumn("part", F.lit(0))
    empty.write.parquet(f"{sender.folder}/in")
    assert sender.run() == set()
