"""Features without look-ahead and linked samples against plain Python; the carried-forward join against the interval join."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from cardlake.operators.history import latest_version_join, point_in_time_join

START = dt.datetime(2020, 1, 1)
DAY, MONTH = dt.timedelta(days=1), dt.timedelta(days=30)


def test_carried_versions_equal_the_interval_join(spark):
    rng = random.Random(2)
    at = lambda: START + dt.timedelta(hours=rng.randrange(24 * 200))
    facts = [(i, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, at(), at(), at()])) for i in range(400)]
    versions = []
    for key in (1, 2, 4):
        times = sorted({at() for _ in range(40)})
        for start, end in zip(times, [*times[1:], None]):
            if rng.random() < 0.8:  # a version that is missing leaves a gap
                versions.append((key, start, end, rng.choice([None, "a", "b"])))
    left = spark.createDataFrame(facts, "id long, k long, ts timestamp")
    history = spark.createDataFrame(versions, "k long, valid_from timestamp, valid_to timestamp, v string")
    rows = lambda df: sorted(map(tuple, df.select("id", "k", "ts", "state", "since").collect()))
    args = (left, history, "k", "k", "ts", {"state": "v", "since": "valid_from"})
    assert rows(latest_version_join(*args)) == rows(point_in_time_join(*args))
    assert latest_version_join(left.limit(0), history.limit(0), *args[2:]).count() == 0


@pytest.fixture(scope="module")
def feed():
    """Transactions made up for the test: one busy card, ties in time, deliveries that repeat, and missing values."""
    rng = random.Random(6)
    rows = []
    for i in range(300):
        date = START + dt.timedelta(minutes=rng.choice([5, 60, 1440]) * rng.randrange(60 * 24 // 10))
        row = {"id": i, "date": rng.choice([date] * 9 + [None]), "client_id": rng.randrange(3), "card_id": rng.choice([1, 1, 1, 2, None]),
               "amount": rng.choice([f"${rng.randrange(-500, 9000) / 100:.2f}", "$1,000.00", None]),
               "merchant_id": rng.choice([7, 7, 8, 9, None]), "landed_at": START}
        rows.append(row)
        if i % 9 == 0:
            rows.append({**row, "amount": "$1.00", "landed_at": START + DAY})
    return rows, {i: rng.random() < 0.3 for i in range(0, 300, 2)}
