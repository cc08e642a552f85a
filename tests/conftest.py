"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from cardlake.session import local_session

SOURCE_TABLES = ("card_txns", "user_dumps", "card_dumps", "mcc_ref", "fraud_flags", "landing_files")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = local_session("cardlake-tests", cores=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_for(sf_dir)
    yield con
    con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_sql: str, con, columns=None, rel_tol: float = 1e-9):
    """The Spark result and the DuckDB result hold the same rows (order ignored)."""
    sp = spark_df.toPandas()
    dk = con.execute(duck_sql).df()
    cols = list(columns or sp.columns)
    assert list(sp.columns)[:len(cols)] == cols or set(cols) <= set(sp.columns)
    assert set(cols) <= set(dk.columns), (cols, list(dk.columns))
    for c in dk.columns:
        if pd.api.types.is_datetime64_any_dtype(dk[c]) and getattr(dk[c].dt, "tz", None) is not None:
            dk[c] = dk[c].dt.tz_convert("UTC").dt.tz_localize(None)
    for c in sp.columns:
        if pd.api.types.is_datetime64_any_dtype(sp[c]) and getattr(sp[c].dt, "tz", None) is not None:
            sp[c] = sp[c].dt.tz_convert("UTC").dt.tz_localize(None)
    a, b = rows_of(sp, cols), rows_of(dk, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (ra, rb)
            else:
                assert _eq(x, y), (ra, rb)


def _eq(x, y):
    if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
        return pd.Timestamp(x) == pd.Timestamp(y)
    if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
        return pd.Timestamp(x) == pd.Timestamp(y)
    return x == y
