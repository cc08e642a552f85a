"""Type-2 history (slowly changing dimensions) and point-in-time joins.

A history table holds one row per version of a business key with
``valid_from``, ``valid_to`` (NULL while open) and ``is_current``.  A version
ends exactly where its successor starts, so versions of a key never overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.expressions import surrogate_key, ts_text
from cardlake.operators.carried import carried_forward

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"


def current_rows(history: DataFrame, valid_to: str = VALID_TO) -> DataFrame:
    """Open versions only."""
    return history.where(F.col(valid_to).isNull())


def changes_vs_current(src: DataFrame, history: DataFrame | None, key: str, hash_col: str,
                       history_key: str | None = None, history_hash: str | None = None) -> DataFrame:
    """Source rows with no open version, or whose fingerprint differs from the open version's."""
    if history is None:
        return src
    hk = history_key or key
    hh = history_hash or hash_col
    open_ = current_rows(history).select(F.col(hk).alias(key), F.col(hh).alias("_open_hash"))
    return (
        src.join(open_, key, "left")
        .where(F.col("_open_hash").isNull() | (F.col("_open_hash") != F.col(hash_col)))
        .drop("_open_hash")
    )


def changes_by_columns(src: DataFrame, history: DataFrame | None, key: str, check_cols: Sequence[str],
                       history_key: str | None = None) -> DataFrame:
    """Source rows with no open version, or differing from it on any checked column (NULL equals NULL)."""
    if history is None:
        return src
    hk = history_key or key
    open_ = current_rows(history).select(
        F.col(hk).alias(key), F.lit(True).alias("_has_open"),
        *[F.col(c).alias(f"_open_{c}") for c in check_cols],
    )
    differs = F.lit(False)
    for c in check_cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_open_{c}"))
    return (
        src.join(open_, key, "left")
        .where(F.col("_has_open").isNull() | differs)
        .drop("_has_open", *[f"_open_{c}" for c in check_cols])
    )


def close_versions(history: DataFrame, keys_to_close: DataFrame, history_key: str, run_ts) -> DataFrame:
    """End the open versions of the given keys at ``run_ts``; all other rows pass unchanged."""
    flagged = keys_to_close.select(F.col(keys_to_close.columns[0]).alias(history_key)).distinct() \
        .withColumn("_close", F.lit(True))
    ts = F.lit(run_ts).cast("timestamp")
    out = history.join(flagged, history_key, "left")
    closing = F.col("_close").isNotNull() & F.col(VALID_TO).isNull()
    return (
        out.withColumn(VALID_TO, F.when(closing, ts).otherwise(F.col(VALID_TO)))
        .withColumn(IS_CURRENT, F.col(VALID_TO).isNull())
        .drop("_close")
        .select(*history.columns)
    )


def version_key(key: str, valid_from: str) -> Column:
    """The key of a version: a digest of its business key and its start."""
    return surrogate_key(F.col(key), ts_text(F.col(valid_from)))


def open_versions(changes: DataFrame, key: str, run_ts, sk_col: str, columns: Sequence[str]) -> DataFrame:
    """New open versions starting at ``run_ts``, keyed by a digest of (key, start)."""
    ts = F.lit(run_ts).cast("timestamp")
    rows = (
        changes.withColumn(VALID_FROM, ts)
        .withColumn(VALID_TO, F.lit(None).cast("timestamp"))
        .withColumn(IS_CURRENT, F.lit(True))
        .withColumn(sk_col, version_key(key, VALID_FROM))
    )
    return rows.select(*columns)


def apply_changes(history: DataFrame | None, changes: DataFrame, key: str, run_ts, sk_col: str,
                  columns: Sequence[str], deleted_keys: DataFrame | None = None) -> DataFrame:
    """Close the open version of every changed (or deleted) key at ``run_ts`` and open the new ones.

    ``changes`` holds one row per key with the attribute columns of the new
    version; ``deleted_keys`` (one column) are closed without a successor.
    """
    opened = open_versions(changes, key, run_ts, sk_col, columns)
    if history is None:
        return opened
    to_close = changes.select(key)
    if deleted_keys is not None:
        to_close = to_close.unionByName(deleted_keys.select(F.col(deleted_keys.columns[0]).alias(key)))
    return close_versions(history, to_close, key, run_ts).unionByName(opened)


def absent_keys(history: DataFrame, present: DataFrame, history_key: str, present_key: str) -> DataFrame:
    """Keys with an open version that are missing from a full dump (to be closed as deleted)."""
    live = current_rows(history).select(F.col(history_key).alias("_k"))
    there = present.select(F.col(present_key).alias("_k"))
    return live.join(there, "_k", "left_anti").select(F.col("_k").alias(history_key))


def point_in_time_join(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str,
                       ts_col: str, take: Mapping[str, str], prefix: str = "_pit") -> DataFrame:
    """Left interval join: the version of the same key with valid_from <= ts < valid_to (or open).

    ``take`` maps output column name to history column.  The equality key is
    always part of the condition, so Spark plans a hash or sort-merge join
    with the interval as a residual filter, never a nested loop.
    """
    k, f, t = f"{prefix}_key", f"{prefix}_from", f"{prefix}_to"
    h = history.select(
        F.col(history_key).alias(k), F.col(VALID_FROM).alias(f), F.col(VALID_TO).alias(t),
        *[F.col(src).alias(out) for out, src in take.items()],
    )
    ts = F.col(ts_col)
    cond = (F.col(fact_key) == F.col(k)) & (ts >= F.col(f)) & (F.col(t).isNull() | (ts < F.col(t)))
    return facts.join(h, cond, "left").drop(k, f, t)


def versions_per_key(history: DataFrame, history_key: str, take: Mapping[str, str], key: str, name: str) -> DataFrame:
    """One row per key (``key``) with all its versions in the array ``name``; ``take`` as in ``point_in_time_join``."""
    version = F.struct(F.col(VALID_FROM).alias("_from"), F.col(VALID_TO).alias("_to"),
                       *[F.col(src).alias(out) for out, src in take.items()])
    return history.where(F.col(history_key).isNotNull()).groupBy(F.col(history_key).alias(key)).agg(
        F.collect_list(version).alias(name))


def version_at(versions: str, ts_col: str) -> Column:
    """The version in an array of ``versions_per_key`` that is valid at a row's time (NULL when none)."""
    ts = F.col(ts_col)
    return F.get(F.filter(versions, lambda v: (v["_from"] <= ts) & (v["_to"].isNull() | (ts < v["_to"]))), F.lit(0))


def latest_version_join(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str,
                        ts_col: str, take: Mapping[str, str]) -> DataFrame:
    """The result of ``point_in_time_join`` for histories with very many versions per key.

    Versions and facts of a key are read once in order of time, and the last version is carried forward to the facts
    after it, so the cost grows with the rows of both sides and not with facts times versions.
    """
    names = dict(zip(take, (f"_take_{k}" for k in range(len(take)))))
    starts = history.select(F.col(history_key).alias("_key"), F.col(VALID_FROM).alias("_at"), F.struct(
        F.col(VALID_FROM).alias("_from"), F.col(VALID_TO).alias("_to"),
        *[F.col(src).alias(names[out]) for out, src in take.items()]).alias("_version"))
    rows = facts.withColumns({"_key": F.col(fact_key), "_at": F.col(ts_col)})
    found = carried_forward(rows, starts, "_key", "_at", {"_version": F.max}, inclusive=True)
    valid = F.col("_version._to").isNull() | (F.col(ts_col) < F.col("_version._to"))
    return found.select(*facts.columns, *[F.when(valid, F.col(f"_version.{names[out]}")).alias(out) for out in take])


def as_of(history: DataFrame, instant) -> DataFrame:
    """Versions valid at ``instant``: valid_from <= instant < valid_to (or open)."""
    ts = F.lit(instant).cast("timestamp")
    return history.where((F.col(VALID_FROM) <= ts) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > ts)))
