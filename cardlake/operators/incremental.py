"""Incremental loading: high-water marks, change gates and upserts.

Each operator takes the previous state of a target (``None`` for a first load)
and a delta, and returns a DataFrame; writing it is the caller's business.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def after_high_water(src: DataFrame, col: str, mark) -> DataFrame:
    """Rows strictly above the mark; NULL values never pass.  No mark lets every dated row in."""
    c = F.col(col)
    if mark is None:
        return src.where(c.isNotNull())
    return src.where(c > F.lit(mark))


def from_high_water(src: DataFrame, col: str, mark, floor="1900-01-01 00:00:00") -> DataFrame:
    """Rows at or above the mark (ties are re-read), with a floor for an empty target."""
    bound = F.lit(mark) if mark is not None else F.lit(floor).cast("timestamp")
    return src.where(F.col(col) >= bound)


def since_last_load(src: DataFrame, col: str, mark, inclusive: bool = True) -> DataFrame:
    """Rows whose load stamp is at (or, if not inclusive, above) the target's highest stamp."""
    if mark is None:
        return src
    c = F.col(col)
    return src.where(c >= F.lit(mark) if inclusive else c > F.lit(mark))


def unseen_hashes(src: DataFrame, target: DataFrame | None, hash_col: str, target_hash_col: str | None = None) -> DataFrame:
    """Rows whose fingerprint matches no stored fingerprint of any key (the global gate)."""
    if target is None:
        return src
    th = target_hash_col or hash_col
    stored = target.select(F.col(th).alias(hash_col)).distinct()
    return src.join(stored, hash_col, "left_anti")


def changed_rows(src: DataFrame, target: DataFrame | None, key: Keys, hash_col: str,
                 target_key: Keys | None = None, target_hash_col: str | None = None) -> DataFrame:
    """Rows unless the stored row of the same key has the same fingerprint (the per-key gate)."""
    if target is None:
        return src
    ks = _keys(key)
    tks = _keys(target_key) if target_key is not None else ks
    th = target_hash_col or hash_col
    stored = target.select(*[F.col(t).alias(k) for t, k in zip(tks, ks)], F.col(th).alias(hash_col))
    return src.join(stored, [*ks, hash_col], "left_anti")


def upserts(src: DataFrame, stored: DataFrame | None, key: str, hash_col: str, flag: str) -> DataFrame:
    """Rows that are new or whose fingerprint differs from the stored one of their key; ``flag`` tells which replace a row."""
    if stored is None:
        return src.withColumn(flag, F.lit(False))
    known = stored.select(key, F.col(hash_col).alias("_stored_hash"))
    return (src.join(known, key, "left").where(~F.col(hash_col).eqNullSafe(F.col("_stored_hash")))
            .withColumn(flag, F.col("_stored_hash").isNotNull()).drop("_stored_hash"))


def merge_upsert(target: DataFrame | None, delta: DataFrame, key: Keys) -> DataFrame:
    """Replace matched rows whole and insert the rest; nothing is deleted.

    The delta must hold one row per key (see ``dedupe_keys``).
    """
    ks = _keys(key)
    if target is None:
        return delta
    return target.join(delta.select(*ks), ks, "left_anti").unionByName(delta)


def dedupe_keys(df: DataFrame, key: Keys) -> DataFrame:
    """One row per key; for feeds whose rows equal in the key are copies.

    Rows are dealt out by key first: copies are few, and collapsing them before that would sort all that a task has read.
    """
    return df.repartition(*_keys(key)).dropDuplicates(_keys(key))
