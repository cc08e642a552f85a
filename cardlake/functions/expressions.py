"""Generic column expressions.

All helpers return native ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

# Money text: optional minus, digits, optional fraction, after removing '$', ',' and blanks.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# White space around money text.
BLANKS = " \t\n\x0b\f\r"
# Exact money arithmetic happens in this type before results return to double.
MONEY_DECIMAL = "decimal(18,2)"
SUM_DECIMAL = "decimal(38,2)"
# Separator of fingerprinted texts (ASCII unit separator).
FIELD_SEPARATOR = "\x1f"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: ColumnLike) -> Column:
    """Text without surrounding white space (tabs and line breaks included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def money_text(c: ColumnLike) -> Column:
    """Money text with '$' and ',' removed and surrounding blanks trimmed."""
    return F.btrim(F.translate(_col(c), "$,", ""), F.lit(BLANKS))


def money(c: ColumnLike) -> Column:
    """Money text such as '$1,204.00' or '$-7.00' as a double; anything else is NULL."""
    t = money_text(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast("double"))


def money_decimal(c: ColumnLike, dtype: str = MONEY_DECIMAL) -> Column:
    """Money text as an exact decimal; text that does not parse is NULL."""
    t = money_text(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(dtype))


def exact_sum(c: ColumnLike) -> Column:
    """Sum of money values exact to cents, returned as double."""
    return F.sum(_col(c).cast(MONEY_DECIMAL)).cast("double")


def text(c: ColumnLike) -> Column:
    """Raw text of a value as the source delivered it (numbers in plain digits)."""
    return _col(c).cast("string")


def fingerprint(values: Mapping[str, str] | Sequence[tuple[str, str]]) -> Column:
    """MD5 of the raw texts of columns, each NULL replaced by a stand-in.

    ``values`` maps column name to its NULL stand-in.  Texts are joined with
    the ASCII unit separator, which does not occur in delivered text, so two
    different tuples do not join to the same string; a stand-in and an equal
    real text hash alike on purpose.
    """
    items = list(values.items()) if isinstance(values, Mapping) else list(values)
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *[F.coalesce(text(c), F.lit(token)) for c, token in items]))


def undelimited_hash(cols: Sequence[ColumnLike]) -> Column:
    """Digest of texts joined with no separator, NULL as '' (so (1,23) equals (12,3))."""
    return F.md5(F.concat_ws("", *[F.coalesce(text(c), F.lit("")) for c in cols]))


def surrogate_key(*cols: ColumnLike) -> Column:
    """Version key: MD5 of the '-'-joined texts; timestamps at microsecond precision."""
    parts = []
    for c in cols:
        parts.append(F.coalesce(_col(c).cast("string"), F.lit("_null_")))
    return F.md5(F.concat_ws("-", *parts))


def ts_text(c: ColumnLike) -> Column:
    """Timestamp text with fixed microsecond precision (stable inside keys)."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def to_boolean(c: ColumnLike) -> Column:
    """true/false, t/f, yes/no, y/n, on/off, 1/0 in any case and with blanks; else NULL."""
    t = F.lower(F.trim(_col(c)))
    return (
        F.when(t.isin("true", "t", "yes", "y", "on", "1"), F.lit(True))
        .when(t.isin("false", "f", "no", "n", "off", "0"), F.lit(False))
    )


def yes_no(c: ColumnLike) -> Column:
    """'Yes' is true and 'No' false, case ignored; anything else is NULL."""
    t = F.lower(_col(c))
    return F.when(t == "yes", F.lit(True)).when(t == "no", F.lit(False))


def require_not_null(c: ColumnLike, message: str) -> Column:
    """The column itself, failing the job at run time if a value is NULL."""
    col = _col(c)
    return F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)


def month_start(c: ColumnLike) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
