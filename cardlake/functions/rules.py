"""Business rules of the warehouse as column expressions.

In every CASE rule the first match wins and a NULL input takes the last label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.expressions import ColumnLike, _col

# Credit rating bands on credit_score (lower bound inclusive), best first.
CREDIT_RATING_BANDS = ((800, "Excellent"), (740, "Very Good"), (670, "Good"), (580, "Fair"))
CREDIT_RATING_FLOOR = "Poor"
# Income brackets on yearly_income (lower bound exclusive), highest first.
INCOME_BRACKETS = ((100000, "High Income"), (50000, "Middle Income"))
INCOME_FLOOR = "Low Income"
# Card tiers on credit_limit (lower bound inclusive), highest first.
CARD_TIERS = ((20000, "Premium"), (10000, "Gold"))
CARD_TIER_FLOOR = "Standard"
DARK_WEB_STATUS = "CRITICAL - REISSUE REQUIRED"
SAFE_STATUS = "Safe"
ONLINE_CITY = "ONLINE"


def normalize_gender(c: ColumnLike) -> Column:
    """'M'/'Male' to Male, 'F'/'Female' to Female, everything else (NULL too) Other."""
    g = _col(c)
    return (
        F.when(g.isin("M", "Male"), F.lit("Male"))
        .when(g.isin("F", "Female"), F.lit("Female"))
        .otherwise(F.lit("Other"))
    )


def is_online(city: ColumnLike) -> Column:
    """True only for a city of exactly 'ONLINE'; never NULL."""
    return F.coalesce(_col(city) == F.lit(ONLINE_CITY), F.lit(False))


def has_error(errors: ColumnLike) -> Column:
    """Errors present: not NULL and not ''; a lone blank counts as an error."""
    e = _col(errors)
    return e.isNotNull() & (e != F.lit(""))


def credit_rating(score: ColumnLike) -> Column:
    s = _col(score)
    expr = None
    for bound, label in CREDIT_RATING_BANDS:
        expr = F.when(s >= bound, F.lit(label)) if expr is None else expr.when(s >= bound, F.lit(label))
    return expr.otherwise(F.lit(CREDIT_RATING_FLOOR))


def income_bracket(income: ColumnLike) -> Column:
    i = _col(income)
    expr = None
    for bound, label in INCOME_BRACKETS:
        expr = F.when(i > bound, F.lit(label)) if expr is None else expr.when(i > bound, F.lit(label))
    return expr.otherwise(F.lit(INCOME_FLOOR))


def card_tier(limit: ColumnLike) -> Column:
    lim = _col(limit)
    expr = None
    for bound, label in CARD_TIERS:
        expr = F.when(lim >= bound, F.lit(label)) if expr is None else expr.when(lim >= bound, F.lit(label))
    return expr.otherwise(F.lit(CARD_TIER_FLOOR))


def security_status(on_dark_web: ColumnLike) -> Column:
    return F.when(_col(on_dark_web) == F.lit(True), F.lit(DARK_WEB_STATUS)).otherwise(F.lit(SAFE_STATUS))


def is_suspicious_high_amount(amount: ColumnLike, yearly_income: ColumnLike) -> Column:
    """Signed amount above a month of income at that time; NULL on either side gives false."""
    return F.coalesce(_col(amount) > _col(yearly_income) / 12, F.lit(False))
