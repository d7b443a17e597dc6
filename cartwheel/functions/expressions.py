"""Shared Column expressions: price bands, taxonomy levels, ratios and money sums.

Everything here returns a ``Column`` made of built-in Spark functions, so it
stays inside whole-stage code generation wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band labels, in band order 0-7.
BAND_LABELS = ["Free ($0)", "$0-25", "$25-50", "$50-100", "$100-250", "$250-500", "$500-1000", "$1000+"]
# Inclusive upper edges of the paid bands $0-25 ... $500-1000; above the last edge is $1000+.
PAID_BAND_UPPER_EDGES = [25, 50, 100, 250, 500, 1000]

# Label shown for a missing category code or brand.
UNCATEGORIZED = "Uncategorized"
UNKNOWN_BRAND = "Unknown"

# Money is summed as an exact decimal so totals do not depend on row order.
MONEY_TYPE = "decimal(38,10)"
# Prices from here on, infinite ones included, are no money: sums leave them out, and builds log their number.
MONEY_LIMIT = 1e15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_band(price: str | Column) -> Column:
    """Band label of a price: 'Free ($0)' at 0, upper-inclusive paid bands, NULL if NULL or negative."""
    p = _col(price)
    expr = F.when(p.isNull() | (p < 0), F.lit(None).cast("string")).when(p == 0, F.lit(BAND_LABELS[0]))
    for label, edge in zip(BAND_LABELS[1:], PAID_BAND_UPPER_EDGES):
        expr = expr.when(p <= edge, F.lit(label))
    return expr.otherwise(F.lit(BAND_LABELS[-1]))


def band_order(band: str | Column) -> Column:
    """Ordinal 0-7 of a band label; NULL for NULL or an unknown label."""
    b = _col(band)
    expr = None
    for i, label in enumerate(BAND_LABELS):
        expr = F.when(b == label, F.lit(i)) if expr is None else expr.when(b == label, F.lit(i))
    return expr.otherwise(F.lit(None)).cast("int")


def category_l1(code: str | Column) -> Column:
    """Text of a dotted category code before the first dot (NULL for a NULL code)."""
    return F.split_part(_col(code), F.lit("."), F.lit(1))


def category_l2(code: str | Column) -> Column:
    """Text between the first and second dot, NULL when there is none."""
    return F.nullif(F.split_part(_col(code), F.lit("."), F.lit(2)), F.lit(""))


def category_label(code: str | Column) -> Column:
    """The category code, or 'Uncategorized' when it is NULL."""
    return F.coalesce(_col(code), F.lit(UNCATEGORIZED))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))


def money(price: str | Column) -> Column:
    """A price as an exact decimal with ten places, or NULL if it is too large to be one."""
    return F.when(F.abs(_col(price)) < MONEY_LIMIT, _col(price)).try_cast(MONEY_TYPE)


def money_sum(price: str | Column, default_zero: bool = True) -> Column:
    """Exact sum of prices, returned as a double; NULL prices are skipped."""
    total = F.sum(money(price))
    if default_zero:
        total = F.coalesce(total, F.lit(0).cast(MONEY_TYPE))
    return total.cast("double")


def money_avg(price: str | Column) -> Column:
    """Mean of the prices that are money, from an exact sum; NULL if there are none."""
    return F.try_divide(F.sum(money(price)).cast("double"), F.count(money(price)).cast("double"))


def round_half_up(x: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals with halves away from zero, via a scaled whole-number round."""
    scale = float(10 ** digits)
    return F.round(_col(x) * F.lit(scale)) / F.lit(scale)


def first_non_null(value: str | Column, order: str | Column) -> Column:
    """Aggregate: the value on the earliest ``order`` where it is not NULL.

    Ties on ``order`` go to the smallest value, so the result is deterministic.
    """
    v = _col(value)
    return F.min(F.when(v.isNotNull(), F.struct(_col(order).alias("o"), v.alias("v"))))["v"]
