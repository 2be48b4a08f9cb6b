"""Money rules of the marts, in exact decimal arithmetic.

Every multiplier is a decimal literal, so products stay decimals; amounts are
rounded once, at the end, by a cast that rounds half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of an order total the company keeps for processing it.
PROCESSING_FEE = Decimal("0.25")
# Share of tips passed on to the courier after the payment fee.
TIP_SHARE = Decimal("0.95")

# Rating bands of courier pay: (band name, lower bound of the mean rating,
# share of each order, minimum per order in roubles), lowest band first.
RATING_BANDS = (
    ("below_4", None, Decimal("0.05"), Decimal("100")),
    ("from_4", Decimal("4"), Decimal("0.07"), Decimal("150")),
    ("from_4_5", Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    ("from_4_9", Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)


def dec(value) -> Column:
    return F.lit(Decimal(str(value)))


def money(amount: Column) -> Column:
    """Round to cents, half away from zero."""
    return amount.cast("decimal(14,2)")


def mean_at_least(rate_sum: Column, rate_count: Column, bound: Decimal) -> Column:
    """sum/count >= bound, decided on integers so no rounding can move a band edge."""
    num, den = bound.as_integer_ratio()
    return rate_sum * F.lit(den) >= rate_count * F.lit(num)


def _band_choice(rate_sum: Column, rate_count: Column, pick) -> Column:
    expr = None
    for band in reversed(RATING_BANDS[1:]):
        cond = mean_at_least(rate_sum, rate_count, band[1])
        expr = F.when(cond, pick(band)) if expr is None else expr.when(cond, pick(band))
    return expr.otherwise(pick(RATING_BANDS[0]))


def rating_band(rate_sum: Column, rate_count: Column) -> Column:
    return _band_choice(rate_sum, rate_count, lambda b: F.lit(b[0]))


def band_share(rate_sum: Column, rate_count: Column) -> Column:
    return _band_choice(rate_sum, rate_count, lambda b: dec(b[2]))


def mean_rate(rate_sum: Column, rate_count: Column) -> Column:
    """Mean rating rounded to 5 places from exact integer sums."""
    return F.try_divide(rate_sum.cast("decimal(18,0)"), rate_count.cast("decimal(18,0)")).cast(
        "decimal(14,5)"
    )
