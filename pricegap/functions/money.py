"""Exact arithmetic on prices.

Thresholds and percentages are computed without doubles, because floating-point error would misclassify
prices exactly at a threshold and round halfway percentages in the wrong direction.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    format_number,
    lit,
    try_divide,
    try_mod,
    when,
)

# Fraction of the resale price paid out after the marketplace's 15% fee.
PAYOUT_RATIO = Decimal("0.85")

_MAX_NARROW_PRICE = 10**15


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to the nearest integer, with ties rounded away from zero.

    Returns null when the denominator is 0.
    """
    dividend = F.abs(numerator.cast("decimal(29,0)"))
    divisor = F.abs(denominator.cast("decimal(20,0)"))
    remainder = try_mod(dividend, divisor)
    magnitude = try_divide(dividend - remainder, divisor).cast("decimal(29,0)") + (
        remainder * 2 >= divisor
    ).cast("int")
    return when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)


def rounded_mean(values: Column) -> Column:
    """Aggregate an integer column to its mean, rounded to the nearest integer; null if there are no values."""
    return rounded_quotient(F.sum(values.cast("decimal(28,0)")), count(values))


def margin_permille(price: Column, base: Column) -> Column:
    """Compute ``(price - base) / base`` in permille (tenths of a percent), rounded to an integer."""
    # High-precision decimals are twenty times slower than 64-bit integers, and real prices never need them.
    fits_in_long = price.between(0, _MAX_NARROW_PRICE) & base.between(
        1, _MAX_NARROW_PRICE
    )
    rounding_offset = when(price < base, -base).otherwise(base)
    long_result = call_function(
        "div", (price - base) * 2000 + rounding_offset, base * 2
    )
    return when(fits_in_long, long_result).otherwise(
        rounded_quotient((price.cast("decimal(20,0)") - base) * 1000, base)
    )


def permille_to_percent(permille: Column) -> Column:
    return permille.cast("double") / 10


def net_proceeds(resale_price: Column, ratio: Decimal = PAYOUT_RATIO) -> Column:
    """Return the resale price net of the marketplace fee, as an exact decimal."""
    return resale_price * lit(ratio)


def is_profitable(ratio: Decimal = PAYOUT_RATIO) -> Column:
    """Check the pick rule: ``in_stock``, with a positive ``offer_price`` below the net proceeds of ``cn_lowest``."""
    price = col("offer_price")
    resale_price = col("cn_lowest")
    return (
        col("in_stock")
        & (price > 0)
        & (resale_price > 0)
        & (price < net_proceeds(resale_price, ratio))
    )


def cn_margin() -> Column:
    """Return the retail price minus the lowest resale price. A negative margin is a gain."""
    return col("offer_price") - col("cn_lowest")


def margin_columns() -> dict[str, Column]:
    """Return the margins of ``offer_price`` relative to ``est_payout`` and ``cn_lowest``, in KRW and in percent."""
    price = col("offer_price")
    payout = col("est_payout")
    return {
        "margin": price - payout,
        "margin_pct": permille_to_percent(margin_permille(price, payout)),
        "cn_margin": cn_margin(),
        "cn_margin_pct": permille_to_percent(margin_permille(price, col("cn_lowest"))),
    }


def pick_reason(ratio: Decimal = PAYOUT_RATIO) -> Column:
    """Format the pick rule using the row's prices; null if either price is missing."""
    fee_pct = ((1 - ratio) * 100).normalize()
    return concat(
        lit("offer("),
        col("offer_price").cast("string"),
        lit(") < cn_lowest("),
        col("cn_lowest").cast("string"),
        lit(f") * {ratio} = "),
        F.round(net_proceeds(col("cn_lowest"), ratio)).cast("string"),
        lit(f" ({fee_pct:f}% fee)"),
    )


def with_thousands(amount: Column) -> Column:
    return format_number(amount, 0)
