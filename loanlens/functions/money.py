"""Exact decimal arithmetic. Monetary amounts are never computed in floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(5, 2)
MEAN_DAYS = DecimalType(10, 2)


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, amount_col: str) -> Column:
    """Sum ``amount_col`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, F.col(amount_col))))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient truncated toward zero as a long, or null if the divisor is zero."""
    return F.when(divisor != 0, F.call_function("div", dividend, divisor))


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide and round half away from zero to two decimals. Return null if the divisor is zero.

    High-precision decimal division rounds to six places first, which can cause double-rounding
    errors. Truncating to three places avoids this.
    """
    thousandths = integer_divide(dividend * F.lit(Decimal(1000)), divisor)
    return F.round(thousandths * F.lit(Decimal("0.001")), 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if undefined or outside +/-999.99."""
    percentage = divide_and_round(part * F.lit(Decimal(100)), total)
    return F.when(F.abs(part) < F.abs(total) * 10, percentage.try_cast(PERCENT))


def unrounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a double-precision percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to an integer: cents for amounts, basis points for rates."""
    return (value * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY)
