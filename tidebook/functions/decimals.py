"""Decimal types used by the exchange, and helpers for exact and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_SCALE = 8
SIZE_SCALE = 6
AMOUNT_SCALE = 9
WEIGHT_SCALE = 4

PRICE = f"decimal(18,{PRICE_SCALE})"
SIZE = f"decimal(18,{SIZE_SCALE})"
AMOUNT = f"decimal(28,{AMOUNT_SCALE})"
WEIGHT = f"decimal(6,{WEIGHT_SCALE})"
NATIVE_AMOUNT = "decimal(20,0)"


def to_unscaled(value: Column, scale: int) -> Column:
    """Convert a decimal to its unscaled integer value: 1.25 at scale 2 becomes 125.

    Spark reduces the scale when the result type of a product or difference exceeds 38 digits of precision.
    Integers have no scale to lose, so offsetting amounts sum to exactly zero.
    """
    return (value * F.lit(10**scale)).cast("decimal(38,0)")


def from_unscaled(unscaled: Column, scale: int) -> Column:
    """Convert an unscaled integer, in units of 10^-scale, to a double."""
    return unscaled.cast("double") / float(10**scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null when the denominator is 0."""
    return 100 * safe_divide(numerator, denominator)


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Floor-divide two integer values without casting to double."""
    dividend = F.when(denominator < 0, -numerator).otherwise(numerator)
    divisor = F.abs(denominator)
    return (dividend - F.pmod(dividend, divisor)) / divisor


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))
