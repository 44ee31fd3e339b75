"""Money arithmetic: pass shares and rounded averages, kept in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.schemas import SHARE


def pass_share(price: Column, rides: Column) -> Column:
    """A pass price spread evenly over its rides.

    Rounded half away from zero to 9 decimals; NULL when the price is NULL or
    the pass has no ride with an id (the divisor is 0).
    """
    return F.round(F.try_divide(price, F.when(rides > 0, rides)), 9).cast(SHARE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to a whole number, as double.

    NULL when there is nothing to divide or the denominator is 0.
    """
    # Whole part and remainder are exact; a decimal quotient would be rounded once already.
    divisor = F.when(denominator != 0, denominator)
    rest = F.abs(numerator) % divisor
    whole = (F.abs(numerator) - rest) / divisor + F.when(2 * rest >= divisor, 1).otherwise(0)
    return (F.signum(numerator) * whole).cast("double")
