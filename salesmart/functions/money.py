"""Exact money arithmetic.

Averages of decimals in Spark round the quotient to a fixed scale first; rounding that again to
cents can round twice (100.00 / 20001 would become 0.01). Means here are computed from the exact
sum and count in whole cents and rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def money_sum(values: Column) -> Column:
    """Exact sum, skipping NULLs (NULL when all are NULL), as decimal(20,2)."""
    return F.sum(values).cast(MONEY_TYPE)


def exact_mean(total: Column, count: Column, scale: int = 2, result_type: str = MONEY_TYPE) -> Column:
    """Exact mean of ``count`` values summing to ``total``, rounded half away from zero once.

    ``total`` must be an exact decimal with at most ``scale`` fraction digits. NULL when count is 0.
    The quotient is taken in whole units with an exact remainder, so no intermediate rounding occurs.
    """
    factor = 10**scale
    units = (total.cast(f"decimal(36,{scale})") * F.lit(factor)).cast("decimal(38,0)")
    two_n = (count * F.lit(2)).cast("decimal(20,0)")
    doubled = (F.abs(units) * F.lit(2) + count).cast("decimal(38,0)")
    whole = ((doubled - doubled % two_n) / two_n).cast("decimal(38,0)")
    signed = F.when(units < 0, -whole).otherwise(whole)
    return F.when(count > 0, (signed / F.lit(factor)).cast(result_type))


def exact_avg(values: Column, scale: int = 2, result_type: str = MONEY_TYPE) -> Column:
    """Aggregate: the exact mean of non-NULL decimal values, rounded half away from zero once."""
    return exact_mean(F.sum(values), F.count(values), scale, result_type)
