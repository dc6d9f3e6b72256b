"""Price conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def widen_price(c: str | Column) -> Column:
    """Stored float price as double, widened exactly; NaN becomes null."""
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x.cast("double"))


def simple_return(price: Column, previous: Column) -> Column:
    """``price / previous - 1``; null when either is null or ``previous`` is 0."""
    return F.try_divide(price, previous) - F.lit(1.0)
