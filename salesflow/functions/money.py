"""Exact money arithmetic on DECIMAL cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price, exact, as DECIMAL(18,2)."""
    return (quantity.cast("decimal(20,0)") * unit_price).cast("decimal(18,2)")


def mean_to_cents(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to cents, as DECIMAL(10,2).

    Computed on integer cents, (2*|c| + n) div (2*n), so there is no intermediate rounding of the
    quotient: a decimal division keeps a fixed number of places and rounding twice can drift.
    """
    cents = (total * 100).cast("long")
    n = n.cast("long")
    num = F.abs(cents) * 2 + n
    den = n * 2
    # Exact floor division: num - (num mod den) is a multiple of den, so the decimal quotient is whole.
    q = ((num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    signed = F.when(cents < 0, -q).otherwise(q)
    return (signed.cast("decimal(20,0)") / 100).cast("decimal(10,2)")
