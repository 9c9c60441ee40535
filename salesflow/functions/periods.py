"""Calendar periods: day, month, quarter and year, each a half-open range [period_start, period_end)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAILY, MONTHLY, QUARTERLY, YEARLY = "DAILY", "MONTHLY", "QUARTERLY", "YEARLY"
GRAINS = (DAILY, MONTHLY, QUARTERLY, YEARLY)

# Length of each period in months (days for DAILY).
_MONTHS = {MONTHLY: 1, QUARTERLY: 3, YEARLY: 12}
_TRUNC = {MONTHLY: "month", QUARTERLY: "quarter", YEARLY: "year"}


def period_start(day: Column, grain: str) -> Column:
    """First day of the period of ``grain`` holding the date ``day``."""
    if grain == DAILY:
        return day
    return F.trunc(day, _TRUNC[grain])


def period_end(start: Column, grain: str) -> Column:
    """Exclusive end of the period of ``grain`` that starts on ``start``."""
    if grain == DAILY:
        return F.date_add(start, 1)
    return F.add_months(start, _MONTHS[grain])


def period_end_of(period_type: Column, start: Column) -> Column:
    """Exclusive end for a ``period_type`` column."""
    return (
        F.when(period_type == DAILY, F.date_add(start, 1))
        .when(period_type == MONTHLY, F.add_months(start, 1))
        .when(period_type == QUARTERLY, F.add_months(start, 3))
        .when(period_type == YEARLY, F.add_months(start, 12))
    )


def periods_of(day: Column, grains=GRAINS) -> Column:
    """Array of (period_type, period_start) structs, one per grain, for the date ``day``."""
    return F.array(*[
        F.struct(F.lit(g).alias("period_type"), period_start(day, g).alias("period_start"))
        for g in grains
    ])


def with_periods(df: DataFrame, day_col: str, grains=GRAINS) -> DataFrame:
    """Fan each row out to one row per grain, adding ``period_type`` and ``period_start``.

    The fan-out is a narrow generator (no shuffle); callers aggregate afterwards.
    """
    others = [c for c in df.columns]
    return df.select(*others, F.inline(periods_of(F.col(day_col), grains)))
