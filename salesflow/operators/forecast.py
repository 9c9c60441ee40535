"""Monthly demand forecasts, each made only from earlier months.

Four simple forecasts compete: the mean and the median month of the last year and of the last two.  Medians are not misled by a
few very large orders, means follow a growing demand.  For every category and month, the forecast that was closest over the two
years before is used; the mean of the last year stays unless another one was clearly better.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

YEAR = 12
# A forecast replaces the mean of the last year where its past error was below this share of the mean's.
CLEARLY_BETTER = 0.95


def monthly_units(lines: DataFrame, categories: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units by ``category_id`` and month, ``first`` to ``last``, for categories sold before ``last``; 0 without sales.

    ``lines`` has ``category_id``, ``order_date`` and ``quantity``.
    """
    month = F.trunc(F.to_date("order_date"), "month")
    units = (lines.where("order_date is not null").join(categories.select("category_id"), "category_id", "left_semi")
             .groupBy("category_id", month.alias("period_start")).agg(F.sum("quantity").cast("long").alias("units")))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    return (units.select("category_id").distinct().select("category_id", F.explode(months).alias("period_start"))
            .join(units, ["category_id", "period_start"], "left").fillna(0, ["units"]))


def _median(values: Column) -> Column:
    """The median of a short array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2)) + F.get(ordered, F.floor(n / 2))) / 2


def forecast_demand(units: DataFrame) -> DataFrame:
    """Add ``forecast`` to ``units`` (``category_id``, ``period_start``, ``units``; no month missing), a number of at least 0.

    A category has one row a month, so its rows fit one task.
    """
    order = Window.partitionBy("category_id").orderBy("period_start")
    one, two = (order.rowsBetween(-n, -1) for n in (YEAR, 2 * YEAR))
    candidates = {"mean": F.avg("units").over(one), "median": _median(F.collect_list("units").over(one)),
                  "long_mean": F.avg("units").over(two), "long_median": _median(F.collect_list("units").over(two))}
    tried = units.withColumns({name: F.coalesce(made, F.lit(0.0)) for name, made in candidates.items()})
    judged = tried.withColumns({f"{name}_error": F.coalesce(F.sum(F.abs(F.col(name) - F.col("units"))).over(two), F.lit(0.0)) for name in candidates})
    best = F.array_min(F.array(*[F.struct(F.col(f"{name}_error").alias("error"), F.col(name).alias("made")) for name in candidates]))
    chosen = F.when(best["error"] < CLEARLY_BETTER * F.col("mean_error"), best["made"]).otherwise(F.col("mean"))
    return judged.select(*units.columns, F.greatest(chosen, F.lit(0.0)).alias("forecast"))
