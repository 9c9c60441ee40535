"""Maintaining the stored summary table: backfill, replacement, change-driven refresh and chart reads.

The stored table holds one row per (period_type, period_start).  Changes never update rows in
place: each operation computes the requested periods afresh and returns the next table state as
"old rows of other periods" plus "fresh rows", so a period that became empty disappears.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import DAILY, GRAINS, MONTHLY, QUARTERLY, YEARLY, periods_of
from ..io import cut_lineage
from .sales import KEY, SUMMARY_COLUMNS, daily_facts, summaries_from_facts


def _as_date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def active_periods(daily_rows: DataFrame, start, end) -> DataFrame:
    """Months, quarters and years holding a DAILY row that lies wholly inside [start, end]."""
    inside = daily_rows.where((F.col("period_type") == DAILY)
                              & (F.col("period_start") >= F.lit(_as_date(start)))
                              & (F.col("period_end") <= F.lit(_as_date(end))))
    return (inside.select(F.inline(periods_of(F.col("period_start"), (MONTHLY, QUARTERLY, YEARLY))))
            .distinct())


def replace_summaries(stored: DataFrame, requested: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows of periods not requested, plus the fresh rows; requested periods without one vanish."""
    keep = stored.select(*SUMMARY_COLUMNS).join(requested.select(*KEY).distinct(), KEY, "left_anti")
    return keep.unionByName(fresh.select(*SUMMARY_COLUMNS))


def _facts_between(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Daily facts of the lines dated in whole years first.year .. last.year (filter reaches the scan)."""
    lo = dt.datetime(first.year, 1, 1)
    hi = dt.datetime(last.year + 1, 1, 1)
    return daily_facts(lines.where((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi))))


def backfill_rows(lines: DataFrame, start, end) -> tuple[DataFrame, DataFrame]:
    """Rows a backfill of [start, end] writes, and the periods it replaces.

    Days start..end inclusive are rebuilt; then every month, quarter and year holding one of the new
    DAILY rows that lies wholly inside the range (so not the day ``end`` itself) is rebuilt in full,
    from all of its lines.
    """
    start, end = _as_date(start), _as_date(end)
    facts = cut_lineage(_facts_between(lines, start, end))
    days = (summaries_from_facts(facts.where(F.col("day").between(F.lit(start), F.lit(end))), [DAILY]))
    active = active_periods(days, start, end)
    wider = summaries_from_facts(facts, (MONTHLY, QUARTERLY, YEARLY)).join(active, KEY, "left_semi")
    fresh = days.unionByName(wider)
    n_days = (end - start).days + 1
    spark = lines.sparkSession
    all_days = (spark.range(0, max(n_days, 0))
                .select(F.lit(DAILY).alias("period_type"),
                        F.date_add(F.lit(start), F.col("id").cast("int")).alias("period_start")))
    requested = all_days.unionByName(active)
    return fresh, requested


def backfill_summaries(lines: DataFrame, stored: DataFrame, start, end) -> DataFrame:
    """The stored table after a backfill of [start, end] (see backfill_rows)."""
    fresh, requested = backfill_rows(lines, start, end)
    return replace_summaries(stored, requested, fresh)


def touched_periods(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Periods made stale by INSERT and UPDATE change events, with the number of events touching each.

    An order event touches its new and old order dates; an order-line event the current date of its
    order.  Repeated deliveries of one event (same seq) count once.
    """
    ev = (changes.where(F.col("op").isin("INSERT", "UPDATE"))
          .select("seq", "entity", "order_id", "order_date", "old_order_date")
          .dropDuplicates(["seq"]))
    order_events = (ev.where(F.col("entity") == "ORDERS")
                    .select("seq", F.explode(F.array("order_date", "old_order_date")).alias("d")))
    line_events = (ev.where(F.col("entity") == "ORDER_DETAILS").select("seq", "order_id")
                   .join(orders.select("order_id", F.col("order_date").alias("d")), "order_id")
                   .select("seq", "d"))
    dated = (order_events.unionByName(line_events).where(F.col("d").isNotNull())
             .select("seq", F.to_date("d").alias("day")).distinct())
    return (dated.select("seq", F.inline(periods_of(F.col("day"), GRAINS))).distinct()
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_events")))


def refresh_rows(lines: DataFrame, touched: DataFrame) -> DataFrame:
    """Fresh summary rows of the ``touched`` periods, from all of their lines.

    Lines are first narrowed to the range of touched years (pushed to the scan) and then to the
    touched years themselves (a small semi-join), so only those years are aggregated.
    """
    touched = cut_lineage(touched.select(*KEY))
    years = touched.where(F.col("period_type") == YEARLY).select(F.col("period_start").alias("_y"))
    first, last = years.agg(F.min("_y"), F.max("_y")).first()
    if first is None:
        return summaries_from_facts(daily_facts(lines.where(F.lit(False))), GRAINS)
    # The year range reaches the Parquet scan (row groups outside it are skipped); the semi-join then
    # keeps only the touched years inside the range.
    ranged = lines.where((F.col("order_date") >= F.lit(dt.datetime(first.year, 1, 1)))
                         & (F.col("order_date") < F.lit(dt.datetime(last.year + 1, 1, 1))))
    dated = ranged.withColumn("_y", F.trunc(F.to_date("order_date"), "year"))
    facts = daily_facts(dated.join(years, "_y", "left_semi").drop("_y"))
    return summaries_from_facts(facts, GRAINS).join(touched.select(*KEY), KEY, "left_semi")


def refresh_summaries(stored: DataFrame, lines: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored table after refreshing the ``touched`` periods (emptied periods are removed)."""
    return replace_summaries(stored, touched, refresh_rows(lines, touched))


def sales_chart_data(stored: DataFrame, period_type: str, start, end, category_id=None) -> DataFrame:
    """Stored rows of one period type lying wholly inside [start, end), ordered by period start.

    With ``category_id``, the rows of that category; without, the totals of each period.  A stored table that has no
    ``category_id`` column holds totals only, so a category matches nothing there.
    """
    rows = stored.where((F.col("period_type") == period_type)
                        & (F.col("period_start") >= F.lit(_as_date(start)))
                        & (F.col("period_end") <= F.lit(_as_date(end))))
    if "category_id" in stored.columns:
        rows = rows.where(F.col("category_id").eqNullSafe(F.lit(category_id)) & F.col("product_id").isNull())
    elif category_id is not None:
        rows = rows.where("false")
    return (rows.select("period_start", "period_end", "total_quantity", "total_revenue", "avg_order_value",
                        "top_selling_product", "top_selling_category")
            .orderBy("period_start"))
