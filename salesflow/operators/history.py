"""Old states of products and summary rows, with the time each was valid."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import mean_to_cents
from ..functions.periods import GRAINS, period_end_of, periods_of, with_periods
from ..io import cut_lineage
from .catalog import OK
from .inventory import running_totals
from .ordering import prefix_last_non_null
from .sales import KEY, SUMMARY_COLUMNS

_BEFORE_ALL = -(1 << 62)
VERSION_COLUMNS = ["product_id", "version_no", "product_name", "unit_price", "units_in_stock", "source_seq", "valid_from", "valid_to"]


def product_versions(products: DataFrame, requests: DataFrame, added: DataFrame, updates: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every version of each product that a catalogue run saw or made.

    ``added``, ``updates`` and ``outcomes`` are the run's results (see ``catalog.apply_requests``), ``requests`` its requests.  A stored product's
    first version has no ``valid_from``.  An accepted ADD begins a product, each accepted UPDATE a version of it, even if no value
    changes; the next of these or an accepted DELETE ends it.  A product with many requests is spread over ranges of ``seq``.
    """
    values = ["product_name", "unit_price", "units_in_stock"]
    made = F.col("status") == OK
    stored = products.select("product_id", *values, F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("requested_at"))
    new = added.where(made).select("product_id", *values, "seq", "requested_at")
    named = F.when(F.col("product_name") != "", F.col("product_name")).alias("product_name")  # an empty name keeps the old one
    changed = updates.where(made).select("product_id", named, "unit_price", "units_in_stock", "seq", "requested_at")
    gone = (outcomes.where(made & (F.col("action") == "DELETE")).select("product_id", "seq")
            .join(requests.select("seq", "requested_at").dropDuplicates(["seq"]), "seq").withColumn("gone", F.lit(True)))
    events = (stored.unionByName(new).unionByName(changed).unionByName(gone, allowMissingColumns=True)
              .withColumn("order", F.coalesce("seq", F.lit(_BEFORE_ALL))).withColumn("back", -F.col("order")).withColumn("one", F.lit(1)))
    known = prefix_last_non_null(cut_lineage(events), "product_id", "order", values)
    ended = prefix_last_non_null(known, "product_id", "back", ["requested_at"], suffix="_next")
    counted = running_totals(ended, "product_id", "order", "one").where("gone is null")
    return counted.select(
        "product_id", F.col("_cnt").alias("version_no"), F.coalesce("product_name", "product_name_before").alias("product_name"),
        F.coalesce("unit_price", "unit_price_before").cast("decimal(10,2)").alias("unit_price"),
        F.coalesce("units_in_stock", "units_in_stock_before").alias("units_in_stock"), F.col("seq").alias("source_seq"),
        F.col("requested_at").alias("valid_from"), F.col("requested_at_next").alias("valid_to"))


def extend_versions(held: DataFrame, fresh: DataFrame) -> DataFrame:
    """The versions ``held`` from earlier runs, continued by those of a run on the catalogue that they left.

    The run's first version of a product that is held already is its last held one: it only tells when that one ended.
    """
    held = held.select(*VERSION_COLUMNS)
    last = held.groupBy("product_id").agg(F.max("version_no").alias("last"))
    numbered = fresh.join(last, "product_id", "left")
    repeated = F.col("source_seq").isNull() & F.col("last").isNotNull()
    ends = numbered.where(repeated).select("product_id", F.col("last").alias("version_no"), F.col("valid_to").alias("_end"))
    new = numbered.where(~repeated).withColumn("version_no", F.col("version_no") + F.coalesce(F.col("last") - 1, F.lit(0)))
    closed = (held.join(ends, ["product_id", "version_no"], "left").withColumn("valid_to", F.coalesce("valid_to", "_end")))
    return closed.select(*VERSION_COLUMNS).unionByName(new.select(*VERSION_COLUMNS))


def first_seen(created_at, start: dt.datetime, refreshes: Sequence[dt.datetime]):
    """Which refresh is the first to see an order: 0 for the table built at ``start``, then 1, 2, ...; one too many for none."""
    return sum((F.coalesce((created_at >= F.lit(t)).cast("int"), F.lit(0)) for t in (start, *refreshes)), F.lit(0))


def replaced_summaries(orders: DataFrame, lines: DataFrame, refreshes: Sequence[dt.datetime]) -> DataFrame:
    """The old row of every period that each refresh replaced, with ``replaced_at``.

    ``orders`` has ``order_date`` and ``seen``, the number of the first refresh that sees the order (0: the starting table); ``lines`` are their sales
    lines with ``seen``.  A refresh replaces the periods of the orders that it is the first to see.  All refreshes are replayed at once: lines
    are summed by period, name and ``seen``, and only those small sums are repeated for the later refreshes of their period.
    """
    sums = [F.sum(c).alias(c) for c in ("n_lines", "quantity", "revenue")]
    replaced = (orders.where((F.col("seen") > 0) & (F.col("seen") <= len(refreshes)) & F.col("order_date").isNotNull())
                .select(F.to_date("order_date").alias("day"), F.col("seen").alias("refresh")).distinct()
                .select("refresh", F.inline(periods_of(F.col("day"), GRAINS))).distinct())
    days = (lines.where("order_date is not null").groupBy(F.to_date("order_date").alias("day"), "seen", "product_name", "category_name")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"), F.sum("line_revenue").alias("revenue")))
    names = ["product_name", "category_name"]
    by_name = with_periods(days, "day").groupBy(*KEY, "seen", *names).agg(*sums)
    key = [*KEY, "refresh"]
    states = cut_lineage(by_name.join(replaced, KEY).where("seen < refresh").groupBy(*key, *names).agg(*sums))

    def top(name: str, out: str) -> DataFrame:
        sold = states.where(F.col(name).isNotNull()).groupBy(*key, name).agg(F.sum("quantity").alias("quantity"))
        first = F.min(F.struct((-F.col("quantity")).alias("less"), F.col(name).alias("name")))
        return sold.groupBy(*key).agg(first.alias("first")).select(*key, F.col("first.name").alias(out))

    times = F.array(*map(F.lit, refreshes)).cast("array<timestamp_ntz>")
    return (states.groupBy(*key).agg(*sums).join(top("category_name", "top_selling_category"), key)  # periods without a category have no row
            .join(top("product_name", "top_selling_product"), key, "left")
            .withColumns({"period_end": period_end_of(F.col("period_type"), F.col("period_start")),
                          "total_quantity": F.col("quantity").cast("long"), "total_revenue": F.col("revenue").cast("decimal(18,2)"),
                          "replaced_at": F.element_at(times, F.col("refresh"))})
            .withColumn("avg_order_value", mean_to_cents(F.col("total_revenue"), F.col("n_lines")))
            .select(*SUMMARY_COLUMNS, "replaced_at"))
