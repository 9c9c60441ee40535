"""Orders that wait: the backlog of every day, and open orders that stock can't fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .inventory import running_totals
from .ordering import global_row_number


def _status() -> Column:
    return F.upper(F.trim(F.coalesce("status", F.lit(""))))


def order_backlog(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For every day from the first to the last order: orders placed, shipped, open and overdue, and the revenue of the open ones.

    ``lines`` has ``order_id`` and ``line_revenue``.  Cancelled orders and shipped ones without a date are left out.  Each order is two or three
    changes of the counts; only their daily sums are added up over time.
    """
    revenue = lines.groupBy("order_id").agg(F.sum("line_revenue").alias("revenue"))
    placed, shipped, required = F.to_date("order_date"), F.to_date("shipped_date"), F.to_date("required_date")
    held = (orders.where(F.col("order_date").isNotNull() & (_status() != "CANCELLED")
                         & (F.col("shipped_date").isNotNull() | ~_status().isin("SHIPPED", "DELIVERED")))
            .join(revenue, "order_id", "left")
            .select(placed.alias("placed"), F.when(shipped.isNotNull(), F.greatest(shipped, placed)).alias("left"),
                    F.when(required.isNotNull(), F.greatest(required, placed)).alias("due"), F.coalesce("revenue", F.lit(0)).alias("revenue")))
    late = F.col("due").isNotNull() & (F.col("left").isNull() | (F.col("due") < F.col("left")))

    def change(day: str, **counts: Column | int) -> Column:
        names = ("n_placed", "n_shipped", "n_open", "n_overdue")
        numbers = [F.lit(counts.get(n, 0)).cast("long").alias(n) for n in names]
        return F.struct(F.col(day).alias("day"), *numbers, F.lit(counts.get("revenue", 0)).cast("decimal(28,2)").alias("revenue"))

    changes = F.array(change("placed", n_placed=1, n_open=1, revenue=F.col("revenue")),
                      change("left", n_shipped=1, n_open=-1, n_overdue=-late.cast("int"), revenue=-F.col("revenue")),
                      change("due", n_overdue=late.cast("int")))
    sums = ["n_placed", "n_shipped", "n_open", "n_overdue", "revenue"]
    daily = held.select(F.inline(changes)).where("day is not null").groupBy("day").agg(*[F.sum(c).alias(c) for c in sums])
    days = held.agg(F.min("placed").alias("first"), F.max("placed").alias("last")).where("first is not null")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return (calendar.join(daily, "day", "left").fillna(0, sums)
            .select("day", "n_placed", "n_shipped", F.sum("n_open").over(so_far).alias("n_open"), F.sum("n_overdue").over(so_far).alias("n_overdue"),
                    F.sum("revenue").over(so_far).cast("decimal(18,2)").alias("open_revenue")))


def backorders(orders: DataFrame, details: DataFrame, stock: DataFrame, products: DataFrame) -> DataFrame:
    """The open orders that go short of a product, and by how many units; the latest orders go short first.

    ``stock`` has ``product_id`` and ``quantity``; units that a product lacks over all warehouses are owed to open orders.  Orders are numbered from the
    latest back, so a product on many orders is spread over ranges of numbers.
    """
    owed = (stock.groupBy("product_id").agg((-F.sum(F.coalesce("quantity", F.lit(0)))).alias("owed")).where("owed > 0")
            .join(products.select("product_id"), "product_id", "left_semi"))
    open_ = orders.where(F.col("shipped_date").isNull() & ~_status().isin("SHIPPED", "DELIVERED", "CANCELLED")).select("order_id", "order_date")
    wanted = (details.where("quantity > 0").join(owed, "product_id").join(open_.select("order_id"), "order_id", "left_semi")
              .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"), F.max("owed").alias("owed")))
    back = F.coalesce(-F.unix_micros(F.col("order_date").cast("timestamp")).cast("double"), F.lit(1e300))  # orders without a date are the earliest
    numbered = global_row_number(open_, [F.desc_nulls_last("order_date"), F.desc("order_id")], back, "place")
    served = running_totals(wanted.join(numbered, "order_id"), "product_id", "place", "quantity")
    missing = F.least("quantity", F.col("owed") - (F.col("_run") - F.col("quantity")))
    return (served.withColumn("missing_quantity", missing).where("missing_quantity > 0")
            .select("order_id", "product_id", "order_date", "quantity", "missing_quantity"))
