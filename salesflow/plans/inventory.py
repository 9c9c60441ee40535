"""Stock and order jobs: depletion by the change feed, movements, alerts, reports, audit and order merge."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..io import read_table
from ..operators import audit, inventory as inv, orders
from ..streaming.state import batch_path, latest_snapshot, next_value, unseen, write_batch
from .catalog import apply_product_requests, run_time, run_user


def inventory_run(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All outputs of one stock run over the change feed: inventory, movements, alerts, errors."""
    t = partial(read_table, spark, folder)
    products = t("products")
    events = inv.line_events(t("change_feed"), products)
    wh = inv.default_warehouse(t("warehouses"))
    stock = t("inventory")
    if wh is None:
        empty = events.where(F.lit(False))
        movements = inv.stock_movements(empty, stock, -1)
        return {"inventory": inv.apply_inventory(events, stock, None), "movements": movements,
                "alerts": inv.low_stock_alerts(movements, products), "errors": inv.stock_errors(events)}
    movements = inv.stock_movements(events, stock, wh)
    return {"inventory": inv.apply_inventory(events, stock, wh), "movements": movements,
            "alerts": inv.low_stock_alerts(movements, products), "errors": inv.stock_errors(events.where(F.lit(False)))}


def store_line_events(changes: DataFrame, inventory: DataFrame, warehouses: DataFrame, products: DataFrame,
                      out: str, run_id: int, user: str) -> None:
    """Apply the order-line events of ``changes`` that no earlier run applied, as run ``run_id`` of the tables in ``out``.

    The next stock table builds on that of the run before (``inventory`` for the first); movements, alerts and
    audit rows are added.  The list of applied events is written last and commits the run: one that stopped
    before is run again with its id and rewrites its slices.  Without a warehouse, each event leaves an error row.
    """
    spark = changes.sparkSession
    new = unseen(spark, inv.line_events(changes, products), f"{out}/seen", run_id)
    stock = latest_snapshot(spark, f"{out}/inventory", run_id)
    if stock is None:
        stock = inventory.select("warehouse_id", "product_id", "quantity")
    wh = inv.default_warehouse(warehouses)
    none = new.where(F.lit(False))
    movements = inv.stock_movements(none if wh is None else new, stock, -1 if wh is None else wh)
    alerts = inv.low_stock_alerts(movements, products)
    rows = audit.inventory_rows(movements, alerts, inv.stock_errors(new if wh is None else none))
    log = audit.finish_log(rows, run_time(), user, next_value(spark, f"{out}/operation_logs", "log_id", run_id))
    write_batch(movements, f"{out}/movements", run_id)
    write_batch(alerts, f"{out}/alerts", run_id)
    write_batch(log, f"{out}/operation_logs", run_id)
    write_batch(inv.apply_inventory(new, stock, wh), f"{out}/inventory", run_id)
    write_batch(new.select("seq"), f"{out}/seen", run_id)


def run_inventory_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The scheduled stock run: apply new events of the change feed in ``folder``; returns the stock table written to ``out``."""
    t = partial(read_table, spark, folder)
    run_id = next_value(spark, f"{out}/seen", "batch")
    store_line_events(t("change_feed"), t("inventory"), t("warehouses"), t("products"), out, run_id, run_user(spark))
    return spark.read.parquet(batch_path(f"{out}/inventory", run_id))


def run_order_merge_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the orders of ``folder`` with its change feed applied, all columns, as the next version in ``out``.

    Each version is made from the stored orders and the whole feed, so a run that stopped is just run again.
    """
    run_id = next_value(spark, f"{out}/sales_orders", "batch")
    merged = orders.merge_order_changes(read_table(spark, folder, "sales_orders"), read_table(spark, folder, "change_feed"))
    write_batch(merged.drop("is_new"), f"{out}/sales_orders", run_id)
    return spark.read.parquet(batch_path(f"{out}/sales_orders", run_id))


def apply_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_run(spark, folder)["inventory"]


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_run(spark, folder)["movements"]


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_run(spark, folder)["alerts"]


def reorder_report(spark: SparkSession, folder: str) -> DataFrame:
    return inv.reorder_report(read_table(spark, folder, "products"), read_table(spark, folder, "inventory"))


def warehouse_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inv.warehouse_stock(read_table(spark, folder, "warehouses"), read_table(spark, folder, "inventory"))


def operation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of one catalogue run and one stock run over the same tables."""
    stock_res = inventory_run(spark, folder)
    rows = audit.catalogue_rows(apply_product_requests(spark, folder)).unionByName(
        audit.inventory_rows(stock_res["movements"], stock_res["alerts"], stock_res["errors"]))
    return audit.finish_log(rows, run_time(), run_user(spark))


def merge_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    merged = orders.merge_order_changes(read_table(spark, folder, "sales_orders"), read_table(spark, folder, "change_feed"))
    return merged.select("order_id", "order_date", "is_new")


_EVENTS = """
ev AS (SELECT DISTINCT seq, product_id, quantity FROM change_feed
       WHERE entity = 'ORDER_DETAILS' AND op IN ('INSERT', 'UPDATE')
         AND product_id IS NOT NULL AND quantity IS NOT NULL
         AND product_id IN (SELECT product_id FROM products)),
wh AS (SELECT min(warehouse_id) AS warehouse_id FROM warehouses),
mv AS (
  SELECT e.seq, wh.warehouse_id, e.product_id, e.quantity,
         CASE WHEN i.product_id IS NOT NULL THEN i.quantity ELSE 0 END
           - sum(e.quantity) OVER (PARTITION BY e.product_id ORDER BY e.seq) AS balance,
         i.product_id IS NOT NULL OR row_number() OVER (PARTITION BY e.product_id ORDER BY e.seq) > 1 AS is_update
  FROM ev e CROSS JOIN wh
  LEFT JOIN inventory i ON i.warehouse_id = wh.warehouse_id AND i.product_id = e.product_id)
"""

STOCK_MOVEMENTS_SQL = f"WITH {_EVENTS} SELECT seq, warehouse_id, product_id, quantity, balance, is_update FROM mv"

LOW_STOCK_ALERTS_SQL = f"""
WITH {_EVENTS}
SELECT mv.seq, mv.warehouse_id, mv.product_id, mv.balance, p.reorder_level
FROM mv JOIN products p USING (product_id)
WHERE mv.is_update AND mv.balance IS NOT NULL AND p.reorder_level IS NOT NULL AND mv.balance <= p.reorder_level
"""

APPLY_INVENTORY_SQL = f"""
WITH {_EVENTS},
used AS (SELECT wh.warehouse_id, product_id, sum(quantity) AS u FROM ev CROSS JOIN wh GROUP BY ALL)
SELECT coalesce(i.warehouse_id, used.warehouse_id) AS warehouse_id, coalesce(i.product_id, used.product_id) AS product_id,
       CAST(CASE WHEN used.u IS NULL THEN i.quantity WHEN i.product_id IS NULL THEN -used.u
            ELSE i.quantity - used.u END AS BIGINT) AS quantity
FROM inventory i FULL OUTER JOIN used ON i.warehouse_id = used.warehouse_id AND i.product_id = used.product_id
"""

REORDER_REPORT_SQL = """
SELECT p.product_id, p.product_name, p.reorder_level, p.units_on_order,
       count(i.product_id) AS n_stock_rows, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS stock,
       coalesce(sum(i.quantity), 0) <= p.reorder_level AS low
FROM products p LEFT JOIN inventory i USING (product_id)
GROUP BY p.product_id, p.product_name, p.reorder_level, p.units_on_order
"""

WAREHOUSE_STOCK_SQL = """
SELECT w.warehouse_id, w.warehouse_name, count(i.warehouse_id) AS n_products,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS total_quantity,
       count(*) FILTER (WHERE i.quantity < 0) AS n_negative
FROM warehouses w LEFT JOIN inventory i USING (warehouse_id)
GROUP BY w.warehouse_id, w.warehouse_name
"""

MERGE_ORDER_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT seq, op, order_id, order_date FROM change_feed WHERE entity = 'ORDERS'),
l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT coalesce(o.order_id, l.order_id) AS order_id, coalesce(l.order_date, o.order_date) AS order_date,
       o.order_id IS NULL AS is_new
FROM sales_orders o FULL OUTER JOIN l ON o.order_id = l.order_id
WHERE (l.op IS NULL OR l.op <> 'DELETE') AND (o.order_id IS NOT NULL OR l.op IN ('INSERT', 'UPDATE'))
"""
