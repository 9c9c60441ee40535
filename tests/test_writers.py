"""Scheduled runs that write their tables: run twice, they apply nothing twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from salesflow.io import read_table
from salesflow.plans import ingest, inventory
from tests.compare import assert_same_rows


def test_stock_run_applies_events_once(spark, folder):
    out = tempfile.mkdtemp(prefix="salesflow-out-")
    for _ in range(2):
        assert_same_rows(inventory.run_inventory_job(spark, folder, out), folder, inventory.APPLY_INVENTORY_SQL)
    movements = spark.read.parquet(f"{out}/movements").select("seq", "warehouse_id", "product_id", "quantity", "balance", "is_update")
    assert_same_rows(movements, folder, inventory.STOCK_MOVEMENTS_SQL)


def test_log_ids_continue_and_events_without_warehouse_are_errors(spark, folder):
    out = tempfile.mkdtemp(prefix="salesflow-out-")
    feed, stock, warehouses, products = (read_table(spark, folder, n) for n in ("change_feed", "inventory", "warehouses", "products"))
    middle = feed.agg(F.median("seq")).first()[0]
    inventory.store_line_events(feed.where(F.col("seq") <= middle), stock, warehouses.where("false"), products, out, 1, "tester")
    inventory.store_line_events(feed, stock, warehouses, products, out, 2, "tester")
    log = spark.read.parquet(f"{out}/operation_logs")
    n, ids, errors = log.agg(F.count("log_id"), F.countDistinct("log_id"), F.count_if(F.col("operation_type") == "ERROR")).first()
    assert n == ids and 0 < errors == log.where("batch = 1").count() < n


def test_order_merge_writes_all_columns(spark, folder):
    out = tempfile.mkdtemp(prefix="salesflow-out-")
    first, again = (inventory.run_order_merge_job(spark, folder, out) for _ in range(2))
    assert set(first.columns) == set(read_table(spark, folder, "sales_orders").columns)
    assert first.exceptAll(again).count() == 0 == again.exceptAll(first).count()


def test_quarantine_holds_each_rejected_record_once(spark, folder):
    out = tempfile.mkdtemp(prefix="salesflow-out-")
    once = ingest.run_quarantine_job(spark, folder, out).count()
    rows = ingest.run_quarantine_job(spark, folder, out)
    want = sum(job(spark, folder).agg(F.sum("n_rejected")).first()[0] for job in (ingest.inbox_load, ingest.ingest_api))
    assert rows.count() == once == want
    assert {r.reason for r in rows.select("reason").distinct().collect()} <= {"unrouted", "invalid", "unknown_parent", "duplicate_key"}
