"""Each job against its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from salesflow.plans import catalog, inventory, quality, reports, sales
from tests.compare import assert_same_rows

CASES = [
    (sales.sales_lines, sales.SALES_LINES_SQL),
    (sales.period_totals, sales.PERIOD_TOTALS_SQL),
    (sales.top_product, sales.TOP_PRODUCT_SQL),
    (sales.top_category, sales.TOP_CATEGORY_SQL),
    (sales.daily_summary, sales.DAILY_SUMMARY_SQL),
    (sales.monthly_summary, sales.MONTHLY_SUMMARY_SQL),
    (sales.quarterly_summary, sales.QUARTERLY_SUMMARY_SQL),
    (sales.yearly_summary, sales.YEARLY_SUMMARY_SQL),
    (sales.rebuild_all_summaries, sales.ALL_SUMMARIES_SQL),
    (sales.active_periods, sales.ACTIVE_PERIODS_SQL),
    (sales.backfill_summaries, sales.BACKFILL_SUMMARIES_SQL),
    (sales.touched_periods, sales.TOUCHED_PERIODS_SQL),
    (sales.refresh_summaries, sales.REFRESH_SUMMARIES_SQL),
    (sales.sales_chart_data, sales.SALES_CHART_DATA_SQL),
    (sales.sales_analysis, sales.SALES_ANALYSIS_SQL),
    (sales.revenue_rank, sales.REVENUE_RANK_SQL),
    (sales.adjacent_revenue, sales.ADJACENT_REVENUE_SQL),
    (sales.category_monthly_revenue, sales.CATEGORY_MONTHLY_REVENUE_SQL),
    (sales.customer_monthly_orders, sales.CUSTOMER_MONTHLY_ORDERS_SQL),
    (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
    (sales.supplier_monthly_revenue, sales.SUPPLIER_MONTHLY_REVENUE_SQL),
    (sales.summary_history, sales.SUMMARY_HISTORY_SQL),
    (reports.companion_products, reports.COMPANION_PRODUCTS_SQL),
    (reports.list_price_variance, reports.LIST_PRICE_VARIANCE_SQL),
    (reports.segment_summaries, reports.SEGMENT_SUMMARIES_SQL),
    (reports.order_backlog, reports.ORDER_BACKLOG_SQL),
    (reports.product_recommendations, reports.PRODUCT_RECOMMENDATIONS_SQL),
    (reports.backorders, reports.BACKORDERS_SQL),
    (reports.team_sales, reports.TEAM_SALES_SQL),
    (catalog.product_history, catalog.PRODUCT_HISTORY_SQL),
    (catalog.product_codes, catalog.PRODUCT_CODES_SQL),
    (catalog.assign_ids, catalog.ASSIGN_IDS_SQL),
    (catalog.add_products, catalog.ADD_PRODUCTS_SQL),
    (catalog.update_products, catalog.UPDATE_PRODUCTS_SQL),
    (catalog.delete_products, catalog.DELETE_PRODUCTS_SQL),
    (catalog.apply_product_requests, catalog.APPLY_PRODUCT_REQUESTS_SQL),
    (inventory.apply_inventory, inventory.APPLY_INVENTORY_SQL),
    (inventory.stock_movements, inventory.STOCK_MOVEMENTS_SQL),
    (inventory.low_stock_alerts, inventory.LOW_STOCK_ALERTS_SQL),
    (inventory.reorder_report, inventory.REORDER_REPORT_SQL),
    (inventory.warehouse_stock, inventory.WAREHOUSE_STOCK_SQL),
    (inventory.merge_order_changes, inventory.MERGE_ORDER_CHANGES_SQL),
    (quality.validate_emails, quality.VALIDATE_EMAILS_SQL),
    (quality.validate_pesel, quality.VALIDATE_PESEL_SQL),
    (quality.enforce_foreign_keys, quality.ENFORCE_FOREIGN_KEYS_SQL),
    (quality.duplicate_order_lines, quality.DUPLICATE_ORDER_LINES_SQL),
    (quality.employee_hierarchy, quality.EMPLOYEE_HIERARCHY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", [(sales.monthly_summary, sales.MONTHLY_SUMMARY_SQL),
                                     (inventory.stock_movements, inventory.STOCK_MOVEMENTS_SQL),
                                     (quality.duplicate_order_lines, quality.DUPLICATE_ORDER_LINES_SQL)],
                         ids=["monthly_summary", "stock_movements", "duplicate_order_lines"])
def test_odd_tables(spark, job, sql):
    """Tables with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_operation_log_rows(spark, folder):
    """Audit rows: ok catalogue requests, stock movements and alerts; ids 1..n without gaps."""
    sql = f"""
    WITH req AS ({catalog.APPLY_PRODUCT_REQUESTS_SQL}),
    mv AS ({inventory.STOCK_MOVEMENTS_SQL}),
    al AS ({inventory.LOW_STOCK_ALERTS_SQL})
    SELECT 'products' AS table_name,
           CASE action WHEN 'ADD' THEN 'INSERT' WHEN 'UPDATE' THEN 'UPDATE' ELSE 'DELETE' END AS operation_type,
           seq AS source_seq, product_id AS record_id FROM req WHERE status = 'ok'
    UNION ALL SELECT 'inventory', 'UPDATE', seq, product_id FROM mv
    UNION ALL SELECT 'inventory', 'ALERT', seq, product_id FROM al
    """
    log = inventory.operation_log(spark, folder)
    assert_same_rows(log, folder, sql, ["table_name", "operation_type", "source_seq", "record_id"])
    ids = sorted(r.log_id for r in log.select("log_id").collect())
    assert ids == list(range(1, len(ids) + 1))
