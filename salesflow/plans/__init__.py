"""Whole jobs: each reads its tables from a folder and returns the job's result as a DataFrame."""

# Jobs callable as job(spark, folder), by module.
JOBS = {
    "sales": ("sales_lines", "period_totals", "top_product", "top_category", "daily_summary", "monthly_summary",
              "quarterly_summary", "yearly_summary", "rebuild_all_summaries", "active_periods",
              "backfill_summaries", "touched_periods", "refresh_summaries", "sales_chart_data", "sales_analysis",
              "revenue_rank", "adjacent_revenue", "category_monthly_revenue", "customer_monthly_orders",
              "supplier_monthly_revenue", "approx_top_products_monthly", "approx_line_revenue_quantiles",
              "approx_distinct_buyers_monthly", "customer_retention", "summary_history"),
    "reports": ("companion_products", "list_price_variance", "segment_summaries", "team_sales", "demand_forecast",
                "order_backlog", "backorders"),
    "catalog": ("product_codes", "assign_ids", "add_products", "update_products", "delete_products",
                "archive_deleted", "apply_product_requests", "product_history"),
    "inventory": ("apply_inventory", "stock_movements", "low_stock_alerts", "reorder_report", "warehouse_stock",
                  "operation_log", "merge_order_changes"),
    "quality": ("validate_emails", "validate_pesel", "enforce_foreign_keys", "duplicate_order_lines",
                "employee_hierarchy"),
    "ingest": ("read_csv_records", "read_json_records", "route_records", "validate_products", "validate_customers",
               "file_ledger", "conform_schema", "enforce_unique_keys", "load_products", "load_customers",
               "load_employees", "inbox_load", "ingest_api", "load_employees_lenient"),
}
