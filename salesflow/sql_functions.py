"""SQL access to the checks and reads: temporary SQL functions on a session.

``register(spark)`` defines:

* ``is_valid_pesel(pesel STRING) -> BOOLEAN``  the national id check of ``functions.checks``;
* ``product_code(category_name STRING, company_name STRING, number BIGINT) -> STRING``;
* ``sales_chart_data(period_type STRING, start DATE, end DATE, category_id BIGINT DEFAULT NULL) -> TABLE`` over a view
  named ``sales_summaries`` holding a stored summary table (registered when that view exists): the series of one
  category, or of the totals.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .functions.checks import PESEL_WEIGHTS

_DIGIT = "CAST(substr(pesel, {i}, 1) AS INT)"


def _pesel_body() -> str:
    total = " + ".join(f"{w} * {_DIGIT.format(i=i + 1)}" for i, w in enumerate(PESEL_WEIGHTS))
    return (f"CASE WHEN pesel IS NULL THEN NULL "
            f"WHEN length(pesel) <> 11 OR NOT pesel RLIKE '^[0-9]{{11}}$' THEN false "
            f"ELSE {_DIGIT.format(i=11)} = pmod(10 - pmod({total}, 10), 10) END")


def register(spark: SparkSession) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION is_valid_pesel(pesel STRING) RETURNS BOOLEAN "
              f"RETURN {_pesel_body()}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION product_code(category_name STRING, company_name STRING, "
              "number BIGINT) RETURNS STRING RETURN CASE WHEN category_name IS NOT NULL AND company_name IS NOT NULL "
              "THEN concat(upper(substr(category_name, 1, 3)), upper(substr(company_name, 1, 3)), "
              "lpad(CAST(number AS STRING), 4, '0')) END")
    if spark.catalog.tableExists("sales_summaries"):
        # A table without segment columns holds totals only.
        segmented = "category_id" in spark.table("sales_summaries").columns
        category = "category_id <=> p_category AND product_id IS NULL" if segmented else "p_category IS NULL"
        spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION sales_chart_data(p_type STRING, p_start DATE, p_end DATE, "
                  "p_category BIGINT DEFAULT NULL) "
                  "RETURNS TABLE (period_start DATE, period_end DATE, total_quantity BIGINT, "
                  "total_revenue DECIMAL(18,2), avg_order_value DECIMAL(10,2), top_selling_product STRING, "
                  "top_selling_category STRING) "
                  "RETURN SELECT period_start, period_end, total_quantity, total_revenue, avg_order_value, "
                  "top_selling_product, top_selling_category FROM sales_summaries "
                  f"WHERE period_type = p_type AND period_start >= p_start AND period_end <= p_end AND {category}")
