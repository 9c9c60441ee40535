"""Sales jobs: lines, period totals, top sellers, summaries and revenue analysis.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder`` and returns its result.
The ``*_SQL`` constants state the same results in plain SQL over the same tables (used as reference
checks in the tests).
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import DAILY, GRAINS, MONTHLY, QUARTERLY, YEARLY
from ..io import look_up, read_table
from ..operators import analysis, history, sales, summaries as summ

# Fixed parameters of the stored-summary jobs, as the jobs are scheduled.
BACKFILL_START = dt.date(2022, 2, 10)
BACKFILL_END = dt.date(2024, 11, 30)
CHART_PERIOD_TYPE = "MONTHLY"
CHART_START = dt.date(2021, 1, 1)
CHART_END = dt.date(2026, 1, 1)
# The stored summaries as of this time are refreshed at the start of each month after it.
HISTORY_START = dt.datetime(2025, 1, 1)
HISTORY_REFRESHES = [dt.datetime(2025 + month // 12, month % 12 + 1, 1) for month in range(1, 13)]
ANALYSIS_START = dt.datetime(2021, 1, 1, 0, 0, 0)
ANALYSIS_END = dt.datetime(2025, 12, 31, 23, 59, 59, 999999)


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with product and category (see operators.sales.sales_lines)."""
    t = partial(read_table, spark, folder)
    return sales.sales_lines(t("sales_orders"), t("order_details"), t("products"), t("product_categories"))


def load_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their order date only (no product lookup)."""
    return sales.order_lines(read_table(spark, folder, "sales_orders"), read_table(spark, folder, "order_details"))


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_lines(spark, folder)


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.period_totals(load_order_lines(spark, folder))


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    lines = look_up(sales.order_lines(t("sales_orders"), t("order_details")), t("order_details").count(),
                    t("products").select("product_id", "product_name"), "product_id", "inner")
    return sales.top_product(lines)


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_category(load_lines(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.summaries(load_lines(spark, folder), [DAILY])


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.summaries(load_lines(spark, folder), [MONTHLY])


def quarterly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.summaries(load_lines(spark, folder), [QUARTERLY])


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.summaries(load_lines(spark, folder), [YEARLY])


def rebuild_all_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The whole summary table, all four grains, from one pass over the lines."""
    return sales.summaries(load_lines(spark, folder), GRAINS)


def write_summaries(df: DataFrame, path: str) -> None:
    """Replace the stored summary table at ``path`` (partitioned by period type)."""
    df.write.mode("overwrite").partitionBy("period_type").parquet(path)


def active_periods(spark: SparkSession, folder: str) -> DataFrame:
    lines = load_lines(spark, folder)
    days = sales.summaries(lines.where(
        (F.col("order_date") >= F.lit(dt.datetime.combine(BACKFILL_START, dt.time())))
        & (F.col("order_date") < F.lit(dt.datetime.combine(BACKFILL_END + dt.timedelta(days=1), dt.time())))),
        [DAILY])
    return summ.active_periods(days, BACKFILL_START, BACKFILL_END)


def backfill_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by a backfill from BACKFILL_START to BACKFILL_END into an empty table."""
    fresh, _ = summ.backfill_rows(load_lines(spark, folder), BACKFILL_START, BACKFILL_END)
    return fresh


def touched_periods(spark: SparkSession, folder: str) -> DataFrame:
    return summ.touched_periods(read_table(spark, folder, "change_feed"), read_table(spark, folder, "sales_orders"))


def refresh_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh rows of every period touched by the change feed, from the current order tables."""
    touched = summ.touched_periods(read_table(spark, folder, "change_feed"), read_table(spark, folder, "sales_orders"))
    return summ.refresh_rows(load_lines(spark, folder), touched)


def summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every summary row that the monthly refreshes of a year replaced, with the time it was replaced."""
    t = partial(read_table, spark, folder)
    orders = t("sales_orders").withColumn("seen", history.first_seen(F.col("created_at"), HISTORY_START, HISTORY_REFRESHES))
    lines = sales.sales_lines(orders, t("order_details"), t("products"), t("product_categories"), keep=["seen"])
    return history.replaced_summaries(orders, lines, HISTORY_REFRESHES)


def sales_chart_data(spark: SparkSession, folder: str) -> DataFrame:
    stored = rebuild_all_summaries(spark, folder)
    return summ.sales_chart_data(stored, CHART_PERIOD_TYPE, CHART_START, CHART_END, None)


def sales_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.sales_analysis(load_lines(spark, folder), ANALYSIS_START, ANALYSIS_END)


def revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.revenue_rank(load_lines(spark, folder))


def adjacent_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.adjacent_revenue(load_order_lines(spark, folder))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_monthly_revenue(load_lines(spark, folder))


def approx_top_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    lines = look_up(sales.order_lines(t("sales_orders"), t("order_details")), t("order_details").count(),
                    t("products").select("product_id", "product_name"), "product_id", "inner")
    return analysis.top_products_monthly(lines, phi=0.01)


def approx_line_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.line_revenue_quantiles(load_order_lines(spark, folder))


def approx_distinct_buyers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.distinct_buyers_monthly(read_table(spark, folder, "sales_orders"))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.customer_retention(read_table(spark, folder, "sales_orders"), read_table(spark, folder, "order_details"))


def customer_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.customer_monthly_orders(read_table(spark, folder, "sales_orders"),
                                            read_table(spark, folder, "order_details"))


def supplier_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    sup = t("suppliers").select("supplier_id", F.lit(True).alias("_known"))
    lines = (look_up(sales.order_lines(t("sales_orders"), t("order_details")), t("order_details").count(),
                     t("products").select("product_id", "supplier_id"), "product_id")
             .join(sup, "supplier_id", "left")
             .withColumn("supplier_id", F.when(F.col("_known"), F.col("supplier_id"))))
    return analysis.supplier_monthly_revenue(lines)


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the same tables, registered as views under their table names.

LINES_SQL = """
SELECT d.order_id, o.order_date, d.product_id, p.product_name, p.category_id, c.category_name,
       d.quantity, d.unit_price,
       CAST(CAST(d.quantity AS DECIMAL(20,0)) * d.unit_price AS DECIMAL(18,2)) AS line_revenue
FROM order_details d
JOIN sales_orders o ON d.order_id = o.order_id
LEFT JOIN products p ON d.product_id = p.product_id
LEFT JOIN product_categories c ON p.category_id = c.category_id
"""

_PERIOD_LINES = f"""
lines AS ({LINES_SQL}),
grains(period_type) AS (VALUES ('DAILY'), ('MONTHLY'), ('QUARTERLY'), ('YEARLY')),
pl AS (
  SELECT g.period_type,
         CASE g.period_type
           WHEN 'DAILY' THEN CAST(l.order_date AS DATE)
           WHEN 'MONTHLY' THEN CAST(date_trunc('month', l.order_date) AS DATE)
           WHEN 'QUARTERLY' THEN CAST(date_trunc('quarter', l.order_date) AS DATE)
           ELSE CAST(date_trunc('year', l.order_date) AS DATE) END AS period_start,
         l.*
  FROM lines l CROSS JOIN grains g WHERE l.order_date IS NOT NULL),
totals AS (
  SELECT period_type, period_start, count(*) AS n_lines, sum(quantity) AS total_quantity,
         CAST(sum(line_revenue) AS DECIMAL(18,2)) AS total_revenue
  FROM pl GROUP BY ALL),
prod AS (
  SELECT period_type, period_start, product_name AS top_selling_product, q AS top_quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY period_type, period_start ORDER BY q DESC, product_name) AS rn
    FROM (SELECT period_type, period_start, product_name, sum(quantity) AS q
          FROM pl WHERE product_name IS NOT NULL GROUP BY 1, 2, 3)) WHERE rn = 1),
cat AS (
  SELECT period_type, period_start, category_name AS top_selling_category, q AS top_quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY period_type, period_start ORDER BY q DESC, category_name) AS rn
    FROM (SELECT period_type, period_start, category_name, sum(quantity) AS q
          FROM pl WHERE category_name IS NOT NULL GROUP BY 1, 2, 3)) WHERE rn = 1),
summary AS (
  SELECT t.period_type, t.period_start,
         CAST(CASE t.period_type WHEN 'DAILY' THEN t.period_start + INTERVAL 1 DAY
              WHEN 'MONTHLY' THEN t.period_start + INTERVAL 1 MONTH
              WHEN 'QUARTERLY' THEN t.period_start + INTERVAL 3 MONTH
              ELSE t.period_start + INTERVAL 12 MONTH END AS DATE) AS period_end,
         CAST(t.total_quantity AS BIGINT) AS total_quantity, t.total_revenue,
         CAST(CAST((CASE WHEN t.total_revenue < 0 THEN -1 ELSE 1 END)
              * ((2 * abs(CAST(t.total_revenue * 100 AS BIGINT)) + t.n_lines) // (2 * t.n_lines))
              AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS avg_order_value,
         p.top_selling_product, c.top_selling_category, t.n_lines
  FROM totals t JOIN cat c USING (period_type, period_start)
  LEFT JOIN prod p USING (period_type, period_start))
"""

SALES_LINES_SQL = LINES_SQL

PERIOD_TOTALS_SQL = f"""
WITH {_PERIOD_LINES}
SELECT period_type, period_start,
       CAST(CASE period_type WHEN 'DAILY' THEN period_start + INTERVAL 1 DAY
            WHEN 'MONTHLY' THEN period_start + INTERVAL 1 MONTH
            WHEN 'QUARTERLY' THEN period_start + INTERVAL 3 MONTH
            ELSE period_start + INTERVAL 12 MONTH END AS DATE) AS period_end,
       n_lines, CAST(total_quantity AS BIGINT) AS total_quantity, total_revenue,
       CAST(CAST((CASE WHEN total_revenue < 0 THEN -1 ELSE 1 END)
            * ((2 * abs(CAST(total_revenue * 100 AS BIGINT)) + n_lines) // (2 * n_lines))
            AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS avg_order_value
FROM totals
"""

TOP_PRODUCT_SQL = f"WITH {_PERIOD_LINES} SELECT period_type, period_start, top_selling_product, " \
                  f"CAST(top_quantity AS BIGINT) AS top_quantity FROM prod"

TOP_CATEGORY_SQL = f"WITH {_PERIOD_LINES} SELECT period_type, period_start, top_selling_category, " \
                   f"CAST(top_quantity AS BIGINT) AS top_quantity FROM cat"

_SUMMARY_COLS = ("period_type, period_start, period_end, total_quantity, total_revenue, avg_order_value, "
                 "top_selling_product, top_selling_category")


def _summary_sql(where: str) -> str:
    return f"WITH {_PERIOD_LINES} SELECT {_SUMMARY_COLS} FROM summary WHERE {where}"


DAILY_SUMMARY_SQL = _summary_sql("period_type = 'DAILY'")
MONTHLY_SUMMARY_SQL = _summary_sql("period_type = 'MONTHLY'")
QUARTERLY_SUMMARY_SQL = _summary_sql("period_type = 'QUARTERLY'")
YEARLY_SUMMARY_SQL = _summary_sql("period_type = 'YEARLY'")
ALL_SUMMARIES_SQL = _summary_sql("TRUE")

ACTIVE_PERIODS_SQL = f"""
WITH {_PERIOD_LINES},
days AS (SELECT period_start FROM summary WHERE period_type = 'DAILY'
         AND period_start >= DATE '{BACKFILL_START}' AND period_end <= DATE '{BACKFILL_END}')
SELECT DISTINCT * FROM (
  SELECT 'MONTHLY' AS period_type, CAST(date_trunc('month', period_start) AS DATE) AS period_start FROM days
  UNION ALL SELECT 'QUARTERLY', CAST(date_trunc('quarter', period_start) AS DATE) FROM days
  UNION ALL SELECT 'YEARLY', CAST(date_trunc('year', period_start) AS DATE) FROM days)
"""

BACKFILL_SUMMARIES_SQL = f"""
WITH {_PERIOD_LINES},
days AS (SELECT period_start FROM summary WHERE period_type = 'DAILY'
         AND period_start >= DATE '{BACKFILL_START}' AND period_end <= DATE '{BACKFILL_END}'),
active AS (
  SELECT 'MONTHLY' AS period_type, CAST(date_trunc('month', period_start) AS DATE) AS period_start FROM days
  UNION SELECT 'QUARTERLY', CAST(date_trunc('quarter', period_start) AS DATE) FROM days
  UNION SELECT 'YEARLY', CAST(date_trunc('year', period_start) AS DATE) FROM days)
SELECT {_SUMMARY_COLS} FROM summary
WHERE (period_type = 'DAILY' AND period_start BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}')
   OR (period_type, period_start) IN (SELECT (period_type, period_start) FROM active)
"""

TOUCHED_PERIODS_SQL = """
WITH ev AS (
  SELECT DISTINCT seq, entity, order_id, order_date, old_order_date FROM change_feed
  WHERE op IN ('INSERT', 'UPDATE')),
dated AS (
  SELECT seq, order_date AS d FROM ev WHERE entity = 'ORDERS'
  UNION ALL SELECT seq, old_order_date FROM ev WHERE entity = 'ORDERS'
  UNION ALL SELECT e.seq, o.order_date FROM ev e JOIN sales_orders o USING (order_id) WHERE e.entity = 'ORDER_DETAILS'),
days AS (SELECT DISTINCT seq, CAST(d AS DATE) AS day FROM dated WHERE d IS NOT NULL),
p AS (
  SELECT DISTINCT * FROM (
    SELECT seq, 'DAILY' AS period_type, day AS period_start FROM days
    UNION ALL SELECT seq, 'MONTHLY', CAST(date_trunc('month', day) AS DATE) FROM days
    UNION ALL SELECT seq, 'QUARTERLY', CAST(date_trunc('quarter', day) AS DATE) FROM days
    UNION ALL SELECT seq, 'YEARLY', CAST(date_trunc('year', day) AS DATE) FROM days))
SELECT period_type, period_start, count(*) AS n_events FROM p GROUP BY ALL
"""

REFRESH_SUMMARIES_SQL = f"""
WITH {_PERIOD_LINES}, touched AS ({TOUCHED_PERIODS_SQL})
SELECT {_SUMMARY_COLS} FROM summary
WHERE (period_type, period_start) IN (SELECT (period_type, period_start) FROM touched)
"""

SALES_CHART_DATA_SQL = f"""
WITH {_PERIOD_LINES}
SELECT period_start, period_end, total_quantity, total_revenue, avg_order_value,
       top_selling_product, top_selling_category
FROM summary WHERE period_type = '{CHART_PERIOD_TYPE}'
  AND period_start >= DATE '{CHART_START}' AND period_end <= DATE '{CHART_END}'
"""

SALES_ANALYSIS_SQL = f"""
WITH lines AS ({LINES_SQL}),
g AS (
  SELECT product_name, category_name, order_date, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(line_revenue) AS DECIMAL(18,2)) AS total_revenue, avg(CAST(unit_price AS DOUBLE)) AS avg_price
  FROM lines
  WHERE order_date BETWEEN TIMESTAMP '{ANALYSIS_START}' AND TIMESTAMP '{ANALYSIS_END.isoformat(sep=' ')}'
    AND category_name IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank,
       lag(total_revenue) OVER (ORDER BY order_date, product_name, category_name) AS prev_period_revenue,
       lead(total_revenue) OVER (ORDER BY order_date, product_name, category_name) AS next_period_revenue
FROM g
"""

REVENUE_RANK_SQL = f"""
WITH lines AS ({LINES_SQL}),
g AS (SELECT product_name, category_name, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             CAST(sum(line_revenue) AS DECIMAL(18,2)) AS total_revenue
      FROM lines WHERE category_name IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank FROM g
"""

ADJACENT_REVENUE_SQL = f"""
WITH lines AS ({LINES_SQL}),
d AS (SELECT CAST(order_date AS DATE) AS period_start, CAST(sum(line_revenue) AS DECIMAL(18,2)) AS total_revenue
      FROM lines WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT period_start, total_revenue,
       lag(total_revenue) OVER (ORDER BY period_start) AS prev_revenue,
       lead(total_revenue) OVER (ORDER BY period_start) AS next_revenue
FROM d
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH lines AS ({LINES_SQL})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, category_name,
       count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(line_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM lines WHERE order_date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_MONTHLY_ORDERS_SQL = """
WITH per_order AS (
  SELECT order_id, count(*) AS n_lines, sum(quantity) AS q,
         sum(CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(18,2))) AS rev
  FROM order_details GROUP BY 1)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period_start, o.customer_id,
       count(*) AS n_orders, CAST(coalesce(sum(p.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(p.q), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(p.rev), 0) AS DECIMAL(18,2)) AS total_revenue
FROM sales_orders o LEFT JOIN per_order p USING (order_id)
WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT order_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m,
         min(CAST(date_trunc('month', order_date) AS DATE)) OVER (PARTITION BY customer_id) AS c
  FROM sales_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
size AS (SELECT c, count(DISTINCT customer_id) AS n_customers FROM o GROUP BY 1),
rev AS (SELECT order_id, sum(CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(18,2))) AS r
        FROM order_details GROUP BY 1)
SELECT c AS cohort_month, date_diff('month', c, m) AS months_since, n_customers,
       count(DISTINCT customer_id) AS n_active, count(*) AS n_orders,
       CAST(coalesce(sum(r), 0) AS DECIMAL(18,2)) AS total_revenue
FROM o JOIN size USING (c) LEFT JOIN rev USING (order_id)
GROUP BY c, m, n_customers
"""

SUPPLIER_MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS period_start, s.supplier_id,
       count(*) AS n_lines, CAST(sum(d.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(CAST(d.quantity AS DECIMAL(20,0)) * d.unit_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_revenue
FROM order_details d JOIN sales_orders o USING (order_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""

SUMMARY_HISTORY_SQL = """
WITH t AS (SELECT i, CAST(DATE '2025-01-01' + to_months(CAST(i AS INTEGER)) AS TIMESTAMP) AS at FROM range(0, 13) r(i)),
o AS (SELECT order_id, order_date, (SELECT count(*) FROM t WHERE created_at >= t.at) AS seen FROM sales_orders WHERE order_date IS NOT NULL),
g AS (SELECT * FROM (VALUES ('DAILY', 'day', INTERVAL 1 DAY), ('MONTHLY', 'month', INTERVAL 1 MONTH), ('QUARTERLY', 'quarter', INTERVAL 3 MONTH),
                            ('YEARLY', 'year', INTERVAL 1 YEAR)) v(period_type, part, span)),
x AS (SELECT DISTINCT period_type, CAST(date_trunc(part, order_date) AS DATE) AS period_start, seen AS refresh FROM o CROSS JOIN g
      WHERE seen BETWEEN 1 AND 12),
l AS (SELECT g.period_type, CAST(date_trunc(part, o.order_date) AS DATE) AS period_start, span, o.seen, p.product_name, c.category_name, d.quantity,
             d.quantity * d.unit_price AS revenue
      FROM order_details d JOIN o USING (order_id) LEFT JOIN products p USING (product_id)
      LEFT JOIN product_categories c ON c.category_id = p.category_id CROSS JOIN g),
s AS (SELECT l.*, x.refresh FROM l JOIN x USING (period_type, period_start) WHERE l.seen < x.refresh),
a AS (SELECT period_type, period_start, refresh, span, count(*) AS n, sum(quantity) AS q, sum(revenue) AS r FROM s GROUP BY ALL),
pn AS (SELECT period_type, period_start, refresh, product_name AS name, sum(quantity) AS q FROM s WHERE product_name IS NOT NULL GROUP BY ALL),
cn AS (SELECT period_type, period_start, refresh, category_name AS name, sum(quantity) AS q FROM s WHERE category_name IS NOT NULL GROUP BY ALL),
pt AS (SELECT period_type, period_start, refresh, arg_min(name, (-q, name)) AS top_selling_product FROM pn GROUP BY ALL),
ct AS (SELECT period_type, period_start, refresh, arg_min(name, (-q, name)) AS top_selling_category FROM cn GROUP BY ALL)
SELECT a.period_type, a.period_start, t.at AS replaced_at, CAST(a.period_start + span AS DATE) AS period_end, CAST(q AS BIGINT) AS total_quantity,
       CAST(r AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST((2 * CAST(r * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       top_selling_product, top_selling_category
FROM a JOIN ct USING (period_type, period_start, refresh) LEFT JOIN pt USING (period_type, period_start, refresh) JOIN t ON t.i = a.refresh
"""
