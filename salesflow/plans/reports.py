"""Reports for purchasing and sales management: products bought together, prices against the list, summaries by category and
product, team results and demand forecasts.

Each job takes ``(spark, folder)``.  The ``*_SQL`` constants state the same results in plain SQL over the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..io import read_table
from ..operators import backlog, baskets, catalog, forecast, prices, recommendations, segments, teams
from .inventory import APPLY_INVENTORY_SQL, apply_inventory
from .sales import load_lines, load_order_lines

# The first month of the sales history that forecasts read, and the months they are made for.
HISTORY_START = dt.date(2020, 1, 1)
FORECAST_START = dt.date(2025, 1, 1)
FORECAST_END = dt.date(2026, 1, 1)
# Recommendations are made from the orders before this day.
RECOMMENDED_ON = dt.date(2025, 7, 1)


def companion_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often bought together with each product."""
    return baskets.companion_products(read_table(spark, folder, "order_details"), read_table(spark, folder, "products"))


def list_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of each product beside its revenue at the list price of the time."""
    products = read_table(spark, folder, "products")
    requests = catalog.requests_once(read_table(spark, folder, "product_requests")).where("action = 'UPDATE'").drop("action")
    accepted = catalog.classify_updates(requests, catalog.stored_lifetimes(products)).where((F.col("status") == catalog.OK) & F.col("unit_price").isNotNull())
    return prices.list_price_variance(load_order_lines(spark, folder), accepted, products)


def segment_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of every day, month, quarter and year by category and by product."""
    return segments.segment_summaries(load_order_lines(spark, folder), read_table(spark, folder, "products"), read_table(spark, folder, "product_categories"))


def team_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue of every employee and of everyone who reports to them, directly or not."""
    t = partial(read_table, spark, folder)
    return teams.team_sales(t("employees"), t("sales_orders"), load_order_lines(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each category in every month of 2025 and the next, beside what was to be expected from the months before."""
    units = forecast.monthly_units(load_lines(spark, folder), read_table(spark, folder, "product_categories"), HISTORY_START, FORECAST_END)
    known = units.where(F.col("period_start") < F.lit(FORECAST_START)).groupBy("category_id").agg(F.sum("units").alias("before")).where("before > 0")
    return (forecast.forecast_demand(units).join(known, "category_id", "left_semi").where(F.col("period_start") >= F.lit(FORECAST_START))
            .select("category_id", "period_start", F.col("units").alias("actual_quantity"), F.col("forecast").alias("forecast_quantity")))


def order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders were waiting at the end of every day, how many were overdue, and what they were worth."""
    return backlog.order_backlog(read_table(spark, folder, "sales_orders"), load_order_lines(spark, folder))


def backorders(spark: SparkSession, folder: str) -> DataFrame:
    """Open orders that the stock left by the change feed can't fill."""
    t = partial(read_table, spark, folder)
    return backlog.backorders(t("sales_orders"), t("order_details"), apply_inventory(spark, folder), t("products"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer that they haven't bought yet and that most others have."""
    orders = read_table(spark, folder, "sales_orders").where(F.col("order_date") < F.lit(RECOMMENDED_ON)).select("order_id", "customer_id")
    purchases = read_table(spark, folder, "order_details").select("order_id", "product_id").join(orders, "order_id")
    return recommendations.recommend_products(purchases, read_table(spark, folder, "products"))


COMPANION_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE product_id IN (SELECT product_id FROM products)),
p AS (SELECT a.product_id, c.product_id AS companion_id, count(*) AS n_orders
      FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id <> c.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n_orders DESC, companion_id) AS companion_rank FROM p),
o AS (SELECT product_id, count(*) AS product_orders FROM b GROUP BY 1)
SELECT product_id, companion_rank, companion_id, n_orders, product_orders FROM r JOIN o USING (product_id) WHERE companion_rank <= 5
"""

LIST_PRICE_VARIANCE_SQL = """
WITH c AS (SELECT DISTINCT seq, product_id, unit_price, requested_at FROM product_requests
           WHERE action = 'UPDATE' AND unit_price IS NOT NULL AND coalesce(length(product_name), 0) <= 100),
l AS (SELECT row_number() OVER () AS line, d.product_id, d.quantity, d.unit_price, o.order_date, p.unit_price AS stored
      FROM order_details d JOIN sales_orders o USING (order_id) JOIN products p USING (product_id) WHERE o.order_date IS NOT NULL),
f AS (SELECT l.line, arg_max(c.unit_price, c.seq) AS price FROM l JOIN c ON c.product_id = l.product_id AND c.requested_at <= l.order_date GROUP BY 1),
q AS (SELECT l.*, coalesce(f.price, l.stored) AS list_price FROM l LEFT JOIN f USING (line))
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start, product_id, count(*) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(quantity * list_price) AS DECIMAL(18,2)) AS list_revenue, count(*) FILTER (WHERE unit_price <> list_price) AS n_off_list
FROM q GROUP BY 1, 2
"""

SEGMENT_SUMMARIES_SQL = """
WITH l AS (SELECT CAST(o.order_date AS DATE) AS day, p.product_id, p.product_name, c.category_id, d.quantity, d.quantity * d.unit_price AS revenue
           FROM order_details d JOIN sales_orders o USING (order_id) JOIN products p USING (product_id)
           LEFT JOIN product_categories c ON c.category_id = p.category_id WHERE o.order_date IS NOT NULL),
g AS (SELECT * FROM (VALUES ('DAILY', 'day', INTERVAL 1 DAY), ('MONTHLY', 'month', INTERVAL 1 MONTH), ('QUARTERLY', 'quarter', INTERVAL 3 MONTH),
                            ('YEARLY', 'year', INTERVAL 1 YEAR)) t(period_type, part, span)),
s AS (SELECT period_type, CAST(date_trunc(part, day) AS DATE) AS period_start, span, l.* FROM l CROSS JOIN g),
k AS (SELECT period_type, period_start, span, category_id, NULL AS product_id, product_name, quantity, revenue FROM s WHERE category_id IS NOT NULL
      UNION ALL SELECT period_type, period_start, span, NULL, product_id, product_name, quantity, revenue FROM s),
n AS (SELECT period_type, period_start, span, category_id, product_id, product_name, count(*) AS lines, sum(quantity) AS q, sum(revenue) AS r FROM k GROUP BY ALL)
SELECT period_type, period_start, category_id, product_id, CAST(period_start + span AS DATE) AS period_end, CAST(sum(q) AS BIGINT) AS total_quantity,
       CAST(sum(r) AS DECIMAL(18,2)) AS total_revenue,
       CAST(CAST((2 * CAST(sum(r) * 100 AS HUGEINT) + sum(lines)) // (2 * sum(lines)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_order_value,
       arg_min(product_name, (-q, product_name)) AS top_selling_product
FROM n GROUP BY period_type, period_start, span, category_id, product_id
"""

TEAM_SALES_SQL = """
WITH RECURSIVE t AS (
  SELECT employee_id AS head, employee_id AS member FROM employees
  UNION SELECT t.head, e.employee_id FROM t JOIN employees e ON e.manager_id = t.member),
r AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_details GROUP BY 1),
o AS (SELECT employee_id, count(*) AS n, coalesce(sum(revenue), 0) AS revenue FROM sales_orders LEFT JOIN r USING (order_id) GROUP BY 1),
s AS (SELECT t.head, t.member, coalesce(o.n, 0) AS n, coalesce(o.revenue, 0) AS revenue FROM t LEFT JOIN o ON o.employee_id = t.member)
SELECT head AS employee_id, count(*) AS team_size, CAST(sum(n) FILTER (WHERE head = member) AS BIGINT) AS own_orders,
       CAST(sum(revenue) FILTER (WHERE head = member) AS DECIMAL(18,2)) AS own_revenue, CAST(sum(n) AS BIGINT) AS team_orders,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS team_revenue
FROM s GROUP BY 1
"""

ORDER_BACKLOG_SQL = """
WITH o AS (SELECT order_id, CAST(order_date AS DATE) AS placed, CAST(required_date AS DATE) AS due,
                  CASE WHEN shipped_date IS NOT NULL THEN greatest(CAST(shipped_date AS DATE), CAST(order_date AS DATE)) END AS gone
           FROM sales_orders WHERE order_date IS NOT NULL AND upper(trim(coalesce(status, ''))) <> 'CANCELLED'
             AND (shipped_date IS NOT NULL OR upper(trim(coalesce(status, ''))) NOT IN ('SHIPPED', 'DELIVERED'))),
r AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_details GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(*) FILTER (WHERE placed = day) AS n_placed, count(*) FILTER (WHERE gone = day) AS n_shipped,
       count(*) FILTER (WHERE placed <= day AND (gone IS NULL OR gone > day)) AS n_open,
       count(*) FILTER (WHERE placed <= day AND (gone IS NULL OR gone > day) AND due <= day) AS n_overdue,
       CAST(coalesce(sum(revenue) FILTER (WHERE placed <= day AND (gone IS NULL OR gone > day)), 0) AS DECIMAL(18,2)) AS open_revenue
FROM d LEFT JOIN (o LEFT JOIN r USING (order_id)) ON placed <= day AND (gone IS NULL OR gone >= day) GROUP BY 1
"""

BACKORDERS_SQL = f"""
WITH stock AS ({APPLY_INVENTORY_SQL}),
w AS (SELECT product_id, -sum(coalesce(quantity, 0)) AS owed FROM stock WHERE product_id IN (SELECT product_id FROM products)
      GROUP BY 1 HAVING sum(coalesce(quantity, 0)) < 0),
o AS (SELECT order_id, order_date FROM sales_orders WHERE shipped_date IS NULL
        AND upper(trim(coalesce(status, ''))) NOT IN ('SHIPPED', 'DELIVERED', 'CANCELLED')),
q AS (SELECT order_id, product_id, order_date, sum(quantity) AS quantity, any_value(owed) AS owed
      FROM order_details JOIN w USING (product_id) JOIN o USING (order_id) WHERE quantity > 0 GROUP BY ALL),
c AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, order_id DESC) AS total FROM q)
SELECT order_id, product_id, order_date, CAST(quantity AS BIGINT) AS quantity, CAST(least(quantity, owed - (total - quantity)) AS BIGINT) AS missing_quantity
FROM c WHERE owed > total - quantity
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM order_details JOIN sales_orders USING (order_id)
           WHERE customer_id IS NOT NULL AND order_date < DATE '{RECOMMENDED_ON}' AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(customer_id) AS buyers FROM (SELECT DISTINCT product_id FROM products WHERE coalesce(discontinued, 0) = 0)
      LEFT JOIN b USING (product_id) GROUP BY 1),
c AS (SELECT customer_id, product_id, buyers FROM (SELECT DISTINCT customer_id FROM b) CROSS JOIN n ANTI JOIN b USING (customer_id, product_id))
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) AS recommendation_rank, product_id
FROM c QUALIFY recommendation_rank <= 10
"""
