"""Data-quality jobs over stored tables and the manager hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..io import read_table
from ..operators import hierarchy, quality
from ..operators.quality import FOREIGN_KEYS


def validate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_emails(read_table(spark, folder, "customers"), read_table(spark, folder, "suppliers"))


def validate_pesel(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_pesel(read_table(spark, folder, "employees"))


def enforce_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    names = {c for c, _, p, _ in FOREIGN_KEYS} | {p for _, _, p, _ in FOREIGN_KEYS}
    return quality.enforce_foreign_keys({n: read_table(spark, folder, n) for n in names})


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_lines(read_table(spark, folder, "order_details"))


def employee_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.employee_hierarchy(read_table(spark, folder, "employees"))


VALIDATE_EMAILS_SQL = """
SELECT 'customers' AS source_table, customer_id AS id, email,
       regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\n?') AS is_valid FROM customers
UNION ALL
SELECT 'suppliers', supplier_id, email,
       regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\n?') FROM suppliers
"""

VALIDATE_PESEL_SQL = """
SELECT employee_id, pesel,
  CASE WHEN pesel IS NULL THEN NULL
       WHEN NOT regexp_full_match(pesel, '[0-9]{11}') THEN false
       ELSE CAST(substr(pesel, 11, 1) AS INT) = (10 - (
              1 * CAST(substr(pesel, 1, 1) AS INT) + 3 * CAST(substr(pesel, 2, 1) AS INT)
            + 7 * CAST(substr(pesel, 3, 1) AS INT) + 9 * CAST(substr(pesel, 4, 1) AS INT)
            + 1 * CAST(substr(pesel, 5, 1) AS INT) + 3 * CAST(substr(pesel, 6, 1) AS INT)
            + 7 * CAST(substr(pesel, 7, 1) AS INT) + 9 * CAST(substr(pesel, 8, 1) AS INT)
            + 1 * CAST(substr(pesel, 9, 1) AS INT) + 3 * CAST(substr(pesel, 10, 1) AS INT)) % 10) % 10
  END AS is_valid
FROM employees
"""


def _fk_sql(child: str, fk: str, parent: str, pk: str) -> str:
    return (f"SELECT '{child}' AS child_table, '{fk}' AS fk_column, c.{fk} AS missing_value, count(*) AS n_rows "
            f"FROM {child} c WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT {pk} FROM {parent} "
            f"WHERE {pk} IS NOT NULL) GROUP BY c.{fk}")


ENFORCE_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, count(*) AS n_lines,
       count(DISTINCT (order_id, product_id, unit_price, quantity, discount)) AS n_distinct,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_details GROUP BY 1, 2 HAVING count(*) > 1
"""

EMPLOYEE_HIERARCHY_SQL = """
WITH RECURSIVE walk(employee_id, node, steps) AS (
  SELECT employee_id, employee_id, 0 FROM employees
  UNION ALL
  SELECT w.employee_id, e.manager_id, w.steps + 1
  FROM walk w JOIN employees e ON e.employee_id = w.node
  WHERE e.manager_id IS NOT NULL AND w.steps < (SELECT count(*) FROM employees)),
tops AS (
  SELECT w.employee_id, w.steps AS depth, w.node AS top_manager_id
  FROM walk w JOIN employees e ON e.employee_id = w.node WHERE e.manager_id IS NULL)
SELECT e.employee_id, e.manager_id, t.depth, t.top_manager_id
FROM employees e LEFT JOIN tops t USING (employee_id)
"""
