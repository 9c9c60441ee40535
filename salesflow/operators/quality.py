"""Data-quality checks over stored tables: emails, national ids, foreign keys and duplicate line keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.checks import is_valid_email, is_valid_pesel
from ..io import spread


def validate_emails(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per customer and supplier with its email and whether it has the form local@domain.tld."""
    c = customers.select(F.lit("customers").alias("source_table"), F.col("customer_id").alias("id"), "email")
    s = suppliers.select(F.lit("suppliers").alias("source_table"), F.col("supplier_id").alias("id"), "email")
    return c.unionByName(s).withColumn("is_valid", is_valid_email(F.col("email")))


def validate_pesel(employees: DataFrame) -> DataFrame:
    """One row per employee with its national id number and whether the check digit holds."""
    return employees.select("employee_id", "pesel", is_valid_pesel(F.col("pesel")).alias("is_valid"))


def missing_parents(child: DataFrame, child_table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-null values of ``child.fk`` with no ``parent.pk``, with the number of child rows holding each.

    The child is aggregated per value first (partial aggregation), so the anti-join sees one row per
    distinct value, however skewed the references are.
    """
    per_value = (child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_value"))
                 .agg(F.count(F.lit(1)).alias("n_rows")))
    return (per_value.join(parent.select(F.col(pk).alias("missing_value")), "missing_value", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(fk).alias("fk_column"),
                    F.col("missing_value").cast("long"), F.col("n_rows").cast("long")))


# Foreign keys of the schema: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("products", "category_id", "product_categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("sales_orders", "employee_id", "employees", "employee_id"),
    ("employees", "manager_id", "employees", "employee_id"),
    ("order_details", "order_id", "sales_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("inventory", "product_id", "products", "product_id"),
)


def enforce_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every missing parent across all foreign keys (see FOREIGN_KEYS)."""
    parts = [missing_parents(tables[c], c, fk, tables[p], pk) for c, fk, p, pk in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_order_lines(details: DataFrame) -> DataFrame:
    """(order_id, product_id) keys held by two or more lines, with line count, distinct rows and quantity."""
    cols = ["order_id", "product_id", "unit_price", "quantity", "discount"]
    # Partitioning by the line key serves both aggregates, so the table is shuffled once.
    per_row = spread(details.repartition("order_id", "product_id"), details.count(), "order_id", "product_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("order_id", "product_id")
            .agg(F.sum("_n").cast("long").alias("n_lines"), F.count(F.lit(1)).cast("long").alias("n_distinct"),
                 F.sum(F.col("quantity") * F.col("_n")).cast("long").alias("total_quantity"))
            .where(F.col("n_lines") > 1))
