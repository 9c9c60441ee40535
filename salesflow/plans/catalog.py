"""Catalogue jobs: product codes, id assignment, add / update / delete requests, archive and seeding.

Each job takes ``(spark, folder)`` and reads ``product_requests`` and the catalogue tables from it.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..io import read_table
from ..operators import catalog as cat
from ..operators import history


def run_time() -> dt.datetime:
    """The time stamped on rows written by this run (whole seconds)."""
    return dt.datetime.now().replace(microsecond=0)


def run_user(spark: SparkSession) -> str:
    """The user the job runs as (the session's current user where there is no SparkContext)."""
    try:
        return spark.sparkContext.sparkUser()
    except Exception:
        return spark.sql("SELECT current_user()").first()[0]


def _requests(spark: SparkSession, folder: str, action: str) -> DataFrame:
    reqs = cat.requests_once(read_table(spark, folder, "product_requests"))
    return reqs.where(F.col("action") == action).drop("action")


def product_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    return cat.product_codes(_requests(spark, folder, "ADD"), t("product_categories"), t("suppliers"))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    reqs = cat.requests_once(read_table(spark, folder, "product_requests"))
    return cat.assign_ids(reqs, cat.max_product_id(read_table(spark, folder, "products")))


def add_products(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    out = cat.add_products(_requests(spark, folder, "ADD"), t("product_categories"), t("suppliers"),
                           cat.max_product_id(t("products")))
    return out.select("seq", "status", "product_id", "product_code", "product_name", "unit_price",
                      "units_in_stock", "reorder_level")


def update_products_run(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All outputs of an update run: patched products, per-product summary, outcomes with old images, audit rows."""
    from ..operators import audit

    products = read_table(spark, folder, "products")
    now = run_time()
    ups = cat.classify_updates(_requests(spark, folder, "UPDATE"), cat.stored_lifetimes(products))
    patched, summary = cat.patch_products(products, ups.where(F.col("status") == cat.OK), now)
    outcomes = cat.old_images(products, ups).select("seq", F.lit("UPDATE").alias("action"), "product_id", "status",
                                                    "old_image")
    log = audit.catalogue_log(outcomes.withColumn("product_code", F.lit(None).cast("string")), now, run_user(spark))
    return {"products": patched, "summary": summary, "outcomes": outcomes, "log": log}


def update_products(spark: SparkSession, folder: str) -> DataFrame:
    products = read_table(spark, folder, "products")
    ups = cat.classify_updates(_requests(spark, folder, "UPDATE"), cat.stored_lifetimes(products))
    _, summary = cat.patch_products(products, ups.where(F.col("status") == cat.OK), run_time())
    return summary


def delete_products(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    out, _, _ = cat.delete_products(_requests(spark, folder, "DELETE"), t("products"), t("order_details"),
                                    t("inventory"))
    return out


def archive_deleted(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    _, _, deleted = cat.delete_products(_requests(spark, folder, "DELETE"), t("products"), t("order_details"),
                                        t("inventory"))
    return cat.archive_deleted(deleted, run_time(), run_user(spark))


def apply_product_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per request of one catalogue run (``runs.run_catalogue`` also writes its results)."""
    t = partial(read_table, spark, folder)
    products = t("products")
    res = cat.apply_requests(t("product_requests"), products, t("product_categories"), t("suppliers"),
                             t("order_details"), t("inventory"), run_time(), cat.max_product_id(products))
    return res["outcomes"]


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each product's name, price and stock through the catalogue requests, with the time it was valid."""
    t = partial(read_table, spark, folder)
    products, requests = t("products"), cat.requests_once(t("product_requests"))
    res = cat.apply_requests(requests, products, t("product_categories"), t("suppliers"), t("order_details"), t("inventory"), run_time(),
                             cat.max_product_id(products))
    return history.product_versions(products, requests, res["added"], res["updates"], res["outcomes"])


PRODUCT_CODES_SQL = """
WITH r AS (SELECT DISTINCT seq, category_id, supplier_id FROM product_requests WHERE action = 'ADD'),
n AS (SELECT *, row_number() OVER (ORDER BY seq) AS number FROM r)
SELECT n.seq, n.number,
       CASE WHEN c.category_name IS NOT NULL AND s.company_name IS NOT NULL THEN
         upper(substring(c.category_name, 1, 3)) || upper(substring(s.company_name, 1, 3))
         || lpad(CAST(n.number AS VARCHAR), 4, '0') END AS product_code
FROM n LEFT JOIN product_categories c ON n.category_id = c.category_id
LEFT JOIN suppliers s ON n.supplier_id = s.supplier_id
"""

ASSIGN_IDS_SQL = """
WITH r AS (SELECT DISTINCT seq, product_id FROM product_requests),
m AS (SELECT coalesce(max(product_id), 0) AS last_id FROM products)
SELECT seq, product_id, false AS assigned FROM r WHERE product_id IS NOT NULL
UNION ALL
SELECT seq, m.last_id + row_number() OVER (ORDER BY seq), true FROM r, m WHERE r.product_id IS NULL
"""

DELETE_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT seq, product_id FROM product_requests WHERE action = 'DELETE'),
ref AS (SELECT product_id FROM order_details UNION SELECT product_id FROM inventory),
k AS (SELECT d.*, p.product_id IS NOT NULL AS known, d.product_id IN (SELECT product_id FROM ref) AS referenced
      FROM d LEFT JOIN products p USING (product_id)),
f AS (SELECT product_id, min(seq) AS first_seq FROM k WHERE known AND NOT referenced GROUP BY 1)
SELECT k.seq, k.product_id,
       CASE WHEN NOT k.known THEN 'not_found' WHEN k.referenced THEN 'referenced'
            WHEN k.seq = f.first_seq THEN 'ok' ELSE 'not_found' END AS status
FROM k LEFT JOIN f USING (product_id)
"""

UPDATE_PRODUCTS_SQL = """
WITH u AS (SELECT DISTINCT seq, product_id, product_name, unit_price, units_in_stock
           FROM product_requests WHERE action = 'UPDATE'),
ok AS (SELECT u.* FROM u JOIN products p USING (product_id)
       WHERE u.product_name IS NULL OR length(u.product_name) <= 100),
agg AS (SELECT product_id,
               arg_max(nullif(product_name, ''), seq) FILTER (WHERE nullif(product_name, '') IS NOT NULL) AS n,
               arg_max(unit_price, seq) FILTER (WHERE unit_price IS NOT NULL) AS pr,
               arg_max(units_in_stock, seq) FILTER (WHERE units_in_stock IS NOT NULL) AS st,
               count(*) AS n_updates
        FROM ok GROUP BY 1)
SELECT p.product_id, coalesce(a.n, p.product_name) AS product_name,
       CAST(coalesce(a.pr, p.unit_price) AS DECIMAL(10,2)) AS unit_price,
       coalesce(a.st, p.units_in_stock) AS units_in_stock, a.n_updates
FROM agg a JOIN products p USING (product_id)
"""

ADD_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM product_requests WHERE action = 'ADD'),
m AS (SELECT coalesce(max(product_id), 0) AS last_id FROM products),
v AS (SELECT r.*, c.category_name, s.company_name,
             coalesce(r.product_name IS NOT NULL AND r.product_name <> '' AND length(r.product_name) <= 100
                      AND r.unit_price IS NOT NULL AND r.unit_price > 0
                      AND c.category_name IS NOT NULL AND s.company_name IS NOT NULL, false) AS ok
      FROM r LEFT JOIN product_categories c ON r.category_id = c.category_id
      LEFT JOIN suppliers s ON r.supplier_id = s.supplier_id),
k AS (SELECT v.*, row_number() OVER (PARTITION BY ok ORDER BY seq) AS k FROM v)
SELECT seq, CASE WHEN ok THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN ok THEN m.last_id + 2 * k END AS product_id,
       CASE WHEN ok THEN upper(substring(category_name, 1, 3)) || upper(substring(company_name, 1, 3))
            || lpad(CAST(m.last_id + 2 * k - 1 AS VARCHAR), 4, '0') END AS product_code,
       product_name, unit_price, coalesce(units_in_stock, 0) AS units_in_stock,
       coalesce(reorder_level, 0) AS reorder_level
FROM k CROSS JOIN m
"""

APPLY_PRODUCT_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, action, product_id, product_name, category_id, supplier_id, unit_price
           FROM product_requests),
m AS (SELECT coalesce(max(product_id), 0) AS last_id FROM products),
v AS (SELECT r.*, c.category_name, s.company_name,
             coalesce(r.product_name IS NOT NULL AND r.product_name <> '' AND length(r.product_name) <= 100
                      AND r.unit_price IS NOT NULL AND r.unit_price > 0
                      AND c.category_name IS NOT NULL AND s.company_name IS NOT NULL, false) AS ok
      FROM r LEFT JOIN product_categories c ON r.category_id = c.category_id
      LEFT JOIN suppliers s ON r.supplier_id = s.supplier_id WHERE r.action = 'ADD'),
k AS (SELECT v.*, row_number() OVER (PARTITION BY ok ORDER BY seq) AS k FROM v),
adds AS (
  SELECT seq, 'ADD' AS action, CASE WHEN ok THEN m.last_id + 2 * k ELSE product_id END AS product_id,
         CASE WHEN ok THEN 'ok' ELSE 'invalid' END AS status,
         CASE WHEN ok THEN upper(substring(category_name, 1, 3)) || upper(substring(company_name, 1, 3))
              || lpad(CAST(m.last_id + 2 * k - 1 AS VARCHAR), 4, '0') END AS product_code
  FROM k CROSS JOIN m),
life AS (SELECT product_id, CAST(NULL AS BIGINT) AS created_seq FROM products
         UNION ALL SELECT product_id, seq FROM adds WHERE status = 'ok'),
ref AS (SELECT product_id FROM order_details UNION SELECT product_id FROM inventory),
dels AS (
  SELECT r.seq, r.product_id,
         coalesce(l.product_id IS NOT NULL AND (l.created_seq IS NULL OR l.created_seq < r.seq), false) AS born,
         coalesce(r.product_id IN (SELECT product_id FROM ref), false) AS referenced
  FROM r LEFT JOIN life l ON r.product_id = l.product_id WHERE r.action = 'DELETE'),
first_del AS (SELECT product_id, min(seq) AS deleted_seq FROM dels WHERE born AND NOT referenced GROUP BY 1),
del_out AS (
  SELECT d.seq, 'DELETE' AS action, d.product_id,
         CASE WHEN NOT d.born THEN 'not_found' WHEN d.referenced THEN 'referenced'
              WHEN d.seq = f.deleted_seq THEN 'ok' ELSE 'not_found' END AS status,
         CAST(NULL AS VARCHAR) AS product_code
  FROM dels d LEFT JOIN first_del f ON d.product_id = f.product_id),
upd_out AS (
  SELECT r.seq, 'UPDATE' AS action, r.product_id,
         CASE WHEN NOT coalesce(l.product_id IS NOT NULL AND (l.created_seq IS NULL OR l.created_seq < r.seq)
                                AND (f.deleted_seq IS NULL OR r.seq < f.deleted_seq), false) THEN 'not_found'
              WHEN r.product_name IS NOT NULL AND length(r.product_name) > 100 THEN 'invalid'
              ELSE 'ok' END AS status,
         CAST(NULL AS VARCHAR) AS product_code
  FROM r LEFT JOIN life l ON r.product_id = l.product_id LEFT JOIN first_del f ON r.product_id = f.product_id
  WHERE r.action = 'UPDATE'),
other AS (SELECT seq, action, product_id, 'invalid' AS status, CAST(NULL AS VARCHAR) AS product_code
          FROM r WHERE action IS NULL OR action NOT IN ('ADD', 'UPDATE', 'DELETE'))
SELECT * FROM adds UNION ALL SELECT * FROM del_out UNION ALL SELECT * FROM upd_out UNION ALL SELECT * FROM other
"""

PRODUCT_HISTORY_SQL = f"""
WITH outcomes AS ({APPLY_PRODUCT_REQUESTS_SQL}),
r AS (SELECT DISTINCT seq, product_name, unit_price, units_in_stock, requested_at FROM product_requests),
e AS (SELECT product_id, NULL AS seq, NULL AS requested_at, product_name, unit_price, units_in_stock, 'ADD' AS action FROM products
      UNION ALL
      SELECT o.product_id, o.seq, r.requested_at, CASE WHEN o.action = 'ADD' THEN r.product_name ELSE nullif(r.product_name, '') END, r.unit_price,
             CASE WHEN o.action = 'ADD' THEN coalesce(r.units_in_stock, 0) ELSE r.units_in_stock END, o.action
      FROM outcomes o JOIN r USING (seq) WHERE o.status = 'ok'),
v AS (SELECT product_id, action, seq AS source_seq, requested_at AS valid_from, row_number() OVER w AS version_no,
             last_value(CASE WHEN action <> 'DELETE' THEN product_name END IGNORE NULLS) OVER w AS product_name,
             last_value(CASE WHEN action <> 'DELETE' THEN unit_price END IGNORE NULLS) OVER w AS unit_price,
             last_value(CASE WHEN action <> 'DELETE' THEN units_in_stock END IGNORE NULLS) OVER w AS units_in_stock,
             lead(requested_at) OVER w AS valid_to
      FROM e WINDOW w AS (PARTITION BY product_id ORDER BY seq NULLS FIRST))
SELECT * EXCLUDE (action) FROM v WHERE action <> 'DELETE'
"""
