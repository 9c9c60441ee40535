"""Catalogue changes: product codes, id assignment, add / update / delete requests and the deletion archive.

Requests arrive as a table with a ``seq`` column giving their order.  Instead of applying them one by
one, each operator classifies all requests at once from facts that do not depend on the walk order
(does the parent exist, is the product referenced) plus per-product positions in ``seq`` order
(when a product was created, when it was first deleted).  The next catalogue state, the outcomes and
the audit rows are all derived from that classification.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..io import cut_lineage
from .ordering import global_row_number, prefix_last_non_null

OK, INVALID, NOT_FOUND, REFERENCED = "ok", "invalid", "not_found", "referenced"
NAME_LIMIT = 100


def requests_once(requests: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated submissions of a request are identical copies)."""
    return requests.dropDuplicates(["seq"])


def max_product_id(products: DataFrame) -> int:
    """The largest stored product id (0 for an empty table); a single number reaches the driver."""
    v = products.agg(F.max("product_id")).first()[0]
    return int(v) if v is not None else 0


def product_code(category_name: Column, company_name: Column, number: Column) -> Column:
    """Upper-cased first three characters of both names, then the number padded (or cut) to four digits.

    Null when either name is missing.
    """
    code = F.concat(F.upper(F.substring(category_name, 1, 3)), F.upper(F.substring(company_name, 1, 3)),
                    F.lpad(number.cast("string"), 4, "0"))
    return F.when(category_name.isNotNull() & company_name.isNotNull(), code)


def with_parents(requests: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Attach ``_category_name`` and ``_company_name`` (null when the id is null or unknown)."""
    c = categories.select(F.col("category_id").alias("_cid"), F.col("category_name").alias("_category_name"))
    s = suppliers.select(F.col("supplier_id").alias("_sid"), F.col("company_name").alias("_company_name"))
    return (requests.join(c, requests["category_id"] == c["_cid"], "left")
            .join(s, requests["supplier_id"] == s["_sid"], "left")
            .drop("_cid", "_sid"))


def product_codes(adds: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Code for each ADD request, numbered by its 1-based position in ``seq`` order."""
    numbered = global_row_number(adds.select("seq", "category_id", "supplier_id"), [F.col("seq")],
                                 F.col("seq"), "number")
    return (with_parents(numbered, categories, suppliers)
            .select("seq", "number", product_code(F.col("_category_name"), F.col("_company_name"),
                                                  F.col("number")).alias("product_code")))


def assign_ids(requests: DataFrame, last_id: int) -> DataFrame:
    """Keep supplied product ids; give the others last_id + 1, + 2, ... in ``seq`` order, without gaps."""
    given = requests.where(F.col("product_id").isNotNull()).select(
        "seq", "product_id", F.lit(False).alias("assigned"))
    missing = global_row_number(requests.where(F.col("product_id").isNull()).select("seq"), [F.col("seq")],
                                F.col("seq"), "product_id", start=last_id + 1)
    return given.unionByName(missing.withColumn("assigned", F.lit(True)))


def _add_is_valid(r: DataFrame) -> Column:
    name = F.col("product_name")
    return (name.isNotNull() & (name != "") & (F.length(name) <= NAME_LIMIT)
            & F.col("unit_price").isNotNull() & (F.col("unit_price") > 0)
            & F.col("_category_name").isNotNull() & F.col("_company_name").isNotNull())


def add_products(adds: DataFrame, categories: DataFrame, suppliers: DataFrame, last_id: int) -> DataFrame:
    """Outcome of each ADD request.

    Accepted when the name is present, non-empty and at most 100 characters, the price is above 0 and
    both parents exist.  The k-th accepted request (``seq`` order) draws number last_id + 2k - 1 for
    its code and gets id last_id + 2k; rejected ones draw nothing.  Stock and reorder level default to 0.
    """
    r = with_parents(adds, categories, suppliers).withColumn("_ok", _add_is_valid(adds))
    ok = global_row_number(r.where("_ok"), [F.col("seq")], F.col("seq"), "_k")
    ok = (ok.withColumn("_number", F.lit(last_id) + F.col("_k") * 2 - 1)
          .withColumn("new_id", F.lit(last_id) + F.col("_k") * 2)
          .withColumn("product_code", product_code(F.col("_category_name"), F.col("_company_name"), F.col("_number")))
          .withColumn("status", F.lit(OK)))
    bad = (r.where(~F.col("_ok")).withColumn("new_id", F.lit(None).cast("long"))
           .withColumn("product_code", F.lit(None).cast("string")).withColumn("status", F.lit(INVALID)))
    cols = [c for c in adds.columns if c not in ("product_id", "units_in_stock", "reorder_level")]
    keep = [*cols, F.col("product_id").alias("given_id"), "units_in_stock", "reorder_level", "new_id",
            "product_code", "status"]
    out = ok.select(*keep).unionByName(bad.select(*keep))
    return (out.withColumn("product_id", F.col("new_id")).drop("new_id")
            .withColumn("units_in_stock", F.coalesce("units_in_stock", F.lit(0).cast("long")))
            .withColumn("reorder_level", F.coalesce("reorder_level", F.lit(0).cast("long"))))


def new_product_rows(added: DataFrame, now: dt.datetime) -> DataFrame:
    """Products table rows for accepted adds."""
    return added.where(F.col("status") == OK).select(
        "product_id", "product_name", "category_id", "supplier_id", F.col("unit_price").cast("decimal(10,2)"),
        F.col("units_in_stock").cast("long"), F.lit(0).cast("long").alias("units_on_order"),
        F.col("reorder_level").cast("long"), F.lit(0).cast("tinyint").alias("discontinued"),
        F.lit(now).alias("created_at"), F.lit(now).alias("updated_at"))


def _name_patch() -> Column:
    """A patch name: null and empty keep the stored name."""
    return F.when(F.col("product_name").isNotNull() & (F.col("product_name") != ""), F.col("product_name"))


def classify_updates(updates: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Status of each UPDATE request against product ``lifetimes``.

    ``lifetimes`` has one row per product id with ``created_seq`` (null for stored products) and
    ``deleted_seq`` (null if never deleted).  A request is not_found unless the product exists at its
    ``seq``; then invalid if it names a product longer than 100 characters; else ok.
    """
    u = updates.join(lifetimes, "product_id", "left")
    exists = (F.col("product_id").isNotNull() & F.col("_known")
              & (F.col("created_seq").isNull() | (F.col("created_seq") < F.col("seq")))
              & (F.col("deleted_seq").isNull() | (F.col("seq") < F.col("deleted_seq"))))
    status = (F.when(~F.coalesce(exists, F.lit(False)), F.lit(NOT_FOUND))
              .when(F.col("product_name").isNotNull() & (F.length("product_name") > NAME_LIMIT), F.lit(INVALID))
              .otherwise(F.lit(OK)))
    return u.withColumn("status", status).drop("_known", "created_seq", "deleted_seq")


def patch_products(products: DataFrame, ok_updates: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply ok UPDATE requests: per column the latest non-null patch in ``seq`` order wins.

    Returns the patched table and one row per changed product with its final values and n_updates.
    """
    u = ok_updates.withColumn("_name", _name_patch())

    def latest(c: str) -> Column:
        """The latest non-null patch of column ``c`` in ``seq`` order."""
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq")))

    per_product = u.groupBy("product_id").agg(
        latest("_name").alias("_p_name"), latest("unit_price").alias("_p_price"),
        latest("units_in_stock").alias("_p_stock"), F.count(F.lit(1)).alias("n_updates"))
    joined = products.join(per_product, "product_id", "left")
    changed = F.col("n_updates").isNotNull()
    patched = (joined
               .withColumn("product_name", F.coalesce("_p_name", "product_name"))
               .withColumn("unit_price", F.coalesce(F.col("_p_price").cast("decimal(10,2)"), F.col("unit_price")))
               .withColumn("units_in_stock", F.coalesce("_p_stock", "units_in_stock"))
               .withColumn("updated_at", F.when(changed, F.lit(now)).otherwise(F.col("updated_at"))))
    summary = patched.where(changed).select("product_id", "product_name", "unit_price", "units_in_stock",
                                            F.col("n_updates").cast("long"))
    return patched.select(*products.columns), summary


def old_images(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``old_image`` to each UPDATE outcome: the product's name, price and stock just before it.

    The values before a request are the latest non-null patches of earlier ok requests, else the
    stored values; computed with a range-bucketed prefix, so one much-updated product is not one task.
    """
    ok = (updates.where(F.col("status") == OK)
          .select("seq", "product_id", _name_patch().alias("_name"), F.col("unit_price").cast("decimal(10,2)")
                  .alias("_price"), F.col("units_in_stock").alias("_stock")))
    before = prefix_last_non_null(ok, "product_id", "seq", ["_name", "_price", "_stock"])
    base = products.select("product_id", "product_name", "unit_price", "units_in_stock")
    img = (before.join(base, "product_id", "left")
           .select("seq", F.to_json(F.struct(
               "product_id",
               F.coalesce("_name_before", "product_name").alias("product_name"),
               F.coalesce("_price_before", "unit_price").alias("unit_price"),
               F.coalesce("_stock_before", "units_in_stock").alias("units_in_stock")),
               {"ignoreNullFields": "false"}).alias("old_image")))
    return updates.join(img, "seq", "left")


def referenced_ids(ids: DataFrame, details: DataFrame, inventory: DataFrame) -> DataFrame:
    """The product ids among ``ids`` that an order line or a stock row refers to.

    The big tables are semi-joined against the (small) requested ids first, so only matching ids are
    de-duplicated.
    """
    wanted = ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    from_lines = details.select("product_id").join(wanted, "product_id", "left_semi")
    from_stock = inventory.select("product_id").join(wanted, "product_id", "left_semi")
    return from_lines.unionByName(from_stock).distinct().withColumn("_referenced", F.lit(True))


def classify_deletes(deletes: DataFrame, lifetimes: DataFrame, referenced: DataFrame) -> DataFrame:
    """Status of each DELETE request, and the seq of the delete that removes each product.

    not_found unless the product exists at the request's ``seq``; referenced when an order line or a
    stock row names it; otherwise the first such request deletes it and later ones find nothing.
    """
    d = (deletes.join(lifetimes, "product_id", "left").join(referenced, "product_id", "left")
         .withColumn("_ref", F.coalesce("_referenced", F.lit(False))))
    born = (F.col("product_id").isNotNull() & F.coalesce(F.col("_known"), F.lit(False))
            & (F.col("created_seq").isNull() | (F.col("created_seq") < F.col("seq"))))
    d = d.withColumn("_born", born)
    first = (d.where(F.col("_born") & ~F.col("_ref")).groupBy("product_id")
             .agg(F.min("seq").alias("deleted_seq")))
    d = d.drop("deleted_seq").join(first, "product_id", "left")
    status = (F.when(~F.col("_born"), F.lit(NOT_FOUND))
              .when(F.col("_ref"), F.lit(REFERENCED))
              .when(F.col("seq") == F.col("deleted_seq"), F.lit(OK))
              .otherwise(F.lit(NOT_FOUND)))
    return d.withColumn("status", status).drop("_referenced", "_ref", "_born", "_known", "created_seq")


def stored_lifetimes(products: DataFrame) -> DataFrame:
    """Lifetimes of stored products: present from the start."""
    return products.select("product_id", F.lit(True).alias("_known"), F.lit(None).cast("long").alias("created_seq"),
                           F.lit(None).cast("long").alias("deleted_seq"))


def delete_products(deletes: DataFrame, products: DataFrame, details: DataFrame,
                    inventory: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply DELETE requests to the stored products.

    Returns (outcomes: seq, product_id, status), the remaining products and the deleted rows (with the
    deleting ``seq``).
    """
    life = stored_lifetimes(products)
    out = classify_deletes(deletes.select("seq", "product_id"), life, referenced_ids(deletes, details, inventory))
    gone = out.where(F.col("status") == OK).select("product_id", F.col("seq").alias("deleted_by_seq"))
    remaining = products.join(gone, "product_id", "left_anti")
    deleted = products.join(gone, "product_id")
    return out.select("seq", "product_id", "status"), remaining, deleted


def archive_deleted(deleted: DataFrame, now: dt.datetime, user: str, first_id: int = 1) -> DataFrame:
    """Deletion archive rows: a JSON image of id, name, price and stock for each deleted product.

    ``archive_id`` counts from ``first_id`` in the order of the deleting requests.
    """
    image = F.to_json(F.struct("product_id", "product_name", "unit_price", "units_in_stock"),
                      {"ignoreNullFields": "false"})
    rows = deleted.select("deleted_by_seq", "product_id", image.alias("record_data"))
    numbered = global_row_number(rows, [F.col("deleted_by_seq")], F.col("deleted_by_seq"), "archive_id",
                                 start=first_id)
    return numbered.select("archive_id", F.lit("products").alias("table_name"),
                           F.col("product_id").alias("record_id"), "record_data",
                           F.lit(now).alias("deletion_date"), F.lit(user).alias("deleted_by"))


def apply_requests(requests: DataFrame, products: DataFrame, categories: DataFrame, suppliers: DataFrame,
                   details: DataFrame, inventory: DataFrame, now: dt.datetime, last_id: int) -> dict[str, DataFrame]:
    """Apply ADD, UPDATE and DELETE requests in ``seq`` order, each seeing the results of earlier ones.

    Returns ``outcomes`` (seq, action, product_id, status, product_code), ``products`` (the next
    table), ``deleted`` (removed rows with their deleting seq) and ``added`` (the ADD outcomes).
    """
    reqs = requests_once(requests)
    # The outcomes of each kind are read by several of the results; staged, they are worked out once and plans stay short.
    adds = cut_lineage(add_products(reqs.where(F.col("action") == "ADD").drop("action"), categories, suppliers, last_id))
    ok_adds = adds.where(F.col("status") == OK)
    life = (stored_lifetimes(products)
            .unionByName(ok_adds.select("product_id", F.lit(True).alias("_known"), F.col("seq").alias("created_seq"),
                                        F.lit(None).cast("long").alias("deleted_seq"))))
    dels = reqs.where(F.col("action") == "DELETE").select("seq", "product_id")
    del_out = cut_lineage(classify_deletes(dels, life, referenced_ids(dels, details, inventory)))
    deleted_at = del_out.where(F.col("status") == OK).select("product_id", F.col("seq").alias("deleted_seq"))
    life = life.drop("deleted_seq").join(deleted_at, "product_id", "left")
    ups = cut_lineage(classify_updates(reqs.where(F.col("action") == "UPDATE").drop("action"), life))

    catalogue = products.unionByName(new_product_rows(adds, now))
    patched, _ = patch_products(catalogue, ups.where(F.col("status") == OK), now)
    remaining = patched.join(deleted_at, "product_id", "left_anti")
    deleted = patched.join(deleted_at.withColumnRenamed("deleted_seq", "deleted_by_seq"), "product_id")

    other = (reqs.where(~F.col("action").isin("ADD", "UPDATE", "DELETE") | F.col("action").isNull())
             .select("seq", "action", "product_id", F.lit(INVALID).alias("status"),
                     F.lit(None).cast("string").alias("product_code")))
    outcomes = (adds.select("seq", F.lit("ADD").alias("action"),
                            F.coalesce("product_id", "given_id").alias("product_id"), "status", "product_code")
                .unionByName(ups.select("seq", F.lit("UPDATE").alias("action"), "product_id", "status",
                                        F.lit(None).cast("string").alias("product_code")))
                .unionByName(del_out.select("seq", F.lit("DELETE").alias("action"), "product_id", "status",
                                            F.lit(None).cast("string").alias("product_code")))
                .unionByName(other))
    return {"outcomes": outcomes, "products": remaining, "deleted": deleted, "added": adds, "updates": ups}


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Insert the ``rows`` whose ``key`` is absent from ``target``; existing rows stay untouched."""
    return target.unionByName(rows.join(target.select(key), key, "left_anti"), allowMissingColumns=True)


def seed_report(target: DataFrame, rows: DataFrame, key: str, target_name: str) -> DataFrame:
    """For each seed row: target, id and whether ``insert_missing`` inserts it (its id is absent)."""
    present = target.select(F.col(key)).distinct().withColumn("_present", F.lit(True))
    return (rows.select(key).join(present, key, "left")
            .select(F.lit(target_name).alias("target"), F.col(key).cast("long").alias("id"),
                    (~F.coalesce("_present", F.lit(False))).alias("inserted")))
