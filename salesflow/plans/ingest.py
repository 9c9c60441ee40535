"""Inbox and API ingestion: parse landed files, route and check records, load tables, keep a file ledger.

``inbox_run`` is the whole batch job over DataFrames; the streaming loader calls it per micro-batch.
The ``(spark, folder)`` functions read ``inbox_files`` and the target tables from a folder and
return one view of a run.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..io import cut_lineage, read_table
from ..operators import records as R
from ..operators.analysis import timestamp_key
from ..operators.ordering import global_row_number
from ..sources import inbox as S

LOAD_ORDER = S.LOAD_ORDER
ENTRY_KEY = S.ENTRY_KEY


def _max_id(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def file_positions(parsed: DataFrame) -> DataFrame:
    """Each parsed file's position in load order (modification_time, path), one row per file."""
    files = parsed.where(F.col("record_no") == 0).select(*ENTRY_KEY)
    return cut_lineage(global_row_number(files, [F.col(c) for c in ENTRY_KEY[::-1]],
                                         timestamp_key(F.col("modification_time")), "_file_no"))


def _number(df: DataFrame, name: str, start: int, positions: DataFrame) -> DataFrame:
    """Ids ``start``, ``start + 1`` ... in load order (modification_time, path, record_no).

    The range buckets follow (file position, record number), so the records of one large file are
    numbered by many tasks: each record's bucket key is file position x 10^10 + record number, which
    is non-decreasing in load order.
    """
    staged = df.join(positions, ENTRY_KEY)
    key = F.col("_file_no").cast("double") * F.lit(1e10) + F.col("record_no").cast("double")
    return global_row_number(staged, [F.col(c) for c in LOAD_ORDER], key, name, start=start).drop("_file_no")


def _parents_ok(rows: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add a reason for a category or supplier id that names no stored row."""
    c = categories.select(F.col("category_id").alias("_c"), F.lit(True).alias("_cat_ok"))
    s = suppliers.select(F.col("supplier_id").alias("_s"), F.lit(True).alias("_sup_ok"))
    j = (rows.join(c, rows["category_id"] == c["_c"], "left").join(s, rows["supplier_id"] == s["_s"], "left"))
    reason = (F.when(F.col("category_id").isNotNull() & F.col("_cat_ok").isNull(), F.lit("unknown_category"))
              .when(F.col("supplier_id").isNotNull() & F.col("_sup_ok").isNull(), F.lit("unknown_supplier")))
    return j.withColumn("reason", reason).drop("_c", "_s", "_cat_ok", "_sup_ok")


def product_candidates(records: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Product records (already routed or declared as products) with converted columns and a reason."""
    checked = records.withColumn("reason", R.first_failure(R.product_row_checks()))
    rows = checked.select(*R.RECORD_KEY, "format", "reason", *R.product_columns(), "fields")
    good = _parents_ok(rows.where(F.col("reason").isNull()).drop("reason"), categories, suppliers)
    return rows.where(F.col("reason").isNotNull()).unionByName(good)


def customer_candidates(records: DataFrame) -> DataFrame:
    checked = records.withColumn("reason", R.first_failure(R.customer_row_checks()))
    return checked.select(*R.RECORD_KEY, "format", "reason", *R.customer_columns(), "fields")


def employee_candidates(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Employee records converted and checked, then accepted first-come on id and email."""
    checked = records.withColumn("reason", R.first_failure(R.employee_row_checks()))
    rows = checked.select(*R.RECORD_KEY, "format", "reason", *R.employee_columns(), "fields")
    good = rows.where(F.col("reason").isNull())
    ranked = R.first_wins(good, stored, LOAD_ORDER)
    ranked = ranked.withColumn("reason", F.when(~F.col("accepted"), F.lit("duplicate_key"))).drop("accepted")
    return rows.where(F.col("reason").isNotNull()).unionByName(ranked)


ALL_PARTS = ("product", "customer", "employee")


def inbox_run(landed: DataFrame, products: DataFrame, customers: DataFrame, employees: DataFrame,
              categories: DataFrame, suppliers: DataFrame, run_time: dt.datetime,
              ledger: DataFrame | None = None, parts: tuple[str, ...] = ALL_PARTS) -> dict[str, DataFrame]:
    """One inbox run over every new CSV and JSON entry of ``landed``.

    Returns ``ledger`` (one row per processed entry with status, archive name and record counts),
    ``products``, ``customers`` and ``employees`` (rows to append, with their source record),
    ``rejected`` (every record that did not load, with a reason) and ``parsed`` (the parse output).
    Entries already in ``ledger`` are skipped.  ``parts`` limits the work to some target tables (for
    reports that need only those); the ledger counts are complete only with all parts.
    """
    files = S.file_entries(landed)
    if ledger is not None:
        files = files.join(ledger.select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
    parsed = cut_lineage(S.parse_files(files))
    status = S.file_ledger(files, parsed, run_time)
    routed = R.route_records(S.records_of(parsed))

    positions = file_positions(parsed)
    prods = product_candidates(routed.where(F.col("entity") == "product"), categories, suppliers)
    custs = customer_candidates(routed.where(F.col("entity") == "customer"))
    employee_records = routed.where(F.col("entity") == "employee")
    if "employee" not in parts:
        employee_records = employee_records.where(F.lit(False))
    emps = employee_candidates(employee_records, employees)

    new_products = _number(prods.where(F.col("reason").isNull()), "product_id", _max_id(products, "product_id") + 1,
                           positions)
    new_customers = _number(custs.where(F.col("reason").isNull()), "customer_id",
                            _max_id(customers, "customer_id") + 1, positions)
    new_employees = emps.where(F.col("reason").isNull())

    rejected = (routed.where(F.col("entity") == "rejected")
                .select(*R.RECORD_KEY, "format", "entity", F.lit("no_matching_rule").alias("reason"), "fields")
                .unionByName(prods.where(F.col("reason").isNotNull())
                             .select(*R.RECORD_KEY, "format", F.lit("product").alias("entity"),
                                     "reason", "fields"))
                .unionByName(custs.where(F.col("reason").isNotNull())
                             .select(*R.RECORD_KEY, "format", F.lit("customer").alias("entity"),
                                     "reason", "fields"))
                .unionByName(emps.where(F.col("reason").isNotNull())
                             .select(*R.RECORD_KEY, "format", F.lit("employee").alias("entity"),
                                     "reason", "fields")))
    loaded = (new_products.select(*ENTRY_KEY).unionByName(new_customers.select(*ENTRY_KEY))
              .unionByName(new_employees.select(*ENTRY_KEY))
              .groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("n_loaded")))
    read = (parsed.where(F.col("record_no") > 0).groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("n_records")))
    out_ledger = (status.join(read, ENTRY_KEY, "left").join(loaded, ENTRY_KEY, "left")
                  .select(*ENTRY_KEY, "status", "archive_name",
                          F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
                          F.coalesce("n_loaded", F.lit(0)).cast("long").alias("n_loaded"))
                  .withColumn("n_rejected", F.col("n_records") - F.col("n_loaded")))
    return {"ledger": out_ledger, "products": new_products, "customers": new_customers,
            "employees": new_employees, "rejected": rejected, "parsed": parsed, "routed": routed}


def api_run(landed: DataFrame, categories: DataFrame, suppliers: DataFrame, first_product_id: int,
            first_customer_id: int) -> dict[str, DataFrame]:
    """Load fetched API responses as their declared type only (products or customers).

    Status per response: http_error (status not 200), unknown_type, bad_body (not a UTF-8 JSON array),
    or ok; only ok responses load.  Product records must pass the loader's product rule and the
    product table rules; customer records likewise.  Ids start at the given values.
    """
    resp = S.entries(landed, "api").withColumn("format", F.lit("json"))
    parsed = cut_lineage(S.parse_files(resp.where((F.col("http_status") == 200)
                                                  & F.col("declared_type").isin("products", "customers"))))
    heads = parsed.where(F.col("record_no") == 0).select(
        *ENTRY_KEY, (F.col("parse_ok") & (F.col("n_elements") >= 0)).alias("_body_ok"))
    recs = S.records_of(parsed).join(resp.select(*ENTRY_KEY, "declared_type"), ENTRY_KEY)

    prod_recs = R.with_checks(recs.where(F.col("declared_type") == "products"), R.product_rule())
    prods = product_candidates(prod_recs.where("is_valid").drop("is_valid", "reason"), categories, suppliers)
    prods = prods.unionByName(prod_recs.where(~F.col("is_valid")).select(*R.RECORD_KEY, "format", "reason", *R.product_columns(),
                                                                         "fields"), allowMissingColumns=True)
    cust_recs = R.with_checks(recs.where(F.col("declared_type") == "customers"), R.customer_rule())
    custs = customer_candidates(cust_recs.where("is_valid").drop("is_valid", "reason"))
    custs = custs.unionByName(cust_recs.where(~F.col("is_valid")).select(*R.RECORD_KEY, "format", "reason", *R.customer_columns(),
                                                                         "fields"), allowMissingColumns=True)
    positions = file_positions(parsed)
    new_products = _number(prods.where(F.col("reason").isNull()), "product_id", first_product_id, positions)
    new_customers = _number(custs.where(F.col("reason").isNull()), "customer_id", first_customer_id, positions)

    loaded = (new_products.select(*ENTRY_KEY).unionByName(new_customers.select(*ENTRY_KEY))
              .groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("n_loaded")))
    read = recs.groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("n_records"))
    st = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
          .when(~F.col("declared_type").isin("products", "customers") | F.col("declared_type").isNull(),
                F.lit("unknown_type"))
          .when(~F.coalesce(F.col("_body_ok"), F.lit(False)), F.lit("bad_body"))
          .otherwise(F.lit("ok")))
    out = (resp.select(*ENTRY_KEY, "declared_type", "http_status")
           .join(heads, ENTRY_KEY, "left")
           .withColumn("status", st)
           .join(read, ENTRY_KEY, "left").join(loaded, ENTRY_KEY, "left")
           .select(*ENTRY_KEY, "declared_type", "http_status", "status",
                   F.when(F.col("status") == "ok", F.coalesce("n_records", F.lit(0))).otherwise(F.lit(0))
                   .cast("long").alias("n_records"),
                   F.when(F.col("status") == "ok", F.coalesce("n_loaded", F.lit(0))).otherwise(F.lit(0))
                   .cast("long").alias("n_loaded"))
           .withColumn("n_rejected", F.col("n_records") - F.col("n_loaded")))
    rejected = (prods.withColumn("entity", F.lit("product")).select(*R.RECORD_KEY, "entity", "reason", "fields")
                .unionByName(custs.withColumn("entity", F.lit("customer")).select(*R.RECORD_KEY, "entity", "reason", "fields"))
                .where(F.col("reason").isNotNull()))
    return {"responses": out, "products": new_products, "customers": new_customers, "rejected": rejected}


def lenient_employee_run(landed: DataFrame, employees: DataFrame) -> DataFrame:
    """The older employee loader: every lower-case ``.csv`` inbox file read as employees.

    All seven keys are required, an empty salary is stored as null, and records load in load order
    when their id and non-null email are new.
    """
    files = S.file_entries(landed).where(F.col("path").endswith(".csv") & F.is_valid_utf8("content"))
    recs = S.records_of(S.parse_files(files))
    keys = ("employee_id", "first_name", "last_name", "email", "hire_date", "job_title", "salary")
    checked = recs.withColumn("reason", R.first_failure(R.employee_row_checks(keys, empty_salary_is_null=True)))
    good = checked.where(F.col("reason").isNull()).select(*R.RECORD_KEY, *R.employee_columns())
    ranked = R.first_wins(good, employees, LOAD_ORDER)
    return ranked.where("accepted").drop("accepted")


# -- jobs ----------------------------------------------------------------------------------------------

def run_time() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _run(spark: SparkSession, folder: str, parts: tuple[str, ...] = ALL_PARTS) -> dict[str, DataFrame]:
    t = partial(read_table, spark, folder)
    return inbox_run(t("inbox_files"), t("products"), t("customers"), t("employees"), t("product_categories"),
                     t("suppliers"), run_time(), parts=parts)


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_csv_records(read_table(spark, folder, "inbox_files")).select(*R.RECORD_KEY, "fields")


def read_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return S.read_json_records(read_table(spark, folder, "inbox_files")).select(*R.RECORD_KEY, "fields", "non_string")


def _all_records(spark: SparkSession, folder: str) -> DataFrame:
    files = S.file_entries(read_table(spark, folder, "inbox_files")).where(F.is_valid_utf8("content"))
    return S.records_of(S.parse_files(files))


def route_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_records(_all_records(spark, folder)).select(*R.RECORD_KEY, "format", "entity")


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_products(_all_records(spark, folder))


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_customers(_all_records(spark, folder))


def file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    files = S.file_entries(read_table(spark, folder, "inbox_files"))
    return S.file_ledger(files, S.parse_files(files), run_time()).select(*ENTRY_KEY, "status", "archive_name")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return R.conform(R.route_records(_all_records(spark, folder))).select(
        *R.RECORD_KEY, "entity", "is_valid", "reason")


def enforce_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    conformed = R.conform(R.route_records(_all_records(spark, folder)))
    emps = conformed.where((F.col("entity") == "employee") & F.col("is_valid")).select(*R.RECORD_KEY, *R.employee_columns())
    ranked = R.first_wins(emps, read_table(spark, folder, "employees"), LOAD_ORDER)
    return ranked.select(*R.RECORD_KEY, "employee_id", "email", "accepted")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, ("product",))["products"].select(*R.RECORD_KEY, "product_id", "product_name", "unit_price",
                                                  "category_id", "supplier_id")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, ("customer",))["customers"].select(*R.RECORD_KEY, "customer_id", "company_name", "contact_name",
                                                   "email", "phone", "address", "city", "country")


def load_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder)["employees"].select(*R.RECORD_KEY, "employee_id", "first_name", "last_name", "email",
                                                   "hire_date", "job_title", "salary")


def inbox_load(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder)["ledger"]


def ingest_api(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each API response (``runs.run_api_load`` also adds the accepted records to their tables)."""
    t = partial(read_table, spark, folder)
    res = api_run(t("inbox_files"), t("product_categories"), t("suppliers"), 1, 1)
    return res["responses"].select(*ENTRY_KEY, "declared_type", "http_status", "status", "n_records", "n_loaded",
                                   "n_rejected")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every inbox or API record that was not loaded, with its content and the kind of its first fault."""
    t = partial(read_table, spark, folder)
    api = api_run(t("inbox_files"), t("product_categories"), t("suppliers"), 1, 1)["rejected"]
    inbox = _run(spark, folder)["rejected"].select(*R.RECORD_KEY, "entity", "reason", "fields")
    kind = (F.when(F.col("entity") == "rejected", "unrouted")
            .when(F.col("reason").isin("unknown_category", "unknown_supplier"), "unknown_parent")
            .when(F.col("reason") == "duplicate_key", "duplicate_key").otherwise("invalid"))
    return (inbox.withColumn("channel", F.lit("inbox")).unionByName(api.withColumn("channel", F.lit("api")))
            .select("channel", *R.RECORD_KEY, "entity", kind.alias("reason"), "fields"))


def run_quarantine_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Add the rejected records of ``folder`` that ``out`` does not hold yet; returns the whole quarantine table."""
    from ..streaming.state import earlier_batches, next_value, write_batch

    root, rows = f"{out}/rejected_records", rejected_records(spark, folder)
    held = earlier_batches(spark, root)
    if held is not None:
        rows = rows.join(held.select("channel", *R.RECORD_KEY), ["channel", *R.RECORD_KEY], "left_anti")
    write_batch(rows, root, next_value(spark, root, "batch"))
    return spark.read.parquet(root)


def load_employees_lenient(spark: SparkSession, folder: str) -> DataFrame:
    t = partial(read_table, spark, folder)
    return lenient_employee_run(t("inbox_files"), t("employees")).select(
        *R.RECORD_KEY, "employee_id", "first_name", "last_name", "email", "hire_date", "job_title", "salary")


LOADED_TABLES = ("products", "customers", "employees", "rejected")


def committed(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame | None:
    """Rows of ``out/<name>`` written by committed runs (those with a ledger slice) before run ``before``."""
    from ..streaming.state import earlier_batches

    ledger = earlier_batches(spark, f"{out}/ledger", before)
    rows = earlier_batches(spark, f"{out}/{name}", before)
    if ledger is None or rows is None:
        return None
    runs = ledger.select("batch").distinct()
    return rows.join(runs, "batch", "left_semi")


def load_inbox(spark: SparkSession, landed: DataFrame, tables: dict[str, DataFrame], out: str,
               run_id: int, run_at: dt.datetime) -> dict[str, DataFrame]:
    """Run the inbox load for ``landed`` as run ``run_id`` and write it under ``out``.

    Entries in the ledger of earlier committed runs are skipped, and rows loaded by those runs count
    for ids and key clashes.  Each table gets a ``batch=<run_id>`` slice, written with overwrite; the
    ledger slice is written last and commits the run.  A run that stopped before its ledger was
    written is simply run again with the same id, replacing its partial slices, so no record is
    loaded twice.
    """
    def with_loaded(name: str) -> DataFrame:
        base = tables[name]
        done = committed(spark, out, name, run_id)
        if done is None:
            return base
        return base.unionByName(done.select(*[c for c in base.columns if c in done.columns]),
                                allowMissingColumns=True)

    res = inbox_run(landed, with_loaded("products"), with_loaded("customers"), with_loaded("employees"),
                    tables["product_categories"], tables["suppliers"], run_at,
                    ledger=committed(spark, out, "ledger", run_id))
    from ..streaming.state import write_batch

    for name in LOADED_TABLES:
        rows = res[name].drop("fields")
        if name == "products":  # a loaded product starts without stock
            rows = rows.withColumns({c: F.lit(0).cast("bigint") for c in ("units_in_stock", "units_on_order", "reorder_level")})
        write_batch(rows, f"{out}/{name}", run_id)
    write_batch(res["ledger"], f"{out}/ledger", run_id)
    return res


def next_run_id(spark: SparkSession, out: str) -> int:
    """One more than the last committed run (a run that did not commit gets its id again)."""
    from ..streaming.state import earlier_batches

    ledger = earlier_batches(spark, f"{out}/ledger")
    if ledger is None:
        return 0
    last = ledger.agg(F.max("batch")).first()[0]
    return 0 if last is None else int(last) + 1


def run_inbox_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The scheduled batch loader: load the landing table of ``folder`` into ``out``; returns this run's ledger."""
    t = partial(read_table, spark, folder)
    tables = {n: t(n) for n in ("products", "customers", "employees", "product_categories", "suppliers")}
    run_id = next_run_id(spark, out)
    load_inbox(spark, t("inbox_files"), tables, out, run_id, run_time())
    return spark.read.parquet(f"{out}/ledger/batch={run_id}")
