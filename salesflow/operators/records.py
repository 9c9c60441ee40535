"""Rules for inbound records: validation, routing, conversion to table rows and unique keys.

Records have the raw shape of ``sources.inbox`` (``fields`` map plus ``non_string`` keys).  All rules
are native column expressions; each check yields ``is_valid`` and a short ``reason`` code naming the
first failed rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.checks import (finite_decimal, is_negative_number_text, is_number_text, is_valid_email,
                                iso_date, whole_number)
from ..io import cut_lineage

RECORD_KEY = ["path", "modification_time", "record_no"]


def field(name: str) -> Column:
    """The text of field ``name`` (null when absent or null)."""
    return F.try_element_at(F.col("fields"), F.lit(name))


def has(name: str) -> Column:
    return F.map_contains_key(F.col("fields"), F.lit(name))


def is_string(name: str) -> Column:
    """The key is present and its JSON value is a string (CSV cells always are)."""
    return has(name) & ~F.array_contains(F.col("non_string"), F.lit(name))


def text_or_null(name: str) -> Column:
    """Field text with absent, null and '' all as null."""
    return F.when(field(name) != "", field(name))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The code of the first check that is not true (null when all hold)."""
    expr = F.lit(None).cast("string")
    for code, ok in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(code)).otherwise(expr)
    return expr


def with_checks(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    reason = first_failure(checks)
    return df.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


# -- the loader's routing rules ----------------------------------------------------------------------

def _price_checks() -> list[tuple[str, Column]]:
    price = field("unit_price")
    boolean = F.array_contains(F.col("non_string"), F.lit("unit_price")) & price.isin("true", "false")
    numeric = price.isNotNull() & (boolean | is_number_text(price))
    return [("price_not_number", numeric), ("price_negative", boolean | ~is_negative_number_text(price))]


def product_rule() -> list[tuple[str, Column]]:
    """Name: a string of at most 100 characters; price: a number text (or JSON boolean) not below 0."""
    return ([("missing_product_name", has("product_name")), ("missing_unit_price", has("unit_price")),
             ("name_not_string", is_string("product_name")),
             ("name_too_long", F.length(field("product_name")) <= 100)] + _price_checks())


def customer_rule() -> list[tuple[str, Column]]:
    """Company name: a string of at most 100 characters; an email key, if present, must be well formed."""
    email_ok = ~has("email") | (is_string("email") & F.coalesce(is_valid_email(field("email")), F.lit(False)))
    return [("missing_company_name", has("company_name")), ("company_not_string", is_string("company_name")),
            ("company_too_long", F.length(field("company_name")) <= 100), ("bad_email", email_ok)]


def validate_products(records: DataFrame) -> DataFrame:
    return with_checks(records, product_rule()).select(*RECORD_KEY, "is_valid", "reason")


def validate_customers(records: DataFrame) -> DataFrame:
    return with_checks(records, customer_rule()).select(*RECORD_KEY, "is_valid", "reason")


def _all(checks: Sequence[tuple[str, Column]]) -> Column:
    out = F.lit(True)
    for _, ok in checks:
        out = out & F.coalesce(ok, F.lit(False))
    return out


def route_records(records: DataFrame) -> DataFrame:
    """Add ``entity``: product, else customer, else employee for CSV rows and rejected for JSON elements."""
    entity = (F.when(_all(product_rule()), F.lit("product"))
              .when(_all(customer_rule()), F.lit("customer"))
              .when(F.col("format") == "csv", F.lit("employee"))
              .otherwise(F.lit("rejected")))
    return records.withColumn("entity", entity)


# -- conversion to table rows ------------------------------------------------------------------------

def _price_text() -> Column:
    """Price text with JSON booleans as 1 and 0."""
    boolean = F.array_contains(F.col("non_string"), F.lit("unit_price"))
    return (F.when(boolean & (field("unit_price") == "true"), F.lit("1"))
            .when(boolean & (field("unit_price") == "false"), F.lit("0"))
            .otherwise(field("unit_price")))


def product_row_checks() -> list[tuple[str, Column]]:
    name = field("product_name")
    cat, sup = text_or_null("category_id"), text_or_null("supplier_id")
    return [("product_name", name.isNotNull() & (name != "") & (F.length(name) <= 100)),
            ("unit_price", finite_decimal(_price_text()).isNotNull()),
            ("category_id", cat.isNull() | whole_number(cat).isNotNull()),
            ("supplier_id", sup.isNull() | whole_number(sup).isNotNull())]


def product_columns() -> list[Column]:
    return [field("product_name").alias("product_name"),
            finite_decimal(_price_text()).alias("unit_price"),
            whole_number(text_or_null("category_id")).alias("category_id"),
            whole_number(text_or_null("supplier_id")).alias("supplier_id")]


CUSTOMER_LIMITS = (("company_name", 100), ("contact_name", 100), ("email", 100), ("phone", 20),
                   ("address", 200), ("city", 50), ("country", 50))


def customer_row_checks() -> list[tuple[str, Column]]:
    checks = [("company_name", text_or_null("company_name").isNotNull())]
    for name, limit in CUSTOMER_LIMITS:
        checks.append((name, text_or_null(name).isNull() | (F.length(text_or_null(name)) <= limit)))
    return checks


def customer_columns() -> list[Column]:
    return [text_or_null(n).alias(n) for n, _ in CUSTOMER_LIMITS]


EMPLOYEE_KEYS = ("employee_id", "first_name", "last_name", "hire_date", "job_title", "salary")


def employee_row_checks(all_keys: Sequence[str] = EMPLOYEE_KEYS, empty_salary_is_null: bool = False,
                        ) -> list[tuple[str, Column]]:
    """Field rules of an employee row.

    ``all_keys`` must be present.  The salary is a finite number below 10^8 (rounded half up to
    cents); with ``empty_salary_is_null`` an empty salary is accepted and stored as null.
    """
    def name_ok(n: str) -> Column:
        v = field(n)
        return v.isNotNull() & (v != "") & (F.length(v) <= 50)

    salary = field("salary")
    salary_ok = finite_decimal(salary).isNotNull()
    if empty_salary_is_null:
        salary_ok = salary_ok | (salary == "")
    checks = [(f"missing_{k}", has(k)) for k in all_keys]
    checks += [("employee_id", whole_number(field("employee_id")).isNotNull()),
               ("first_name", name_ok("first_name")), ("last_name", name_ok("last_name")),
               ("hire_date", iso_date(field("hire_date")).isNotNull()),
               ("salary", salary_ok),
               ("job_title", text_or_null("job_title").isNull() | (F.length(text_or_null("job_title")) <= 100)),
               ("email", text_or_null("email").isNull() | (F.length(text_or_null("email")) <= 100))]
    return checks


def employee_columns() -> list[Column]:
    return [whole_number(field("employee_id")).alias("employee_id"), field("first_name").alias("first_name"),
            field("last_name").alias("last_name"), text_or_null("email").alias("email"),
            iso_date(field("hire_date")).alias("hire_date"), text_or_null("job_title").alias("job_title"),
            finite_decimal(F.when(field("salary") != "", field("salary"))).alias("salary")]


def conform(routed: DataFrame) -> DataFrame:
    """Check routed product, customer and employee records against their table's field rules."""
    reason = (F.when(F.col("entity") == "product", first_failure(product_row_checks()))
              .when(F.col("entity") == "customer", first_failure(customer_row_checks()))
              .when(F.col("entity") == "employee", first_failure(employee_row_checks())))
    return (routed.where(F.col("entity").isin("product", "customer", "employee"))
            .withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull()))


# -- unique keys -------------------------------------------------------------------------------------

# Up to this many clashing records are settled one by one in a single task (about 100 MB).
WALK_ROWS = 1_000_000


def _walk(ordered: DataFrame, id_col: str, email_col: str) -> DataFrame:
    """The rows of ``ordered`` that a one-by-one load accepts, in one task."""

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, emails = set(), set()
        for batch in batches:
            free = []
            for key, email in zip(batch[id_col].to_pylist(), batch[email_col].to_pylist()):
                free.append(key not in ids and (email is None or email not in emails))
                if free[-1]:
                    ids.add(key)
                    emails.add(email)
            yield batch.filter(pa.array(free, pa.bool_()))

    return ordered.mapInArrow(accept, ordered.schema)


def _round(left: DataFrame, id_col: str, email_col: str) -> tuple[DataFrame, DataFrame]:
    """The records that come first on both keys among ``left``, and those that clash with none of them."""
    by_id = left.groupBy(id_col).agg(F.min("_pos").alias("_mid"))
    by_email = left.where(F.col(email_col).isNotNull()).groupBy(email_col).agg(F.min("_pos").alias("_mem"))
    first = (F.col("_pos") == F.col("_mid")) & (F.col(email_col).isNull() | (F.col("_pos") == F.col("_mem")))
    won = cut_lineage(left.join(by_id, id_col).join(by_email, email_col, "left").where(first).select("_pos", id_col, email_col))
    rest = (left.join(won.select(id_col), id_col, "left_anti")
            .join(won.where(F.col(email_col).isNotNull()).select(email_col), email_col, "left_anti"))
    return won, cut_lineage(rest)


def first_wins(candidates: DataFrame, stored: DataFrame, order: Sequence[str], id_col: str = "employee_id",
               email_col: str = "email", walk_rows: int = WALK_ROWS) -> DataFrame:
    """Accept candidates as a one-by-one load in ``order`` would, on two unique keys.

    A candidate is accepted when neither its id nor its (non-null) email equals a key of a stored row
    or of an earlier accepted candidate; a rejected candidate reserves nothing.  Candidates whose keys nobody shares are
    accepted at once.  The others are settled in rounds that accept whatever comes first on both keys, until at most ``walk_rows`` are
    left; those are walked through in order, so a long chain of clashes costs no more steps than a short one.
    Returns the candidates with ``accepted``.
    """
    cands = candidates.withColumn("_pos", F.struct(*[F.col(c) for c in order]))
    taken_ids = stored.select(id_col).where(F.col(id_col).isNotNull())
    taken_emails = stored.select(email_col).where(F.col(email_col).isNotNull())
    new = (cands.select("_pos", id_col, email_col)
           .join(taken_ids, id_col, "left_anti").join(taken_emails, email_col, "left_anti").select("_pos", id_col, email_col))
    ids = new.groupBy(id_col).agg((F.count(F.lit(1)) > 1).alias("_same_id"))
    emails = new.where(F.col(email_col).isNotNull()).groupBy(email_col).agg((F.count(F.lit(1)) > 1).alias("_same_email"))
    new = cut_lineage(new.join(ids, id_col, "left").join(emails, email_col, "left")
                      .select("_pos", id_col, email_col, (F.coalesce("_same_id", F.lit(True)) | F.coalesce("_same_email", F.lit(False))).alias("_clash")))
    accepted = new.where("not _clash").select("_pos")
    left = new.where("_clash").drop("_clash")
    while left.count() > walk_rows:
        won, left = _round(left, id_col, email_col)
        accepted = accepted.unionByName(won.select("_pos"))
    walked = _walk(left.repartition(1).sortWithinPartitions("_pos"), id_col, email_col)
    flags = accepted.unionByName(walked.select("_pos")).withColumn("accepted", F.lit(True))
    return (cands.join(flags, "_pos", "left")
            .withColumn("accepted", F.coalesce("accepted", F.lit(False))).drop("_pos"))
