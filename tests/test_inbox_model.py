"""The inbox run equals a one-record-at-a-time model of the loader, on the landed files of the test tables.

The model below parses and checks records with plain Python, independently of the library's parser and
column expressions, and walks the records in load order.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from salesflow.io import read_table
from salesflow.plans.ingest import api_run, inbox_run

NUM = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*\Z")
FINITE = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\Z")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\Z")
INT = re.compile(r"\s*[+-]?\d+\s*\Z")
DATE = re.compile(r"\d{4}-\d{1,2}-\d{1,2}\Z")


class _Num(str):
    """A JSON number as written."""


def _records(fmt, content):
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return False, []
    if fmt == "csv":
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not rows:
            return True, []
        head = rows[0]
        return True, [(i, {k: (r[j] if j < len(r) else "") for j, k in enumerate(head)}, set())
                      for i, r in enumerate(rows[1:], start=1)]
    try:
        doc = json.loads(text, parse_float=_Num, parse_int=_Num, parse_constant=_Num)
    except ValueError:
        return False, []
    out = []
    if isinstance(doc, list):
        for i, el in enumerate(doc, start=1):
            if not isinstance(el, dict):
                continue
            fields, ns = {}, set()
            for k, v in el.items():
                if isinstance(v, str) and not isinstance(v, _Num):
                    fields[k] = v
                    continue
                ns.add(k)
                if v is None:
                    fields[k] = None
                elif isinstance(v, bool):
                    fields[k] = "true" if v else "false"
                elif isinstance(v, _Num):
                    fields[k] = str(v)
                else:
                    fields[k] = json.dumps(v)
            out.append((i, fields, ns))
    return True, out


def _is_product(f, ns):
    if "product_name" not in f or "unit_price" not in f or "product_name" in ns:
        return False
    if len(f["product_name"]) > 100:
        return False
    v = f["unit_price"]
    if v is None:
        return False
    if "unit_price" in ns and v in ("true", "false"):
        return True
    if not NUM.match(v):
        return False
    return not float(v.strip()) < 0


def _is_customer(f, ns):
    if "company_name" not in f or "company_name" in ns or len(f["company_name"]) > 100:
        return False
    if "email" in f:
        return "email" not in ns and f["email"] is not None and bool(EMAIL.match(f["email"]))
    return True


def _money(v):
    if v is None or not FINITE.match(v):
        return None
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 8:
        return None
    r = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal(10) ** 8 else None


def _nz(f, k):
    v = f.get(k)
    return None if v in (None, "") else v


def _date_ok(v):
    if v is None or not DATE.match(v):
        return False
    try:
        dt.date(*map(int, v.split("-")))
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inbox_run_matches_model(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    landed = read_table(spark, folder, "inbox_files")
    tabs = {n: read_table(spark, folder, n) for n in ("products", "customers", "employees", "product_categories",
                                                     "suppliers")}
    res = inbox_run(landed, tabs["products"], tabs["customers"], tabs["employees"], tabs["product_categories"],
                    tabs["suppliers"], dt.datetime(2025, 6, 18, 12, 45, 53))

    cats = {r.category_id for r in tabs["product_categories"].collect()}
    sups = {r.supplier_id for r in tabs["suppliers"].collect()}
    emp_ids = {r.employee_id for r in tabs["employees"].collect()}
    emp_emails = {r.email for r in tabs["employees"].collect() if r.email is not None}
    next_pid = max(r.product_id for r in tabs["products"].collect()) + 1
    next_cid = max(r.customer_id for r in tabs["customers"].collect()) + 1

    entries = {}
    for r in landed.where("channel = 'inbox'").collect():
        entries[(r.path, r.modification_time)] = r
    prods, custs, emps, ledger = {}, {}, {}, {}
    for (path, mt) in sorted(entries, key=lambda k: (k[1], k[0])):
        r = entries[(path, mt)]
        name = path.rsplit("/", 1)[-1]
        suffix = name.rsplit(".", 1)[-1].lower() if "." in name else ""
        if suffix not in ("csv", "json"):
            continue
        ok, recs = _records(suffix, r.content)
        loaded = 0
        for no, f, ns in recs:
            key = (path, mt, no)
            if _is_product(f, ns):
                price = _money("1" if (f["unit_price"] == "true" and "unit_price" in ns) else
                               "0" if (f["unit_price"] == "false" and "unit_price" in ns) else f["unit_price"])
                c, s = _nz(f, "category_id"), _nz(f, "supplier_id")
                good = (f["product_name"] != "" and price is not None
                        and (c is None or (INT.match(c) and int(c) in cats))
                        and (s is None or (INT.match(s) and int(s) in sups)))
                if good:
                    prods[key] = next_pid
                    next_pid += 1
                    loaded += 1
            elif _is_customer(f, ns):
                limits = {"company_name": 100, "contact_name": 100, "email": 100, "phone": 20, "address": 200,
                          "city": 50, "country": 50}
                if _nz(f, "company_name") is not None and all(
                        _nz(f, k) is None or len(_nz(f, k)) <= n for k, n in limits.items()):
                    custs[key] = next_cid
                    next_cid += 1
                    loaded += 1
            elif suffix == "csv":
                need = ("employee_id", "first_name", "last_name", "hire_date", "job_title", "salary")
                if not all(k in f for k in need):
                    continue
                eid, email = f["employee_id"], _nz(f, "email")
                good = (INT.match(eid) and all(f[k] != "" and len(f[k]) <= 50 for k in ("first_name", "last_name"))
                        and _date_ok(f["hire_date"]) and _money(f["salary"]) is not None
                        and (_nz(f, "job_title") is None or len(f["job_title"]) <= 100)
                        and (email is None or len(email) <= 100))
                if good and int(eid) not in emp_ids and (email is None or email not in emp_emails):
                    emp_ids.add(int(eid))
                    if email is not None:
                        emp_emails.add(email)
                    emps[key] = int(eid)
                    loaded += 1
        ledger[(path, mt)] = ("archive" if ok else "error", len(recs), loaded)

    got_p = {(r.path, r.modification_time, r.record_no): r.product_id for r in res["products"].collect()}
    got_c = {(r.path, r.modification_time, r.record_no): r.customer_id for r in res["customers"].collect()}
    got_e = {(r.path, r.modification_time, r.record_no): r.employee_id for r in res["employees"].collect()}
    got_l = {(r.path, r.modification_time): (r.status, r.n_records, r.n_loaded) for r in res["ledger"].collect()}
    assert got_p == prods
    assert got_c == custs
    assert got_e == emps
    assert got_l == ledger


def test_api_run_matches_model(spark, folder):
    landed = read_table(spark, folder, "inbox_files")
    cats = read_table(spark, folder, "product_categories")
    sups = read_table(spark, folder, "suppliers")
    res = api_run(landed, cats, sups, 10_000, 20_000)
    cat_ids = {r.category_id for r in cats.collect()}
    sup_ids = {r.supplier_id for r in sups.collect()}
    limits = {"company_name": 100, "contact_name": 100, "email": 100, "phone": 20, "address": 200,
              "city": 50, "country": 50}
    want = {}
    for r in {(x.path, x.modification_time): x for x in landed.where("channel = 'api'").collect()}.values():
        if r.http_status != 200:
            want[(r.path, r.modification_time)] = ("http_error", 0, 0)
            continue
        if r.declared_type not in ("products", "customers"):
            want[(r.path, r.modification_time)] = ("unknown_type", 0, 0)
            continue
        ok, recs = _records("json", r.content)
        try:
            is_array = ok and isinstance(json.loads(bytes(r.content).decode("utf-8")), list)
        except ValueError:
            is_array = False
        if not is_array:
            want[(r.path, r.modification_time)] = ("bad_body", 0, 0)
            continue
        loaded = 0
        for _, f, ns in recs:
            if r.declared_type == "products" and _is_product(f, ns):
                v = f["unit_price"]
                price = _money("1" if (v == "true" and "unit_price" in ns) else
                               "0" if (v == "false" and "unit_price" in ns) else v)
                c, s_ = _nz(f, "category_id"), _nz(f, "supplier_id")
                loaded += bool(f["product_name"] != "" and price is not None
                               and (c is None or (INT.match(c) and int(c) in cat_ids))
                               and (s_ is None or (INT.match(s_) and int(s_) in sup_ids)))
            elif r.declared_type == "customers" and _is_customer(f, ns):
                loaded += bool(_nz(f, "company_name") is not None and all(
                    _nz(f, k) is None or len(_nz(f, k)) <= n for k, n in limits.items()))
        want[(r.path, r.modification_time)] = ("ok", len(recs), loaded)
    got = {(r.path, r.modification_time): (r.status, r.n_records, r.n_loaded) for r in res["responses"].collect()}
    assert got == want
