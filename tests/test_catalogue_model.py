"""The catalogue job equals applying the requests one by one, on the test tables."""

from __future__ import annotations

import datetime as dt
from functools import partial

from salesflow.io import read_table
from salesflow.operators import catalog


def _model(reqs, products, cats, sups, referenced, last_id):
    alive = set(products)
    k = 0
    out = {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        a, pid = r["action"], r["product_id"]
        if a == "ADD":
            ok = (r["product_name"] is not None and r["product_name"] != "" and len(r["product_name"]) <= 100
                  and r["unit_price"] is not None and r["unit_price"] > 0
                  and r["category_id"] in cats and r["supplier_id"] in sups)
            if ok:
                k += 1
                new = last_id + 2 * k
                alive.add(new)
                out[r["seq"]] = (new, "ok")
            else:
                out[r["seq"]] = (None, "invalid")
        elif a == "UPDATE":
            if pid is None or pid not in alive:
                out[r["seq"]] = (pid, "not_found")
            elif r["product_name"] is not None and len(r["product_name"]) > 100:
                out[r["seq"]] = (pid, "invalid")
            else:
                out[r["seq"]] = (pid, "ok")
        elif a == "DELETE":
            if pid is None or pid not in alive:
                out[r["seq"]] = (pid, "not_found")
            elif pid in referenced:
                out[r["seq"]] = (pid, "referenced")
            else:
                alive.discard(pid)
                out[r["seq"]] = (pid, "ok")
        else:
            out[r["seq"]] = (pid, "invalid")
    return out


def test_requests_match_sequential_model(spark, folder):
    t = partial(read_table, spark, folder)
    reqs = t("product_requests")
    details, inv = t("order_details"), t("inventory")
    products = t("products")
    # Make some deletes succeed: drop the lines and stock rows of a few requested products.
    freed = [r.product_id for r in reqs.where("action = 'DELETE' AND product_id IS NOT NULL").select("product_id")
             .distinct().orderBy("product_id").limit(10).collect()]
    details = details.where(~details.product_id.isin(freed))
    inv = inv.where(~inv.product_id.isin(freed))
    last_id = catalog.max_product_id(products)
    res = catalog.apply_requests(reqs, products, t("product_categories"), t("suppliers"), details, inv,
                                 dt.datetime(2025, 1, 1), last_id)
    got = {r.seq: (r.product_id, r.status) for r in res["outcomes"].collect()}
    referenced = {r.product_id for r in details.select("product_id").union(inv.select("product_id")).distinct().collect()}
    want = _model([r.asDict() for r in reqs.dropDuplicates(["seq"]).collect()],
                  [r.product_id for r in products.select("product_id").collect()],
                  {r.category_id for r in t("product_categories").collect()},
                  {r.supplier_id for r in t("suppliers").collect()}, referenced, last_id)
    assert got == want
    assert sum(1 for v in got.values() if v[1] == "ok") > 0
    n_deleted = sum(1 for s, v in got.items() if v[1] == "ok" and s in
                    {r.seq for r in reqs.where("action = 'DELETE'").collect()})
    assert res["products"].count() == products.count() + sum(
        1 for s, v in got.items() if v[1] == "ok" and v[0] is not None and v[0] > last_id
        and s in {r.seq for r in reqs.where("action = 'ADD'").collect()}) - n_deleted


def test_update_run_outputs(spark, folder):
    from salesflow.plans.catalog import update_products_run
    res = update_products_run(spark, folder)
    reqs = read_table(spark, folder, "product_requests").where("action = 'UPDATE'").dropDuplicates(["seq"])
    out = res["outcomes"]
    assert out.count() == reqs.count()
    assert out.where("status = 'ok' AND old_image IS NULL").count() == 0
    assert res["log"].count() == out.where("status = 'ok'").count()
    assert res["products"].count() == read_table(spark, folder, "products").count()
