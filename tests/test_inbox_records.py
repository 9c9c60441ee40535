"""Parsing landed files and the loader's record rules, on small hand-built landing tables."""

from __future__ import annotations

import datetime as dt

from salesflow.operators import records as R
from salesflow.plans.ingest import inbox_run
from salesflow.sources import inbox as S

SCHEMA = ("path string, modification_time timestamp_ntz, length long, content binary, channel string, "
          "declared_type string, http_status int")
T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def _landed(spark, files):
    rows = [(p, T0 + dt.timedelta(minutes=i), len(c), bytearray(c), "inbox", None, None)
            for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMA)


def _by_no(df):
    return {r.record_no: r for r in df.collect()}


def test_csv_quotes_short_long_and_blank_rows(spark):
    text = 'a,b,c\n"x, y","line\nbreak","say ""hi"""\n\n1,2\n1,2,3,4\n'
    recs = _by_no(S.read_csv_records(_landed(spark, [("/in/f.csv", text.encode())])))
    assert recs[1].fields == {"a": "x, y", "b": "line\nbreak", "c": 'say "hi"'}
    assert recs[2].fields == {"a": "1", "b": "2", "c": ""}
    assert recs[3].fields == {"a": "1", "b": "2", "c": "3"}
    assert len(recs) == 3


def test_csv_bom_and_whole_line_quotes(spark):
    files = [("/in/bom.csv", "﻿id,name\n1,x\n".encode()),
             ("/in/q.CSV", b'"id,name"\n"1,x"\n')]
    recs = S.read_csv_records(_landed(spark, files)).collect()
    fields = {r.path: r.fields for r in recs}
    assert fields["/in/bom.csv"] == {"﻿id": "1", "name": "x"}
    assert fields["/in/q.CSV"] == {"id,name": "1,x"}


def test_json_values_as_text_and_non_string_keys(spark):
    text = b'[{"a": "s", "b": 1.50, "c": null, "d": true}, 5, {"e": "\\u0142"}]'
    recs = _by_no(S.read_json_records(_landed(spark, [("/in/x.json", text)])))
    assert recs[1].fields == {"a": "s", "b": "1.50", "c": None, "d": "true"}
    assert recs[1].non_string == ["b", "c", "d"]
    assert 2 not in recs and recs[3].fields == {"e": "ł"} and recs[3].non_string == []


def test_ledger_status_and_names(spark):
    files = [("/in/good.json", b"[]"), ("/in/obj.json", b'{"a": 1}'), ("/in/broken.JSON", b"[{"),
             ("/in/bad.csv", b"a\n\xff\n"), ("/in/notes.md", b"x"), ("/in/data.csv.bak", b"a\n1\n")]
    landed = _landed(spark, files)
    fe = S.file_entries(landed)
    led = {r.path: r for r in S.file_ledger(fe, S.parse_files(fe), dt.datetime(2025, 6, 18, 12, 45, 53)).collect()}
    assert set(led) == {"/in/good.json", "/in/obj.json", "/in/broken.JSON", "/in/bad.csv"}
    assert led["/in/good.json"].status == "archive" and led["/in/obj.json"].status == "archive"
    assert led["/in/broken.JSON"].status == "error" and led["/in/bad.csv"].status == "error"
    assert led["/in/broken.JSON"].archive_name == "broken_20250618_124553.JSON"


def test_product_and_customer_rules(spark):
    # Made-up product and company records for the test.
    text = (b'[{"product_name": "a", "unit_price": "nan"}, {"product_name": "b", "unit_price": "-0"},'
            b' {"product_name": "c", "unit_price": "-3.10"}, {"product_name": "d", "unit_price": "1,5"},'
            b' {"product_name": "e", "unit_price": true}, {"product_name": null, "unit_price": "1"},'
            b' {"product_name": "f", "unit_price": " 2e3 "}, {"company_name": "X", "email": ""},'
            b' {"company_name": "Y"}, {"company_name": "Z", "email": null},'
            b' {"company_name": "W", "email": "w@x.pl", "product_name": "g", "unit_price": "1"}]')
    recs = S.read_json_records(_landed(spark, [("/in/r.json", text)]))
    routed = {r.record_no: r.entity for r in R.route_records(recs).collect()}
    assert routed == {1: "product", 2: "product", 3: "rejected", 4: "rejected", 5: "product", 6: "rejected",
                      7: "product", 8: "rejected", 9: "customer", 10: "rejected", 11: "product"}


def test_inbox_run_counts_and_keys(spark):
    # Made-up employees for the test: (id, email) rows (1,a), (2,a), (2,b) load first and third.
    csv_text = ("employee_id,first_name,last_name,email,hire_date,job_title,salary\n"
                "1,Ann,Lee,a@x.pl,2020-01-02,Clerk,100\n"
                "2,Bob,Kim,a@x.pl,2020-01-02,Clerk,100\n"
                "2,Cid,Ray,b@x.pl,2020-01-02,Clerk,100\n"
                "3,Dan,Moe,,2020-02-30,Clerk,100\n"
                "4,Eve,Fox,,2020-02-03,Clerk,\n").encode()
    landed = _landed(spark, [("/in/e.csv", csv_text)])
    empty_emp = spark.createDataFrame([], "employee_id long, email string")
    empty_p = spark.createDataFrame([], "product_id long")
    empty_c = spark.createDataFrame([], "customer_id long")
    cats = spark.createDataFrame([], "category_id long, category_name string")
    sups = spark.createDataFrame([], "supplier_id long, company_name string")
    res = inbox_run(landed, empty_p, empty_c, empty_emp, cats, sups, T0)
    assert sorted(r.record_no for r in res["employees"].collect()) == [1, 3]
    led = res["ledger"].collect()[0]
    assert (led.status, led.n_records, led.n_loaded, led.n_rejected) == ("archive", 5, 2, 3)
    again = inbox_run(landed, empty_p, empty_c, empty_emp, cats, sups, T0, ledger=res["ledger"])
    assert again["ledger"].count() == 0


def test_landing_folder_is_read_like_the_landing_table(spark):
    import os
    import tempfile

    # Made-up product and employee files for the test.
    inbox = tempfile.mkdtemp(prefix="salesflow-inbox-")
    files = {"a.csv": b"product_name,unit_price\nlamp,9.50\n", "b.JSON": b'[{"company_name": "X Ltd"}]',
             "notes.md": b"skip me", "c.csv.bak": b"x\n1\n"}
    for name, body in files.items():
        with open(os.path.join(inbox, name), "wb") as fh:
            fh.write(body)
    landed = S.landed_from_folder(spark, inbox)
    empty_emp = spark.createDataFrame([], "employee_id long, email string")
    cats = spark.createDataFrame([], "category_id long, category_name string")
    sups = spark.createDataFrame([], "supplier_id long, company_name string")
    res = inbox_run(landed, spark.createDataFrame([(5,)], "product_id long"),
                    spark.createDataFrame([(9,)], "customer_id long"), empty_emp, cats, sups, T0)
    led = {r.path.rsplit("/", 1)[-1]: (r.status, r.n_records, r.n_loaded) for r in res["ledger"].collect()}
    assert led == {"a.csv": ("archive", 1, 1), "b.JSON": ("archive", 1, 1)}
    assert [r.product_id for r in res["products"].collect()] == [6]
    assert [r.customer_id for r in res["customers"].collect()] == [10]


def test_odd_json_documents_parse():
    """Made-up documents: keys that become equal once cleaned, and a value nested 700 deep."""
    from salesflow.sources.inbox import _json_records
    assert _json_records('[{"\\ud800": 1, "\\ud801": "b"}]') == (True, 1, [(1, ["\ufffd"], ["b"], [])])
    ok, n, records = _json_records('[{"a": ' + "[" * 700 + "1.50" + "]" * 700 + "}]")
    assert ok and n == 1 and records[0][2] == ["[" * 700 + "1.50" + "]" * 700]


def test_prices_are_rounded_once(spark):
    from pyspark.sql import functions as F
    from salesflow.functions.checks import finite_decimal
    texts = ["1.00499999999995", "1.005", "-1.005", "99999999.994", "99999999.995", "1e3"]
    got = [str(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select(finite_decimal(F.col("t"))).collect()]
    assert got == ["1.00", "1.01", "-1.01", "99999999.99", "None", "1000.00"]
