"""First-come acceptance on two unique keys equals a one-by-one walk."""

from __future__ import annotations

import random

from salesflow.operators.records import first_wins


def _walk(rows, stored):
    ids = {i for i, _ in stored}
    emails = {e for _, e in stored if e is not None}
    out = {}
    for n, i, e in sorted(rows):
        ok = i not in ids and (e is None or e not in emails)
        out[n] = ok
        if ok:
            ids.add(i)
            if e is not None:
                emails.add(e)
    return out


def test_random_chains(spark):
    rng = random.Random(7)
    rows = [(n, rng.randint(1, 40), rng.choice([None] + [f"e{k}" for k in range(40)])) for n in range(400)]
    stored = [(rng.randint(1, 40), f"e{rng.randint(0, 80)}") for _ in range(5)]
    cands = spark.createDataFrame(rows, "n long, employee_id long, email string")
    st = spark.createDataFrame(stored, "employee_id long, email string")
    got = {r.n: r.accepted for r in first_wins(cands, st, ["n"]).collect()}
    assert got == _walk(rows, stored)


def test_documented_case(spark):
    cands = spark.createDataFrame([(1, 1, "a"), (2, 2, "a"), (3, 2, "b")], "n long, employee_id long, email string")
    st = spark.createDataFrame([], "employee_id long, email string")
    got = {r.n: r.accepted for r in first_wins(cands, st, ["n"]).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_rounds_and_walk_agree_on_a_long_chain(spark):
    # Each record shares its id with the one before and its email with the one after.
    rows = [(n, n // 2, f"e{(n + 1) // 2}") for n in range(1000)]
    cands = spark.createDataFrame(rows, "n long, employee_id long, email string")
    st = spark.createDataFrame([], "employee_id long, email string")
    assert {r.n: r.accepted for r in first_wins(cands, st, ["n"]).collect()} == _walk(rows, [])
    few = cands.where("n < 12")
    assert {r.n: r.accepted for r in first_wins(few, st, ["n"], walk_rows=3).collect()} == _walk(rows[:12], [])
