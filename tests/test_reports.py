"""Reports on made-up rows that reference SQL over whole tables may not reach."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from salesflow.operators import backlog, baskets, duplicates, forecast, prices, recommendations, teams


def test_companions_with_wide_orders_equal_counting_all_pairs(spark):
    rng = random.Random(4)
    products = list(range(40))
    orders = {o: rng.choices(products[:30], k=rng.choice([1, 2, 3, 8])) for o in range(60)}
    orders |= {100 + o: rng.sample(products, k=rng.choice([15, 30, 40])) for o in range(5)} | {200: [99, 0]}
    rows = [(o, p) for o, held in orders.items() for p in held]
    got = baskets.companion_products(spark.createDataFrame(rows, "order_id long, product_id long"),
                                     spark.createDataFrame([(p,) for p in products], "product_id long"), wide_order=10).collect()
    together, alone = Counter(), Counter()
    for held in orders.values():
        held = set(held) & set(products)
        alone.update(held)
        together.update((a, b) for a in held for b in held if a != b)
    want = set()
    for a in products:
        best = sorted((-n, b) for (x, b), n in together.items() if x == a)[:5]
        want |= {(a, rank, b, -n, alone[a]) for rank, (n, b) in enumerate(best, 1)}
    assert {(r.product_id, r.companion_rank, r.companion_id, r.n_orders, r.product_orders) for r in got} == want


def test_list_price_is_that_of_the_latest_request_by_then(spark):
    day = lambda d, h=0: dt.datetime(2025, 1, d, h)
    products = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("5.00"))], "product_id long, unit_price decimal(10,2)")
    # Request 3 was made before request 2 and outlasts it.
    changes = spark.createDataFrame([(1, 1, day(2), Decimal("11.00")), (1, 2, day(9), Decimal("12.00")), (1, 3, day(5), Decimal("13.00"))],
                                    "product_id long, seq long, requested_at timestamp_ntz, unit_price decimal(10,2)")
    times = [(1, day(1, 23)), (1, day(2)), (1, day(4)), (1, day(5)), (1, day(10)), (2, day(10)), (3, day(10))]
    lines = spark.createDataFrame(times, "product_id long, order_date timestamp_ntz")
    got = {(r.product_id, r.order_date): r.list_price for r in prices.list_prices_at(lines, changes, products).collect()}
    assert [int(got[t]) for t in times[:6]] == [10, 11, 11, 13, 13, 5] and len(got) == 6


def test_teams_count_each_member_once_also_in_circles(spark):
    rng = random.Random(8)
    boss = {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 6, 7: 6, 8: None, 9: 77}  # a circle of three, one who manages themself, an unknown manager
    boss |= {n: n - 1 for n in range(21, 80)} | {20: None} | {n: rng.randint(1, n - 1) for n in range(100, 160)}
    boss |= {n: n + 1 for n in range(200, 217)} | {217: 200}
    members = spark.createDataFrame([(e, m, e) for e, m in boss.items()], "employee_id long, manager_id long, value long")
    got = {r.employee_id: r.team_value for r in teams.team_sums(members, ["value"]).collect()}
    want = dict.fromkeys(boss, 0)
    for e in boss:
        above, at = set(), e
        while at in boss and at not in above:
            above.add(at)
            at = boss[at]
        for m in above:
            want[m] += e
    assert got == want


def test_forecasts_never_see_their_month_or_later(spark):
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(40)]
    rng = random.Random(2)
    units = [(c, m, rng.randint(0, 50) * c) for c in (1, 2) for m in months]
    schema = "category_id long, period_start date, units long"
    made = lambda rows: {(r.category_id, r.period_start): r.forecast for r in forecast.forecast_demand(spark.createDataFrame(rows, schema)).collect()}
    before, cut = made(units), months[30]
    after = made([(c, m, u if m < cut else 10**6) for c, m, u in units])
    assert all(before[k] == after[k] for k in before if k[1] <= cut) and all(v >= 0 for v in before.values())
    steady = made([(1, m, 7) for m in months])
    assert steady[1, months[-1]] == 7


def test_customer_groups_follow_long_chains(spark):
    rng = random.Random(6)
    # Made-up customers: entry i shares its email with i - 1 or its phone with i + 1, so that all are one group; others match by chance.
    chain = list(range(120))
    rng.shuffle(chain)
    rows = [(c, "Acme", f" A{i // 2}@x.pl\n" if i % 2 else f"a{i // 2}@X.PL", str((i + 1) // 2)) for i, c in enumerate(chain)]
    rows += [(200, "Acme", None, " "), (201, "Acme", "", None), (202, "Other", "a1@x.pl", "1"), (203, "Other", None, "1\t")]
    groups = duplicates.customer_groups(spark.createDataFrame(rows, "customer_id long, company_name string, email string, phone string"))
    assert {r.customer_id: r.master_id for r in groups.collect()} == {**dict.fromkeys(range(120), 0), 200: 200, 201: 201, 202: 202, 203: 202}


def test_latest_orders_go_short_first(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    orders = spark.createDataFrame([(1, day(1), None, "new"), (2, day(3), None, None), (3, day(3), None, " NEW"), (4, None, None, "NEW"),
                                    (5, day(9), None, " shipped "), (6, day(9), day(9), "NEW")],
                                   "order_id long, order_date timestamp_ntz, shipped_date timestamp_ntz, status string")
    details = spark.createDataFrame([(o, 7, 4) for o in range(1, 7)] + [(3, 7, 1), (3, 7, -9), (1, 8, 5)], "order_id long, product_id long, quantity long")
    products = spark.createDataFrame([(7,), (8,)], "product_id long")
    short = {}
    for owed in (6, 100):
        stock = spark.createDataFrame([(7, -owed - 2), (7, 2), (7, None), (8, 1)], "product_id long, quantity long")
        short[owed] = {r.order_id: r.missing_quantity for r in backlog.backorders(orders, details, stock, products).collect()}
    assert short == {6: {3: 5, 2: 1}, 100: {3: 5, 2: 4, 1: 4, 4: 4}}


def test_recommendations_fill_the_gaps_between_what_a_customer_bought(spark):
    rng = random.Random(6)
    products = [(p, rng.choice([0, 0, 0, 1, None])) for p in range(30)] + [(30, 0), (30, 0)]
    bought = [(c, rng.randrange(33)) for c in range(20) for _ in range(rng.choice([1, 5, 60]))] + [(None, 3), (50, 99), (51, None), (52, 1)] * 2
    bought += [(53, p) for p in range(31)]  # has bought everything
    got = recommendations.recommend_products(spark.createDataFrame(bought, "customer_id long, product_id long"),
                                             spark.createDataFrame(products, "product_id long, discontinued byte"), k=4).collect()
    known = {(c, p) for c, p in bought if c is not None and p is not None and p <= 30}
    buyers = Counter(p for _, p in known)
    offered = sorted({p for p, gone in products if not gone}, key=lambda p: (-buyers[p], p))
    want = {(c, rank, p) for c in {c for c, _ in known} for rank, p in enumerate([p for p in offered if (c, p) not in known][:4], 1)}
    assert sorted(map(tuple, got)) == sorted(want)
    nothing = spark.createDataFrame([], "customer_id long, product_id long")
    assert recommendations.recommend_products(nothing, spark.createDataFrame([], "product_id long, discontinued byte")).count() == 0
