"""Approximate and statistical jobs: checked against exact answers, bounds and held-out data."""

import datetime as dt
import math

from stockledger.plans import analytics as A

from helpers import duck


def test_distinct_customers_within_error_bound(spark, sf_medium):
    got = {r["month"]: (r["customers"], r["orders"]) for r in A.approx_distinct_patrons_monthly(spark, sf_medium).collect()}
    exact = duck(sf_medium).execute("""
        SELECT strftime(order_date, '%Y-%m'), COUNT(DISTINCT customer_id), COUNT(*) FROM patron_orders
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, customers, orders in exact:
        estimate, counted = got[month]
        assert counted == orders
        bound = 0.02 if customers >= 1000 else 0.05
        assert abs(estimate - customers) <= bound * customers, (month, estimate, customers)


def test_bill_total_quantiles_rank_error(spark, sf_medium):
    con = duck(sf_medium)
    rows = con.execute("""
        SELECT strftime(sale_date, '%Y-%m') AS m, total_amount FROM (SELECT DISTINCT * FROM bills)
        WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL""").fetchall()
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    got = A.approx_bill_total_quantiles(spark, sf_medium).collect()
    assert {r["month"] for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["bills"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert values[0] <= v <= values[-1]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = q * n
            # Some rank of v (ties span a range) lies within 1% of n of the target rank.
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (r["month"], q, v)


def test_heavy_hitter_drinks(spark, sf_medium):
    counts = dict(duck(sf_medium).execute(
        "SELECT drink_id, COUNT(*) FROM bill_lines WHERE drink_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["drink_id"]: r["lines"] for r in A.approx_top_drinks(spark, sf_medium).collect()}
    for drink, n in counts.items():
        if n >= 0.01 * total:
            assert drink in got
        if n < 0.005 * total:
            assert drink not in got
    for drink, n in got.items():
        assert abs(n - counts[drink]) <= 0.001 * total
    assert max(counts, key=counts.get) in got


def test_cycle_count_sample_strata_and_repeatability(spark, sf_medium):
    strata = dict(duck(sf_medium).execute("""
        SELECT CASE WHEN lower(name) IN ('whiskey', 'vodka', 'rum', 'gin', 'tequila') THEN lower(name)
                    ELSE 'other' END, COUNT(*) FROM products GROUP BY 1""").fetchall())
    first = A.cycle_count_sample(spark, sf_medium).collect()
    second = A.cycle_count_sample(spark, sf_medium).collect()
    assert sorted(first) == sorted(second)
    ids = [r["product_id"] for r in first]
    assert len(ids) == len(set(ids))
    per = {}
    for r in first:
        per[r["stratum"]] = per.get(r["stratum"], 0) + 1
    assert per == {s: math.ceil(0.05 * n) for s, n in strata.items()}


def test_forecast_beats_repeating_last_week(spark, sf_medium):
    forecast = A.forecast_product_usage(spark, sf_medium)
    rows = forecast.collect()
    assert all(r["forecast_bottles"] >= 0 for r in rows)
    days = {r["day"] for r in rows}
    assert days == {dt.date(2024, 12, 1) + dt.timedelta(days=i) for i in range(31)}
    con = duck(sf_medium)
    con.execute("""
        CREATE TABLE usage AS
        SELECT r.ingredient_id AS product_id, b.sale_date AS day,
               SUM(CAST(round(CAST(r.quantity AS BIGINT) * l.quantity / 22.0, 2) AS DECIMAL(10,2))) AS used
        FROM (SELECT DISTINCT sale_detail_id, sale_id, drink_id, quantity FROM bill_lines) l
        JOIN (SELECT sale_id, MIN(sale_date) AS sale_date FROM bills WHERE sale_date IS NOT NULL GROUP BY 1) b
          ON l.sale_id = b.sale_id
        JOIN recipes r ON l.drink_id = r.drink_id
        WHERE r.ingredient_id IS NOT NULL GROUP BY 1, 2""")
    products = {p for (p,) in con.execute("SELECT DISTINCT product_id FROM usage WHERE year(day) = 2024").fetchall()}
    assert {r["product_id"] for r in rows} == products
    top = [p for (p,) in con.execute("""
        SELECT product_id FROM usage WHERE year(day) = 2024 GROUP BY 1 ORDER BY SUM(used) DESC, 1 LIMIT 50""").fetchall()]
    used = {(p, d): float(u or 0) for p, d, u in con.execute("SELECT product_id, day, used FROM usage").fetchall()}
    predicted = {(r["product_id"], r["day"]): r["forecast_bottles"] for r in rows}
    ours = naive = 0.0
    for p in top:
        for i in range(31):
            d = dt.date(2024, 12, 1) + dt.timedelta(days=i)
            actual = used.get((p, d), 0.0)
            last_week = dt.date(2024, 11, 24) + dt.timedelta(days=(d - dt.date(2024, 11, 24)).days % 7)
            ours += abs(predicted[(p, d)] - actual)
            naive += abs(used.get((p, last_week), 0.0) - actual)
    assert ours <= naive
