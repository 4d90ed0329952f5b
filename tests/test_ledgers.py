"""Stock and order ledgers on small hand-built rows, including NULL and rounding cases."""

import datetime as dt
from decimal import Decimal

from stockledger.operators import ledger

from rows import D, make


def _stock(spark, products, recipes=(), lines=(), adjustments=()):
    return {r["product_id"]: r["quantity"] for r in ledger.close_stock(
        make(spark, "products", list(products)), make(spark, "recipes", list(recipes)),
        make(spark, "bill_lines", list(lines)), make(spark, "stock_adjustments", list(adjustments))).collect()}


def test_adjustments_null_and_missing(spark):
    got = _stock(spark,
                 [{"product_id": 1, "quantity": 5}, {"product_id": 2, "quantity": 5}, {"product_id": 3, "quantity": 5}],
                 adjustments=[{"adjustment_id": 1, "product_id": 1, "quantity_change": -7},
                              {"adjustment_id": 2, "product_id": 2, "quantity_change": 1},
                              {"adjustment_id": 3, "product_id": 2, "quantity_change": None},
                              {"adjustment_id": 1, "product_id": 1, "quantity_change": -7}])
    assert got == {1: D("-2.00"), 2: None, 3: D("5.00")}


def test_usage_rounds_per_line_and_counts_repeated_recipe_rows(spark):
    recipes = [{"drink_ingredient": 1, "drink_id": 10, "ingredient_id": 1, "quantity": 1},
               {"drink_ingredient": 2, "drink_id": 20, "ingredient_id": 2, "quantity": 22},
               {"drink_ingredient": 3, "drink_id": 30, "ingredient_id": 3, "quantity": 1},
               {"drink_ingredient": 4, "drink_id": 30, "ingredient_id": 3, "quantity": 3}]
    lines = [{"sale_detail_id": i, "drink_id": 10, "quantity": 1} for i in range(22)]
    lines += [{"sale_detail_id": 100, "drink_id": 20, "quantity": 1},
              {"sale_detail_id": 101, "drink_id": 30, "quantity": 1},
              {"sale_detail_id": 101, "drink_id": 30, "quantity": 1}]
    got = _stock(spark, [{"product_id": p, "quantity": 10} for p in (1, 2, 3)], recipes, lines)
    # 22 single pours round to 0.05 each; one 22-pour line is a whole bottle; 0.05 + 0.14 for product 3.
    assert got == {1: D("8.90"), 2: D("9.00"), 3: D("9.81")}


def test_as_written_deducts_everything_from_every_product(spark):
    products = [{"product_id": p, "quantity": 50} for p in (1, 2)]
    recipes = [{"drink_ingredient": 1, "drink_id": 1, "ingredient_id": 1, "quantity": 1},
               {"drink_ingredient": 2, "drink_id": 1, "ingredient_id": 99, "quantity": 1},
               {"drink_ingredient": 3, "drink_id": 1, "ingredient_id": None, "quantity": 5}]
    lines = [{"sale_detail_id": 1, "drink_id": 1, "quantity": 2}]
    got = {r["product_id"]: r["quantity"] for r in ledger.close_stock_as_written(
        make(spark, "products", products), make(spark, "recipes", recipes), make(spark, "bill_lines", lines),
        make(spark, "stock_adjustments", [])).collect()}
    assert got == {1: D("49.82"), 2: D("49.82")}
    unchanged = {r["product_id"]: r["quantity"] for r in ledger.close_stock_as_written(
        make(spark, "products", products), make(spark, "recipes", recipes), make(spark, "bill_lines", []),
        make(spark, "stock_adjustments", [])).collect()}
    assert unchanged == {1: D("50.00"), 2: D("50.00")}


def test_order_totals_both_modes(spark):
    orders = make(spark, "purchase_orders", [{"order_id": 1, "total_amount": 1000}, {"order_id": 2, "total_amount": None},
                                             {"order_id": 3, "total_amount": 10}])
    lines = make(spark, "purchase_lines", [{"order_detail_id": 1, "order_id": 1, "quantity": 50, "unit_price": 20},
                                           {"order_detail_id": 2, "order_id": 2, "quantity": 1, "unit_price": 1},
                                           {"order_detail_id": 3, "order_id": None, "quantity": 9, "unit_price": 9}])
    fixed = {r["order_id"]: r["total_amount"] for r in ledger.close_order_totals(orders, lines).collect()}
    typo = {r["order_id"]: r["total_amount"] for r in ledger.close_order_totals(orders, lines, as_written=True).collect()}
    assert fixed == {1: D(2000), 2: None, 3: D(10)}
    assert typo == {1: D(1070), 2: None, 3: D(10)}


def test_ingredient_usage_negative_and_null(spark):
    recipes = make(spark, "recipes", [{"drink_ingredient": 1, "drink_id": 1, "ingredient_id": 5, "quantity": 3}])
    lines = make(spark, "bill_lines", [{"sale_detail_id": 1, "drink_id": 1, "quantity": -1},
                                       {"sale_detail_id": 2, "drink_id": 1, "quantity": None},
                                       {"sale_detail_id": 3, "drink_id": None, "quantity": 4}])
    got = {r["sale_detail_id"]: r["bottles"] for r in ledger.ingredient_usage(lines, recipes).collect()}
    assert got == {1: Decimal("-0.14"), 2: None}


def test_daily_replay_matches_a_plain_loop(spark):
    from stockledger.operators.inventory import daily_ledger_with_restock

    products = [{"product_id": 1, "quantity": 40}, {"product_id": 2, "quantity": -100},
                {"product_id": 3, "quantity": None}, {"product_id": 4, "quantity": 36}]
    bills = [{"sale_id": 1, "sale_date": dt.date(2022, 1, 2)}, {"sale_id": 2, "sale_date": dt.date(2022, 1, 4)}]
    recipes = [{"drink_ingredient": 1, "drink_id": 1, "ingredient_id": 1, "quantity": 22}]
    lines = [{"sale_detail_id": 1, "sale_id": 1, "drink_id": 1, "quantity": 5},
             {"sale_detail_id": 2, "sale_id": 2, "drink_id": 1, "quantity": 3}]
    adjustments = [{"adjustment_id": 1, "product_id": 4, "adjustment_date": dt.date(2022, 1, 3), "quantity_change": -1}]
    start, end = dt.date(2022, 1, 1), dt.date(2022, 1, 10)
    got = {r["product_id"]: (r["restocks"], r["final_quantity"]) for r in daily_ledger_with_restock(
        make(spark, "products", products), make(spark, "recipes", recipes), make(spark, "bill_lines", lines),
        make(spark, "bills", bills), make(spark, "stock_adjustments", adjustments), start, end).collect()}

    deltas = {(1, dt.date(2022, 1, 2)): -5, (1, dt.date(2022, 1, 4)): -3, (4, dt.date(2022, 1, 3)): -1}
    expected = {}
    for p in products:
        q, n = p["quantity"], 0
        d = start
        while d <= end:
            if q is not None:
                q += deltas.get((p["product_id"], d), 0)
                if q < 36:
                    q, n = q + 72, n + 1
            d += dt.timedelta(days=1)
        expected[p["product_id"]] = (n, D(q))
    assert got == expected
