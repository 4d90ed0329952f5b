"""Batch ingest: validation against the target and the batch's own parents, append, posting."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockledger.plans import ingest
from stockledger.sources.schemas import SCHEMAS
from stockledger.sources.tables import read_table, table_path
from tests.rows import make


def _target(spark, folder):
    current = {
        "products": [{"product_id": 1, "name": "gin", "quantity": 40},
                     {"product_id": 2, "name": "rum", "quantity": 30}],
        "drinks": [{"drink_id": 10, "name": "g&t", "price": 8}],
        "staff": [{"employee_id": 5, "name": "Ana", "position": "bartender"}],
        "bills": [{"sale_id": 100, "sale_total": 16}],
        "purchase_orders": [{"order_id": 7, "supplier_id": 1, "total_amount": 50}],
        "supplier_products": [{"supplier_id": 1, "product_id": 1}],
        "recipes": [{"drink_ingredient": 1, "drink_id": 10, "ingredient_id": 1, "quantity": 2}],
        # Already posted: these lines must not be posted again.
        "bill_lines": [{"sale_detail_id": 1000, "sale_id": 100, "drink_id": 10, "quantity": 2, "employee_id": 5}],
        "stock_adjustments": [],
        "purchase_lines": [{"order_detail_id": 70, "order_id": 7, "product_id": 1, "quantity": 1, "unit_price": 5}],
    }
    for name, rows in current.items():
        make(spark, name, rows).write.parquet(table_path(folder, name))


def test_ingest_validates_appends_parents_first_and_posts_only_new_rows(spark, scratch):
    target = f"{scratch}/tables"
    _target(spark, target)
    batch = {
        # product 2 repeats a stored key; product 3 is new; 'WHISKEY' passes ignoring case.
        "products": make(spark, "products", [{"product_id": 2, "name": "rum", "quantity": 1},
                                             {"product_id": 3, "name": "WHISKEY", "quantity": 20},
                                             {"product_id": 4, "name": "brandy", "quantity": 5}]),
        "drinks": make(spark, "drinks", [{"drink_id": 11, "name": "sour", "price": 9}]),
        # Drink 11 arrives in the same batch, so its recipe line is valid; product 4 failed.
        "recipes": make(spark, "recipes", [
            {"drink_ingredient": 2, "drink_id": 11, "ingredient_id": 3, "quantity": 11},
            {"drink_ingredient": 3, "drink_id": 11, "ingredient_id": 4, "quantity": 1}]),
        # Line 2000 is replayed (two copies); line 2001 names an unknown bill.
        "bills": make(spark, "bills", [{"sale_id": 200, "sale_total": 9}]),
        "bill_lines": make(spark, "bill_lines", [
            {"sale_detail_id": 2000, "sale_id": 200, "drink_id": 11, "quantity": 2, "employee_id": 5},
            {"sale_detail_id": 2000, "sale_id": 200, "drink_id": 11, "quantity": 2, "employee_id": 5},
            {"sale_detail_id": 2001, "sale_id": 999, "drink_id": 10, "quantity": 1, "employee_id": 5}]),
        "stock_adjustments": make(spark, "stock_adjustments", [
            {"adjustment_id": 1, "product_id": 1, "quantity_change": -3, "reason": "Spilled"}]),
        "purchase_lines": make(spark, "purchase_lines", [
            {"order_detail_id": 71, "order_id": 7, "product_id": 3, "quantity": 2, "unit_price": 10}]),
    }
    report = {r.table_name: (r.offered, r.appended, r.quarantined)
              for r in ingest.ingest_batch(spark, target, batch, f"{scratch}/out").collect()}
    assert report["products"] == (3, 1, 2)
    assert report["recipes"] == (2, 1, 1)
    assert report["bill_lines"] == (3, 1, 1)
    assert report["purchase_lines"] == (1, 1, 0)

    assert sorted(r.product_id for r in read_table(spark, target, "products").collect()) == [1, 2, 3]
    assert sorted(r.sale_detail_id for r in read_table(spark, target, "bill_lines").collect()) == [1000, 2000]

    stock = {r.product_id: r.quantity for r in ingest.current_stock(spark, target).collect()}
    # Only the new line (11 pours * 2 / 22 = 1 bottle of product 3) and the new spill post.
    assert stock == {1: Decimal("37.00"), 2: Decimal("30.00"), 3: Decimal("19.00")}
    orders = ingest.current_order_totals(spark, target).collect()
    assert [(r.order_id, r.total_amount) for r in orders] == [(7, Decimal("70.00"))]
    assert set(SCHEMAS["bill_lines"].fieldNames()) <= set(read_table(spark, target, "bill_lines").columns)


def _spill(spark, number, change):
    return {"stock_adjustments": make(spark, "stock_adjustments", [
        {"adjustment_id": number, "product_id": 1, "quantity_change": change, "reason": "spilled"}])}


def test_two_batches_add_up_and_a_stopped_one_goes_on(spark, scratch, monkeypatch):
    target = f"{scratch}/tables"
    _target(spark, target)
    ingest.ingest_batch(spark, target, _spill(spark, 1, -3), f"{scratch}/one")
    post = ingest.post_new_rows

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(ingest, "post_new_rows", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest.ingest_batch(spark, target, _spill(spark, 2, -5), f"{scratch}/two")
    monkeypatch.setattr(ingest, "post_new_rows", post)
    for _ in range(2):
        report = ingest.ingest_batch(spark, target, _spill(spark, 2, -5), f"{scratch}/two").first()
        assert (report.appended, report.quarantined) == (1, 0)
        assert {r.product_id: r.quantity for r in ingest.current_stock(spark, target).collect()}[1] == Decimal("32.00")
        assert read_table(spark, target, "stock_adjustments").count() == 2


def test_omitted_tip_and_ids_are_filled(spark, scratch):
    target = f"{scratch}/tables"
    _target(spark, target)
    bills = make(spark, "bills", [{"sale_total": 5}, {"sale_total": 6}]).drop("tip", "sale_id")
    ingest.ingest_batch(spark, target, {"bills": bills}, f"{scratch}/out")
    assert sorted((r.sale_id, r.tip) for r in read_table(spark, target, "bills").where("sale_id > 100").collect()) == [
        (101, Decimal("0.00")), (102, Decimal("0.00"))]
