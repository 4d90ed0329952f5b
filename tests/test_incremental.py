"""Incremental stock snapshot: day batches merged in any order, replays and restarts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.operators import ledger as ledger_ops
from stockledger.plans import incremental
from tests.rows import make


def _inputs(spark):
    products = make(spark, "products", [
        {"product_id": 1, "name": "gin", "quantity": 50},
        {"product_id": 2, "name": "rum", "quantity": 10},
        {"product_id": 3, "name": "vodka", "quantity": None},
        {"product_id": 4, "name": "rum", "quantity": 7},
    ])
    recipes = make(spark, "recipes", [
        {"drink_ingredient": 1, "drink_id": 10, "ingredient_id": 1, "quantity": 3},
        {"drink_ingredient": 2, "drink_id": 10, "ingredient_id": 2, "quantity": 1},
        {"drink_ingredient": 3, "drink_id": 11, "ingredient_id": 2, "quantity": None},
        {"drink_ingredient": 4, "drink_id": 12, "ingredient_id": 99, "quantity": 2},
    ])
    # Line 1 is replayed (two copies); line 4 names a product that does not exist.
    lines = make(spark, "bill_lines", [
        {"sale_detail_id": 1, "sale_id": 1, "drink_id": 10, "quantity": 5},
        {"sale_detail_id": 1, "sale_id": 1, "drink_id": 10, "quantity": 5},
        {"sale_detail_id": 2, "sale_id": 2, "drink_id": 10, "quantity": 1},
        {"sale_detail_id": 3, "sale_id": 3, "drink_id": 11, "quantity": 2},
        {"sale_detail_id": 4, "sale_id": 2, "drink_id": 12, "quantity": 4},
    ]).withColumn("batch_id", F.element_at(F.array(F.lit("d1"), F.lit("d2"), F.lit("d3")),
                                           F.col("sale_id").cast("int")))
    adjustments = make(spark, "stock_adjustments", [
        {"adjustment_id": 1, "product_id": 1, "quantity_change": -4},
        {"adjustment_id": 1, "product_id": 1, "quantity_change": -4},
        {"adjustment_id": 2, "product_id": 4, "quantity_change": 3},
        {"adjustment_id": 3, "product_id": 3, "quantity_change": 1},
    ]).withColumn("batch_id", F.when(F.col("adjustment_id") == 2, "d3").otherwise("d1"))
    return products, recipes, lines, adjustments


def _expected(products, recipes, lines, adjustments):
    return sorted(ledger_ops.close_stock(products, recipes, lines.drop("batch_id"),
                                         adjustments.drop("batch_id")).collect())


def test_merge_in_any_order_with_replays_equals_full_close(spark, scratch):
    products, recipes, lines, adjustments = _inputs(spark)
    store = f"{scratch}/snap"
    assert incremental.open_snapshot(spark, store, products)
    assert not incremental.open_snapshot(spark, store, products)
    merged = incremental.merge_stock_batches(spark, store, recipes, lines, adjustments,
                                             ["d3", "d1", "d3", "d2"])
    assert merged == ["d3", "d1", "d2"]
    assert incremental.merge_stock_batches(spark, store, recipes, lines, adjustments, ["d1", "d2"]) == []
    got = sorted(incremental.read_snapshot(spark, store).collect())
    assert got == _expected(products, recipes, lines, adjustments)
    by_id = {r.product_id: r.quantity for r in got}
    # gin: 50 - round(3*5/22) - round(3*1/22) - 4 = 50 - 0.68 - 0.14 - 4
    assert by_id[1] == Decimal("45.18")
    assert by_id[2] is None            # a NULL pour count reaches rum
    assert by_id[3] is None            # NULL opening stays NULL
    assert by_id[4] == Decimal("10.00")
    assert incremental.merged_batches(spark, store) == {"d1", "d2", "d3"}


def test_restart_resumes_and_single_batch_is_refused_twice(spark, scratch):
    products, recipes, lines, adjustments = _inputs(spark)
    store = f"{scratch}/snap"
    incremental.open_snapshot(spark, store, products)
    assert incremental.merge_stock_batches(spark, store, recipes, lines, adjustments, ["d1"]) == ["d1"]
    # A stop after d1; the restart submits the whole list again.
    assert incremental.merge_stock_batches(spark, store, recipes, lines, adjustments,
                                           ["d1", "d2", "d3"]) == ["d2", "d3"]
    d2 = F.col("batch_id") == "d2"
    assert not incremental.merge_stock_batch(spark, store, "d2", recipes, lines.where(d2).drop("batch_id"),
                                             adjustments.where(d2).drop("batch_id"))
    assert sorted(incremental.read_snapshot(spark, store).collect()) == _expected(products, recipes, lines,
                                                                                  adjustments)


def test_stop_between_commits_keeps_the_committed_days(spark, scratch, monkeypatch):
    products, recipes, lines, adjustments = _inputs(spark)
    store = f"{scratch}/snap"
    incremental.open_snapshot(spark, store, products)
    move = incremental.move

    def stop_at_second(spark, source, target):
        if target.endswith("d2"):
            raise KeyboardInterrupt
        move(spark, source, target)

    monkeypatch.setattr(incremental, "move", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        incremental.merge_stock_batches(spark, store, recipes, lines, adjustments, ["d1", "d2", "d3"])
    assert incremental.merged_batches(spark, store) == {"d1"}
    monkeypatch.setattr(incremental, "move", move)
    assert incremental.merge_stock_batches(spark, store, recipes, lines, adjustments,
                                           ["d1", "d2", "no rows", "d3"]) == ["d2", "no rows", "d3"]
    assert sorted(incremental.read_snapshot(spark, store).collect()) == _expected(products, recipes, lines,
                                                                                  adjustments)


def test_line_replayed_in_a_later_batch_posts_once(spark, scratch):
    products, recipes, lines, adjustments = _inputs(spark)
    again = lines.where("sale_detail_id = 1").withColumn("batch_id", F.lit("d3"))
    store = f"{scratch}/snap"
    incremental.open_snapshot(spark, store, products)
    incremental.merge_stock_batches(spark, store, recipes, lines.union(again), adjustments, ["d1", "d2", "d3"])
    late = adjustments.withColumn("batch_id", F.lit("d4"))
    assert incremental.merge_stock_batches(spark, store, recipes, again.withColumn("batch_id", F.lit("d4")), late,
                                           ["d4"]) == ["d4"]
    assert sorted(incremental.read_snapshot(spark, store).collect()) == _expected(products, recipes, lines,
                                                                                  adjustments)


def test_rows_of_other_batches_are_left_out_as_files_are_read(spark, scratch, monkeypatch):
    _, recipes, lines, adjustments = _inputs(spark)
    # Made up: rows without a batch, and the same rows twice.
    lines = lines.union(lines.withColumn("batch_id", F.lit(None).cast("string"))).union(lines)
    plans, new_rows = [], incremental._new_rows
    for name, rows in (("lines", lines), ("adjustments", adjustments)):
        rows.write.parquet(f"{scratch}/{name}")

    def planned(*args):
        found = new_rows(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(incremental, "_new_rows", planned)
    assert incremental.merge_stock_batches(spark, f"{scratch}/snap", recipes, spark.read.parquet(f"{scratch}/lines"),
                                           spark.read.parquet(f"{scratch}/adjustments"), ["d3", "d1"]) == ["d3", "d1"]
    assert plans[0].count("In(batch_id, [d1,d3])") == 2
    posted = incremental._merged(spark, f"{scratch}/snap").where("kind <> 'change'").select("kind", "id").collect()
    assert sorted(map(tuple, posted)) == [("adjustment", 1), ("adjustment", 2), ("adjustment", 3), ("line", 1), ("line", 3)]
