"""Deliveries posted in batches, stock value by lot, and hourly sales over restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockledger.operators import deliveries
from stockledger.plans import deliveries as jobs, streams
from stockledger.plans.analytics import hourly_sales_profile
from tests.rows import day, make


def _lines(spark):
    return make(spark, "purchase_lines", [
        {"order_detail_id": 1, "order_id": 1, "product_id": 1, "quantity": 12, "unit_price": 10},
        {"order_detail_id": 2, "order_id": 1, "product_id": 1, "quantity": 12, "unit_price": 20}])


def test_newest_lots_are_taken_first_and_the_last_one_in_part(spark):
    receipts = make(spark, "goods_receipts", [
        {"receipt_id": 1, "order_detail_id": 1, "received_date": day("2024-01-01"), "quantity": 5},
        {"receipt_id": 2, "order_detail_id": 2, "received_date": day("2024-01-01"), "quantity": 5},
        {"receipt_id": 3, "order_detail_id": 1, "received_date": day("2024-02-01"), "quantity": 4},
        {"receipt_id": 3, "order_detail_id": 1, "received_date": day("2024-02-01"), "quantity": 4}])
    products = make(spark, "products", [{"product_id": 1, "unit_price": 3}])

    def value(on_hand):
        stock = spark.createDataFrame([(1, Decimal(on_hand) if on_hand else None)], "product_id long, on_hand decimal(38,2)")
        return deliveries.fifo_stock_valuation(products, stock, _lines(spark), receipts).first()[2:]

    assert value("10.50") == (Decimal("10.50"), Decimal(4 * 10 + 5 * 20 + 15))
    assert value("16") == (Decimal(14), Decimal(4 * 10 + 5 * 20 + 5 * 10 + 2 * 3))
    assert value("-1") == (0, 0)
    assert value(None) == (None, None)


def test_receipts_post_once_over_batches(spark, scratch):
    first = make(spark, "goods_receipts", [{"receipt_id": 1, "order_detail_id": 1, "quantity": 5}])
    second = make(spark, "goods_receipts", [{"receipt_id": 2, "order_detail_id": 1, "quantity": 3}])
    jobs.post_receipts(spark, f"{scratch}/posted", first)
    jobs.post_receipts(spark, f"{scratch}/posted", first.union(second).union(second))
    posted = jobs.post_receipts(spark, f"{scratch}/posted", second)
    assert sorted(r.receipt_id for r in posted.collect()) == [1, 2]


def test_hourly_sales_stream_goes_on_after_a_restart(spark, scratch):
    bills = make(spark, "bills", [{"sale_id": i, "sale_date": day("2024-03-01"), "total_amount": i} for i in range(1, 7)])
    times = spark.createDataFrame([(i, dt.datetime(2024, 3, 1, 20 + i % 3, 30)) for i in range(2, 9)],
                                  "sale_id long, sold_at timestamp")
    for half in (F.col("sale_id") < 4, F.col("sale_id") > 2):  # bill 3 comes twice
        bills.where(half).repartition(2).write.mode("append").parquet(f"{scratch}/bills.parquet")
        times.where(~half).repartition(2).write.mode("append").parquet(f"{scratch}/bill_times.parquet")
        state = streams.stream_hourly_sales(spark, scratch, f"{scratch}/out", max_files_per_trigger=1)
    by_hour = state.select(F.hour("sold_hour").alias("hour"), "bills", "total_sales")
    assert sorted(by_hour.collect()) == sorted(hourly_sales_profile(spark, scratch).collect())
