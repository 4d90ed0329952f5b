"""Delivery jobs: receiving goods into stock, vendor lead times, stock value by delivery lot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import wide
from stockledger.operators import availability, deliveries as ops, ledger
from stockledger.plans.base import output_dir, save, tables
from stockledger.plans.incremental import exists
from stockledger.sources.schemas import SCHEMAS


def post_receipts(spark: SparkSession, store: str, receipts: DataFrame) -> DataFrame:
    """Add the receipts that ``store`` doesn't hold yet; returns all receipts posted so far.

    Each receipt stands alone, so a run that stopped half-way is completed by posting the same receipts again.
    """
    fresh = receipts.distinct()
    if exists(spark, store):
        posted = spark.read.schema(SCHEMAS["goods_receipts"]).parquet(store)
        fresh = fresh.join(posted.select("receipt_id"), "receipt_id", "left_anti").select(*posted.columns)
    fresh.write.mode("append").parquet(store)
    return spark.read.schema(SCHEMAS["goods_receipts"]).parquet(store)


def receive_goods(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post received goods to stock and show the bottles still on order.

    With the same ``out_dir``, later batches of receipts add to those posted before, and a receipt that comes
    again changes nothing. The products are written with the new stock.
    """
    out = output_dir(spark, "receive_goods", out_dir, data_dir)
    t = tables(spark, data_dir, "products", "purchase_lines", "goods_receipts")
    posted = post_receipts(spark, f"{out}/posted_receipts", t["goods_receipts"])
    received = save(ops.receive_goods(t["products"], t["purchase_lines"], posted), f"{out}/received")
    save(t["products"].drop("quantity").join(received.select("product_id", "quantity"), "product_id")
         .select(*t["products"].columns), f"{out}/products")
    return received


def vendor_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from purchase order to delivery per vendor."""
    t = tables(spark, data_dir, "purchase_orders", "purchase_lines", "goods_receipts")
    return ops.vendor_lead_time(t["purchase_orders"], t["purchase_lines"], t["goods_receipts"])


def fifo_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of the closing stock with all deliveries, at the prices of the newest deliveries."""
    t = tables(spark, data_dir, "products", "recipes", "bill_lines", "stock_adjustments", "purchase_lines",
               "goods_receipts")
    closing = ledger.close_stock(t["products"], t["recipes"], t["bill_lines"], t["stock_adjustments"])
    received = ops.receive_goods(t["products"], t["purchase_lines"], t["goods_receipts"])
    on_hand = (closing.join(received.select("product_id", "received"), "product_id")
               .select("product_id", wide(F.col("quantity") + F.col("received")).alias("on_hand")))
    return ops.fifo_stock_valuation(t["products"], on_hand, t["purchase_lines"], t["goods_receipts"])


def drink_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each drink the stock on hand can still pour, and which product runs out first."""
    t = tables(spark, data_dir, "drinks", "products", "recipes", "bill_lines", "stock_adjustments", "purchase_lines",
               "goods_receipts")
    on_hand = availability.stock_on_hand(t["products"], t["recipes"], t["bill_lines"], t["stock_adjustments"],
                                         t["purchase_lines"], t["goods_receipts"])
    return availability.drink_availability(t["drinks"], t["recipes"], on_hand)
