"""Ledger jobs: usage expansion, closing stock and closing purchase order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import ledger as ops
from stockledger.plans.base import output_dir, save, table, tables


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles used per sold line and recipe line."""
    t = tables(spark, data_dir, "bill_lines", "recipes")
    return ops.ingredient_usage(t["bill_lines"], t["recipes"])


def _stock_tables(spark, data_dir):
    return tables(spark, data_dir, "products", "recipes", "bill_lines", "stock_adjustments")


def close_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post all sales usage and adjustments to opening stock; write the new products snapshot."""
    t = _stock_tables(spark, data_dir)
    closing = ops.close_stock(t["products"], t["recipes"], t["bill_lines"], t["stock_adjustments"])
    snapshot = (t["products"].drop("quantity")
                .join(closing.select("product_id", F.col("quantity").alias("_q")), "product_id")
                .withColumnRenamed("_q", "quantity")
                .select(*t["products"].columns))
    written = save(snapshot, f"{output_dir(spark, 'close_stock', out_dir, data_dir)}/products")
    return written.select("product_id", "name", "quantity")


def close_stock_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock where every sold ingredient is deducted from every product."""
    t = _stock_tables(spark, data_dir)
    return ops.close_stock_as_written(t["products"], t["recipes"], t["bill_lines"], t["stock_adjustments"])


def close_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post all purchase lines to their orders' stored totals; write the new orders snapshot."""
    t = tables(spark, data_dir, "purchase_orders", "purchase_lines")
    closed = ops.close_order_totals(t["purchase_orders"], t["purchase_lines"])
    return save(closed, f"{output_dir(spark, 'close_order_totals', out_dir, data_dir)}/purchase_orders")


def close_order_totals_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals where each line adds quantity + unit_price."""
    t = tables(spark, data_dir, "purchase_orders", "purchase_lines")
    return ops.close_order_totals(t["purchase_orders"], t["purchase_lines"], as_written=True)
