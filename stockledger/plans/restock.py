"""Replenishment jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import ledger, restock as ops
from stockledger.operators.ledger import USAGE_AND_ADJUSTMENT_CTES
from stockledger.plans.base import output_dir, save, table, tables
from stockledger.sources.schemas import REORDER_LEVEL, REORDER_QUANTITY, SCHEMAS

RESTOCK_DATE = dt.date(2025, 1, 1)


def reorder_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products strictly below the reorder level."""
    return ops.reorder_candidates(table(spark, data_dir, "products"))


def reorder_sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price and vendor of each reorder candidate."""
    t = tables(spark, data_dir, "products", "supplier_products")
    return ops.reorder_sourcing(t["products"], t["supplier_products"])


def _plan(spark, data_dir, stock=None):
    t = tables(spark, data_dir, "products", "supplier_products", "purchase_orders", "purchase_lines")
    stock = t["products"] if stock is None else stock
    return t, ops.restock_plan(stock, t["supplier_products"], t["purchase_orders"], t["purchase_lines"],
                               RESTOCK_DATE)


def _append(existing, new, path):
    """Write a purchase table with new rows at ``path``."""
    save(existing.unionByName(new.select(*existing.columns)), path)


def restock_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append one new header per reorder candidate to the purchase orders; returns the headers.

    The orders with the new ones are written to ``<out_dir>/purchase_orders``.
    """
    out = output_dir(spark, "restock_orders", out_dir, data_dir)
    t, plan = _plan(spark, data_dir)
    headers = save(ops.restock_orders(plan), f"{out}/headers")
    _append(t["purchase_orders"], headers, f"{out}/purchase_orders")
    return headers


def restock_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append one new line per restock order to the purchase lines; returns the new lines.

    The lines with the new ones are written to ``<out_dir>/purchase_lines``. An order's value is in its
    header already, so these lines aren't posted to it.
    """
    out = output_dir(spark, "restock_order_lines", out_dir, data_dir)
    t, plan = _plan(spark, data_dir)
    lines = save(ops.restock_order_lines(plan), f"{out}/lines")
    _append(t["purchase_lines"], lines, f"{out}/purchase_lines")
    return lines


def vendor_restock_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order every product below 36 from its best offer, with one purchase order per vendor.

    The purchase tables are written with the new orders and lines; an order's value is in its header.
    """
    out = output_dir(spark, "vendor_restock_orders", out_dir, data_dir)
    t = tables(spark, data_dir, "products", "vendor_prices", "purchase_orders", "purchase_lines")
    plan = save(ops.vendor_restock_orders(t["products"], t["vendor_prices"], t["purchase_orders"], t["purchase_lines"]),
                f"{out}/plan")
    sourced = plan.where(F.col("order_id").isNotNull())
    headers = sourced.select("order_id", "supplier_id", F.lit(RESTOCK_DATE).alias("order_date"),
                             F.col("order_total").alias("total_amount")).distinct()
    _append(t["purchase_orders"], headers, f"{out}/purchase_orders")
    _append(t["purchase_lines"], sourced.withColumn("quantity", F.lit(REORDER_QUANTITY)), f"{out}/purchase_lines")
    return plan.select("product_id", "supplier_id", "order_id", "order_detail_id", "unit_price", "order_total")


def replenish_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock after adding 72 bottles once to every product below 36."""
    return ops.replenish_stock(table(spark, data_dir, "products")).select("product_id", "quantity")


def restock_until_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs each product below the level needs until covered."""
    return ops.restock_until_covered(table(spark, data_dir, "products"))


def products_without_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products no vendor link can source."""
    t = tables(spark, data_dir, "products", "supplier_products")
    return ops.products_without_vendor(t["products"], t["supplier_products"])


def _write_restock(spark, t, plan, stock, out):
    plan = save(plan, f"{out}/restock_plan")
    headers = ops.restock_orders(plan).select(*SCHEMAS["purchase_orders"].fieldNames())
    lines = ops.restock_order_lines(plan).select(*SCHEMAS["purchase_lines"].fieldNames())
    save(t["purchase_orders"].unionByName(headers), f"{out}/purchase_orders")
    save(t["purchase_lines"].unionByName(lines), f"{out}/purchase_lines")
    new_stock = (stock.join(plan.select("product_id", "new_quantity"), "product_id", "left")
                 .withColumn("quantity", F.coalesce("new_quantity", "quantity"))
                 .select(*SCHEMAS["products"].fieldNames()))
    save(new_stock, f"{out}/products")
    return plan


def restock_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create an order and a line for each product below 36 and add 72 bottles to its stock.

    Appends the headers and lines to the purchase tables and writes the new products table,
    each to a new folder. The order value is counted once.
    """
    out = output_dir(spark, "restock_inventory", out_dir, data_dir)
    t, plan = _plan(spark, data_dir)
    return _write_restock(spark, t, plan, t["products"], out)


def nightly_close(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post the day's sales and adjustments to stock, then restock products below 36.

    Ids are ranked by product id above the existing maxima, so a rerun on the same input
    gives the same ids. Every state is written to a new folder.
    """
    out = output_dir(spark, "nightly_close", out_dir, data_dir)
    t = tables(spark, data_dir, "products", "recipes", "bill_lines", "stock_adjustments",
               "supplier_products", "purchase_orders", "purchase_lines")
    closing = ledger.close_stock(t["products"], t["recipes"], t["bill_lines"], t["stock_adjustments"])
    closed = save(t["products"].drop("quantity").join(closing.select("product_id", "quantity"), "product_id")
                  .select(*SCHEMAS["products"].fieldNames()), f"{out}/closing_products")
    plan = ops.restock_plan(closed, t["supplier_products"], t["purchase_orders"], t["purchase_lines"],
                            RESTOCK_DATE)
    plan = _write_restock(spark, t, plan, closed, out)
    return (closed.select("product_id", F.col("quantity").alias("closing_quantity"))
            .join(plan.select("product_id", "order_id", "supplier_id", "new_quantity"), "product_id", "left")
            .select("product_id", "closing_quantity",
                    F.coalesce(F.col("closing_quantity") < F.lit(REORDER_LEVEL), F.lit(False)).alias("restocked"),
                    "order_id", "supplier_id",
                    F.coalesce("new_quantity", "closing_quantity").alias("final_quantity")))


NIGHTLY_CLOSE_SQL = "WITH" + USAGE_AND_ADJUSTMENT_CTES + """,
closing AS (
  SELECT p.product_id,
         CAST(p.quantity - CASE WHEN u.product_id IS NULL THEN 0 ELSE u.used END
                         + CASE WHEN a.product_id IS NULL THEN 0 ELSE a.adjusted END AS DECIMAL(10,2)) AS q
  FROM products p LEFT JOIN usage u ON p.product_id = u.product_id LEFT JOIN adj a ON p.product_id = a.product_id
), c AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS rnk FROM closing WHERE q < 36),
v AS (SELECT product_id, MIN(supplier_id) AS supplier_id FROM supplier_products
      WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id)
SELECT cl.product_id, cl.q AS closing_quantity, COALESCE(cl.q < 36, FALSE) AS restocked,
       (SELECT COALESCE(MAX(order_id), 0) FROM purchase_orders) + c.rnk AS order_id,
       CASE WHEN c.product_id IS NOT NULL THEN v.supplier_id END AS supplier_id,
       CASE WHEN c.product_id IS NOT NULL THEN CAST(cl.q + 72 AS DECIMAL(10,2)) ELSE cl.q END AS final_quantity
FROM closing cl LEFT JOIN c ON cl.product_id = c.product_id LEFT JOIN v ON c.product_id = v.product_id
"""
