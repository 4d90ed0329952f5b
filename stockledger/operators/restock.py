"""Replenishment: pick products below the reorder level, source them, and raise restock orders.

The original procedure walks a cursor and inserts one order at a time; here one run is a set
of lazy plans over a single input state: the candidate list, the vendor choice, numbered
headers and lines, and the new stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import money
from stockledger.operators.ids import assign_ids
from stockledger.sources.schemas import REORDER_LEVEL, REORDER_QUANTITY


def reorder_candidates(products: DataFrame, level: int = REORDER_LEVEL) -> DataFrame:
    """Products whose stock is strictly below ``level``; exactly the level and NULL do not qualify."""
    return products.where(F.col("quantity") < F.lit(level)).select("product_id", "name", "quantity")


def vendor_choice(links: DataFrame) -> DataFrame:
    """Per product: the lowest linked vendor id and the number of distinct linked vendors."""
    return (links.where(F.col("supplier_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.min("supplier_id").alias("supplier_id"),
                 F.countDistinct("supplier_id").alias("vendor_count")))


def reorder_sourcing(products: DataFrame, links: DataFrame, level: int = REORDER_LEVEL) -> DataFrame:
    """Each reorder candidate with its list price and chosen vendor (NULL when none is linked)."""
    cands = products.where(F.col("quantity") < F.lit(level)).select("product_id", "unit_price")
    return (cands.join(vendor_choice(links), "product_id", "left")
            .select("product_id", "supplier_id", "unit_price",
                    F.coalesce("vendor_count", F.lit(0)).cast("long").alias("vendor_count")))


def _max_id(df: DataFrame, col: str) -> Column:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def restock_plan(stock: DataFrame, links: DataFrame, orders: DataFrame, order_lines: DataFrame,
                 as_of: dt.date, level: int = REORDER_LEVEL,
                 quantity: int = REORDER_QUANTITY) -> DataFrame:
    """One row per candidate with its new order and line ids, vendor, value and new stock.

    Candidates are ranked by ``product_id`` from 1; order ids continue above the highest
    existing order id and line ids above the highest existing line id. The order is worth
    ``quantity * unit_price`` once: posting its line does not add to it again.
    """
    cands = stock.where(F.col("quantity") < F.lit(level)).select("product_id", "quantity", "unit_price")
    ranked = assign_ids(cands, ["product_id"], "rank")
    return (ranked.join(vendor_choice(links).select("product_id", "supplier_id"), "product_id", "left")
            .select("product_id",
                    (_max_id(orders, "order_id") + F.col("rank")).alias("order_id"),
                    (_max_id(order_lines, "order_detail_id") + F.col("rank")).alias("order_detail_id"),
                    "supplier_id",
                    F.lit(as_of).cast("date").alias("order_date"),
                    "unit_price",
                    F.lit(quantity).cast("int").alias("line_quantity"),
                    money(F.lit(quantity) * F.col("unit_price")).alias("order_total"),
                    money(F.col("quantity") + F.lit(quantity)).alias("new_quantity")))


def restock_orders(plan: DataFrame) -> DataFrame:
    """Purchase order headers of a restock plan, carrying product and price."""
    return plan.select("order_id", "supplier_id", "order_date",
                       F.col("order_total").alias("total_amount"), "product_id", "unit_price")


def restock_order_lines(plan: DataFrame) -> DataFrame:
    """Purchase lines of a restock plan, each holding its header's generated id."""
    return plan.select("order_detail_id", "order_id", "product_id",
                       F.col("line_quantity").alias("quantity"), "unit_price")


def replenish_stock(products: DataFrame, level: int = REORDER_LEVEL,
                    quantity: int = REORDER_QUANTITY) -> DataFrame:
    """Add ``quantity`` once to every product below ``level``; others and NULL unchanged."""
    q = F.col("quantity")
    return products.withColumn("quantity", F.when(q < F.lit(level), money(q + F.lit(quantity))).otherwise(q))


def restock_until_covered(products: DataFrame, level: int = REORDER_LEVEL,
                          quantity: int = REORDER_QUANTITY) -> DataFrame:
    """Runs needed per product until it is no longer below ``level``: the least k >= 1 with
    stock + k * quantity >= level, computed exactly in cents."""
    short_cents = ((F.lit(level) - F.col("quantity")) * 100).cast("long")
    step = quantity * 100
    runs = F.greatest(F.lit(1), F.floor((short_cents + F.lit(step - 1)) / F.lit(step)).cast("int"))
    return (products.where(F.col("quantity") < F.lit(level))
            .select("product_id", runs.alias("runs"), "quantity")
            .select("product_id", "runs",
                    money(F.col("quantity") + F.col("runs") * F.lit(quantity)).alias("final_quantity")))


def products_without_vendor(products: DataFrame, links: DataFrame, level: int = REORDER_LEVEL) -> DataFrame:
    """Products that no vendor link can source, flagged when currently below ``level``."""
    sourced = links.where(F.col("supplier_id").isNotNull()).select("product_id")
    return (products.join(sourced, "product_id", "left_anti")
            .select("product_id", "name",
                    F.coalesce(F.col("quantity") < F.lit(level), F.lit(False)).alias("below_level")))


def best_offers(prices: DataFrame) -> DataFrame:
    """Each product's offer: of a preferred vendor if there is one, then the lowest price, then vendor id."""
    not_preferred = ~F.coalesce("preferred", F.lit(False))
    offer = F.struct(not_preferred.alias("other"), "list_price", "supplier_id")
    return (prices.where(F.col("list_price").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.min(offer).alias("o"))
            .select("product_id", F.col("o.supplier_id").alias("supplier_id"), F.col("o.list_price").alias("unit_price")))


def vendor_restock_orders(products: DataFrame, prices: DataFrame, orders: DataFrame, order_lines: DataFrame,
                          level: int = REORDER_LEVEL, quantity: int = REORDER_QUANTITY) -> DataFrame:
    """One purchase order per vendor for all products below ``level`` that it has the chosen offer for.

    Order ids go by vendor and line ids by vendor and product, both above the highest existing id. A product
    without an offer has only its id.
    """
    wanted = products.where(F.col("quantity") < F.lit(level)).select("product_id")
    sourced = assign_ids(wanted.join(best_offers(prices), "product_id"), ["supplier_id", "product_id"], "line")
    totals = sourced.groupBy("supplier_id").agg(money(F.sum(F.lit(quantity) * F.col("unit_price"))).alias("order_total"))
    heads = assign_ids(totals, ["supplier_id"], "head")
    plan = (sourced.join(heads, "supplier_id")
            .select("product_id", "supplier_id", (_max_id(orders, "order_id") + F.col("head")).alias("order_id"),
                    (_max_id(order_lines, "order_detail_id") + F.col("line")).alias("order_detail_id"),
                    "unit_price", "order_total"))
    return wanted.join(plan, "product_id", "left")


REORDER_CANDIDATES_SQL = "SELECT product_id, name, quantity FROM products WHERE quantity < 36"

REORDER_SOURCING_SQL = """
SELECT p.product_id, v.supplier_id, p.unit_price, COALESCE(v.vendor_count, 0) AS vendor_count
FROM products p LEFT JOIN (
  SELECT product_id, MIN(supplier_id) AS supplier_id, COUNT(DISTINCT supplier_id) AS vendor_count
  FROM supplier_products WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id
) v ON p.product_id = v.product_id
WHERE p.quantity < 36
"""

_PLAN_SQL = """
WITH c AS (
  SELECT product_id, quantity, unit_price, row_number() OVER (ORDER BY product_id) AS rnk
  FROM products WHERE quantity < 36
), v AS (
  SELECT product_id, MIN(supplier_id) AS supplier_id FROM supplier_products
  WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id
), plan AS (
  SELECT c.product_id,
         (SELECT COALESCE(MAX(order_id), 0) FROM purchase_orders) + c.rnk AS order_id,
         (SELECT COALESCE(MAX(order_detail_id), 0) FROM purchase_lines) + c.rnk AS order_detail_id,
         v.supplier_id, DATE '2025-01-01' AS order_date, c.unit_price,
         72 AS line_quantity, CAST(72 * c.unit_price AS DECIMAL(10,2)) AS order_total,
         CAST(c.quantity + 72 AS DECIMAL(10,2)) AS new_quantity
  FROM c LEFT JOIN v ON c.product_id = v.product_id
)
"""

RESTOCK_INVENTORY_SQL = _PLAN_SQL + "SELECT * FROM plan"
RESTOCK_ORDERS_SQL = _PLAN_SQL + """
SELECT order_id, supplier_id, order_date, order_total AS total_amount, product_id, unit_price FROM plan"""
RESTOCK_ORDER_LINES_SQL = _PLAN_SQL + """
SELECT order_detail_id, order_id, product_id, line_quantity AS quantity, unit_price FROM plan"""

REPLENISH_STOCK_SQL = """
SELECT product_id, CASE WHEN quantity < 36 THEN CAST(quantity + 72 AS DECIMAL(10,2)) ELSE quantity END AS quantity
FROM products
"""

RESTOCK_UNTIL_COVERED_SQL = """
SELECT product_id, runs, CAST(quantity + 72 * runs AS DECIMAL(10,2)) AS final_quantity FROM (
  SELECT product_id, quantity,
         CAST(GREATEST(1, CEIL(CAST((36 - quantity) * 100 AS BIGINT) / 7200.0)) AS INTEGER) AS runs
  FROM products WHERE quantity < 36)
"""

PRODUCTS_WITHOUT_VENDOR_SQL = """
SELECT product_id, name, COALESCE(quantity < 36, FALSE) AS below_level FROM products p
WHERE NOT EXISTS (SELECT 1 FROM supplier_products s WHERE s.product_id = p.product_id AND s.supplier_id IS NOT NULL)
"""

VENDOR_RESTOCK_ORDERS_SQL = """
WITH offers AS (
  SELECT product_id, supplier_id, list_price, row_number() OVER (
           PARTITION BY product_id ORDER BY COALESCE(preferred, FALSE) DESC, list_price, supplier_id) AS place
  FROM vendor_prices WHERE list_price IS NOT NULL
), sourced AS (
  SELECT p.product_id, supplier_id, list_price, dense_rank() OVER (ORDER BY supplier_id) AS head,
         row_number() OVER (ORDER BY supplier_id, p.product_id) AS line,
         SUM(72 * list_price) OVER (PARTITION BY supplier_id) AS total
  FROM products p JOIN offers o ON p.product_id = o.product_id AND place = 1 WHERE p.quantity < 36
)
SELECT p.product_id, s.supplier_id, (SELECT COALESCE(MAX(order_id), 0) FROM purchase_orders) + head AS order_id,
       (SELECT COALESCE(MAX(order_detail_id), 0) FROM purchase_lines) + line AS order_detail_id,
       list_price AS unit_price, CAST(total AS DECIMAL(10,2)) AS order_total
FROM products p LEFT JOIN sourced s ON p.product_id = s.product_id WHERE p.quantity < 36
"""
