"""Deliveries: received stock, what is still on order, vendor lead times and stock value by delivery lot.

A receipt belongs to a purchase line, and through it to that line's product, order and vendor. Repeated
receipt rows are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import money, wide
from stockledger.operators.ledger import USAGE_AND_ADJUSTMENT_CTES

_VALUE = T.DecimalType(38, 4)


def received_per_product(order_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Bottles received and still on order, per product with purchase lines.

    ``received`` is NULL if a receipt's quantity is. A line that received more than it ordered has nothing
    on order; unknown quantities count as zero there. Receipts are summed per line before the join.
    """
    per_line = (receipts.select("receipt_id", "order_detail_id", "quantity").distinct()
                .where(F.col("order_detail_id").isNotNull()).groupBy("order_detail_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.count("quantity").alias("_known"), F.sum("quantity").alias("_got")))
    zero = F.lit(0)
    open_bottles = F.greatest(F.coalesce(F.col("quantity").cast("long"), zero) - F.coalesce("_got", zero), zero)
    total = F.coalesce(F.sum("_got"), zero)
    return (order_lines.where(F.col("product_id").isNotNull()).join(per_line, "order_detail_id", "left")
            .groupBy("product_id")
            .agg(F.when(F.coalesce(F.sum("_n"), zero) == F.coalesce(F.sum("_known"), zero), total).alias("received"),
                 F.sum(open_bottles).alias("on_order"), F.lit(True).alias("_ordered")))


def receive_goods(products: DataFrame, order_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Stock per product after adding all received bottles, with bottles received and still on order.

    Returns are negative receipts. A product without purchase lines has received nothing.
    """
    j = products.select("product_id", "quantity").join(received_per_product(order_lines, receipts), "product_id", "left")
    received = F.when(F.col("_ordered").isNull(), F.lit(0)).otherwise(F.col("received")).cast("long")
    return j.select("product_id", received.alias("received"), money(F.col("quantity") + received).alias("quantity"),
                    F.coalesce("on_order", F.lit(0)).cast("long").alias("on_order"))


def vendor_lead_time(orders: DataFrame, order_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Days from order to delivery per vendor; every partial delivery counts, returns don't.

    Receipts are summed up per order first, so distinct orders need no second pass.
    """
    delivered = (receipts.where((F.col("quantity") > 0) & F.col("received_date").isNotNull())
                 .select("receipt_id", "order_detail_id", "received_date").distinct())
    day = F.unix_date("received_date")
    per_order = (delivered.join(order_lines.select("order_detail_id", "order_id"), "order_detail_id")
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.min(day).alias("first"),
                                          F.max(day).alias("last"), F.sum(day.cast("long")).alias("days")))
    ordered = F.unix_date("order_date")
    return (per_order.join(orders.where(F.col("order_date").isNotNull()), "order_id")
            .groupBy("supplier_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("receipts"),
                 F.min(F.col("first") - ordered).alias("min_days"),
                 (F.sum(F.col("days") - F.col("n") * ordered) / F.sum("n")).alias("avg_days"),
                 F.max(F.col("last") - ordered).alias("max_days")))


def fifo_stock_valuation(products: DataFrame, on_hand: DataFrame, order_lines: DataFrame,
                         receipts: DataFrame) -> DataFrame:
    """Value the stock on hand at what was paid for it, newest deliveries first.

    ``on_hand`` has ``product_id`` and ``on_hand``. Bottles that no delivery covers cost the product's list
    price. Lots are summed per product and day, and running sums go over days. Only the day on which the
    cover runs out is taken apart into receipts, so a product's deliveries never meet in one task.
    """
    lots = (receipts.where((F.col("quantity") > 0) & F.col("received_date").isNotNull()).distinct()
            .join(order_lines.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
                  .select("order_detail_id", "product_id", "unit_price"), "order_detail_id")
            .select("product_id", "received_date", "receipt_id", wide("quantity").alias("bottles"),
                    (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(_VALUE).alias("value"),
                    "unit_price"))
    days = lots.groupBy("product_id", "received_date").agg(F.sum("bottles").cast("decimal(38,2)").alias("bottles"),
                                                           F.sum("value").cast(_VALUE).alias("value"))
    newer_days = (Window.partitionBy("product_id").orderBy(F.desc("received_date"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    wanted = wide(F.col("on_hand") - F.coalesce(F.sum("bottles").over(newer_days), F.lit(0)))
    reached = (days.join(on_hand.where("on_hand > 0"), "product_id").withColumn("wanted", wanted).where("wanted > 0"))
    whole = reached.where("bottles <= wanted").select("product_id", "bottles", "value")

    newer_lots = (Window.partitionBy("product_id").orderBy(F.desc("receipt_id"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    last_day = reached.where("bottles > wanted").select("product_id", "received_date", "wanted")
    left = F.col("wanted") - F.coalesce(F.sum("bottles").over(newer_lots), F.lit(0))
    part = (lots.join(last_day, ["product_id", "received_date"])
            .withColumn("taken", F.greatest(F.least(wide(left), F.col("bottles")), wide(F.lit(0))))
            .select("product_id", F.col("taken").alias("bottles"),
                    (F.col("taken").cast("decimal(20,2)") * F.col("unit_price")).cast(_VALUE).alias("value")))
    covered = (whole.unionByName(part).groupBy("product_id")
               .agg(wide(F.sum("bottles")).alias("covered"), F.sum("value").cast(_VALUE).alias("paid")))

    j = (products.select("product_id", "unit_price").join(on_hand, "product_id").join(covered, "product_id", "left"))
    known, stocked = F.col("on_hand").isNotNull(), F.col("on_hand") > 0
    lot_bottles = F.coalesce("covered", wide(F.lit(0)))
    uncovered = (F.col("on_hand") - lot_bottles).cast("decimal(20,2)")
    listed = F.when(uncovered > 0, uncovered * F.col("unit_price")).otherwise(F.lit(0)).cast(_VALUE)
    value = F.when(stocked, F.coalesce("paid", F.lit(0).cast(_VALUE)) + listed).otherwise(F.lit(0))
    return j.select("product_id", wide("on_hand").alias("on_hand"), F.when(known, lot_bottles).alias("lot_bottles"),
                    F.when(known, value).cast(_VALUE).alias("stock_value"))


_RECEIVED_CTES = """
receipts AS (SELECT DISTINCT * FROM goods_receipts),
per_line AS (
  SELECT order_detail_id, COUNT(*) AS n, COUNT(quantity) AS known, SUM(quantity) AS got
  FROM receipts GROUP BY order_detail_id
), received AS (
  SELECT l.product_id,
         CASE WHEN COALESCE(SUM(n), 0) = COALESCE(SUM(known), 0) THEN COALESCE(SUM(got), 0) END AS received,
         SUM(GREATEST(COALESCE(l.quantity, 0) - COALESCE(got, 0), 0)) AS on_order
  FROM purchase_lines l LEFT JOIN per_line r ON l.order_detail_id = r.order_detail_id GROUP BY l.product_id
), goods AS (
  SELECT p.product_id, CASE WHEN r.product_id IS NULL THEN 0 ELSE r.received END AS received,
         COALESCE(r.on_order, 0) AS on_order
  FROM products p LEFT JOIN received r ON p.product_id = r.product_id
)"""

RECEIVE_GOODS_SQL = "WITH" + _RECEIVED_CTES + """
SELECT g.product_id, CAST(received AS BIGINT) AS received,
       CAST(p.quantity + received AS DECIMAL(10,2)) AS quantity, CAST(on_order AS BIGINT) AS on_order
FROM goods g JOIN products p ON g.product_id = p.product_id
"""

VENDOR_LEAD_TIME_SQL = """
SELECT o.supplier_id, COUNT(DISTINCT o.order_id) AS orders, COUNT(*) AS receipts,
       CAST(MIN(received_date - order_date) AS INTEGER) AS min_days,
       AVG(received_date - order_date) AS avg_days, CAST(MAX(received_date - order_date) AS INTEGER) AS max_days
FROM (SELECT DISTINCT * FROM goods_receipts) r
JOIN purchase_lines l ON r.order_detail_id = l.order_detail_id
JOIN purchase_orders o ON l.order_id = o.order_id
WHERE r.quantity > 0 AND received_date IS NOT NULL AND order_date IS NOT NULL
GROUP BY o.supplier_id
"""

FIFO_STOCK_VALUATION_SQL = "WITH" + USAGE_AND_ADJUSTMENT_CTES + "," + _RECEIVED_CTES + """,
stock AS (
  SELECT p.product_id, p.unit_price AS list_price,
         p.quantity - CASE WHEN u.product_id IS NULL THEN 0 ELSE u.used END
         + CASE WHEN a.product_id IS NULL THEN 0 ELSE a.adjusted END + g.received AS on_hand
  FROM products p JOIN goods g ON p.product_id = g.product_id
  LEFT JOIN usage u ON p.product_id = u.product_id LEFT JOIN adj a ON p.product_id = a.product_id
), lots AS (
  SELECT l.product_id, l.unit_price, r.quantity, s.on_hand - COALESCE(SUM(r.quantity) OVER (
           PARTITION BY l.product_id ORDER BY received_date DESC, receipt_id DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wanted
  FROM receipts r JOIN purchase_lines l ON r.order_detail_id = l.order_detail_id
  JOIN stock s ON l.product_id = s.product_id
  WHERE received_date IS NOT NULL AND r.quantity > 0 AND l.unit_price IS NOT NULL
), taken AS (
  SELECT product_id, SUM(LEAST(quantity, wanted)) AS bottles, SUM(LEAST(quantity, wanted) * unit_price) AS paid
  FROM lots WHERE wanted > 0 GROUP BY product_id
)
SELECT s.product_id, CAST(on_hand AS DECIMAL(38,2)) AS on_hand,
       CAST(CASE WHEN on_hand IS NOT NULL THEN COALESCE(bottles, 0) END AS DECIMAL(38,2)) AS lot_bottles,
       CAST(CASE WHEN on_hand <= 0 THEN 0
                 WHEN on_hand = bottles THEN paid
                 ELSE COALESCE(paid, 0) + (on_hand - COALESCE(bottles, 0)) * list_price END AS DECIMAL(38,4)) AS stock_value
FROM stock s LEFT JOIN taken t ON s.product_id = t.product_id
"""
