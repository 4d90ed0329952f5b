"""Purchasing analytics: vendor spend, purchase price variance, order reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import month_of, wide


def _value() -> F.Column:
    return F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("unit_price")


def vendor_spend_monthly(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, lines and line value per vendor and order month.

    Lines are first summed per order, so the distinct-order count needs no second pass.
    """
    per_order = (order_lines.where(F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum(_value()).alias("v")))
    return (per_order.join(orders.select("order_id", "supplier_id", "order_date"), "order_id")
            .groupBy("supplier_id", month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").cast("long").alias("lines"),
                 wide(F.sum("v")).alias("spend")))


def purchase_price_variance(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: bottles bought, quantity-weighted purchase price, list price and the gap."""
    valid = order_lines.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
                              & F.col("unit_price").isNotNull() & (F.col("quantity") > 0))
    per = (valid.groupBy("product_id")
           .agg(F.sum("quantity").cast("long").alias("bottles"), F.sum(_value()).alias("_v")))
    avg = (F.col("_v").cast("double") / F.col("bottles"))
    return (per.join(products.select("product_id", F.col("unit_price").alias("list_price")), "product_id", "left")
            .select("product_id", "bottles", avg.alias("avg_price"), "list_price",
                    (avg - F.col("list_price").cast("double")).alias("variance")))


def order_reconciliation(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each purchase order's recorded total against the value of its lines, with a status."""
    per = (order_lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("line_count"), F.sum(_value()).alias("line_value")))
    j = orders.select("order_id", "total_amount").join(per, "order_id", "left")
    count = F.coalesce("line_count", F.lit(0)).cast("long")
    value = wide(F.coalesce("line_value", F.lit(0)))
    status = (F.when(count == 0, "no_lines").when(F.col("total_amount").isNull(), "null_total")
              .when(F.col("total_amount") == 0, "zero_total")
              .when(F.col("total_amount") == value, "match").otherwise("mismatch"))
    return j.select("order_id", "total_amount", count.alias("line_count"), value.alias("line_value"),
                    status.alias("status"))


VENDOR_SPEND_MONTHLY_SQL = """
SELECT o.supplier_id, strftime(o.order_date, '%Y-%m') AS month, COUNT(DISTINCT l.order_id) AS orders,
       COUNT(*) AS lines, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS spend
FROM purchase_lines l JOIN purchase_orders o ON l.order_id = o.order_id GROUP BY 1, 2
"""

PURCHASE_PRICE_VARIANCE_SQL = """
WITH per AS (SELECT product_id, SUM(quantity) AS bottles, SUM(quantity * unit_price) AS v FROM purchase_lines
             WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
             GROUP BY product_id)
SELECT per.product_id, CAST(bottles AS BIGINT) AS bottles, CAST(v AS DOUBLE) / bottles AS avg_price,
       p.unit_price AS list_price, CAST(v AS DOUBLE) / bottles - CAST(p.unit_price AS DOUBLE) AS variance
FROM per LEFT JOIN products p ON per.product_id = p.product_id
"""

ORDER_RECONCILIATION_SQL = """
WITH per AS (SELECT order_id, COUNT(*) AS n, SUM(quantity * unit_price) AS v FROM purchase_lines
             WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total_amount, COALESCE(per.n, 0) AS line_count,
       CAST(COALESCE(per.v, 0) AS DECIMAL(38,2)) AS line_value,
       CASE WHEN COALESCE(per.n, 0) = 0 THEN 'no_lines' WHEN o.total_amount IS NULL THEN 'null_total'
            WHEN o.total_amount = 0 THEN 'zero_total' WHEN o.total_amount = COALESCE(per.v, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM purchase_orders o LEFT JOIN per ON o.order_id = per.order_id
"""
