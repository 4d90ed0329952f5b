"""All movements of stock, whatever caused them, per day and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions import pour_bottles, strict_sum, wide
from stockledger.operators.common import bill_days, distinct_lines


def stock_movements(products: DataFrame, recipes: DataFrame, bills: DataFrame, lines: DataFrame, adjustments: DataFrame,
                    purchase_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """``day, product_id, kind, bottles``: what was sold (negative), adjusted and received.

    A line counts on its bill's day, and movements without a day share the null one. Bottles are null if any of a day's
    movements of that kind is unknown. Movements of unknown products are left out, and repeated rows count once.
    """
    sold = (distinct_lines(lines, ["sale_id", "drink_id", "quantity"]).where("drink_id IS NOT NULL")
            .join(bill_days(bills), "sale_id", "left")
            .groupBy(F.col("sale_date").alias("day"), "drink_id", "quantity").agg(F.count(F.lit(1)).alias("lines")))
    recipe = recipes.select("drink_id", F.col("ingredient_id").alias("product_id"), F.col("quantity").alias("pours"))
    used = -wide(pour_bottles("pours", "quantity")) * F.col("lines")
    adjusted = adjustments.select("adjustment_id", "adjustment_date", "product_id", "quantity_change").distinct()
    bought = purchase_lines.select("order_detail_id", "product_id")
    received = receipts.select("receipt_id", "order_detail_id", "received_date", "quantity").distinct().join(bought, "order_detail_id")
    parts = (("sold", sold.join(recipe, "drink_id"), "day", used),
             ("adjusted", adjusted, "adjustment_date", F.col("quantity_change")),
             ("received", received, "received_date", F.col("quantity")))
    moves = None
    for kind, rows, day, bottles in parts:
        part = rows.select(F.col(day).alias("day"), "product_id", F.lit(kind).alias("kind"), wide(bottles).alias("bottles"))
        moves = part if moves is None else moves.union(part)
    return (moves.groupBy("day", "product_id", "kind").agg(wide(strict_sum("bottles")).alias("bottles"))
            .join(products.select("product_id"), "product_id", "left_semi").select("day", "product_id", "kind", "bottles"))


STOCK_MOVEMENTS_SQL = """
WITH days AS (SELECT sale_id, min(sale_date) AS day FROM bills GROUP BY 1),
moves AS (
  SELECT day, ingredient_id AS product_id, 'sold' AS kind,
         -CAST(round(CAST(r.quantity * l.quantity AS DECIMAL(20,0)) / 22.0, 2) AS DECIMAL(38,2)) AS bottles
  FROM (SELECT DISTINCT sale_detail_id, sale_id, drink_id, quantity FROM bill_lines) l
  JOIN recipes r ON l.drink_id = r.drink_id LEFT JOIN days ON l.sale_id = days.sale_id
  UNION ALL SELECT adjustment_date, product_id, 'adjusted', quantity_change FROM (SELECT DISTINCT * FROM stock_adjustments)
  UNION ALL SELECT received_date, product_id, 'received', g.quantity
  FROM (SELECT DISTINCT * FROM goods_receipts) g JOIN purchase_lines p ON g.order_detail_id = p.order_detail_id
)
SELECT day, product_id, kind, CAST(CASE WHEN count(*) = count(bottles) THEN sum(bottles) END AS DECIMAL(38,2)) AS bottles
FROM moves WHERE product_id IN (SELECT product_id FROM products) GROUP BY ALL
"""
