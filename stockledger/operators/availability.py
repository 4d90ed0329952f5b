"""How many drinks the stock on hand can still pour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions import wide
from stockledger.operators.ledger import usage_pairs
from stockledger.sources.schemas import POURS_PER_BOTTLE


def stock_on_hand(products: DataFrame, recipes: DataFrame, lines: DataFrame, adjustments: DataFrame,
                  order_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """``product_id, on_hand``: opening stock less usage, with adjustments and deliveries; unknown changes count zero.

    A product whose opening stock is NULL stays NULL. Every change is summed per product before the join.
    """
    used = usage_pairs(lines, recipes).select("product_id", (-F.col("bottles")).alias("change"))
    adjusted = (adjustments.select("adjustment_id", "product_id", "quantity_change").distinct()
                .select("product_id", F.col("quantity_change").alias("change")))
    received = (receipts.select("receipt_id", "order_detail_id", "quantity").distinct()
                .groupBy("order_detail_id").agg(F.sum("quantity").alias("change"))
                .join(order_lines.select("order_detail_id", "product_id"), "order_detail_id").select("product_id", "change"))
    sums = [part.where("product_id IS NOT NULL").groupBy("product_id").agg(wide(F.sum("change")).alias("change"))
            for part in (used, adjusted, received)]
    changes = reduce(DataFrame.union, sums).groupBy("product_id").agg(F.sum("change").alias("change"))
    return (products.join(changes, "product_id", "left")
            .select("product_id", wide(F.col("quantity") + F.coalesce("change", F.lit(0))).alias("on_hand")))


def drink_availability(drinks: DataFrame, recipes: DataFrame, on_hand: DataFrame) -> DataFrame:
    """``drink_id, servings, short_product_id`` for each drink with a recipe.

    The product that allows the fewest drinks decides, the lowest id among equals. Both columns are NULL if part of the
    recipe or its stock is unknown, or if nothing in it limits the drink. Each drink is judged alone.
    """
    needed = (recipes.join(drinks.select("drink_id"), "drink_id", "left_semi")
              .groupBy("drink_id", F.col("ingredient_id").alias("product_id"))
              .agg(F.sum("quantity").alias("pours"), (F.count("*") > F.count("quantity")).alias("unclear")))
    unclear = F.col("unclear") | F.col("on_hand").isNull()
    servings = F.expr(f"greatest(cast(on_hand * 100 AS long) * {POURS_PER_BOTTLE} div (pours * 100), 0L)")
    limit = F.when(~unclear & (F.col("pours") > 0), F.struct(servings.alias("servings"), "product_id"))
    return (needed.join(on_hand, "product_id", "left").groupBy("drink_id")
            .agg(F.when(~F.bool_or(unclear), F.min(limit)).alias("least"))
            .select("drink_id", "least.servings", F.col("least.product_id").alias("short_product_id")))


DRINK_AVAILABILITY_SQL = """
WITH changes AS (
  SELECT r.ingredient_id AS product_id, -CAST(round(CAST(r.quantity AS BIGINT) * l.quantity / 22.0, 2) AS DECIMAL(10,2)) AS c
  FROM (SELECT DISTINCT sale_detail_id, drink_id, quantity FROM bill_lines) l JOIN recipes r ON l.drink_id = r.drink_id
  UNION ALL
  SELECT product_id, quantity_change FROM (SELECT DISTINCT adjustment_id, product_id, quantity_change FROM stock_adjustments)
  UNION ALL
  SELECT o.product_id, g.quantity FROM (SELECT DISTINCT receipt_id, order_detail_id, quantity FROM goods_receipts) g
  JOIN purchase_lines o ON g.order_detail_id = o.order_detail_id),
stock AS (SELECT product_id, quantity + COALESCE((SELECT SUM(c) FROM changes WHERE changes.product_id = p.product_id), 0) AS s
          FROM products p),
needed AS (SELECT drink_id, ingredient_id AS product_id, SUM(quantity) AS pours, COUNT(*) > COUNT(quantity) AS unclear
           FROM recipes WHERE drink_id IN (SELECT drink_id FROM drinks) GROUP BY 1, 2),
limits AS (SELECT n.*, s, CASE WHEN pours > 0 THEN greatest(0, CAST(floor(s * 22 / pours) AS BIGINT)) END AS servings
           FROM needed n LEFT JOIN stock USING (product_id)),
clear AS (SELECT drink_id FROM limits GROUP BY 1 HAVING NOT bool_or(unclear OR s IS NULL)),
least AS (SELECT *, row_number() OVER (PARTITION BY drink_id ORDER BY servings, product_id) AS place
          FROM limits WHERE servings IS NOT NULL AND drink_id IN (SELECT drink_id FROM clear))
SELECT d.drink_id, l.servings, l.product_id AS short_product_id
FROM (SELECT DISTINCT drink_id FROM needed) d LEFT JOIN (SELECT * FROM least WHERE place = 1) l USING (drink_id)
"""
