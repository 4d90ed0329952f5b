"""Stock and purchase-order ledgers: posting sales, adjustments and order lines to balances.

A balance is its opening value plus the aggregated deltas of its key. A NULL anywhere in a
contributing delta makes the balance NULL (as row-by-row ``+`` would); keys without deltas keep
their opening value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import money, pour_bottles, strict_sum
from stockledger.operators.common import distinct_lines

_DELTA = T.DecimalType(38, 2)


def ingredient_usage(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Bottles used per pair of a sold line and a recipe line of its drink.

    ``bottles = pours * sold / 22`` rounded to the cent; NULL if either count is NULL. Every
    ingredient type counts, and a drink without a recipe uses nothing.
    """
    sold = distinct_lines(lines, ["drink_id", "quantity"]).where(F.col("drink_id").isNotNull())
    recipe = recipes.select("drink_ingredient", "drink_id",
                            F.col("ingredient_id").alias("product_id"),
                            F.col("quantity").alias("pours"))
    return (sold.join(recipe, "drink_id")
            .select("sale_detail_id", "drink_ingredient", "product_id",
                    pour_bottles("pours", "quantity").alias("bottles")))


def sold_drink_counts(lines: DataFrame) -> DataFrame:
    """Distinct sold lines counted per (drink_id, line quantity).

    Every line with the same drink and quantity uses the same rounded bottles per recipe line,
    so usage can be computed on this small table instead of on every line.
    """
    return (distinct_lines(lines, ["drink_id", "quantity"]).where(F.col("drink_id").isNotNull())
            .groupBy("drink_id", "quantity").agg(F.count(F.lit(1)).alias("lines")))


def usage_pairs(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Recipe-expanded usage per (product, drink, line quantity), weighted by line count.

    Columns: product_id (may be NULL), bottles (rounded per pair, times the number of lines;
    NULL when the pour count or line quantity is NULL), lines.
    """
    recipe = recipes.select("drink_id", F.col("ingredient_id").alias("product_id"),
                            F.col("quantity").alias("pours"))
    return (sold_drink_counts(lines).join(recipe, "drink_id")
            .select("product_id",
                    (pour_bottles("pours", "quantity").cast(_DELTA) * F.col("lines")).cast(_DELTA)
                    .alias("bottles"),
                    "lines"))


def product_usage(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Total bottles used per known-or-unknown product id (NULL if any contributing NULL)."""
    return (usage_pairs(lines, recipes).where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(strict_sum("bottles").cast(_DELTA).alias("used")))


def product_adjustments(adjustments: DataFrame) -> DataFrame:
    """Net signed adjustment per product id, each adjustment counted once."""
    return (adjustments.select("adjustment_id", "product_id", "quantity_change").distinct()
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(strict_sum("quantity_change").cast(_DELTA).alias("adjusted")))


def post_deltas(balances: DataFrame, key: str, value: str, deltas: DataFrame,
                delta_col: str, sign: int = 1) -> DataFrame:
    """Add (or subtract) one aggregated delta per key to a balance column.

    ``deltas`` has one row per key; its delta may be NULL, which makes the balance NULL.
    Keys without a delta row keep their balance; deltas for unknown keys change nothing.
    """
    marked = deltas.select(key, F.col(delta_col).alias("_delta"), F.lit(True).alias("_hit"))
    joined = balances.join(marked, key, "left")
    change = F.when(F.col("_hit").isNull(), F.lit(0).cast(_DELTA)).otherwise(F.col("_delta"))
    new_value = F.col(value).cast(_DELTA) + change if sign > 0 else F.col(value).cast(_DELTA) - change
    return joined.withColumn(value, new_value).drop("_delta", "_hit")


def close_stock(products: DataFrame, recipes: DataFrame, lines: DataFrame,
                adjustments: DataFrame) -> DataFrame:
    """Closing stock per product: opening - recipe usage of sold lines + signed adjustments.

    Usage deducts from the ingredient's own product. There is no floor at zero.
    """
    stock = products.select("product_id", "name", "quantity")
    stock = post_deltas(stock, "product_id", "quantity", product_usage(lines, recipes), "used", -1)
    stock = post_deltas(stock, "product_id", "quantity", product_adjustments(adjustments), "adjusted")
    return stock.select("product_id", "name", money("quantity").alias("quantity"))


def close_stock_as_written(products: DataFrame, recipes: DataFrame, lines: DataFrame,
                           adjustments: DataFrame) -> DataFrame:
    """Closing stock where every sold ingredient is deducted from every product.

    This is what a cursor loop whose local variable shadows the product column does: its
    filter compares the variable with itself, so each ingredient's usage hits every row.
    Total usage is one scalar, attached to each product through a scalar subquery.
    """
    pairs = usage_pairs(lines, recipes).where(F.col("product_id").isNotNull())
    total = pairs.agg(F.coalesce(strict_sum("bottles"), F.when(F.count(F.lit(1)) == 0, F.lit(0)))
                      .cast(_DELTA).alias("u"))
    stock = products.select("product_id", "name",
                            (F.col("quantity").cast(_DELTA) - total.scalar()).alias("quantity"))
    stock = post_deltas(stock, "product_id", "quantity", product_adjustments(adjustments), "adjusted")
    return stock.select("product_id", "name", money("quantity").alias("quantity"))


def order_line_totals(order_lines: DataFrame, as_written: bool = False) -> DataFrame:
    """Value of posted lines per order: quantity * unit_price (or quantity + unit_price)."""
    q, p = F.col("quantity").cast(T.DecimalType(10, 0)), F.col("unit_price")
    value = q + p if as_written else q * p
    return (order_lines.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(strict_sum(value).cast(_DELTA).alias("posted")))


def close_order_totals(orders: DataFrame, order_lines: DataFrame, as_written: bool = False) -> DataFrame:
    """Purchase order totals after posting lines on top of the stored total.

    ``as_written=True`` adds quantity + unit_price per line, as the original trigger's typo does.
    Posting lines never changes stock.
    """
    heads = orders.select("order_id", "supplier_id", "order_date", "total_amount")
    posted = post_deltas(heads, "order_id", "total_amount", order_line_totals(order_lines, as_written),
                         "posted")
    return posted.select("order_id", "supplier_id", "order_date",
                         money("total_amount").alias("total_amount"))


INGREDIENT_USAGE_SQL = """
WITH sold AS (SELECT DISTINCT sale_detail_id, drink_id, quantity FROM bill_lines WHERE drink_id IS NOT NULL)
SELECT s.sale_detail_id, r.drink_ingredient, r.ingredient_id AS product_id,
       CAST(round(CAST(r.quantity AS BIGINT) * s.quantity / 22.0, 2) AS DECIMAL(10,2)) AS bottles
FROM sold s JOIN recipes r ON s.drink_id = r.drink_id
"""

USAGE_AND_ADJUSTMENT_CTES = """
usage AS (
  SELECT r.ingredient_id AS product_id,
         CASE WHEN COUNT(*) = COUNT(round(CAST(r.quantity AS BIGINT) * s.quantity / 22.0, 2))
              THEN SUM(CAST(round(CAST(r.quantity AS BIGINT) * s.quantity / 22.0, 2) AS DECIMAL(10,2))) END AS used
  FROM (SELECT DISTINCT sale_detail_id, drink_id, quantity FROM bill_lines) s
  JOIN recipes r ON s.drink_id = r.drink_id
  WHERE r.ingredient_id IS NOT NULL
  GROUP BY r.ingredient_id
), adj AS (
  SELECT product_id, CASE WHEN COUNT(*) = COUNT(quantity_change) THEN SUM(quantity_change) END AS adjusted
  FROM (SELECT DISTINCT adjustment_id, product_id, quantity_change FROM stock_adjustments)
  WHERE product_id IS NOT NULL GROUP BY product_id
)"""

CLOSE_STOCK_SQL = "WITH" + USAGE_AND_ADJUSTMENT_CTES + """
SELECT p.product_id, p.name,
       CAST(p.quantity - CASE WHEN u.product_id IS NULL THEN 0 ELSE u.used END
                       + CASE WHEN a.product_id IS NULL THEN 0 ELSE a.adjusted END AS DECIMAL(10,2)) AS quantity
FROM products p LEFT JOIN usage u ON p.product_id = u.product_id
LEFT JOIN adj a ON p.product_id = a.product_id
"""

CLOSE_STOCK_AS_WRITTEN_SQL = "WITH" + USAGE_AND_ADJUSTMENT_CTES + """,
total AS (
  SELECT CASE WHEN COUNT(*) = COUNT(used) THEN COALESCE(SUM(used), 0) END AS u FROM usage
)
SELECT p.product_id, p.name,
       CAST(p.quantity - (SELECT u FROM total)
                       + CASE WHEN a.product_id IS NULL THEN 0 ELSE a.adjusted END AS DECIMAL(10,2)) AS quantity
FROM products p LEFT JOIN adj a ON p.product_id = a.product_id
"""

_ORDER_TOTALS = """
WITH posted AS (
  SELECT order_id, CASE WHEN COUNT(*) = COUNT({value}) THEN SUM({value}) END AS posted
  FROM purchase_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.supplier_id, o.order_date,
       CAST(o.total_amount + CASE WHEN p.order_id IS NULL THEN 0 ELSE p.posted END AS DECIMAL(10,2)) AS total_amount
FROM purchase_orders o LEFT JOIN posted p ON o.order_id = p.order_id
"""

CLOSE_ORDER_TOTALS_SQL = _ORDER_TOTALS.format(value="quantity * unit_price")
CLOSE_ORDER_TOTALS_AS_WRITTEN_SQL = _ORDER_TOTALS.format(value="quantity + unit_price")
