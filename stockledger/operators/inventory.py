"""Inventory analytics: dated stock movements, running balances, usage, shrinkage and stock value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import enum_label, line_value, month_of, pour_bottles, strict_sum, wide
from stockledger.operators.common import dated_lines, distinct_lines
from stockledger.operators.ledger import usage_pairs
from stockledger.sources.schemas import ENUMS, MONEY, REORDER_LEVEL, REORDER_QUANTITY

_DELTA = T.DecimalType(38, 2)


def distinct_adjustments(adjustments: DataFrame, cols: list[str]) -> DataFrame:
    """Adjustments once per ``adjustment_id`` (repeats are copies), projected to ``cols`` first
    so the scan reads and the shuffle moves only those columns."""
    keep = ["adjustment_id"] + [c for c in cols if c != "adjustment_id"]
    return adjustments.select(*keep).distinct()


def dated_usage(lines: DataFrame, bills: DataFrame, recipes: DataFrame) -> DataFrame:
    """Bottles used per (product, bill date, drink, line quantity), weighted by line count.

    Lines are reduced to counts per (date, drink, quantity) before the recipe join, so the
    expansion runs on a table bounded by days x menu x quantities, not on every line.
    """
    per = (dated_lines(lines, bills, ["drink_id", "quantity"]).where(F.col("drink_id").isNotNull())
           .groupBy("sale_date", "drink_id", "quantity").agg(F.count(F.lit(1)).alias("lines")))
    recipe = recipes.select("drink_id", F.col("ingredient_id").alias("product_id"),
                            F.col("quantity").alias("pours"))
    return (per.join(recipe, "drink_id").where(F.col("product_id").isNotNull())
            .select("product_id", F.col("sale_date").alias("day"), "drink_id", "quantity", "lines",
                    (pour_bottles("pours", "quantity").cast(_DELTA) * F.col("lines")).cast(_DELTA)
                    .alias("bottles")))


def daily_deltas(recipes: DataFrame, lines: DataFrame, bills: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Net stock change per (product, day): minus dated usage, plus dated adjustments.

    A NULL in any contributing amount makes that day's delta NULL. Undated rows are left out.
    """
    usage = dated_usage(lines, bills, recipes).select("product_id", "day", (-F.col("bottles")).alias("d"))
    adj = (adjustments.select("adjustment_id", "product_id", "adjustment_date", "quantity_change").distinct()
           .where(F.col("product_id").isNotNull() & F.col("adjustment_date").isNotNull())
           .select("product_id", F.col("adjustment_date").alias("day"),
                   F.col("quantity_change").cast(_DELTA).alias("d")))
    return (usage.unionByName(adj).groupBy("product_id", "day")
            .agg(strict_sum("d").cast(_DELTA).alias("delta")))


def daily_stock_balance(products: DataFrame, recipes: DataFrame, lines: DataFrame, bills: DataFrame,
                        adjustments: DataFrame) -> DataFrame:
    """End-of-day stock per product on each day it changed, as a running balance from opening.

    A NULL delta or NULL opening makes that day's and every later balance NULL. The window is
    per product over its changed days, so its size is bounded by the calendar.
    """
    deltas = daily_deltas(recipes, lines, bills, adjustments)
    opening = products.select("product_id", F.col("quantity").alias("opening"))
    running = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    nulls_so_far = F.sum(F.col("delta").isNull().cast("int")).over(running)
    balance = F.when((nulls_so_far == 0) & F.col("opening").isNotNull(),
                     F.col("opening").cast(_DELTA) + F.sum("delta").over(running))
    return (deltas.join(opening, "product_id")
            .select("product_id", "day", "delta", balance.cast(_DELTA).alias("balance")))


def first_stockout_day(balances: DataFrame) -> DataFrame:
    """First day each product's running balance is below zero, with that balance."""
    first = F.min(F.struct("day", "balance"))
    return (balances.where(F.col("balance") < 0).groupBy("product_id").agg(first.alias("f"))
            .select("product_id", F.col("f.day").alias("first_day"), F.col("f.balance").alias("balance")))


def monthly_ingredient_usage(lines: DataFrame, bills: DataFrame, recipes: DataFrame) -> DataFrame:
    """Bottles of each product used by sold drinks per month, and the lines that used it."""
    per = (dated_lines(lines, bills, ["drink_id", "quantity"]).where(F.col("drink_id").isNotNull())
           .groupBy(month_of("sale_date").alias("month"), "drink_id", "quantity")
           .agg(F.count(F.lit(1)).alias("lines")))
    # Per drink and product, bottles for one sold unit quantity: recipe lines rounded one by one.
    recipe = recipes.select("drink_id", F.col("ingredient_id").alias("product_id"),
                            F.col("quantity").alias("pours")).where(F.col("product_id").isNotNull())
    joined = per.join(recipe, "drink_id")
    per_line = (joined.groupBy("month", "drink_id", "quantity", "lines", "product_id")
                .agg(F.sum(pour_bottles("pours", "quantity")).alias("b")))
    return (per_line.groupBy("product_id", "month")
            .agg(wide(F.sum(F.col("b").cast(_DELTA) * F.col("lines"))).alias("bottles"),
                 F.sum("lines").cast("long").alias("lines")))


def reason_label(c="reason") -> F.Column:
    """Lower-cased valid reason, 'invalid' for any other value, NULL for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    domain = ENUMS[("stock_adjustments", "reason")]
    return F.when(col.isNull(), None).when(F.lower(col).isin(*domain), F.lower(col)).otherwise("invalid")


def shrinkage_by_reason(adjustments: DataFrame) -> DataFrame:
    """Count, net change and losses of stock adjustments per reason and month."""
    change = F.col("quantity_change")
    return (distinct_adjustments(adjustments, ["reason", "adjustment_date", "quantity_change"])
            .groupBy(reason_label().alias("reason"), month_of("adjustment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("adjustments"),
                 F.sum(change).cast("long").alias("net_change"),
                 F.coalesce(F.sum(F.when(change < 0, change)), F.lit(0)).cast("long").alias("losses")))


def shrinkage_value_by_type(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """List-price value and bottles of stock adjustments per product type and year."""
    joined = (distinct_adjustments(adjustments, ["product_id", "adjustment_date", "quantity_change"])
              .where(F.col("product_id").isNotNull())
              .join(products.select("product_id", "type", "unit_price"), "product_id"))
    value = F.col("quantity_change").cast(T.DecimalType(10, 0)) * F.col("unit_price")
    return (joined.groupBy(F.lower("type").alias("type"), F.year("adjustment_date").alias("year"))
            .agg(F.sum("quantity_change").cast("long").alias("bottles"), wide(F.sum(value)).alias("value")))


def utc_date(ts) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def late_adjustments(adjustments: DataFrame, days: int = 7) -> DataFrame:
    """Adjustments recorded more than ``days`` after the day they happened."""
    lag = F.datediff(utc_date("recorded_at"), F.col("adjustment_date"))
    return (distinct_adjustments(adjustments, ["product_id", "adjustment_date", "recorded_at"])
            .where(F.col("adjustment_date").isNotNull())
            .select("adjustment_id", "product_id", "adjustment_date", "recorded_at", lag.alias("lag_days"))
            .where(F.col("lag_days") > days))


def dead_stock(products: DataFrame, recipes: DataFrame, lines: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Products with stock on hand that no sold drink uses and no adjustment touched."""
    sold = lines.select("drink_id").where(F.col("drink_id").isNotNull()).distinct()
    used = (recipes.join(sold, "drink_id", "left_semi")
            .select(F.col("ingredient_id").alias("product_id")).where(F.col("product_id").isNotNull()))
    touched = adjustments.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return (products.where(F.col("quantity") > 0)
            .join(used, "product_id", "left_anti").join(touched, "product_id", "left_anti")
            .select("product_id", "name", "quantity",
                    (F.col("quantity") * F.col("unit_price")).cast(T.DecimalType(21, 4)).alias("stock_value")))


def stock_value_by_type(products: DataFrame) -> DataFrame:
    """Products, bottles and list-price value of stored stock by (type, name), ignoring case."""
    value = F.col("quantity") * F.col("unit_price")
    return (products.groupBy(F.lower("type").alias("type"), F.lower("name").alias("name"))
            .agg(F.count(F.lit(1)).alias("products"), wide(F.sum("quantity")).alias("bottles"),
                 F.sum(value).cast(T.DecimalType(38, 4)).alias("stock_value")))


def purchase_vs_usage(products: DataFrame, purchase_lines: DataFrame, recipes: DataFrame,
                      lines: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per product: bottles bought against bottles used by sales and adjusted, and the variance."""
    bought = (purchase_lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.sum("quantity").cast("long").alias("bought")))
    used = (usage_pairs(lines, recipes).where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum("bottles").alias("used")))
    adjusted = (adjustments.select("adjustment_id", "product_id", "quantity_change").distinct()
                .where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.sum("quantity_change").cast("long").alias("adjusted")))
    j = (products.select("product_id").join(bought, "product_id", "left")
         .join(used, "product_id", "left").join(adjusted, "product_id", "left"))
    b = F.coalesce("bought", F.lit(0)).cast("long")
    u = wide(F.coalesce("used", F.lit(0)))
    a = F.coalesce("adjusted", F.lit(0)).cast("long")
    return j.select("product_id", b.alias("bought"), u.alias("used"), a.alias("adjusted"),
                    wide(b.cast(_DELTA) - u + a.cast(_DELTA)).alias("variance"))


def monthly_pour_cost(recipes: DataFrame, products: DataFrame, lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Ingredient cost of sold drinks per month as a share of line revenue."""
    per = (dated_lines(lines, bills, ["drink_id", "quantity", "unit_price"])
           .groupBy(month_of("sale_date").alias("month"), "drink_id", "quantity")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_value()).alias("revenue")))
    revenue = per.groupBy("month").agg(wide(F.sum("revenue")).alias("revenue"))
    priced = (recipes.select("drink_id", F.col("ingredient_id").alias("product_id"), F.col("quantity").alias("pours"))
              .join(products.select("product_id", "unit_price").where(F.col("unit_price").isNotNull()), "product_id"))
    cost = (per.where(F.col("drink_id").isNotNull()).join(priced, "drink_id")
            .select("month", (pour_bottles("pours", "quantity").cast(_DELTA) * F.col("lines")
                              * F.col("unit_price")).alias("c"))
            .groupBy("month").agg(F.sum("c").cast(T.DecimalType(38, 4)).alias("cost")))
    share = F.when(F.col("revenue") != 0, F.col("cost").cast("double") / F.col("revenue").cast("double"))
    return (revenue.join(cost, "month", "left")
            .select("month", "revenue", F.coalesce("cost", F.lit(0).cast(T.DecimalType(38, 4))).alias("cost"))
            .withColumn("pour_cost", share))


def daily_ledger_with_restock(products: DataFrame, recipes: DataFrame, lines: DataFrame, bills: DataFrame,
                              adjustments: DataFrame, start: dt.date = dt.date(2022, 1, 1),
                              end: dt.date = dt.date(2024, 12, 31), level: int = REORDER_LEVEL,
                              quantity: int = REORDER_QUANTITY) -> DataFrame:
    """Replay every day from ``start`` to ``end``: post the day's deltas, then restock below ``level``.

    Each product's replay is independent, so it runs as one fold per product (a JVM
    higher-order function) over its days with movement, sorted, in whole cents. The days in
    between only restock, so each gap is settled in closed form: a balance ``q`` below the
    level gains ``quantity`` on each of the next ``min(gap, ceil((level - q) / quantity))``
    days. The per-product list is bounded by the number of days. A NULL balance stays NULL and
    is never restocked.
    """
    lo, up = level * 100, quantity * 100
    first, last = F.unix_date(F.lit(start)), F.unix_date(F.lit(end))
    deltas = (daily_deltas(recipes, lines, bills, adjustments)
              .where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
              .groupBy("product_id")
              .agg(F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("d"),
                                                        (F.col("delta") * 100).cast("long").alias("c"))))
                   .alias("moves")))

    def settle_gap(q, n, gap):
        # Restocks on ``gap`` consecutive days without movement, starting from balance q.
        # A NULL or sufficient balance needs none (``least`` would skip a NULL need).
        need = F.when(q < F.lit(lo), F.ceil((F.lit(lo) - q) / F.lit(up))).otherwise(F.lit(0).cast("long"))
        r = F.least(gap.cast("long"), need)
        return q + r * F.lit(up), n + r

    def step(acc, move):
        q, n = settle_gap(acc["q"], acc["n"], move["d"] - acc["prev"] - 1)
        posted = q + move["c"]
        low = F.coalesce(posted < F.lit(lo), F.lit(False))
        return F.struct(F.when(low, posted + F.lit(up)).otherwise(posted).alias("q"),
                        (n + low.cast("long")).alias("n"), move["d"].alias("prev"))

    init = F.struct((F.col("quantity") * 100).cast("long").alias("q"), F.lit(0).cast("long").alias("n"),
                    (first - 1).alias("prev"))
    # The fold costs CPU per product on few bytes, so spread products over every core instead
    # of letting adaptive execution coalesce them into one task.
    spread = products.sparkSession.sparkContext.defaultParallelism
    folded = (products.select("product_id", "quantity").join(deltas, "product_id", "left")
              .withColumn("moves", F.coalesce("moves", F.array().cast("array<struct<d:int,c:bigint>>")))
              .repartition(spread, "product_id")
              .select("product_id", F.aggregate("moves", init, step).alias("r")))
    q, n = settle_gap(F.col("r.q"), F.col("r.n"), last - F.col("r.prev"))
    return folded.select("product_id", n.cast("int").alias("restocks"),
                         (q.cast(T.DecimalType(20, 0)) / 100).cast(MONEY).alias("final_quantity"))


_BILL_DAYS = "(SELECT sale_id, MIN(sale_date) AS sale_date FROM bills WHERE sale_date IS NOT NULL GROUP BY sale_id)"
_USAGE_ROWS = f"""
  SELECT r.ingredient_id AS product_id, b.sale_date AS day, l.sale_detail_id,
         CAST(round(CAST(r.quantity AS BIGINT) * l.quantity / 22.0, 2) AS DECIMAL(10,2)) AS bottles
  FROM (SELECT DISTINCT sale_detail_id, sale_id, drink_id, quantity FROM bill_lines) l
  JOIN {_BILL_DAYS} b ON l.sale_id = b.sale_id
  JOIN recipes r ON l.drink_id = r.drink_id
  WHERE r.ingredient_id IS NOT NULL"""

_DELTAS = f"""
deltas AS MATERIALIZED (
  SELECT product_id, day, CASE WHEN COUNT(*) = COUNT(d) THEN SUM(d) END AS delta FROM (
    SELECT product_id, day, -bottles AS d FROM ({_USAGE_ROWS})
    UNION ALL
    SELECT product_id, adjustment_date AS day, CAST(quantity_change AS DECIMAL(38,2)) AS d
    FROM (SELECT DISTINCT adjustment_id, product_id, adjustment_date, quantity_change FROM stock_adjustments)
    WHERE product_id IS NOT NULL AND adjustment_date IS NOT NULL
  ) GROUP BY product_id, day
)"""

DAILY_STOCK_BALANCE_SQL = f"""
WITH {_DELTAS}
SELECT d.product_id, d.day, CAST(d.delta AS DECIMAL(38,2)) AS delta,
       CAST(CASE WHEN SUM(CASE WHEN d.delta IS NULL THEN 1 ELSE 0 END) OVER w = 0 AND p.quantity IS NOT NULL
                 THEN p.quantity + SUM(d.delta) OVER w END AS DECIMAL(38,2)) AS balance
FROM deltas d JOIN products p ON d.product_id = p.product_id
WINDOW w AS (PARTITION BY d.product_id ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FIRST_STOCKOUT_DAY_SQL = f"""
WITH bal AS ({DAILY_STOCK_BALANCE_SQL}),
neg AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day) AS rn FROM bal WHERE balance < 0)
SELECT product_id, day AS first_day, balance FROM neg WHERE rn = 1
"""

MONTHLY_INGREDIENT_USAGE_SQL = f"""
SELECT product_id, strftime(day, '%Y-%m') AS month, CAST(SUM(bottles) AS DECIMAL(38,2)) AS bottles,
       COUNT(DISTINCT sale_detail_id) AS lines
FROM ({_USAGE_ROWS}) GROUP BY 1, 2
"""

SHRINKAGE_BY_REASON_SQL = """
SELECT CASE WHEN reason IS NULL THEN NULL WHEN lower(reason) IN ('spilled', 'theft', 'promotion') THEN lower(reason)
            ELSE 'invalid' END AS reason,
       strftime(adjustment_date, '%Y-%m') AS month, COUNT(*) AS adjustments,
       CAST(SUM(quantity_change) AS BIGINT) AS net_change,
       CAST(COALESCE(SUM(CASE WHEN quantity_change < 0 THEN quantity_change END), 0) AS BIGINT) AS losses
FROM (SELECT DISTINCT * FROM stock_adjustments) GROUP BY 1, 2
"""

SHRINKAGE_VALUE_BY_TYPE_SQL = """
SELECT lower(p.type) AS type, CAST(year(a.adjustment_date) AS INTEGER) AS year,
       CAST(SUM(a.quantity_change) AS BIGINT) AS bottles,
       CAST(SUM(a.quantity_change * p.unit_price) AS DECIMAL(38,2)) AS value
FROM (SELECT DISTINCT * FROM stock_adjustments) a JOIN products p ON a.product_id = p.product_id
GROUP BY 1, 2
"""

LATE_ADJUSTMENTS_SQL = """
SELECT adjustment_id, product_id, adjustment_date, timezone('UTC', recorded_at) AS recorded_at,
       CAST(CAST(timezone('UTC', recorded_at) AS DATE) - adjustment_date AS INTEGER) AS lag_days
FROM (SELECT DISTINCT * FROM stock_adjustments)
WHERE adjustment_date IS NOT NULL AND CAST(timezone('UTC', recorded_at) AS DATE) - adjustment_date > 7
"""

DEAD_STOCK_SQL = """
SELECT product_id, name, quantity, CAST(quantity * unit_price AS DECIMAL(21,4)) AS stock_value
FROM products p WHERE quantity > 0
AND product_id NOT IN (SELECT product_id FROM stock_adjustments WHERE product_id IS NOT NULL)
AND product_id NOT IN (SELECT r.ingredient_id FROM recipes r
                       WHERE r.ingredient_id IS NOT NULL
                       AND r.drink_id IN (SELECT drink_id FROM bill_lines WHERE drink_id IS NOT NULL))
"""

STOCK_VALUE_BY_TYPE_SQL = """
SELECT lower(type) AS type, lower(name) AS name, COUNT(*) AS products,
       CAST(SUM(quantity) AS DECIMAL(38,2)) AS bottles, CAST(SUM(quantity * unit_price) AS DECIMAL(38,4)) AS stock_value
FROM products GROUP BY 1, 2
"""

PURCHASE_VS_USAGE_SQL = """
WITH b AS (SELECT product_id, SUM(quantity) AS bought FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY 1),
u AS (SELECT r.ingredient_id AS product_id,
             SUM(CAST(round(CAST(r.quantity AS BIGINT) * l.quantity / 22.0, 2) AS DECIMAL(10,2))) AS used
      FROM (SELECT DISTINCT sale_detail_id, drink_id, quantity FROM bill_lines) l
      JOIN recipes r ON l.drink_id = r.drink_id WHERE r.ingredient_id IS NOT NULL GROUP BY 1),
a AS (SELECT product_id, SUM(quantity_change) AS adjusted
      FROM (SELECT DISTINCT adjustment_id, product_id, quantity_change FROM stock_adjustments)
      WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, CAST(COALESCE(b.bought, 0) AS BIGINT) AS bought,
       CAST(COALESCE(u.used, 0) AS DECIMAL(38,2)) AS used, CAST(COALESCE(a.adjusted, 0) AS BIGINT) AS adjusted,
       CAST(COALESCE(b.bought, 0) - COALESCE(u.used, 0) + COALESCE(a.adjusted, 0) AS DECIMAL(38,2)) AS variance
FROM products p LEFT JOIN b ON p.product_id = b.product_id LEFT JOIN u ON p.product_id = u.product_id
LEFT JOIN a ON p.product_id = a.product_id
"""

MONTHLY_POUR_COST_SQL = f"""
WITH l AS (SELECT l.*, strftime(b.sale_date, '%Y-%m') AS month FROM (SELECT DISTINCT * FROM bill_lines) l
           JOIN {_BILL_DAYS} b ON l.sale_id = b.sale_id),
rev AS (SELECT month, SUM(quantity * unit_price) AS revenue FROM l GROUP BY month),
cost AS (SELECT l.month,
                SUM(CAST(round(CAST(r.quantity AS BIGINT) * l.quantity / 22.0, 2) AS DECIMAL(10,2)) * p.unit_price) AS cost
         FROM l JOIN recipes r ON l.drink_id = r.drink_id JOIN products p ON r.ingredient_id = p.product_id
         WHERE p.unit_price IS NOT NULL GROUP BY l.month)
SELECT rev.month, CAST(rev.revenue AS DECIMAL(38,2)) AS revenue, CAST(COALESCE(cost.cost, 0) AS DECIMAL(38,4)) AS cost,
       CASE WHEN rev.revenue <> 0 THEN CAST(COALESCE(cost.cost, 0) AS DOUBLE) / CAST(rev.revenue AS DOUBLE) END AS pour_cost
FROM rev LEFT JOIN cost ON rev.month = cost.month
"""

DAILY_LEDGER_WITH_RESTOCK_SQL = f"""
WITH RECURSIVE {_DELTAS},
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
dd AS MATERIALIZED (SELECT p.product_id, days.d, x.delta, x.product_id IS NOT NULL AS has
       FROM products p CROSS JOIN days LEFT JOIN deltas x ON x.product_id = p.product_id AND x.day = days.d),
rec AS (
  SELECT product_id, DATE '2021-12-31' AS d, CAST(quantity AS DECIMAL(38,2)) AS q, 0 AS n FROM products
  UNION ALL
  SELECT r.product_id, dd.d,
         CASE WHEN (CASE WHEN dd.has THEN r.q + dd.delta ELSE r.q END) < 36
              THEN (CASE WHEN dd.has THEN r.q + dd.delta ELSE r.q END) + 72
              ELSE (CASE WHEN dd.has THEN r.q + dd.delta ELSE r.q END) END,
         r.n + CASE WHEN (CASE WHEN dd.has THEN r.q + dd.delta ELSE r.q END) < 36 THEN 1 ELSE 0 END
  FROM rec r JOIN dd ON dd.product_id = r.product_id AND dd.d = r.d + INTERVAL 1 DAY
  WHERE r.d < DATE '2024-12-31'
)
SELECT product_id, CAST(n AS INTEGER) AS restocks, CAST(q AS DECIMAL(10,2)) AS final_quantity
FROM rec WHERE d = DATE '2024-12-31'
"""
