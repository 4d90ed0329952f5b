"""Sales analytics over bills and bill lines: fact table, rankings, calendars, reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import line_value, month_of, wide
from stockledger.operators.common import bill_days, dated_lines, distinct_bills, distinct_lines
from stockledger.operators.reports import daily_sales, top_monthly_sales


def hourly_sales_profile(bills: DataFrame, times: DataFrame) -> DataFrame:
    """Bills and stored totals per UTC hour of the day in which they were paid.

    Differing copies of a bill count as one bill, and each adds its total. Bills without a time are left out.
    """
    per_bill = distinct_bills(bills).groupBy("sale_id").agg(F.sum("total_amount").alias("total"))
    hour = F.pmod(F.floor(F.unix_seconds("sold_at") / 3600), F.lit(24)).cast("int")
    paid = times.where(F.col("sold_at").isNotNull()).select("sale_id", hour.alias("hour")).distinct()
    return (per_bill.join(paid, "sale_id").groupBy("hour")
            .agg(F.count(F.lit(1)).alias("bills"), wide(F.sum("total")).alias("total_sales")))


LINE_COLUMNS = ("sale_detail_id", "sale_id", "drink_id", "quantity", "unit_price", "employee_id")


def sales_fact_table(lines: DataFrame, bills: DataFrame, drinks: DataFrame, staff: DataFrame) -> DataFrame:
    """One wide row per distinct bill line with its bill date, drink and employee names and value.

    Lines are kept when their bill, drink or employee is missing.
    """
    # Rows of one month meet in few tasks, so each month is written to few files, and a large month is still split.
    # Names come last: the menu and the staff list stay small while sales grow, so no line is shuffled for or with them.
    by_month = (lines.select(*LINE_COLUMNS).distinct().join(bill_days(bills), "sale_id", "left")
                .withColumn("sale_month", month_of("sale_date")).hint("rebalance", "sale_month"))
    facts = (by_month
             .join(F.broadcast(drinks.select("drink_id", F.col("name").alias("drink_name"))), "drink_id", "left")
             .join(F.broadcast(staff.select("employee_id", F.col("name").alias("employee_name"))), "employee_id", "left"))
    return facts.select("sale_detail_id", "sale_id", "sale_date", "drink_id", "drink_name",
                        "employee_id", "employee_name", "quantity", "unit_price",
                        line_value().alias("line_value"))


def drink_sales_ranking(lines: DataFrame, drinks: DataFrame) -> DataFrame:
    """Units, line revenue and rank (revenue descending, NULLs last, ties by id) per sold drink."""
    per_drink = (distinct_lines(lines, ["drink_id", "quantity", "unit_price"])
                 .where(F.col("drink_id").isNotNull())
                 .groupBy("drink_id")
                 .agg(F.sum("quantity").cast("long").alias("units"),
                      wide(F.sum(line_value())).alias("revenue")))
    # One row per sold drink id: a table bounded by the menu, ranked in one partition.
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("drink_id").asc())
    return (per_drink.join(drinks.select("drink_id", "name"), "drink_id", "left")
            .select("drink_id", "name", "units", "revenue",
                    F.row_number().over(order).cast("int").alias("rank")))


def top_drinks_per_month(lines: DataFrame, bills: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` drinks by units sold in each month (ties by drink id), with their position."""
    per = (dated_lines(lines, bills, ["drink_id", "quantity"]).where(F.col("drink_id").isNotNull())
           .groupBy(month_of("sale_date").alias("month"), "drink_id")
           .agg(F.sum("quantity").cast("long").alias("units")))
    order = Window.partitionBy("month").orderBy(F.col("units").desc_nulls_last(), F.col("drink_id").asc())
    return (per.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= top)
            .select("month", "position", "drink_id", "units"))


def employee_daily_sales(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Lines and line revenue per employee id and bill date."""
    return (dated_lines(lines, bills, ["employee_id", "quantity", "unit_price"])
            .where(F.col("employee_id").isNotNull())
            .groupBy("employee_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("lines"), wide(F.sum(line_value())).alias("revenue")))


def employee_monthly_rank(lines: DataFrame, bills: DataFrame, staff: DataFrame) -> DataFrame:
    """Employees ranked by line revenue within each month; ties share a rank, NULL ranks last."""
    per = (dated_lines(lines, bills, ["employee_id", "quantity", "unit_price"])
           .join(staff.select("employee_id"), "employee_id", "left_semi")
           .groupBy(month_of("sale_date").alias("month"), "employee_id")
           .agg(wide(F.sum(line_value())).alias("revenue")))
    order = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    return (per.join(staff.select("employee_id", "name"), "employee_id")
            .select("month", "employee_id", "name", "revenue",
                    F.rank().over(order).cast("int").alias("rank")))


def iso_weekday(c) -> F.Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("int")


def weekday_sales_profile(bills: DataFrame) -> DataFrame:
    """Bills, selling days, stored totals and average per selling day, by day of week."""
    rows = distinct_bills(bills).where(F.col("sale_date").isNotNull())
    per_day = (rows.groupBy("sale_date").agg(F.sum("total_amount").alias("day_total"))
               .groupBy(iso_weekday("sale_date").alias("weekday"))
               .agg(F.count(F.lit(1)).alias("days"), wide(F.sum("day_total")).alias("total_sales")))
    per_bill = (rows.select(iso_weekday("sale_date").alias("weekday"), "sale_id").distinct()
                .groupBy("weekday").agg(F.count(F.lit(1)).alias("bills")))
    return (per_day.join(per_bill, "weekday")
            .select("weekday", "bills", "days", "total_sales",
                    (F.col("total_sales").cast("double") / F.col("days")).alias("avg_per_day")))


def rolling_7day_sales(bills: DataFrame) -> DataFrame:
    """Each selling day's total and the sum over it and the six calendar days before."""
    daily = (daily_sales(bills).where(F.col("sale_date").isNotNull())
             .select("sale_date", F.col("total_sales").alias("day_sales"),
                     F.unix_date("sale_date").alias("_d")))
    # One row per calendar day with sales: bounded by the calendar, not by the data.
    last7 = Window.orderBy("_d").rangeBetween(-6, 0)
    return daily.select("sale_date", "day_sales", wide(F.sum("day_sales").over(last7)).alias("sales_7d"))


def month_over_month_sales(bills: DataFrame) -> DataFrame:
    """Monthly totals with the previous calendar month's total (when present) and the change."""
    monthly = (top_monthly_sales(bills).where(F.col("month").isNotNull())
               .withColumn("_m", F.substring("month", 1, 4).cast("int") * 12
                           + F.substring("month", 6, 2).cast("int")))
    prev = monthly.select((F.col("_m") + 1).alias("_m"), F.col("total_sales").alias("prev_sales"))
    return (monthly.join(prev, "_m", "left")
            .select("month", "total_sales", "prev_sales",
                    wide(F.col("total_sales") - F.col("prev_sales")).alias("change")))


def bill_line_reconciliation(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct bills whose stored subtotal is NULL or differs from the value of their lines."""
    per_bill = (distinct_lines(lines, ["sale_id", "quantity", "unit_price"])
                .where(F.col("sale_id").isNotNull())
                .groupBy("sale_id")
                .agg(F.sum(line_value()).alias("line_total"), F.count(F.lit(1)).alias("line_count")))
    joined = distinct_bills(bills).join(per_bill, "sale_id", "left")
    line_total = wide(F.coalesce("line_total", F.lit(0)))
    return (joined.select("sale_id", "sale_total", line_total.alias("line_total"),
                          F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))
            .where(F.col("sale_total").isNull() | (F.col("sale_total") != F.col("line_total")))
            .withColumn("difference", wide(F.col("sale_total") - F.col("line_total"))))


def off_menu_prices(lines: DataFrame, drinks: DataFrame) -> DataFrame:
    """Per drink: lines sold at a price other than the menu price, and the value of the gap."""
    compared = (distinct_lines(lines, ["drink_id", "quantity", "unit_price"])
                .where(F.col("drink_id").isNotNull() & F.col("unit_price").isNotNull())
                .join(drinks.select("drink_id", "price").where(F.col("price").isNotNull()), "drink_id"))
    off = F.col("unit_price") != F.col("price")
    gap = (F.col("unit_price") - F.col("price")) * F.col("quantity").cast(T.DecimalType(10, 0))
    return (compared.groupBy("drink_id", "price")
            .agg(F.count(F.when(off, 1)).alias("off_lines"), F.count(F.lit(1)).alias("total_lines"),
                 wide(F.sum(F.when(off, gap))).alias("price_gap"))
            .where(F.col("off_lines") > 0))


def drink_pair_counts(lines: DataFrame) -> DataFrame:
    """Bills containing each unordered pair of different drinks.

    Lines are first reduced to distinct (bill, drink) pairs, so a bill contributes at most one
    row per menu drink and the pairs of one bill are bounded by the menu size, not by the data.
    """
    on_bill = (lines.select("sale_id", "drink_id")
               .where(F.col("sale_id").isNotNull() & F.col("drink_id").isNotNull()).distinct())
    a = on_bill.select("sale_id", F.col("drink_id").alias("drink_a"))
    b = on_bill.select("sale_id", F.col("drink_id").alias("drink_b"))
    return (a.join(b, "sale_id").where(F.col("drink_a") < F.col("drink_b"))
            .groupBy("drink_a", "drink_b").agg(F.count(F.lit(1)).alias("bills")))


def unsold_drinks_and_idle_staff(drinks: DataFrame, staff: DataFrame, lines: DataFrame) -> DataFrame:
    """Menu drinks no bill line names, and staff who never rang a line."""
    sold = lines.select("drink_id").where(F.col("drink_id").isNotNull()).distinct()
    rang = lines.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    unsold = (drinks.join(sold, "drink_id", "left_anti")
              .select(F.lit("drink").alias("kind"), F.col("drink_id").alias("id"), "name"))
    idle = (staff.join(rang, "employee_id", "left_anti")
            .select(F.lit("employee").alias("kind"), F.col("employee_id").alias("id"), "name"))
    return unsold.unionByName(idle)


def drink_cost_margin(drinks: DataFrame, recipes: DataFrame, products: DataFrame,
                      pours_per_bottle: int = 22) -> DataFrame:
    """Ingredient cost of each drink with a recipe (1/22 bottle per pour, rounded once at the end)
    and its margin against the menu price. Unknown or unpriced ingredients make the cost NULL."""
    priced = (recipes.select("drink_id", "ingredient_id", "quantity").where(F.col("drink_id").isNotNull())
              .join(products.select(F.col("product_id").alias("ingredient_id"), "unit_price"),
                    "ingredient_id", "left"))
    value = F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("unit_price")
    cost = (priced.groupBy("drink_id")
            .agg(F.when(F.count(F.lit(1)) == F.count(value), F.sum(value)).alias("_v")))
    cost_col = F.round(F.col("_v") / F.lit(pours_per_bottle), 2).cast(T.DecimalType(10, 2))
    return (drinks.select("drink_id", "name", "price").join(cost, "drink_id")
            .select("drink_id", "name", "price", cost_col.alias("cost"))
            .withColumn("margin", (F.col("price") - F.col("cost")).cast(T.DecimalType(10, 2))))


_DISTINCT_LINES = "(SELECT DISTINCT * FROM bill_lines)"
_BILL_DAYS = "(SELECT sale_id, MIN(sale_date) AS sale_date FROM bills WHERE sale_date IS NOT NULL GROUP BY sale_id)"

SALES_FACT_TABLE_SQL = f"""
SELECT l.sale_detail_id, l.sale_id, b.sale_date, l.drink_id, d.name AS drink_name, l.employee_id,
       s.name AS employee_name, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(21,2)) AS line_value
FROM {_DISTINCT_LINES} l LEFT JOIN {_BILL_DAYS} b ON l.sale_id = b.sale_id
LEFT JOIN drinks d ON l.drink_id = d.drink_id LEFT JOIN staff s ON l.employee_id = s.employee_id
"""

DRINK_SALES_RANKING_SQL = f"""
WITH per AS (SELECT drink_id, CAST(SUM(quantity) AS BIGINT) AS units,
                    CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
             FROM {_DISTINCT_LINES} WHERE drink_id IS NOT NULL GROUP BY drink_id)
SELECT p.drink_id, d.name, p.units, p.revenue,
       CAST(row_number() OVER (ORDER BY p.revenue DESC NULLS LAST, p.drink_id) AS INTEGER) AS rank
FROM per p LEFT JOIN drinks d ON p.drink_id = d.drink_id
"""

_DATED = f"(SELECT l.*, b.sale_date FROM {_DISTINCT_LINES} l JOIN {_BILL_DAYS} b ON l.sale_id = b.sale_id)"

TOP_DRINKS_PER_MONTH_SQL = f"""
WITH per AS (SELECT strftime(sale_date, '%Y-%m') AS month, drink_id, CAST(SUM(quantity) AS BIGINT) AS units
             FROM {_DATED} WHERE drink_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, drink_id) AS position FROM per)
SELECT month, CAST(position AS INTEGER) AS position, drink_id, units FROM r WHERE position <= 10
"""

EMPLOYEE_DAILY_SALES_SQL = f"""
SELECT employee_id, sale_date, COUNT(*) AS lines, CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM {_DATED} WHERE employee_id IS NOT NULL GROUP BY 1, 2
"""

EMPLOYEE_MONTHLY_RANK_SQL = f"""
WITH per AS (SELECT strftime(sale_date, '%Y-%m') AS month, employee_id,
                    CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
             FROM {_DATED} WHERE employee_id IN (SELECT employee_id FROM staff) GROUP BY 1, 2)
SELECT p.month, p.employee_id, s.name, p.revenue,
       CAST(rank() OVER (PARTITION BY p.month ORDER BY p.revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM per p JOIN staff s ON p.employee_id = s.employee_id
"""

WEEKDAY_SALES_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM bills WHERE sale_date IS NOT NULL)
SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, COUNT(DISTINCT sale_id) AS bills,
       COUNT(DISTINCT sale_date) AS days, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(DISTINCT sale_date) AS avg_per_day
FROM r GROUP BY 1
"""

ROLLING_7DAY_SALES_SQL = """
WITH d AS (SELECT sale_date, SUM(total_amount) AS day_sales FROM (SELECT DISTINCT * FROM bills)
           WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT sale_date, CAST(day_sales AS DECIMAL(38,2)) AS day_sales,
       CAST(SUM(day_sales) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS sales_7d
FROM d
"""

MONTH_OVER_MONTH_SALES_SQL = """
WITH m AS (SELECT strftime(sale_date, '%Y-%m') AS month, year(sale_date) * 12 + month(sale_date) AS k,
                  SUM(total_amount) AS total_sales
           FROM (SELECT DISTINCT * FROM bills) WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT a.month, CAST(a.total_sales AS DECIMAL(38,2)) AS total_sales, CAST(b.total_sales AS DECIMAL(38,2)) AS prev_sales,
       CAST(a.total_sales - b.total_sales AS DECIMAL(38,2)) AS change
FROM m a LEFT JOIN m b ON b.k = a.k - 1
"""

BILL_LINE_RECONCILIATION_SQL = f"""
WITH per AS (SELECT sale_id, SUM(quantity * unit_price) AS line_total, COUNT(*) AS line_count
             FROM {_DISTINCT_LINES} WHERE sale_id IS NOT NULL GROUP BY sale_id),
j AS (SELECT b.sale_id, b.sale_total, CAST(COALESCE(p.line_total, 0) AS DECIMAL(38,2)) AS line_total,
             COALESCE(p.line_count, 0) AS line_count
      FROM (SELECT DISTINCT * FROM bills) b LEFT JOIN per p ON b.sale_id = p.sale_id)
SELECT sale_id, sale_total, line_total, line_count, CAST(sale_total - line_total AS DECIMAL(38,2)) AS difference
FROM j WHERE sale_total IS NULL OR sale_total <> line_total
"""

OFF_MENU_PRICES_SQL = f"""
SELECT l.drink_id, d.price, COUNT(*) FILTER (WHERE l.unit_price <> d.price) AS off_lines, COUNT(*) AS total_lines,
       CAST(SUM((l.unit_price - d.price) * l.quantity) FILTER (WHERE l.unit_price <> d.price) AS DECIMAL(38,2)) AS price_gap
FROM {_DISTINCT_LINES} l JOIN drinks d ON l.drink_id = d.drink_id
WHERE l.unit_price IS NOT NULL AND d.price IS NOT NULL
GROUP BY l.drink_id, d.price HAVING COUNT(*) FILTER (WHERE l.unit_price <> d.price) > 0
"""

DRINK_PAIR_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT sale_id, drink_id FROM bill_lines WHERE sale_id IS NOT NULL AND drink_id IS NOT NULL)
SELECT a.drink_id AS drink_a, b.drink_id AS drink_b, COUNT(*) AS bills
FROM p a JOIN p b ON a.sale_id = b.sale_id AND a.drink_id < b.drink_id GROUP BY 1, 2
"""

UNSOLD_DRINKS_AND_IDLE_STAFF_SQL = """
SELECT 'drink' AS kind, drink_id AS id, name FROM drinks
WHERE drink_id NOT IN (SELECT drink_id FROM bill_lines WHERE drink_id IS NOT NULL)
UNION ALL
SELECT 'employee' AS kind, employee_id AS id, name FROM staff
WHERE employee_id NOT IN (SELECT employee_id FROM bill_lines WHERE employee_id IS NOT NULL)
"""

DRINK_COST_MARGIN_SQL = """
WITH c AS (
  SELECT r.drink_id, CASE WHEN COUNT(*) = COUNT(r.quantity * p.unit_price)
                          THEN SUM(r.quantity * p.unit_price) END AS v
  FROM recipes r LEFT JOIN products p ON r.ingredient_id = p.product_id
  WHERE r.drink_id IS NOT NULL GROUP BY r.drink_id
)
SELECT drink_id, name, price, cost, CAST(price - cost AS DECIMAL(10,2)) AS margin FROM (
  SELECT d.drink_id, d.name, d.price,
         CAST(((CAST(c.v * 100 AS BIGINT) + 11) // 22) / 100.0 AS DECIMAL(10,2)) AS cost
  FROM drinks d JOIN c ON d.drink_id = c.drink_id)
"""

HOURLY_SALES_PROFILE_SQL = """
SELECT CAST(hour(t.sold_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, COUNT(DISTINCT b.sale_id) AS bills,
       CAST(SUM(b.total_amount) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT DISTINCT * FROM bills) b JOIN (SELECT DISTINCT * FROM bill_times) t ON b.sale_id = t.sale_id
WHERE t.sold_at IS NOT NULL GROUP BY 1
"""
