"""Customer analytics over customer-bill links: spend, cohort retention, mismatched links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions import same, wide
from stockledger.operators.common import distinct_bills


def patron_spend(patron_orders: DataFrame) -> DataFrame:
    """Orders, distinct bills, spend and first and last order dates per customer.

    Orders are first summed per (customer, bill), so a regular with many orders is reduced
    map-side and the distinct-bill count needs no extra pass.
    """
    per_bill = (patron_orders.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "sale_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"),
                     F.min("order_date").alias("lo"), F.max("order_date").alias("hi")))
    return (per_bill.groupBy("customer_id")
            .agg(F.sum("n").cast("long").alias("orders"), F.count("sale_id").alias("bills"),
                 wide(F.sum("s")).alias("spend"), F.min("lo").alias("first_date"), F.max("hi").alias("last_date")))


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def patron_cohort_retention(patron_orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort that orders again k calendar months later.

    Orders are reduced to distinct (customer, month) first; each customer's months are then a
    window bounded by the calendar.
    """
    months = (patron_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", _month_index("order_date").alias("m")).distinct())
    first = Window.partitionBy("customer_id")
    tagged = months.withColumn("c", F.min("m").over(first))
    active = tagged.groupBy("c", (F.col("m") - F.col("c")).alias("k")).agg(F.count(F.lit(1)).alias("active"))
    sizes = active.where(F.col("k") == 0).select("c", F.col("active").alias("cohort_size"))
    label = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return (active.join(sizes, "c")
            .select(label.alias("cohort"), F.col("k").cast("int").alias("k"), "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def patron_order_mismatch(patron_orders: DataFrame, bills: DataFrame) -> DataFrame:
    """Customer orders whose amount or date disagrees with every copy of the bill they link to."""
    copies = distinct_bills(bills).select("sale_id", F.col("sale_date").alias("b_date"),
                                          F.col("total_amount").alias("b_total"))
    j = (patron_orders.select("customer_order_id", "sale_id", "order_date", "total_amount")
         .where(F.col("sale_id").isNotNull()).join(copies, "sale_id"))
    date_eq, total_eq = same("order_date", "b_date"), same("total_amount", "b_total")
    per = (j.groupBy("customer_order_id", "sale_id")
           .agg(F.max((date_eq & total_eq).cast("int")).alias("full"),
                F.max(total_eq.cast("int")).alias("tot"), F.max(date_eq.cast("int")).alias("dat")))
    issue = (F.when((F.col("tot") == 1) & (F.col("dat") == 0), "date")
             .when((F.col("dat") == 1) & (F.col("tot") == 0), "amount").otherwise("both"))
    return per.where(F.col("full") == 0).select("customer_order_id", "sale_id", issue.alias("issue"))


PATRON_SPEND_SQL = """
SELECT customer_id, COUNT(*) AS orders, COUNT(DISTINCT sale_id) AS bills,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS spend, MIN(order_date) AS first_date, MAX(order_date) AS last_date
FROM patron_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

PATRON_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM patron_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS c FROM m GROUP BY customer_id),
a AS (SELECT c.c, m.m - c.c AS k, COUNT(*) AS active FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT c, active AS cohort_size FROM a WHERE k = 0)
SELECT printf('%04d-%02d', a.c // 12, a.c % 12 + 1) AS cohort, CAST(a.k AS INTEGER) AS k, s.cohort_size, a.active,
       a.active / s.cohort_size AS retention
FROM a JOIN s USING (c)
"""

PATRON_ORDER_MISMATCH_SQL = """
WITH j AS (SELECT p.customer_order_id, p.sale_id,
                  (p.order_date IS NOT DISTINCT FROM b.sale_date) AS d,
                  (p.total_amount IS NOT DISTINCT FROM b.total_amount) AS t
           FROM patron_orders p JOIN (SELECT DISTINCT * FROM bills) b ON p.sale_id = b.sale_id),
g AS (SELECT customer_order_id, sale_id, bool_or(d AND t) AS f, bool_or(t) AS tt, bool_or(d) AS dd
      FROM j GROUP BY 1, 2)
SELECT customer_order_id, sale_id,
       CASE WHEN tt AND NOT dd THEN 'date' WHEN dd AND NOT tt THEN 'amount' ELSE 'both' END AS issue
FROM g WHERE NOT f
"""
