"""Tip payout: each bill's tip, shared to the cent among the employees who served it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions import month_of, wide
from stockledger.operators.changes import APPLY_TIP_UPDATES_SQL, flag_conflicts


def tip_shares(bills: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """``sale_id, sale_date, employee_id, cents``: the shares above zero of each bill's tip.

    ``bills`` has one row per bill. Cents that can't be shared equally go one each to the lowest employee ids. A tip
    whose bill names no known employee goes to employee NULL. Employees are made distinct before they meet, so a bill
    with very many lines brings no more rows together than there are employees.
    """
    served = (lines.select("sale_id", "employee_id").distinct()
              .join(staff.select("employee_id").distinct(), "employee_id", "left_semi"))
    of_bill = Window.partitionBy("sale_id")
    ranked = served.select("sale_id", "employee_id", F.count("*").over(of_bill).alias("servers"),
                           F.row_number().over(of_bill.orderBy("employee_id")).alias("place"))
    tipped = bills.where("tip > 0").select("sale_id", "sale_date", (F.col("tip") * 100).cast("long").alias("tip_cents"))
    cents = F.expr("tip_cents div coalesce(servers, 1) + int(coalesce(place <= tip_cents % servers, false))")
    return (tipped.join(ranked, "sale_id", "left")
            .select("sale_id", "sale_date", "employee_id", cents.alias("cents")).where("cents > 0"))


def pay_out_tips(bills: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Number of tipped bills and sum of the shares per employee and month."""
    return (tip_shares(bills, lines, staff).groupBy("employee_id", month_of("sale_date").alias("month"))
            .agg(F.count("*").alias("bills"), wide(F.sum("cents").cast("decimal(36,0)") / 100).alias("tips")))


def settled_bills(bills: DataFrame) -> DataFrame:
    """Distinct bills, with ``conflict`` true where rows of one bill still differ and no tip can be paid."""
    return flag_conflicts(bills, "sale_id")


PAY_OUT_TIPS_SQL = f"""
WITH merged AS ({APPLY_TIP_UPDATES_SQL}),
tipped AS (SELECT sale_id, any_value(sale_date) AS sale_date, CAST(any_value(tip) * 100 AS BIGINT) AS cents
           FROM merged GROUP BY sale_id HAVING COUNT(*) = 1 AND SUM(tip) > 0),
served AS (SELECT *, COUNT(*) OVER (PARTITION BY sale_id) AS n,
                  row_number() OVER (PARTITION BY sale_id ORDER BY employee_id) AS place
           FROM (SELECT DISTINCT sale_id, employee_id FROM bill_lines
                 WHERE employee_id IN (SELECT employee_id FROM staff))),
shares AS (SELECT employee_id, sale_date,
                  CASE WHEN n IS NULL THEN cents ELSE cents // n + CASE WHEN place <= cents % n THEN 1 ELSE 0 END END AS share
           FROM tipped LEFT JOIN served USING (sale_id))
SELECT employee_id, strftime(sale_date, '%Y-%m') AS month, COUNT(*) AS bills, CAST(SUM(share) / 100.0 AS DECIMAL(38,2)) AS tips
FROM shares WHERE share > 0 GROUP BY 1, 2
"""
