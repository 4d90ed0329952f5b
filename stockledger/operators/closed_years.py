"""Which records of closed years can go: a bill or purchase order with everything that refers to it, or none of it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per head table: its key and date, and the other tables that hold the key. Rows of those with a date must be old too.
RECORDS = {
    "bills": ("sale_id", "sale_date", {"bill_lines": None, "patron_orders": "order_date", "bill_times": None,
                                       "tip_updates": None}),
    "purchase_orders": ("order_id", "order_date", {"purchase_lines": None, "goods_receipts": "received_date"}),
}


def _before(date: str, cutoff: dt.date):
    return F.coalesce(F.col(date) < F.lit(cutoff), F.lit(False))


def _receipts_by_order(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["goods_receipts"].join(tables["purchase_lines"].select("order_detail_id", "order_id").distinct(),
                                         "order_detail_id")


def closed_records(tables: Mapping[str, DataFrame], cutoff: dt.date) -> DataFrame:
    """``table_name, id, row_count, outcome`` for every bill and purchase order dated before ``cutoff``.

    A record with an undated row among those that must be old is blocked. Repeated rows count once; each table is summed
    per record before the sums meet.
    """
    found = []
    for head, (key, date, others) in RECORDS.items():
        requested = (tables[head].groupBy(key).agg(F.bool_and(_before(date, cutoff)).alias("old")).where("old").select(key)
                     .hint("merge"))
        sizes = []
        for name, needed in {head: None, **others}.items():
            rows = _receipts_by_order(tables) if name == "goods_receipts" else tables[name]
            late = ~_before(needed, cutoff) if needed else F.lit(False)
            sizes.append(rows.distinct().groupBy(key).agg(F.count("*").alias("n"), F.bool_or(late).alias("late")))
        found.append(reduce(DataFrame.union, sizes).join(requested, key, "left_semi").groupBy(F.col(key).alias("id"))
                     .agg(F.sum("n").alias("row_count"), F.bool_or("late").alias("late"))
                     .select(F.lit(head).alias("table_name"), "id", "row_count",
                             F.when(F.col("late"), "blocked").otherwise("deleted").alias("outcome")))
    return reduce(DataFrame.union, found)


def without_closed(tables: Mapping[str, DataFrame], outcomes: DataFrame) -> dict[str, DataFrame]:
    """All tables of the records without the deleted ones; rows with a NULL or unknown reference stay.

    The deleted ids grow with the tables and every table needs them, so they are shuffled and never broadcast.
    """
    left = {}
    for head, (key, _, others) in RECORDS.items():
        gone = outcomes.where((F.col("table_name") == head) & (F.col("outcome") == "deleted")).select(F.col("id").alias(key)).hint("merge")
        for name in (head, *others):
            if name == "goods_receipts":
                of_gone = tables["purchase_lines"].join(gone, key, "left_semi").select("order_detail_id").hint("merge")
                rows = tables[name].join(of_gone, "order_detail_id", "left_anti")
            else:
                rows = tables[name].join(gone, key, "left_anti")
            left[name] = rows.select(*tables[name].columns)
    return left


PURGE_CLOSED_YEARS_SQL = """
WITH sizes AS (
  SELECT 'bills' AS t, sale_id AS id, FALSE AS late FROM (SELECT DISTINCT * FROM bills)
  UNION ALL SELECT 'bills', sale_id, FALSE FROM (SELECT DISTINCT * FROM bill_lines)
  UNION ALL SELECT 'bills', sale_id, NOT COALESCE(order_date < DATE '2023-01-01', FALSE) FROM (SELECT DISTINCT * FROM patron_orders)
  UNION ALL SELECT 'bills', sale_id, FALSE FROM (SELECT DISTINCT * FROM bill_times)
  UNION ALL SELECT 'bills', sale_id, FALSE FROM (SELECT DISTINCT * FROM tip_updates)
  UNION ALL SELECT 'purchase_orders', order_id, FALSE FROM (SELECT DISTINCT * FROM purchase_orders)
  UNION ALL SELECT 'purchase_orders', order_id, FALSE FROM (SELECT DISTINCT * FROM purchase_lines)
  UNION ALL SELECT 'purchase_orders', l.order_id, NOT COALESCE(received_date < DATE '2023-01-01', FALSE)
  FROM (SELECT DISTINCT * FROM goods_receipts) g JOIN purchase_lines l ON g.order_detail_id = l.order_detail_id),
heads AS (SELECT 'bills' AS t, sale_id AS id, sale_date AS d FROM bills
          UNION ALL SELECT 'purchase_orders', order_id, order_date FROM purchase_orders),
requested AS (SELECT t, id FROM heads GROUP BY 1, 2 HAVING bool_and(COALESCE(d < DATE '2023-01-01', FALSE)))
SELECT t AS table_name, id, COUNT(*) AS row_count, CASE WHEN bool_or(late) THEN 'blocked' ELSE 'deleted' END AS outcome
FROM sizes JOIN requested USING (t, id) GROUP BY 1, 2
"""
