"""Bill changes: appends with column defaults, tip updates, deletion with archiving, de-duplication.

Each job returns new tables instead of updating in place; the caller writes them to a new
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions import line_value, money, same
from stockledger.operators.common import distinct_bills, distinct_lines, spread
from stockledger.sources.schemas import SCHEMAS


def rebuild_bill_totals(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each bill's subtotal to the value of its lines and its total to subtotal plus tip.

    Bills without a line of known value stay exactly as they are. Rows that become identical appear once,
    and running the step on its own result changes nothing.
    """
    worth = (distinct_lines(lines, ["sale_id", "quantity", "unit_price"]).where(F.col("sale_id").isNotNull())
             .select("sale_id", line_value().alias("worth")).where(F.col("worth").isNotNull())
             .groupBy("sale_id").agg(money(F.sum("worth")).alias("worth")))
    known = F.col("worth").isNotNull()
    return (bills.join(worth, "sale_id", "left")
            .select("sale_id", "sale_date", F.coalesce("worth", "sale_total").alias("sale_total"), "tip",
                    F.when(known, money(F.col("worth") + F.col("tip"))).otherwise(F.col("total_amount"))
                    .alias("total_amount"))
            .distinct())


BILL_COLUMNS = ("sale_id", "sale_date", "sale_total", "tip", "total_amount")
LINE_COLUMNS = ("sale_detail_id", "sale_id", "drink_id", "quantity", "unit_price", "employee_id")

# Declared column defaults applied when an insert omits the column: a bill's tip is 0.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {"bills": {"tip": 0}}


def apply_defaults(new_rows: DataFrame, table: str) -> DataFrame:
    """Give omitted columns their declared default, or NULL; an explicit NULL stays NULL."""
    schema = SCHEMAS[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in new_rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return new_rows.select(*cols)


def append_rows(existing: DataFrame, new_rows: DataFrame, table: str) -> DataFrame:
    """Bulk insert by column name: every row kept, omitted columns defaulted."""
    return existing.select(*SCHEMAS[table].fieldNames()).unionByName(apply_defaults(new_rows, table))


def archive_sales(archive: DataFrame, deleted: DataFrame) -> DataFrame:
    """Upsert deleted bills into the archive by ``sale_id``, replacing earlier copies."""
    deleted = deleted.select(*BILL_COLUMNS)
    kept = archive.select(*BILL_COLUMNS).join(deleted.select("sale_id").distinct(), "sale_id", "left_anti")
    return kept.select(*BILL_COLUMNS).unionByName(deleted)


def bill_references(lines: DataFrame, patron_orders: DataFrame, requested: DataFrame) -> DataFrame:
    """Per requested ``sale_id``: distinct bill lines and customer orders that refer to it.

    All three are counted in one aggregation, which takes a task far less memory than joining them.
    """
    none = F.lit(None).cast("long")
    rows = (requested.select("sale_id", F.lit(True).alias("asked"), none.alias("line"), F.lit(0).alias("order"))
            .unionAll(lines.where(F.col("sale_id").isNotNull())
                      .select("sale_id", F.lit(False), "sale_detail_id", F.lit(0)))
            .unionAll(patron_orders.where(F.col("sale_id").isNotNull())
                      .select("sale_id", F.lit(False), none, F.lit(1))))
    return (rows.groupBy("sale_id")
            .agg(F.countDistinct("line").alias("line_refs"), F.sum("order").alias("order_refs"),
                 F.max("asked").alias("asked"))
            .where("asked").drop("asked"))


def restrict_delete(bills: DataFrame, lines: DataFrame, patron_orders: DataFrame,
                    cutoff: dt.date) -> DataFrame:
    """Split a request to delete bills dated before ``cutoff`` by whether anything refers to them.

    Bills with a NULL date are not requested. A bill is blocked while any bill line or
    customer order still carries its id.
    """
    requested = bills.where(F.col("sale_date") < F.lit(cutoff)).select("sale_id")
    refs = bill_references(lines, patron_orders, requested)
    return refs.withColumn("blocked", (F.col("line_refs") + F.col("order_refs")) > 0)


def delete_bills(bills: DataFrame, lines: DataFrame, patron_orders: DataFrame,
                 cutoff: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete unreferenced bills dated before ``cutoff``.

    Returns ``(outcomes, remaining, archived)``: one row per distinct requested bill row with
    outcome 'archived' or 'blocked'; the bills table without the archived rows (every other row
    exactly as it was); and the archived rows.
    """
    status = restrict_delete(bills, lines, patron_orders, cutoff).select("sale_id", "blocked")
    requested_rows = distinct_bills(bills.where(F.col("sale_date") < F.lit(cutoff)))
    outcomes = (requested_rows.join(status, "sale_id")
                .select(*BILL_COLUMNS,
                        F.when(F.col("blocked"), "blocked").otherwise("archived").alias("outcome")))
    archived = outcomes.where(F.col("outcome") == "archived").select(*BILL_COLUMNS)
    return outcomes, without_archived(bills, archived, cutoff), archived


def without_archived(bills: DataFrame, archived: DataFrame, cutoff: dt.date) -> DataFrame:
    """Bills without the archived ones; every other row stays exactly as it was."""
    in_request = F.coalesce(F.col("sale_date") < F.lit(cutoff), F.lit(False))
    remaining = (bills.where(in_request).join(archived.select("sale_id"), "sale_id", "left_anti")
                 .unionByName(bills.where(~in_request)))
    return remaining.select(*BILL_COLUMNS)


def winning_tip_updates(updates: DataFrame) -> DataFrame:
    """Last change per bill: highest ``seq``, then latest ``updated_at``, then highest ``update_id``.

    Repeated rows count once; updates without a ``sale_id`` are ignored. The tip of the winner
    may be an explicit NULL.
    """
    order = F.struct("seq", "updated_at", "update_id", "tip")
    return (updates.where(F.col("sale_id").isNotNull())
            .groupBy("sale_id").agg(F.max(order).alias("w"))
            .select("sale_id", F.col("w.tip").alias("new_tip"), F.col("w.seq").alias("new_seq"),
                    F.col("w.updated_at").alias("new_updated_at"), F.col("w.update_id").alias("new_update_id")))


def apply_tip_updates(bills: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge tip changes into bills and recompute ``total_amount = sale_total + tip`` on updated bills.

    Bills without an update keep their stored total; updates for unknown bills are ignored.
    Rows that become identical appear once. Applying the same feed again changes nothing.
    """
    winners = winning_tip_updates(updates).select("sale_id", "new_tip", F.lit(True).alias("_hit"))
    merged = spread(bills.select(*BILL_COLUMNS), "sale_id").join(winners, "sale_id", "left")
    hit = F.col("_hit").isNotNull()
    return (merged.select(
        "sale_id", "sale_date", "sale_total",
        F.when(hit, F.col("new_tip")).otherwise(F.col("tip")).alias("tip"),
        F.when(hit, money(F.col("sale_total") + F.col("new_tip"))).otherwise(F.col("total_amount"))
        .alias("total_amount"))
        .distinct())


def flag_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows, with ``conflict`` true where differing rows share ``key``.

    Copies collapse map-side first, so only differing versions of a key meet in one task.
    """
    w = Window.partitionBy(key)
    return rows.distinct().withColumn("conflict", F.count(F.lit(1)).over(w) > 1)


def dedupe_bills(bills: DataFrame) -> DataFrame:
    """One row per distinct bill row; ids whose copies disagree are flagged for quarantine."""
    return flag_conflicts(bills.select(*BILL_COLUMNS), "sale_id")


def dedupe_bill_lines(lines: DataFrame) -> DataFrame:
    """Replayed bill lines removed; differing rows sharing an id are kept and flagged."""
    return flag_conflicts(lines.select(*LINE_COLUMNS), "sale_detail_id")


def quarantine_bill_lines(lines: DataFrame, bills: DataFrame, drinks: DataFrame,
                          staff: DataFrame) -> DataFrame:
    """Distinct bill lines with the first rule each fails (NULL when clean).

    Rules, in order: repeated_id, null_sale, unknown_sale, unknown_drink, unknown_employee,
    null_value. A NULL drink or employee passes.
    """
    # The menu and the staff list stay small while sales grow, so no shuffle of the lines is spent on them.
    flagged = dedupe_bill_lines(lines)
    known_sale = bills.select("sale_id").distinct().withColumn("_sale_ok", F.lit(True))
    known_drink = drinks.select("drink_id").distinct().withColumn("_drink_ok", F.lit(True))
    known_emp = staff.select("employee_id").distinct().withColumn("_emp_ok", F.lit(True))
    checked = (flagged.join(known_sale, "sale_id", "left")
               .join(F.broadcast(known_drink), "drink_id", "left")
               .join(F.broadcast(known_emp), "employee_id", "left"))
    reason = (F.when(F.col("conflict"), "repeated_id")
              .when(F.col("sale_id").isNull(), "null_sale")
              .when(F.col("_sale_ok").isNull(), "unknown_sale")
              .when(F.col("drink_id").isNotNull() & F.col("_drink_ok").isNull(), "unknown_drink")
              .when(F.col("employee_id").isNotNull() & F.col("_emp_ok").isNull(), "unknown_employee")
              .when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "null_value"))
    return checked.select(*LINE_COLUMNS, reason.alias("reason"))


def bill_total_mismatch(bills: DataFrame) -> DataFrame:
    """Distinct bills whose stored total is not subtotal + tip (NULL compared as a value)."""
    expected = (F.col("sale_total") + F.col("tip"))
    return (distinct_bills(bills).withColumn("expected", expected)
            .where(~same("total_amount", "expected"))
            .select(*BILL_COLUMNS, F.col("expected").cast("decimal(11,2)").alias("expected")))



APPLY_TIP_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM tip_updates WHERE sale_id IS NOT NULL),
ranked AS (
  SELECT sale_id, tip, row_number() OVER (PARTITION BY sale_id ORDER BY seq DESC, updated_at DESC, update_id DESC) AS rn
  FROM u
), w AS (SELECT sale_id, tip FROM ranked WHERE rn = 1)
SELECT DISTINCT b.sale_id, b.sale_date, b.sale_total,
       CASE WHEN w.sale_id IS NULL THEN b.tip ELSE w.tip END AS tip,
       CASE WHEN w.sale_id IS NULL THEN b.total_amount ELSE CAST(b.sale_total + w.tip AS DECIMAL(10,2)) END AS total_amount
FROM bills b LEFT JOIN w ON b.sale_id = w.sale_id
"""

RESTRICT_DELETE_SQL = """
WITH req AS (SELECT DISTINCT sale_id FROM bills WHERE sale_date < DATE '2023-01-01'),
lr AS (SELECT sale_id, COUNT(DISTINCT sale_detail_id) AS n FROM bill_lines WHERE sale_id IS NOT NULL GROUP BY sale_id),
orr AS (SELECT sale_id, COUNT(*) AS n FROM patron_orders WHERE sale_id IS NOT NULL GROUP BY sale_id)
SELECT r.sale_id, COALESCE(lr.n, 0) AS line_refs, COALESCE(orr.n, 0) AS order_refs,
       COALESCE(lr.n, 0) + COALESCE(orr.n, 0) > 0 AS blocked
FROM req r LEFT JOIN lr ON r.sale_id = lr.sale_id LEFT JOIN orr ON r.sale_id = orr.sale_id
"""

DELETE_OLD_BILLS_SQL = """
WITH req AS (SELECT DISTINCT * FROM bills WHERE sale_date < DATE '2023-01-01'),
refs AS (SELECT sale_id FROM bill_lines WHERE sale_id IS NOT NULL
         UNION SELECT sale_id FROM patron_orders WHERE sale_id IS NOT NULL)
SELECT r.*, CASE WHEN r.sale_id IN (SELECT sale_id FROM refs) THEN 'blocked' ELSE 'archived' END AS outcome
FROM req r
"""

ARCHIVE_AND_REPORT_SQL = """
WITH refs AS (SELECT sale_id FROM bill_lines WHERE sale_id IS NOT NULL
              UNION SELECT sale_id FROM patron_orders WHERE sale_id IS NOT NULL),
remaining AS (
  SELECT DISTINCT * FROM bills
  WHERE NOT (COALESCE(sale_date < DATE '2023-01-01', FALSE) AND sale_id NOT IN (SELECT sale_id FROM refs))
)
SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales FROM remaining GROUP BY sale_date
"""

DEDUPE_BILLS_SQL = """
SELECT *, COUNT(*) OVER (PARTITION BY sale_id) > 1 AS conflict FROM (SELECT DISTINCT * FROM bills)
"""

DEDUPE_BILL_LINES_SQL = """
SELECT *, COUNT(*) OVER (PARTITION BY sale_detail_id) > 1 AS conflict FROM (SELECT DISTINCT * FROM bill_lines)
"""

QUARANTINE_BILL_LINES_SQL = """
WITH d AS (SELECT *, COUNT(*) OVER (PARTITION BY sale_detail_id) > 1 AS conflict FROM (SELECT DISTINCT * FROM bill_lines))
SELECT sale_detail_id, sale_id, drink_id, quantity, unit_price, employee_id,
  CASE WHEN conflict THEN 'repeated_id'
       WHEN sale_id IS NULL THEN 'null_sale'
       WHEN sale_id NOT IN (SELECT sale_id FROM bills WHERE sale_id IS NOT NULL) THEN 'unknown_sale'
       WHEN drink_id IS NOT NULL AND drink_id NOT IN (SELECT drink_id FROM drinks WHERE drink_id IS NOT NULL) THEN 'unknown_drink'
       WHEN employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL) THEN 'unknown_employee'
       WHEN quantity IS NULL OR unit_price IS NULL THEN 'null_value' END AS reason
FROM d
"""

BILL_TOTAL_MISMATCH_SQL = """
SELECT *, CAST(sale_total + tip AS DECIMAL(11,2)) AS expected FROM (SELECT DISTINCT * FROM bills)
WHERE total_amount IS DISTINCT FROM sale_total + tip
"""

REBUILD_BILL_TOTALS_SQL = """
WITH worth AS (
  SELECT sale_id, CAST(SUM(quantity * unit_price) AS DECIMAL(10,2)) AS worth
  FROM (SELECT DISTINCT * FROM bill_lines) GROUP BY sale_id HAVING COUNT(quantity * unit_price) > 0
)
SELECT DISTINCT b.sale_id, sale_date, COALESCE(worth, sale_total) AS sale_total, tip,
       CASE WHEN worth IS NULL THEN total_amount ELSE CAST(worth + tip AS DECIMAL(10,2)) END AS total_amount
FROM bills b LEFT JOIN worth w ON b.sale_id = w.sale_id
"""
