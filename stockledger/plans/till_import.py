"""Import bills and lines that come from the tills without ids.

A till only knows its own references. The import numbers the new bills above the highest stored id and keeps
which reference got which id; the lines find their bill's id there and are then numbered themselves. Both
numberings follow the references, so files may be split or ordered in any way.

Like a batch ingest, each import has a folder of its own. Its ids are settled and written there before any
table changes, so an import that broke off goes on with the same ids and appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import money
from stockledger.operators import ledger
from stockledger.operators.changes import apply_defaults
from stockledger.operators.ids import assign_ids
from stockledger.plans import incremental
from stockledger.plans.base import save
from stockledger.plans.ingest import append_staged
from stockledger.sources.tables import read_table

_STORED = ("sale_date", "sale_total", "total_amount")


def _highest(table: DataFrame, key: str) -> int:
    return table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def number_bills(bills: DataFrame, highest: int) -> tuple[DataFrame, DataFrame]:
    """``(numbered, conflicting)``: one row with a ``sale_id`` for each reference, and rows of doubtful ones.

    Copies of a bill must agree in every column given, also in those that aren't stored. References whose copies
    differ and bills without a reference are doubtful.
    """
    copies = bills.distinct()
    per_ref = copies.groupBy("till_ref").agg(F.count(F.lit(1)).alias("copies"),
                                             F.any_value(F.struct(*_STORED)).alias("bill"))
    sound = per_ref.where("copies = 1 AND till_ref IS NOT NULL").select("till_ref", "bill.*")
    return assign_ids(sound, ["till_ref"], "sale_id", highest), copies.join(sound, "till_ref", "left_anti")


def number_lines(lines: DataFrame, id_map: DataFrame, highest: int) -> tuple[DataFrame, DataFrame]:
    """``(numbered, left over)``: lines with their bill's id and one of their own, and lines of no imported bill.

    ``id_map`` has the ``sale_id`` of each ``till_ref``. Lines are numbered by bill, then by ``line_ref``.
    """
    linked = lines.distinct().join(id_map.select("till_ref", "sale_id"), "till_ref")
    return (assign_ids(linked, ["sale_id", "line_ref"], "sale_detail_id", highest),
            lines.join(id_map, "till_ref", "left_anti").distinct())


def import_till_sales(spark: SparkSession, target: str, bills: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Import new sales into the tables of ``target``; returns one row per imported bill.

    ``bills`` has ``till_ref, sale_date, sale_total, total_amount``, and ``lines`` has ``line_ref, till_ref,
    drink_id, quantity, unit_price, employee_id``. Stock after the import, less what the new lines used, is
    written to ``<out>/products``, and what couldn't be imported to ``<out>/quarantine``.
    """
    staged = {name: f"{out}/staged/{name}" for name in ("bills", "bill_lines")}
    if not incremental.exists(spark, f"{out}/staged/_complete"):
        # Both are read several times; what they come from may be costly to compute.
        bills, lines = save(bills, f"{out}/received/bills"), save(lines, f"{out}/received/bill_lines")
        numbered, conflicting = number_bills(bills, _highest(read_table(spark, target, "bills"), "sale_id"))
        id_map = save(numbered, f"{out}/id_map")
        save(conflicting, f"{out}/quarantine/bills")
        save(apply_defaults(id_map, "bills"), staged["bills"])
        numbered, left = number_lines(lines, id_map, _highest(read_table(spark, target, "bill_lines"), "sale_detail_id"))
        save(apply_defaults(numbered, "bill_lines"), staged["bill_lines"])
        save(left, f"{out}/quarantine/bill_lines")
        fs, mark = incremental.file_system(spark, f"{out}/staged/_complete")
        fs.mkdirs(mark)
    append_staged(spark, target, staged, out)

    new = spark.read.parquet(staged["bill_lines"])
    products = read_table(spark, target, "products")
    usage = ledger.product_usage(new, read_table(spark, target, "recipes"))
    stock = ledger.post_deltas(products, "product_id", "quantity", usage, "used", -1)
    save(stock.withColumn("quantity", money("quantity")).select(*products.columns), f"{out}/products")
    per_bill = new.groupBy("sale_id").agg(F.count(F.lit(1)).alias("line_count"), F.min("sale_detail_id").alias("first_line_id"))
    return (spark.read.parquet(f"{out}/id_map").join(spark.read.parquet(staged["bills"]).select("sale_id", "tip"), "sale_id")
            .join(per_bill, "sale_id", "left")
            .select("till_ref", "sale_id", "sale_date", "sale_total", "tip", "total_amount",
                    F.coalesce("line_count", F.lit(0)).alias("line_count"), "first_line_id"))
