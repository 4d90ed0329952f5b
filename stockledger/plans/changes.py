"""Bill change jobs: deletion with archiving, tip merges, de-duplication and quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import changes as ops, closed_years, masters, tips
from stockledger.operators.ids import assign_ids
from stockledger.operators.reports import daily_sales
from stockledger.plans import requests
from stockledger.plans.base import output_dir, save, table, tables
from stockledger.sources.schemas import SCHEMAS
from stockledger.sources.tables import write_parquet_all

OLD_BILL_CUTOFF = dt.date(2023, 1, 1)


def _empty_archive(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS["bills"])


def restrict_delete(spark: SparkSession, data_dir: str, cutoff: dt.date = OLD_BILL_CUTOFF) -> DataFrame:
    """Which bills dated before the cutoff are free to delete and which are still referred to."""
    t = tables(spark, data_dir, "bills", "bill_lines", "patron_orders")
    return ops.restrict_delete(t["bills"], t["bill_lines"], t["patron_orders"], cutoff)


def _delete(spark, data_dir, cutoff, out, archive_path):
    t = tables(spark, data_dir, "bills", "bill_lines", "patron_orders")
    outcomes, _, _ = ops.delete_bills(t["bills"], t["bill_lines"], t["patron_orders"], cutoff)
    outcomes = save(outcomes, f"{out}/delete_outcomes")
    archived = outcomes.where(F.col("outcome") == "archived").select(*ops.BILL_COLUMNS)
    existing = spark.read.parquet(archive_path) if archive_path else _empty_archive(spark)
    write_parquet_all([(ops.archive_sales(existing, archived), f"{out}/sales_archive", None),
                       (outcomes.where(F.col("outcome") == "blocked"), f"{out}/blocked_bills", None),
                       (ops.without_archived(t["bills"], archived, cutoff), f"{out}/bills", None)])
    return outcomes, spark.read.parquet(f"{out}/bills")


def delete_old_bills(spark: SparkSession, data_dir: str, cutoff: dt.date = OLD_BILL_CUTOFF,
                     out_dir: str | None = None, archive_path: str | None = None) -> DataFrame:
    """Delete unreferenced bills dated before the cutoff, archiving each; report blocked ones.

    Writes the bills without the archived rows, the archive (upserted by ``sale_id`` into the
    archive at ``archive_path`` when given) and the blocked report to a new folder.
    """
    out = output_dir(spark, "delete_old_bills", out_dir, data_dir)
    outcomes, _ = _delete(spark, data_dir, cutoff, out, archive_path)
    return outcomes


def archive_and_report(spark: SparkSession, data_dir: str, cutoff: dt.date = OLD_BILL_CUTOFF,
                       out_dir: str | None = None) -> DataFrame:
    """Month-end: archive old unreferenced bills, then rebuild the daily report from what remains."""
    out = output_dir(spark, "archive_and_report", out_dir, data_dir)
    _, remaining = _delete(spark, data_dir, cutoff, out, None)
    return save(daily_sales(remaining), f"{out}/daily_sales")


def apply_tip_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the tip change feed into bills and write the merged bills snapshot."""
    t = tables(spark, data_dir, "bills", "tip_updates")
    merged = ops.apply_tip_updates(t["bills"], t["tip_updates"])
    return save(merged, f"{output_dir(spark, 'apply_tip_updates', out_dir, data_dir)}/bills")


def purge_closed_years(spark: SparkSession, data_dir: str, cutoff: dt.date = OLD_BILL_CUTOFF,
                       out_dir: str | None = None) -> DataFrame:
    """Delete bills and purchase orders dated before the cutoff with all that refers to them, or leave them whole.

    Writes the eight tables that take part without the deleted rows, and copies of deleted bills to ``sales_archive``.
    """
    out = output_dir(spark, "purge_closed_years", out_dir, data_dir)
    t = tables(spark, data_dir, *(name for head, (_, _, others) in closed_years.RECORDS.items() for name in (head, *others)))
    outcomes = save(closed_years.closed_records(t, cutoff), f"{out}/outcomes")
    gone = outcomes.where("table_name = 'bills' AND outcome = 'deleted'").select(F.col("id").alias("sale_id")).hint("merge")
    archived = t["bills"].distinct().join(gone, "sale_id", "left_semi").select(*ops.BILL_COLUMNS)
    write_parquet_all([(rows, f"{out}/{name}", None) for name, rows in closed_years.without_closed(t, outcomes).items()]
                      + [(archived, f"{out}/sales_archive", None)])
    return outcomes


def pay_out_tips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly tip payout per employee, and the bills held back because their rows disagree."""
    out = output_dir(spark, "pay_out_tips", out_dir, data_dir)
    t = tables(spark, data_dir, "bills", "tip_updates", "bill_lines", "staff")
    bills = save(tips.settled_bills(ops.apply_tip_updates(t["bills"], t["tip_updates"])), f"{out}/settled_bills")
    save(bills.where("conflict").drop("conflict"), f"{out}/held_back")
    return save(tips.pay_out_tips(bills.where("NOT conflict"), t["bill_lines"], t["staff"]), f"{out}/payouts")


def dedupe_bills(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse repeated bills; write clean bills and quarantine ids whose copies disagree."""
    out = output_dir(spark, "dedupe_bills", out_dir, data_dir)
    flagged = save(ops.dedupe_bills(table(spark, data_dir, "bills")), f"{out}/flagged")
    save(flagged.where(~F.col("conflict")).drop("conflict"), f"{out}/bills")
    save(flagged.where(F.col("conflict")).drop("conflict"), f"{out}/quarantine")
    return flagged


def dedupe_bill_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove replayed bill lines and write the de-duplicated lines."""
    out = output_dir(spark, "dedupe_bill_lines", out_dir, data_dir)
    return save(ops.dedupe_bill_lines(table(spark, data_dir, "bill_lines")), f"{out}/bill_lines")


def quarantine_bill_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split bill lines into clean lines and quarantined lines with their first failed rule."""
    out = output_dir(spark, "quarantine_bill_lines", out_dir, data_dir)
    t = tables(spark, data_dir, "bill_lines", "bills", "drinks", "staff")
    checked = save(ops.quarantine_bill_lines(t["bill_lines"], t["bills"], t["drinks"], t["staff"]),
                   f"{out}/checked")
    save(checked.where(F.col("reason").isNull()).drop("reason"), f"{out}/bill_lines")
    save(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return checked


def bill_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose stored total is not subtotal plus tip."""
    return ops.bill_total_mismatch(table(spark, data_dir, "bills"))


def assign_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive ids for the keyless vendor-product links, ordered by product then vendor."""
    links = table(spark, data_dir, "supplier_products")
    return assign_ids(links, ["product_id", "supplier_id"], "link_id").select(
        "link_id", "supplier_id", "product_id")


def write_archive(archive: DataFrame, deleted: DataFrame, path: str) -> DataFrame:
    """Write the archive with copies of the deleted bills to a new folder and return it."""
    return save(ops.archive_sales(archive, deleted), path)


def rebuild_bill_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct every bill's subtotal and total from its lines and write the bills snapshot."""
    t = tables(spark, data_dir, "bills", "bill_lines")
    corrected = ops.rebuild_bill_totals(t["bills"], t["bill_lines"])
    return save(corrected, f"{output_dir(spark, 'rebuild_bill_totals', out_dir, data_dir)}/bills")


def purge_unused_masters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete products, drinks, staff and purchase orders that nothing refers to; report every row's outcome.

    The four tables are written without the deleted rows.
    """
    out = output_dir(spark, "purge_unused_masters", out_dir, data_dir)
    t = tables(spark, data_dir, *masters.MASTERS, "supplier_products", "recipes", "bill_lines", "stock_adjustments",
               "purchase_lines")
    outcomes = save(masters.master_references(t), f"{out}/outcomes")
    write_parquet_all([(masters.without_deleted(name, t[name], outcomes), f"{out}/{name}", None)
                       for name in masters.MASTERS])
    return outcomes


def delete_requested_rows(spark: SparkSession, data_dir: str, requested: Mapping[str, DataFrame],
                          out_dir: str | None = None) -> DataFrame:
    """Carry out one delete request over several tables; returns ``table_name, id, kept_refs, outcome`` per requested id.

    Writes all tables that take part without the deleted rows, and copies of deleted bills to ``sales_archive``.
    """
    out = output_dir(spark, "delete_requested_rows", out_dir, data_dir)
    names = {name for edge in requests.REFERENCES for name in (edge[0], edge[2])}
    t = tables(spark, data_dir, *sorted(names | set(requested)))
    written = set()

    def keep(name: str, found: DataFrame | None) -> DataFrame:
        left = t[name] if found is None else requests.without_deleted(t[name], requests.KEYS[name], found)
        written.add(name)
        return save(left, f"{out}/{name}")

    outcomes = requests.settle_requests(t, requested, f"{out}/requests", keep=keep)
    for name in t.keys() - written:
        keep(name, outcomes.get(name))
    if "bills" in outcomes:
        gone = outcomes["bills"].where("kept_refs = 0").select(F.col("id").alias("sale_id"))
        save(t["bills"].distinct().join(gone, "sale_id", "left_semi"), f"{out}/sales_archive")
    return reduce(DataFrame.union, (
        found.select(F.lit(name).alias("table_name"), "id", "kept_refs",
                     F.when(F.col("kept_refs") == 0, "deleted").otherwise("blocked").alias("outcome"))
        for name, found in outcomes.items()))
