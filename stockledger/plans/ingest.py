"""Batch ingest: validate new rows for every table, append the valid ones, post only them.

A batch has a folder of its own, ``out``. Each step leaves its result there and is skipped when it is
found done, so running the same batch again after a stop goes on where it stopped.

1. Stage. Omitted columns get their defaults, and rows without a key get the next free ids. Each batch
   table, parents before children, is split into accepted and quarantined rows. Exact repeats are
   collapsed first (a replayed file). A row fails when its key is held by differing rows of the batch
   or already present in the target; when a reference names no parent among the target's rows and the
   batch's accepted parents; or when an enum value or text length breaks the table's rules.
2. Append. Accepted rows are written as files of their own and moved into the target tables, parents
   first, so a reader never sees a child whose parent is not there yet.
3. Post. The new bill lines and adjustments are merged into the target's stock store, and the new order
   lines' values into its order store, under the batch's id. :func:`current_stock` and
   :func:`current_order_totals` read stored values plus everything posted by any batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import money, strict_sum
from stockledger.operators import ledger as ledger_ops
from stockledger.operators import quality as quality_ops
from stockledger.operators.changes import apply_defaults
from stockledger.operators.ids import assign_ids
from stockledger.plans import incremental
from stockledger.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS
from stockledger.sources.tables import read_table, stored_path

# Tables in an order where every parent comes before its children.
PARENTS_FIRST = ("products", "drinks", "staff", "bills", "purchase_orders", "supplier_products",
                 "recipes", "bill_lines", "stock_adjustments", "purchase_lines")


def _batch_violations(spark: SparkSession, name: str, rows: DataFrame, current: DataFrame,
                      parents: Mapping[str, DataFrame]) -> DataFrame:
    """Rule violations of one batch table, in the quality checks' violation layout."""
    one = {name: rows}
    parts = [quality_ops.check_primary_keys(one), quality_ops.check_enums(one),
             quality_ops.check_column_limits(one)]
    key = PRIMARY_KEYS.get(name)
    if key:
        taken = (rows.where(F.col(key).isNotNull()).join(current.select(key), key, "left_semi")
                 .groupBy(key).agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(taken.select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                                  F.lit("existing_key").alias("rule"),
                                  F.col(key).cast("string").alias("bad_value"), "row_count"))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == name and parent in parents:
            known = {child: rows, parent: parents[parent].select(parent_key)}
            found = quality_ops.check_foreign_keys(known)
            parts.append(found.where((F.col("table_name") == child) & (F.col("column_name") == column)))
    return reduce(DataFrame.unionByName, parts)


def with_keys(name: str, rows: DataFrame, current: DataFrame) -> DataFrame:
    """Rows in the declared columns; those without a key are numbered above every known one."""
    key = PRIMARY_KEYS.get(name)
    rows = apply_defaults(rows, name).distinct()
    keyless = rows.where(F.col(key).isNull()) if key else rows.limit(0)
    if keyless.isEmpty():
        return rows
    highest = max(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] for df in (rows, current))
    others = [c for c in rows.columns if c != key]
    numbered = assign_ids(keyless.drop(key), others, key, highest).select(*rows.columns)
    return rows.where(F.col(key).isNotNull()).unionByName(numbered)


def stage_batch(spark: SparkSession, target: str, batch: Mapping[str, DataFrame], out: str) -> dict[str, str]:
    """Validate and stage every batch table; returns the staged folder of each table."""
    staged = {name: f"{out}/staged/{name}" for name in PARENTS_FIRST if name in batch}
    if incremental.exists(spark, f"{out}/staged/_complete"):
        return staged
    parents: dict[str, DataFrame] = {}
    for name in PARENTS_FIRST:
        current = read_table(spark, target, name)
        if name not in batch:
            parents[name] = current
            continue
        # Both halves of the split read the same rows and violations; keep them for the second.
        rows = with_keys(name, batch[name], current).persist(StorageLevel.MEMORY_AND_DISK)
        violations = _batch_violations(spark, name, rows, current, parents).persist(StorageLevel.MEMORY_AND_DISK)
        clean, quarantined = quality_ops.split_failing_rows(name, rows, violations)
        clean.write.mode("overwrite").parquet(staged[name])
        quarantined.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        rows.unpersist()
        violations.unpersist()
        accepted = spark.read.schema(SCHEMAS[name]).parquet(staged[name])
        parents[name] = current.unionByName(accepted)
    fs, mark = incremental.file_system(spark, f"{out}/staged/_complete")
    fs.mkdirs(mark)
    return staged


def append_staged(spark: SparkSession, target: str, staged: Mapping[str, str], out: str) -> None:
    """Move a copy of the staged rows into the target tables, parents first, each file once."""
    for name in PARENTS_FIRST:
        if name not in staged:
            continue
        copy = f"{out}/append/{name}"
        if not incremental.exists(spark, f"{copy}/_SUCCESS"):
            spark.read.schema(SCHEMAS[name]).parquet(staged[name]).write.mode("overwrite").parquet(copy)
        fs, folder = incremental.file_system(spark, copy)
        for status in fs.listStatus(folder):
            file = status.getPath().getName()
            if file.endswith(".parquet"):
                incremental.move(spark, f"{copy}/{file}", f"{stored_path(spark, target, name)}/{file}")


def _stores(target: str) -> tuple[str, str]:
    return f"{target.rstrip('/')}/_posted/stock", f"{target.rstrip('/')}/_posted/orders"


def post_new_rows(spark: SparkSession, target: str, staged: Mapping[str, str], out: str, batch_id: str) -> None:
    """Post the staged lines and adjustments to stock and the staged order lines to order totals, once."""
    def new(name: str) -> DataFrame:
        if name in staged:
            return spark.read.schema(SCHEMAS[name]).parquet(staged[name])
        return spark.createDataFrame([], SCHEMAS[name])

    stock, orders = _stores(target)
    incremental.merge_stock_batch(spark, stock, batch_id, read_table(spark, target, "recipes"), new("bill_lines"),
                                  new("stock_adjustments"))
    own = f"{orders}/batch_id={quote(batch_id, safe='')}"
    if not incremental.exists(spark, own):
        totals = f"{out}/order_totals"
        ledger_ops.order_line_totals(new("purchase_lines")).write.mode("overwrite").parquet(totals)
        incremental.move(spark, totals, own)


def current_stock(spark: SparkSession, target: str) -> DataFrame:
    """Product stock after all posted batches."""
    return incremental.stock_after(spark, _stores(target)[0], read_table(spark, target, "products"))


def current_order_totals(spark: SparkSession, target: str) -> DataFrame:
    """Purchase orders with their totals after all posted batches."""
    orders, store = read_table(spark, target, "purchase_orders"), _stores(target)[1]
    if not incremental.exists(spark, store):
        return orders
    posted = (spark.read.schema("order_id bigint, posted decimal(38,2)").parquet(store)
              .groupBy("order_id").agg(strict_sum("posted").alias("posted")))
    return (ledger_ops.post_deltas(orders, "order_id", "total_amount", posted, "posted")
            .withColumn("total_amount", money("total_amount")).select(*orders.columns))


def ingest_report(spark: SparkSession, batch: Mapping[str, DataFrame], out: str,
                  staged: Mapping[str, str]) -> DataFrame:
    """Rows offered, appended and quarantined per batch table."""
    def count(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    parts = []
    for name in PARENTS_FIRST:
        if name in staged:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), count(batch[name]).alias("offered"),
                count(spark.read.parquet(staged[name])).alias("appended"),
                count(spark.read.parquet(f"{out}/quarantine/{name}")).alias("quarantined")))
    return reduce(DataFrame.unionByName, parts)


def ingest_batch(spark: SparkSession, target: str, batch: Mapping[str, DataFrame], out: str,
                 batch_id: str | None = None) -> DataFrame:
    """Validate, append and post one batch of new rows; returns the per-table report.

    ``out`` is the batch's own folder and, unless ``batch_id`` is given, also its id.
    """
    staged = stage_batch(spark, target, batch, out)
    append_staged(spark, target, staged, out)
    post_new_rows(spark, target, staged, out, batch_id or out)
    return ingest_report(spark, batch, out, staged)
