"""Stored tables that nightly runs change where they lie.

A store is one folder that holds ``version=<n>`` folders. Each has the tables ``products`` and ``purchase_orders`` and
the names of all ``runs`` posted so far. A run builds the next version in a folder of its own and then renames it, so
readers see all of its postings or none, and a run that breaks off leaves the tables as they were. A run whose name is
posted already does nothing. :func:`current` is a data folder like any other, so every job can read the stored tables.

Versions that are no longer read may be deleted by hand; each stands alone. Of two runs at once, only one is kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import money
from stockledger.operators import ledger
from stockledger.plans.incremental import file_system, move
from stockledger.sources.tables import read_table, write_parquet_all

_VERSION = "version="


def _newest(spark: SparkSession, store: str) -> int | None:
    """Number of the newest version; None if there is none."""
    fs, folder = file_system(spark, store)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name.removeprefix(_VERSION)) for name in names if name.startswith(_VERSION)), default=None)


def _commit(spark: SparkSession, store: str, version: int, products: DataFrame, orders: DataFrame, runs: DataFrame) -> None:
    staged = f"{store}/staged-{uuid.uuid4().hex[:12]}"
    write_parquet_all([(products, f"{staged}/products", None), (orders, f"{staged}/purchase_orders", None),
                       (runs.coalesce(1), f"{staged}/runs", None)])
    move(spark, staged, f"{store}/{_VERSION}{version}")


def open_store(spark: SparkSession, store: str, products: DataFrame, orders: DataFrame) -> bool:
    """Copy the tables into ``store`` unless it holds some already; True if they were copied."""
    if _newest(spark, store) is not None:
        return False
    _commit(spark, store, 0, products, orders, spark.createDataFrame([], "run string"))
    return True


def current(spark: SparkSession, store: str) -> str:
    """The data folder with the newest stored tables."""
    version = _newest(spark, store)
    if version is None:
        raise FileNotFoundError(f"no stored tables in {store}")
    return f"{store}/{_VERSION}{version}"


def post_run(spark: SparkSession, store: str, run: str, recipes: DataFrame, lines: DataFrame, adjustments: DataFrame,
             order_lines: DataFrame) -> bool:
    """Post sold lines, adjustments and purchase lines to the stored tables; False if ``run`` was posted before.

    All other columns stay as they are. The rows of one line or adjustment belong in one run.
    """
    folder = current(spark, store)
    runs = spark.read.schema("run string").parquet(f"{folder}/runs")
    if runs.where(F.col("run") == run).count():
        return False
    stored = read_table(spark, folder, "products")
    stock = ledger.post_deltas(stored, "product_id", "quantity", ledger.product_usage(lines, recipes), "used", -1)
    stock = ledger.post_deltas(stock, "product_id", "quantity", ledger.product_adjustments(adjustments), "adjusted")
    orders = read_table(spark, folder, "purchase_orders")
    totals = ledger.post_deltas(orders, "order_id", "total_amount", ledger.order_line_totals(order_lines), "posted")
    _commit(spark, store, int(folder.rpartition(_VERSION)[2]) + 1,
            stock.withColumn("quantity", money("quantity")).select(*stored.columns),
            totals.withColumn("total_amount", money("total_amount")).select(*orders.columns),
            runs.union(spark.createDataFrame([(run,)], "run string")))
    return True


def stored_amounts(spark: SparkSession, store: str) -> DataFrame:
    """``table_name, id, amount``: the stock of each stored product and the total of each stored purchase order."""
    folder = current(spark, store)
    return (read_table(spark, folder, "products")
            .select(F.lit("products").alias("table_name"), F.col("product_id").alias("id"), F.col("quantity").alias("amount"))
            .union(read_table(spark, folder, "purchase_orders")
                   .select(F.lit("purchase_orders"), "order_id", "total_amount")))
