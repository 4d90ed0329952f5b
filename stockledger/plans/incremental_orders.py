"""Incremental purchase order totals: merge each day's order lines into the totals so far.

The store keeps one folder of posted lines for each merged batch and commits batches like the stock store.
An order's total is its stored total and the value of all its posted lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import line_value, money, strict_sum, wide
from stockledger.operators.ledger import post_deltas
from stockledger.plans.incremental import commit_batches, merged_batches

_POSTED = "order_detail_id bigint, order_id bigint, worth decimal(21,2)"


def _posted(spark: SparkSession, store: str) -> DataFrame:
    if not merged_batches(spark, store):
        return spark.createDataFrame([], _POSTED)
    return spark.read.schema(_POSTED).parquet(f"{store}/merged")


def merge_order_batches(spark: SparkSession, store: str, lines: DataFrame, batch_ids: Iterable[str],
                        batch_col: str = "batch_id") -> list[str]:
    """Merge the batches ``batch_ids``, in that order, from order lines tagged with their batch.

    Returns the ids that this call merged. Batches merged before are skipped, and a line posts once, in the
    first batch that holds it.
    """
    done = merged_batches(spark, store)
    todo = [b for b in dict.fromkeys(batch_ids) if b not in done]
    if not todo:
        return []
    places = spark.createDataFrame([(b, i) for i, b in enumerate(todo)], f"{batch_col} string, place int")
    line = F.struct("place", "order_id", line_value().alias("worth"))
    fresh = (lines.join(places, batch_col).groupBy("order_detail_id").agg(F.min(line).alias("line"))
             .select("order_detail_id", "line.order_id", "line.worth", "line.place")
             .join(_posted(spark, store).select("order_detail_id"), "order_detail_id", "left_anti"))
    staged = f"{store}/staged-{uuid.uuid4().hex[:12]}"
    fresh.hint("rebalance", "place").write.partitionBy("place").parquet(f"{staged}/batches")
    commit_batches(spark, store, staged, todo)
    return todo


def order_totals_after(spark: SparkSession, store: str, orders: DataFrame) -> DataFrame:
    """Purchase orders with the lines of all merged batches posted to their stored totals."""
    worth = (_posted(spark, store).where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(wide(strict_sum("worth")).alias("posted")))
    totals = post_deltas(orders, "order_id", "total_amount", worth, "posted")
    return totals.select("order_id", "supplier_id", "order_date", money("total_amount").alias("total_amount"))
