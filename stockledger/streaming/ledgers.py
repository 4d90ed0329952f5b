"""Streaming stock and purchase-order ledgers, and low-stock alerts.

Replayed rows are dropped by id. Each micro-batch posts the running balances that it changed, per product or
order, onto the opening table in ``foreachBatch``. No watermark is used, because every row counts whatever its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import money, pour_bottles
from stockledger.operators.ledger import CLOSE_ORDER_TOTALS_SQL, CLOSE_STOCK_SQL
from stockledger.sources.schemas import REORDER_LEVEL
from stockledger.streaming.changelog import current, new_rows, read_log, start, write_batch

_DELTA = T.DecimalType(38, 2)


def stock_rows(line_stream: DataFrame, adjustment_stream: DataFrame) -> DataFrame:
    """Bill lines (``sold``) and adjustments as one stream: ``id, sold``, the drink or product they are ``of_id``, and ``quantity``."""
    return (line_stream.select("sale_detail_id", F.lit(True).alias("sold"), "drink_id", "quantity")
            .union(adjustment_stream.select("adjustment_id", F.lit(False), "product_id", "quantity_change"))
            .toDF("id", "sold", "of_id", "quantity"))


def stock_deltas(recipes: DataFrame, rows: DataFrame) -> DataFrame:
    """Stock delta per product of :func:`stock_rows` that count once each.

    Columns: product_id, s (sum of deltas), n (rows), nn (non-NULL deltas); the balance is
    NULL while n != nn. Equal quantities of a drink or product are counted before they are posted.
    """
    recipe = recipes.select("drink_id", F.col("ingredient_id").alias("product_id"), F.col("quantity").alias("pours"))
    counted = rows.where("of_id IS NOT NULL").groupBy("sold", "of_id", "quantity").agg(F.count(F.lit(1)).alias("rows"))
    usage = (counted.where("sold").join(recipe, F.col("of_id") == F.col("drink_id")).where("product_id IS NOT NULL")
             .select("product_id", (-pour_bottles("pours", counted["quantity"])).cast("decimal(12,2)").alias("d"), "rows"))
    adjusted = counted.where("NOT sold").select("of_id", F.col("quantity").cast("decimal(12,2)"), "rows")
    return (usage.union(adjusted).groupBy("product_id")
            .agg(F.sum(F.col("d") * F.col("rows").cast("decimal(18,0)")).cast(_DELTA).alias("s"), F.sum("rows").alias("n"),
                 F.sum(F.when(F.col("d").isNotNull(), F.col("rows")).otherwise(0)).alias("nn")))


def _posted(df: DataFrame, opening: DataFrame, key: str, value: str, copy: list[str]) -> DataFrame:
    balance = F.when(F.col("n") == F.col("nn"), F.col("_open").cast(_DELTA) + F.col("s"))
    return df.join(opening.withColumnRenamed(value, "_open"), key).select(key, *copy, money(balance).alias(value))


def stock_levels(spark: SparkSession, products: DataFrame, recipes: DataFrame, line_stream: DataFrame,
                 adjustment_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                 alert_level: int | None = None):
    """Keep product stock current; each micro-batch logs the new stock of every changed product.

    With ``alert_level``, each micro-batch also logs an alert row whenever a product's stock
    enters ('enter') or leaves ('leave') the state of being below that level.
    """
    opening = products.select("product_id", "name", "quantity")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(stock_deltas(recipes, new_rows(df, f"{out_dir}/rows", batch_id, ["id", "sold"])), f"{out_dir}/deltas", batch_id)
        deltas = read_log(spark, f"{out_dir}/deltas", batch_id)
        running = (deltas.groupBy("product_id").agg(F.sum("s").cast(_DELTA).alias("s"), F.sum("n").alias("n"),
                                                    F.sum("nn").alias("nn"), F.max("batch").alias("batch"))
                   .where(F.col("batch") == batch_id))
        write_batch(_posted(running, opening, "product_id", "quantity", ["name"]), f"{out_dir}/stock", batch_id)
        if alert_level is not None:
            changed = read_log(spark, f"{out_dir}/stock").where(F.col("batch") == batch_id)
            before = current(spark, f"{out_dir}/stock", ["product_id"], ["name", "quantity"], base=opening,
                             up_to=batch_id - 1).withColumnRenamed("quantity", "_before").drop("name")
            def low(c: str):
                return F.coalesce(F.col(c) < F.lit(alert_level), F.lit(False))
            events = (changed.join(before, "product_id").where(low("quantity") != low("_before"))
                      .select("product_id", "quantity",
                              F.when(low("quantity"), "enter").otherwise("leave").alias("event")))
            write_batch(events, f"{out_dir}/alerts", batch_id)

    return start(stock_rows(line_stream, adjustment_stream), sink, checkpoint, "append", trigger)


def current_stock(spark: SparkSession, products: DataFrame, out_dir: str) -> DataFrame:
    """Stock per product after every processed micro-batch."""
    return current(spark, f"{out_dir}/stock", ["product_id"], ["name", "quantity"],
                   base=products.select("product_id", "name", "quantity"))


def low_stock(spark: SparkSession, products: DataFrame, out_dir: str, level: int = REORDER_LEVEL) -> DataFrame:
    """Products currently below ``level`` (NULL stock is not)."""
    return current_stock(spark, products, out_dir).where(F.col("quantity") < F.lit(level)).select(
        "product_id", "quantity")


def order_totals(spark: SparkSession, orders: DataFrame, order_line_stream: DataFrame, out_dir: str,
                 checkpoint: str, trigger: dict | None = None):
    """Keep purchase order totals current as order lines stream in; each line counts once."""
    value = F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("unit_price")
    running = (order_line_stream.select("order_detail_id", "order_id", "quantity", "unit_price")
               .dropDuplicates(["order_detail_id"]).where(F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.sum(value).cast(_DELTA).alias("s"), F.count(F.lit(1)).alias("n"),
                                        F.count(value).alias("nn")))
    opening = orders.select("order_id", "supplier_id", "order_date", "total_amount")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(_posted(df, opening, "order_id", "total_amount", ["supplier_id", "order_date"]),
                    f"{out_dir}/orders", batch_id)

    return start(running, sink, checkpoint, trigger=trigger)


def current_order_totals(spark: SparkSession, orders: DataFrame, out_dir: str) -> DataFrame:
    """Purchase orders with totals after every processed micro-batch."""
    return current(spark, f"{out_dir}/orders", ["order_id"], ["supplier_id", "order_date", "total_amount"],
                   base=orders)


# Reference SQL of the final streaming states, which equal their batch counterparts.

STREAM_STOCK_LEVELS_SQL = CLOSE_STOCK_SQL
STREAM_ORDER_TOTALS_SQL = CLOSE_ORDER_TOTALS_SQL
STREAM_LOW_STOCK_ALERTS_SQL = f"SELECT product_id, quantity FROM ({CLOSE_STOCK_SQL}) WHERE quantity < 36"
