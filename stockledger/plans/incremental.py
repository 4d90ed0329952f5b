"""Incremental stock: merge each day's sales and adjustments into the stock so far.

A store holds the opening stock and one folder for each merged batch, ``merged/batch_id=<id>``, with
the batch's net change per product and the line and adjustment rows that it posted. Stock is the
opening plus all changes.

The changes of all submitted batches are computed in one pass and staged. Then each batch is committed
on its own, in the order given, by renaming its staged folder into place. A stop loses no committed
batch, and submitting the same list again goes on with the first one missing. A batch id that is already
there is skipped, and a line or adjustment that an earlier batch posted isn't posted again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import money, pour_bottles, strict_sum
from stockledger.operators import ledger as ledger_ops

_WIDE = T.DecimalType(38, 2)
_CHANGE, _LINE, _ADJUSTMENT = "change", "line", "adjustment"
#: ``change`` rows have product_id and delta; posted rows have their id, drink or product id and quantity.
_MERGED = "kind string, product_id bigint, delta decimal(38,2), id bigint, of_id bigint, quantity int"
_POSTED = ("kind", "id", "of_id", "quantity")


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = file_system(spark, path)
    return fs.exists(at)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a name that isn't taken."""
    fs, old = file_system(spark, source)
    new = file_system(spark, target)[1]
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"can't move {source} to {target}")


def open_snapshot(spark: SparkSession, store: str, products: DataFrame) -> bool:
    """Start from the stored product stock unless ``store`` has an opening; True if it was started."""
    if exists(spark, f"{store}/opening/_SUCCESS"):
        return False
    products.select("product_id", "name", F.col("quantity").cast(_WIDE)).write.mode("overwrite").parquet(
        f"{store}/opening")
    return True


def merged_batches(spark: SparkSession, store: str) -> set[str]:
    """Ids of the batches merged so far."""
    fs, folder = file_system(spark, f"{store}/merged")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return {unquote(n.partition("=")[2]) for n in names if n.startswith("batch_id=")}


def _merged(spark: SparkSession, store: str) -> DataFrame:
    if not merged_batches(spark, store):
        return spark.createDataFrame([], _MERGED)
    return spark.read.schema(_MERGED).parquet(f"{store}/merged")


def _new_rows(spark: SparkSession, store: str, lines: DataFrame, adjustments: DataFrame,
              places: DataFrame, batch_col: str) -> DataFrame:
    """Rows that no merged batch has posted, each in the first of the submitted batches that holds it."""
    rows = (lines.select(F.lit(_LINE).alias("kind"), F.col("sale_detail_id").alias("id"),
                         F.col("drink_id").alias("of_id"), "quantity", F.col(batch_col).alias("batch_id"))
            .union(adjustments.select(F.lit(_ADJUSTMENT), "adjustment_id", "product_id", "quantity_change", batch_col)))
    # The list of batches is short, while one batch may hold most rows: a shuffle by batch would put them into one task.
    submitted = rows.join(F.broadcast(places), "batch_id").select(*_POSTED, "place")
    posted = _merged(spark, store).where(F.col("kind") != _CHANGE).select(*_POSTED, F.lit(-1).alias("place"))
    # Posted rows are found in the same aggregation: a join by these columns would shuffle all rows once more.
    return submitted.union(posted).groupBy(*_POSTED).agg(F.min("place").alias("place")).where("place >= 0")


def _changes(rows: DataFrame, recipes: DataFrame) -> DataFrame:
    """Net change per batch and product: minus recipe usage, plus adjustments; NULL if any part is NULL."""
    sold = (rows.where((F.col("kind") == _LINE) & F.col("of_id").isNotNull())
            .groupBy("place", F.col("of_id").alias("drink_id"), F.col("quantity").alias("sold"))
            .agg(F.count(F.lit(1)).alias("lines")))
    recipe = recipes.select("drink_id", F.col("ingredient_id").alias("product_id"), F.col("quantity").alias("pours"))
    used = (sold.join(recipe, "drink_id")
            .select("place", "product_id", (-pour_bottles("pours", "sold").cast(_WIDE) * F.col("lines")).cast(_WIDE)
                    .alias("delta")))
    adjusted = rows.where(F.col("kind") == _ADJUSTMENT).select("place", F.col("of_id").alias("product_id"),
                                                               F.col("quantity").cast(_WIDE).alias("delta"))
    return (used.union(adjusted).where("product_id IS NOT NULL").groupBy("place", "product_id")
            .agg(strict_sum("delta").cast(_WIDE).alias("delta")))


def merge_stock_batches(spark: SparkSession, store: str, recipes: DataFrame, lines: DataFrame,
                        adjustments: DataFrame, batch_ids: Iterable[str], batch_col: str = "batch_id") -> list[str]:
    """Merge the batches ``batch_ids``, in that order, from rows tagged with their batch in ``batch_col``.

    Returns the ids that this call merged. Ids that are merged already or repeated are skipped; a batch
    without rows is merged as an empty one.
    """
    done = merged_batches(spark, store)
    todo = [b for b in dict.fromkeys(batch_ids) if b not in done]
    if not todo:
        return []
    places = spark.createDataFrame([(b, i) for i, b in enumerate(todo)], "batch_id string, place int")
    # Spark would read all rows to join them to the list of batches; this skips files and row groups without a batch of it.
    lines, adjustments = (rows.where(F.col(batch_col).isin(todo)) for rows in (lines, adjustments))
    staged = f"{store}/staged-{uuid.uuid4().hex[:12]}"
    _new_rows(spark, store, lines, adjustments, places, batch_col).write.parquet(f"{staged}/rows")
    rows = spark.read.parquet(f"{staged}/rows")
    empty = F.lit(None)
    both = (_changes(rows, recipes).select("place", F.lit(_CHANGE).alias("kind"), "product_id", "delta",
                                           empty.cast("long").alias("id"), empty.cast("long").alias("of_id"),
                                           empty.cast("int").alias("quantity"))
            .unionByName(rows.select("place", *_POSTED, empty.cast("long").alias("product_id"),
                                     empty.cast(_WIDE).alias("delta"))))
    both.hint("rebalance", "place").write.partitionBy("place").parquet(f"{staged}/batches")
    commit_batches(spark, store, staged, todo)
    return todo


def commit_batches(spark: SparkSession, store: str, staged: str, todo: list[str]) -> None:
    """Commit staged batches one by one, in order; a batch without rows becomes an empty folder."""
    for place, batch_id in enumerate(todo):
        source, target = f"{staged}/batches/place={place}", f"{store}/merged/batch_id={quote(batch_id, safe='')}"
        if exists(spark, source):
            move(spark, source, target)
        else:
            fs, folder = file_system(spark, target)
            fs.mkdirs(folder)


def merge_stock_batch(spark: SparkSession, store: str, batch_id: str, recipes: DataFrame,
                      lines: DataFrame, adjustments: DataFrame) -> bool:
    """Merge one batch of new bill lines and adjustments; False if its id was merged before."""
    tag = F.lit(batch_id).alias("_batch")
    return bool(merge_stock_batches(spark, store, recipes, lines.select("*", tag), adjustments.select("*", tag),
                                    [batch_id], "_batch"))


def stock_after(spark: SparkSession, store: str, opening: DataFrame) -> DataFrame:
    """Stock per product: the opening stock and the changes of all merged batches."""
    changes = (_merged(spark, store).where(F.col("kind") == _CHANGE).groupBy("product_id")
               .agg(strict_sum("delta").cast(_WIDE).alias("delta")))
    stock = ledger_ops.post_deltas(opening.select("product_id", "name", "quantity"), "product_id", "quantity",
                                   changes, "delta")
    return stock.select("product_id", "name", money("quantity").alias("quantity"))


def read_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """Current stock per product."""
    opening = spark.read.schema("product_id bigint, name string, quantity decimal(38,2)").parquet(f"{store}/opening")
    return stock_after(spark, store, opening)
