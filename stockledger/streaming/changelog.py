"""Idempotent per-micro-batch change logs and their compaction.

Each micro-batch writes the new version of every key it changed under ``<root>/batch=<id>``.
A replayed batch id overwrites its own folder, so the log is exactly-once with any sink
that can overwrite a folder. The current state of a key is its version in the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's changes, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_log(spark: SparkSession, root: str, up_to: int | None = None, schema: StructType | None = None) -> DataFrame | None:
    """All logged versions with their ``batch`` number (None when nothing was logged yet)."""
    if not path_exists(spark, root):
        return None
    reader = spark.read.schema(StructType([*schema, StructField("batch", LongType())])) if schema else spark.read
    log = reader.option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")
    if up_to is not None:
        log = log.where(F.col("batch") <= up_to)
    return log


def new_rows(df: DataFrame, root: str, batch_id: int, keys: Sequence[str]) -> DataFrame:
    """Log and return the rows of a micro-batch whose ``keys`` no earlier one held, one row for each; NULL equals NULL.

    The log is all that is remembered: it is joined like any table, so it may outgrow memory. Only keys within the
    range of the micro-batch's own are read; where ids ascend, that skips the files of earlier ones.
    """
    fresh = df.dropDuplicates(list(keys))
    if batch_id and (earlier := read_log(df.sparkSession, root, batch_id - 1, df.schema)) is not None:
        first = F.col(keys[0])
        low, high = df.agg(F.min(first), F.max(first)).first()
        known = earlier.where(first.isNull() | first.between(F.lit(low), F.lit(high))).select(*keys).alias("known")
        same = reduce(lambda a, b: a & b, (F.col(f"fresh.{key}").eqNullSafe(F.col(f"known.{key}")) for key in keys))
        fresh = fresh.alias("fresh").join(known.hint("merge"), same, "left_anti")
    write_batch(fresh, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/batch={batch_id}")


def latest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The version of each key from its highest batch."""
    pick = F.max_by(F.struct(*values), "batch")
    return log.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def current(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str],
            base: DataFrame | None = None, up_to: int | None = None) -> DataFrame | None:
    """Current state: ``base`` with each logged key replaced by its latest version."""
    log = read_log(spark, root, up_to)
    if log is None:
        return base.select(*keys, *values) if base is not None else None
    newest = latest(log, keys, values)
    if base is None:
        return newest
    untouched = base.select(*keys, *values).join(newest.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(newest)


def current_rows(spark: SparkSession, root: str, key: str, base: DataFrame,
                 up_to: int | None = None) -> DataFrame:
    """Like :func:`current` for keys that may hold several rows: every row of a key's latest
    batch replaces all of the key's base rows."""
    cols = base.columns
    log = read_log(spark, root, up_to)
    if log is None:
        return base
    last = log.groupBy(key).agg(F.max("batch").alias("batch"))
    newest = log.join(last, [key, "batch"], "left_semi").select(*cols)
    return base.join(last.select(key), key, "left_anti").select(*cols).unionByName(newest)


def start(stream: DataFrame, sink, checkpoint: str, output_mode: str = "update",
          trigger: dict | None = None, name: str | None = None):
    """Start a streaming query feeding ``sink(batch_df, batch_id)``; default trigger: all data now."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()
