"""Daily and monthly sales that stay right while bills are corrected and deleted.

Each micro-batch logs the bills whose winning change is another one than before, with both changes, and turns them into
images of the bill: what the old image added to its day is taken back, and what the new one holds is added. A late
change that doesn't win isn't logged. Earlier winners are joined from the log like any table, so none are held in memory.

Each micro-batch writes the state of all days, one row a day, from the state that the batch before it left. So a
batch that is run again gives the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import money, month_of, wide
from stockledger.operators.common import distinct_bills
from stockledger.plans.incremental import exists, file_system
from stockledger.streaming.changelog import read_log, start, write_batch

#: What became of a bill: as it was opened, with another tip, or deleted.
OPENED, TIP, DELETED = 0, 1, 2


def _new_winners(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Log and return ``sale_id, before, after`` of each bill for which these changes hold a better one than all before."""
    best = df.groupBy("sale_id").agg(F.max(F.struct("seq", "at", "update_id", "kind", "cents")).alias("after"))
    earlier = read_log(df.sparkSession, root, batch_id - 1) if batch_id else None
    if earlier is None:
        won = best.withColumn("before", F.lit(None).cast(best.schema["after"].dataType))
    else:
        rank = {side: F.struct(*(f"{side}.{c}" for c in ("seq", "at", "update_id"))) for side in ("before", "after")}
        won = (best.join(earlier.groupBy("sale_id").agg(F.max("after").alias("before")), "sale_id", "left")
               .where(F.col("before").isNull() | (rank["after"] > rank["before"])))
    write_batch(won.select("sale_id", "before", "after"), root, batch_id)
    return df.sparkSession.read.parquet(f"{root}/batch={batch_id}")


def _day_sums(rows: DataFrame, sign: Column) -> DataFrame:
    """Rows, known totals and their sum per day, each row counted with its sign."""
    known = F.when(F.col("total_amount").isNotNull(), sign).otherwise(F.lit(0))
    return rows.groupBy("sale_date").agg(F.sum(sign).cast("long").alias("bills"), F.sum(known).cast("long").alias("known"),
                                         wide(F.sum(F.coalesce("total_amount", F.lit(0)) * sign)).alias("total"))


def _images(bills: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of the changed bills before (sign -1) and after (sign 1) the change; equal rows of a bill appear once."""
    both = F.inline(F.array(*(
        F.struct(F.lit(sign).alias("sign"), F.coalesce(f"{side}.kind", F.lit(OPENED)).alias("kind"),
                 F.col(f"{side}.cents").alias("cents"))
        for sign, side in ((-1, "before"), (1, "after")))))
    new_tip = money(F.col("cents").cast("decimal(20,0)") / 100)
    changed = F.col("kind") == TIP
    return (bills.join(changes.select("sale_id", both), "sale_id").where(F.col("kind") != DELETED)
            .withColumn("tip", F.when(changed, new_tip).otherwise(F.col("tip")))
            .withColumn("total_amount", F.when(changed, money(F.col("sale_total") + F.col("tip"))).otherwise(F.col("total_amount")))
            .select("sign", "sale_id", "sale_date", "sale_total", "tip", "total_amount").distinct())


def _last_batch(spark: SparkSession, root: str, before: int | None = None) -> int:
    fs, folder = file_system(spark, root)
    names = (status.getPath().getName() for status in fs.listStatus(folder))
    done = [int(n.removeprefix("batch=")) for n in names if n.startswith("batch=") and exists(spark, f"{root}/{n}/_SUCCESS")]
    return max(n for n in done if before is None or n < before)


def corrected_sales(spark: SparkSession, bills: DataFrame, change_stream: DataFrame, out_dir: str, checkpoint: str,
                    trigger: dict | None = None):
    """Keep daily and monthly sales current while changes to ``bills`` stream in.

    A change has ``sale_id, seq, updated_at, update_id``, the new ``tip`` and ``deleted``. The one with the highest
    ``seq`` wins, then the latest, then the one with the highest id. Changes without a ``sale_id`` are ignored, and
    changes to unknown bills change nothing. ``bills`` must be the same table at every restart.
    """
    days = f"{out_dir}/days"
    if not exists(spark, f"{days}/batch=-1/_SUCCESS"):
        write_batch(_day_sums(distinct_bills(bills), F.lit(1)).withColumn("updated", F.lit(True)), days, -1)
    changes = (change_stream.where("sale_id IS NOT NULL")
               .select("sale_id", "seq", F.unix_micros("updated_at").alias("at"), "update_id",
                       F.when(F.col("deleted"), DELETED).otherwise(TIP).alias("kind"),
                       (F.col("tip") * 100).cast("long").alias("cents")))

    def sink(df: DataFrame, batch_id: int) -> None:
        won = _new_winners(df, f"{out_dir}/winners", batch_id)
        last = spark.read.parquet(f"{days}/batch={_last_batch(spark, days, batch_id)}")
        moved = _day_sums(_images(bills, won), F.col("sign")).withColumn("updated", F.lit(True))
        now = (last.withColumn("updated", F.lit(False)).unionByName(moved).groupBy("sale_date")
               .agg(F.sum("bills").alias("bills"), F.sum("known").alias("known"), wide(F.sum("total")).alias("total"),
                    F.max("updated").alias("updated")))
        write_batch(now, days, batch_id)
        write_batch(_report(spark.read.parquet(f"{days}/batch={batch_id}"), month_of("sale_date").alias("month")),
                    f"{out_dir}/months", batch_id)

    return start(changes, sink, checkpoint, "append", trigger)


def _report(days: DataFrame, label: Column) -> DataFrame:
    return (days.where("bills > 0").groupBy(label)
            .agg(F.when(F.sum("known") > 0, wide(F.sum("total"))).alias("total_sales")))


def corrected_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Total per day over the bills that are left; days without bills have no row."""
    days = f"{out_dir}/days"
    return _report(spark.read.parquet(f"{days}/batch={_last_batch(spark, days)}"), F.col("sale_date"))


def corrected_monthly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The same per month."""
    days = f"{out_dir}/days"
    return _report(spark.read.parquet(f"{days}/batch={_last_batch(spark, days)}"), month_of("sale_date").alias("month"))
