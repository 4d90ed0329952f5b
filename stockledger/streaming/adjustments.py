"""Streaming stock adjustment reports: per business day (late rows kept) and per arrival hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.streaming.changelog import current, start, write_batch


def adjustments_by_day(spark: SparkSession, adjustment_stream: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None):
    """Count and net change of adjustments per adjustment date, kept current as rows stream in.

    Business dates are not event time here: rows arrive up to weeks after their date and must
    still count, so no watermark is set and the per-date state is bounded by the calendar.
    Repeated ids count once.
    """
    per_day = (adjustment_stream.select("adjustment_id", "adjustment_date", "quantity_change")
               .dropDuplicates(["adjustment_id"])
               .groupBy("adjustment_date")
               .agg(F.count(F.lit(1)).alias("adjustments"), F.sum("quantity_change").cast("long").alias("net_change")))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/by_day", batch_id)

    return start(per_day, sink, checkpoint, trigger=trigger)


def current_adjustments_by_day(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return current(spark, f"{out_dir}/by_day", ["adjustment_date"], ["adjustments", "net_change"])


LOSS_REASONS = ("theft", "spilled")


def hourly_shrinkage(adjustment_stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 hours",
                     trigger: dict | None = None):
    """Theft and spill losses per arrival hour and reason, with bounded state.

    Event time is the arrival stamp ``recorded_at``. Each hour is emitted once, after the
    watermark passes its end plus ``lateness``; copies of an adjustment within the watermark are
    dropped, so both the de-duplication and the window state are evicted as time moves on.
    """
    reason = F.lower("reason")
    losses = (adjustment_stream.withWatermark("recorded_at", lateness)
              .dropDuplicatesWithinWatermark(["adjustment_id"])
              .where(reason.isin(*LOSS_REASONS) & (F.col("quantity_change") < 0))
              .groupBy(F.window("recorded_at", "1 hour").alias("w"), reason.alias("reason"))
              .agg(F.count(F.lit(1)).alias("adjustments"), (-F.sum("quantity_change")).cast("long").alias("bottles_lost"))
              .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "reason",
                      "adjustments", "bottles_lost"))
    return (losses.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


STREAM_ADJUSTMENTS_BY_DAY_SQL = """
SELECT adjustment_date, COUNT(*) AS adjustments, CAST(SUM(quantity_change) AS BIGINT) AS net_change
FROM (SELECT DISTINCT adjustment_id, adjustment_date, quantity_change FROM stock_adjustments)
GROUP BY adjustment_date
"""
