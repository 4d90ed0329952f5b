"""Streaming bill jobs: tip merges, daily and monthly sales, employee revenue, exactly-once line loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import line_value, money, month_of, wide
from stockledger.operators.changes import APPLY_TIP_UPDATES_SQL
from stockledger.operators.reports import DAILY_SALES_SQL, SALES_BY_EMPLOYEE_SQL, revenue_by_name
from stockledger.sources.schemas import MONEY, SCHEMAS
from stockledger.streaming.changelog import current, current_rows, new_rows, read_log, start, write_batch

BILL_COLUMNS = ("sale_id", "sale_date", "sale_total", "tip", "total_amount")


def tip_merge(spark: SparkSession, bills: DataFrame, update_stream: DataFrame, out_dir: str,
              checkpoint: str, trigger: dict | None = None):
    """Merge a tip change feed into bills as it streams.

    State keeps the winning change per bill (highest seq, then latest updated_at, then highest
    update_id), so a late change never overrides a later one and a repeated change is a no-op.
    Each micro-batch logs the merged rows of every bill whose winner it changed.
    """
    winners = (update_stream.where(F.col("sale_id").isNotNull()).groupBy("sale_id")
               .agg(F.max(F.struct("seq", "updated_at", "update_id", "tip")).alias("w")))
    base = bills.select(*BILL_COLUMNS)

    def sink(df: DataFrame, batch_id: int) -> None:
        merged = (base.join(df.select("sale_id", F.col("w.tip").alias("_tip")), "sale_id")
                  .select("sale_id", "sale_date", "sale_total", F.col("_tip").alias("tip"),
                          money(F.col("sale_total") + F.col("_tip")).alias("total_amount")))
        write_batch(merged, f"{out_dir}/bills", batch_id)

    return start(winners, sink, checkpoint, trigger=trigger)


def current_bills(spark: SparkSession, bills: DataFrame, out_dir: str) -> DataFrame:
    """The bills snapshot after every processed micro-batch (distinct rows)."""
    return current_rows(spark, f"{out_dir}/bills", "sale_id", bills.select(*BILL_COLUMNS)).distinct()


def daily_sales(spark: SparkSession, bill_stream: DataFrame, out_dir: str, checkpoint: str,
                trigger: dict | None = None):
    """Keep daily sales (and the monthly report alongside) current as bills stream in.

    Identical rows count once however often they are delivered; late bills still count.
    Each micro-batch logs its changed days, then recomputes and logs the months they fall in.
    """
    totals = (bill_stream.select(*BILL_COLUMNS).dropDuplicates()
              .groupBy("sale_date").agg(wide(F.sum("total_amount")).alias("total_sales")))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/daily", batch_id)
        days = current(spark, f"{out_dir}/daily", ["sale_date"], ["total_sales"], up_to=batch_id)
        touched = df.select(month_of("sale_date").alias("_m")).distinct()
        dated = days.withColumn("month", month_of("sale_date"))
        months = (dated.join(touched, dated["month"].eqNullSafe(touched["_m"]), "left_semi")
                  .groupBy("month").agg(wide(F.sum("total_sales")).alias("total_sales")))
        write_batch(months, f"{out_dir}/monthly", batch_id)

    return start(totals, sink, checkpoint, trigger=trigger)


def current_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return current(spark, f"{out_dir}/daily", ["sale_date"], ["total_sales"])


def current_monthly_sales(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return current(spark, f"{out_dir}/monthly", ["month"], ["total_sales"])


def employee_revenue(spark: SparkSession, bills: DataFrame, staff: DataFrame, line_stream: DataFrame,
                     out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep line revenue per employee current as bill lines stream in; each line counts once.

    Each micro-batch logs what its new lines add to their employees.
    """
    lines = line_stream.select("sale_detail_id", "sale_id", "employee_id", "quantity", "unit_price")

    def sink(df: DataFrame, batch_id: int) -> None:
        added = (new_rows(df, f"{out_dir}/lines", batch_id, ["sale_detail_id"])
                 .where(F.col("sale_id").isNotNull() & F.col("employee_id").isNotNull())
                 .join(bills.select("sale_id"), "sale_id", "left_semi")
                 .join(staff.select("employee_id"), "employee_id", "left_semi")
                 .groupBy("employee_id").agg(wide(F.sum(line_value())).alias("revenue")))
        write_batch(added, f"{out_dir}/employees", batch_id)

    return start(lines, sink, checkpoint, "append", trigger)


def current_sales_by_employee(spark: SparkSession, staff: DataFrame, out_dir: str) -> DataFrame:
    log = read_log(spark, f"{out_dir}/employees")
    if log is None:
        log = spark.createDataFrame([], "employee_id long, revenue decimal(38,2)")
    return revenue_by_name(log.groupBy("employee_id").agg(wide(F.sum("revenue")).alias("revenue")), staff)


def hourly_sales(spark: SparkSession, bill_stream: DataFrame, time_stream: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None):
    """Keep bill count and sales per UTC clock hour current as bills and their times arrive as two streams.

    A bill counts once both its rows are there, whichever comes first. A micro-batch matches its new bills with all
    times and its new times with the earlier bills, so it logs only its own additions to the hours that it touches.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sold_at") / 3600) * 3600)
    unpaid = [F.lit(None).cast(SCHEMAS["bills"][c].dataType).alias(c) for c in BILL_COLUMNS[1:]]
    rows = (bill_stream.select(*BILL_COLUMNS, F.lit(None).cast("timestamp").alias("sold_hour"))
            .union(time_stream.where("sold_at IS NOT NULL").select("sale_id", *unpaid, hour)).where("sale_id IS NOT NULL"))

    def sink(df: DataFrame, batch_id: int) -> None:
        is_time = F.col("sold_hour").isNotNull()
        new_times = new_rows(df.where(is_time).select("sale_id", "sold_hour"), f"{out_dir}/times", batch_id, ["sale_id", "sold_hour"])
        bills = new_rows(df.where(~is_time).select(*BILL_COLUMNS), f"{out_dir}/bill_rows", batch_id, BILL_COLUMNS)
        new_ids = new_rows(bills.select("sale_id"), f"{out_dir}/bill_ids", batch_id, ["sale_id"])
        # Per id: one bill, if it is new, and the total of its new rows.
        sums = (bills.select("sale_id", "total_amount", F.lit(0).alias("bills"))
                .union(new_ids.select("sale_id", F.lit(None).cast(MONEY), F.lit(1)))
                .groupBy("sale_id").agg(wide(F.sum("total_amount")).alias("total_amount"), F.sum("bills").alias("bills")))
        write_batch(sums, f"{out_dir}/bills", batch_id)
        both = read_log(spark, f"{out_dir}/bills", batch_id).withColumnRenamed("batch", "bill_batch")
        times = read_log(spark, f"{out_dir}/times", batch_id)
        found = (both.where(F.col("bill_batch") == batch_id).join(times, "sale_id")
                 .unionByName(both.where(F.col("bill_batch") < batch_id).join(new_times.withColumn("batch", F.lit(batch_id)), "sale_id")))
        write_batch(found.groupBy("sold_hour").agg(F.sum("bills").alias("bills"), wide(F.sum("total_amount")).alias("total_sales")),
                    f"{out_dir}/hours", batch_id)

    return start(rows, sink, checkpoint, "append", trigger)


def current_hourly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bills and sales per clock hour after every processed micro-batch."""
    log = read_log(spark, f"{out_dir}/hours")
    if log is None:
        return spark.createDataFrame([], "sold_hour timestamp, bills long, total_sales decimal(38,2)")
    return log.groupBy("sold_hour").agg(F.sum("bills").alias("bills"), wide(F.sum("total_sales")).alias("total_sales"))


LINE_COLUMNS = tuple(SCHEMAS["bill_lines"].fieldNames())


def load_bill_lines(spark: SparkSession, line_stream: DataFrame, out_dir: str, checkpoint: str,
                    trigger: dict | None = None):
    """Load bill line files into the typed lines table, writing each line id at most once.

    Rows without a line id fail the table's key rule and go to a quarantine folder (identical
    failing rows once). Each micro-batch writes its own folder, so a replay overwrites itself.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        keyless = F.col("sale_detail_id").isNull()
        new_rows(df.where(~keyless), f"{out_dir}/bill_lines", batch_id, ["sale_detail_id"])
        new_rows(df.where(keyless), f"{out_dir}/quarantine", batch_id, LINE_COLUMNS)

    return start(line_stream.select(*LINE_COLUMNS), sink, checkpoint, "append", trigger)


def loaded_bill_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_log(spark, f"{out_dir}/bill_lines")
    if log is None:
        return spark.createDataFrame([], SCHEMAS["bill_lines"])
    return log.select(*LINE_COLUMNS)


# Reference SQL of the final streaming states, which equal their batch counterparts.
STREAM_TIP_UPDATES_SQL = APPLY_TIP_UPDATES_SQL
STREAM_DAILY_SALES_SQL = DAILY_SALES_SQL
STREAM_SALES_BY_EMPLOYEE_SQL = SALES_BY_EMPLOYEE_SQL
STREAM_LOAD_BILL_LINES_SQL = "SELECT DISTINCT * FROM bill_lines WHERE sale_detail_id IS NOT NULL"
STREAM_HOURLY_SALES_SQL = """
SELECT date_trunc('hour', t.sold_at) AS sold_hour, COUNT(DISTINCT b.sale_id) AS bills,
       CAST(SUM(b.total_amount) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT DISTINCT * FROM bills) b JOIN (SELECT DISTINCT * FROM bill_times) t ON b.sale_id = t.sale_id
WHERE t.sold_at IS NOT NULL GROUP BY 1
"""
