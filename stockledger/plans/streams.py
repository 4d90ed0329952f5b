"""Streaming jobs run over a data folder until every available file is processed.

Each job reads its fact table as a file stream, checkpoints under ``<out_dir>/_checkpoint``
and returns the current state. Running again with the same ``out_dir`` resumes from the
checkpoint: only files not yet processed are read, and nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockledger.plans.base import output_dir, tables
from stockledger.sources.schemas import REORDER_LEVEL
from stockledger.streaming import adjustments, lasting_low, ledgers, sales
from stockledger.streaming.changelog import read_log
from stockledger.streaming.sources import stream_location, table_stream, unfit_files


def _stream(spark, data_dir, name, max_files):
    return table_stream(spark, stream_location(spark, data_dir, name), name, max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stock_levels(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Product stock kept current from streams of bill lines and adjustments."""
    out = output_dir(spark, "stream_stock_levels", out_dir, data_dir)
    t = tables(spark, data_dir, "products", "recipes")
    _run(ledgers.stock_levels(spark, t["products"], t["recipes"],
                              _stream(spark, data_dir, "bill_lines", max_files_per_trigger),
                              _stream(spark, data_dir, "stock_adjustments", max_files_per_trigger),
                              out, f"{out}/_checkpoint"))
    return ledgers.current_stock(spark, t["products"], out)


def stream_low_stock_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming stock with alert events on entering or leaving the below-36 state; returns the
    products currently in alert."""
    out = output_dir(spark, "stream_low_stock_alerts", out_dir, data_dir)
    t = tables(spark, data_dir, "products", "recipes")
    _run(ledgers.stock_levels(spark, t["products"], t["recipes"],
                              _stream(spark, data_dir, "bill_lines", max_files_per_trigger),
                              _stream(spark, data_dir, "stock_adjustments", max_files_per_trigger),
                              out, f"{out}/_checkpoint", alert_level=REORDER_LEVEL))
    return ledgers.low_stock(spark, t["products"], out)


def stream_lasting_low_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             last_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Alerts for products whose stock stayed below 36 for two weeks, as of ``last_day``.

    Late rows count on their own day and may raise, move or withdraw alerts.
    """
    out = output_dir(spark, "stream_lasting_low_stock", out_dir, data_dir)
    t = tables(spark, data_dir, "products", "recipes", "bills")
    _run(lasting_low.daily_movements(t["recipes"], t["bills"], _stream(spark, data_dir, "bill_lines", max_files_per_trigger),
                                     _stream(spark, data_dir, "stock_adjustments", max_files_per_trigger),
                                     f"{out}/movements", f"{out}/_movements_checkpoint"))
    if lasting_low.has_movements(spark, f"{out}/movements"):
        _run(lasting_low.lasting_low_alerts(spark, t["products"], f"{out}/movements", f"{out}/alerts",
                                            f"{out}/_checkpoint", last_day))
    return lasting_low.standing_alerts(spark, f"{out}/alerts")


def stream_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase order totals kept current from a stream of order lines."""
    out = output_dir(spark, "stream_order_totals", out_dir, data_dir)
    orders = tables(spark, data_dir, "purchase_orders")["purchase_orders"]
    _run(ledgers.order_totals(spark, orders, _stream(spark, data_dir, "purchase_lines", max_files_per_trigger),
                              out, f"{out}/_checkpoint"))
    return ledgers.current_order_totals(spark, orders, out)


def stream_tip_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Bills snapshot kept current from the streamed tip change feed."""
    out = output_dir(spark, "stream_tip_updates", out_dir, data_dir)
    bills = tables(spark, data_dir, "bills")["bills"]
    _run(sales.tip_merge(spark, bills, _stream(spark, data_dir, "tip_updates", max_files_per_trigger),
                         out, f"{out}/_checkpoint"))
    return sales.current_bills(spark, bills, out)


def stream_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sales (and the monthly report alongside) kept current from a stream of bills."""
    out = output_dir(spark, "stream_daily_sales", out_dir, data_dir)
    _run(sales.daily_sales(spark, _stream(spark, data_dir, "bills", max_files_per_trigger),
                           out, f"{out}/_checkpoint"))
    daily = sales.current_daily_sales(spark, out)
    if daily is None:
        return spark.createDataFrame([], "sale_date date, total_sales decimal(38,2)")
    return daily


def stream_hourly_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Bill count and sales per clock hour kept current from streams of bills and of their times."""
    out = output_dir(spark, "stream_hourly_sales", out_dir, data_dir)
    _run(sales.hourly_sales(spark, _stream(spark, data_dir, "bills", max_files_per_trigger),
                            _stream(spark, data_dir, "bill_times", max_files_per_trigger), out, f"{out}/_checkpoint"))
    return sales.current_hourly_sales(spark, out)


def stream_sales_by_employee(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Line revenue per employee name kept current from a stream of bill lines."""
    out = output_dir(spark, "stream_sales_by_employee", out_dir, data_dir)
    t = tables(spark, data_dir, "bills", "staff")
    _run(sales.employee_revenue(spark, t["bills"], t["staff"],
                                _stream(spark, data_dir, "bill_lines", max_files_per_trigger),
                                out, f"{out}/_checkpoint"))
    return sales.current_sales_by_employee(spark, t["staff"], out)


def stream_load_bill_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Bill line files loaded exactly once into the typed lines table.

    Files with other columns or types don't stop the load; their rows go to ``<out_dir>/quarantined_files``.
    """
    out = output_dir(spark, "stream_load_bill_lines", out_dir, data_dir)
    location = stream_location(spark, data_dir, "bill_lines")
    _run(unfit_files(spark, location, "bill_lines", f"{out}/quarantined_files", f"{out}/_files_checkpoint"))
    unfit = read_log(spark, f"{out}/quarantined_files")
    if unfit is None:
        unfit = spark.createDataFrame([], "file string")
    _run(sales.load_bill_lines(spark, table_stream(spark, location, "bill_lines", max_files_per_trigger, unfit),
                               out, f"{out}/_checkpoint"))
    return sales.loaded_bill_lines(spark, out)


def stream_adjustments_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Adjustment count and net change per adjustment date, late rows included."""
    out = output_dir(spark, "stream_adjustments_by_day", out_dir, data_dir)
    _run(adjustments.adjustments_by_day(spark, _stream(spark, data_dir, "stock_adjustments", max_files_per_trigger),
                                        out, f"{out}/_checkpoint"))
    per_day = adjustments.current_adjustments_by_day(spark, out)
    if per_day is None:
        return spark.createDataFrame([], "adjustment_date date, adjustments long, net_change long")
    return per_day


def stream_hourly_shrinkage_watermarked(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed arrival hours of theft and spill losses, with bounded streaming state."""
    out = output_dir(spark, "stream_hourly_shrinkage_watermarked", out_dir, data_dir)
    _run(adjustments.hourly_shrinkage(_stream(spark, data_dir, "stock_adjustments", max_files_per_trigger),
                                      f"{out}/hourly", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/hourly")
