"""File layouts that filters can use, saved questions, and forecasts without history."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockledger.operators import approx, questions
from stockledger.sources.layout import write_interleaved
from tests.helpers import df_rows
from tests.rows import make


def test_a_filter_on_either_column_reads_few_files(spark, scratch):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 50 > 0, F.date_add(F.lit(dt.date(2024, 1, 1)), (F.xxhash64("id") % 180).cast("int"))).alias("day"),
        F.when(F.rand(1) < 0.3, 7).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(900))).alias("product_id"))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    write_interleaved(rows, f"{scratch}/t", "day", "product_id", rows_per_file=1_000)
    assert df_rows(spark.read.parquet(f"{scratch}/t")) == df_rows(rows)
    files = [pq.read_metadata(f) for f in glob.glob(f"{scratch}/t/*.parquet")]
    assert len(files) > 30

    def holding(column: int, value) -> int:
        found = [f.row_group(0).column(column).statistics for f in files if f.num_rows]
        return sum(s.has_min_max and s.min <= value <= s.max for s in found)

    assert all(holding(0, dt.date(2024, 1, 1) + dt.timedelta(days=d)) <= len(files) / 3 for d in range(5, 170, 15))
    assert all(holding(1, p) <= len(files) / 3 for p in range(30, 900, 60))


def test_an_empty_table_can_be_laid_out(spark, scratch):
    write_interleaved(spark.createDataFrame([], "day date, product_id long"), f"{scratch}/t", "day", "product_id")
    assert spark.read.schema("day date, product_id long").parquet(f"{scratch}/t").count() == 0


def test_arguments_are_values(spark):
    spark.createDataFrame([("gin", Decimal(3)), (None, Decimal(4))], "product_name string, total_product_stock decimal(38,2)"
                          ).createOrReplaceTempView("total_product_stock")
    questions.save_questions(spark, questions.REPORT_QUESTIONS[:1])
    assert questions.ask(spark, "stock_of", "GIN").count() == spark.sql("SELECT * FROM stock_of('Gin')").count() == 1
    for odd in ("gin' or 1=1", "'", None, ""):
        assert questions.ask(spark, "stock_of", odd).count() == 0
    with pytest.raises(ValueError):
        questions.ask(spark, "stock_of('gin') --", "x")


def test_a_forecast_needs_no_earlier_season(spark):
    recipes = make(spark, "recipes", [{"drink_ingredient": 1, "drink_id": 1, "ingredient_id": 5, "quantity": 22}])
    bills = make(spark, "bills", [{"sale_id": i, "sale_date": dt.date(2024, 11, 1 + i)} for i in range(28)]
                 + [{"sale_id": 99, "sale_date": dt.date(2023, 12, 5)}])
    lines = make(spark, "bill_lines", [{"sale_detail_id": i, "sale_id": i, "drink_id": 1, "quantity": 2} for i in (*range(28), 99)])
    found = approx.forecast_product_usage(recipes, lines, bills).collect()
    assert len(found) == 31 and all(r.forecast_bottles >= 0 for r in found)
