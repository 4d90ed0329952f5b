"""Writes that must keep their inputs, and tables that must be complete after a job."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.operators import approx
from stockledger.plans import analytics, changes, quality, reports, restock
from stockledger.sources.schemas import SCHEMAS, TABLE_NAMES
from stockledger.sources.tables import SchemaMismatch, read_table, read_tables, write_tables
from tests.helpers import df_rows
from tests.rows import make


def test_writing_onto_an_input_is_refused_and_keeps_it(spark, scratch):
    make(spark, "products", [{"product_id": 1}]).write.parquet(f"{scratch}/products")
    stored = spark.read.parquet(f"{scratch}/products")
    for target in (scratch, f"file://{scratch}/", f"{scratch}/products"):
        with pytest.raises(ValueError):
            write_tables({"products": stored}, target)
    with pytest.raises(ValueError):
        write_tables({"drinks": make(spark, "drinks", []), "products": stored.where("true")}, scratch)
    assert spark.read.parquet(f"{scratch}/products").count() == 1


def test_written_tables_read_back_equal(spark, sf_small, scratch):
    tables = read_tables(spark, sf_small)
    written = write_tables(tables, scratch)
    for name in TABLE_NAMES:
        back = spark.read.parquet(written[name])
        assert back.dtypes == tables[name].dtypes
        assert df_rows(back) == df_rows(tables[name])


def test_one_file_with_another_schema_is_refused(spark, sf_small, scratch):
    for name in TABLE_NAMES:
        if name != "drinks":
            os.symlink(f"{sf_small}/{name}.parquet", f"{scratch}/{name}.parquet")
    drinks = make(spark, "drinks", [{"drink_id": i, "price": 3} for i in range(40)])
    drinks.repartition(4).write.parquet(f"{scratch}/drinks.parquet")
    assert quality.load_typed_tables(spark, scratch, f"{scratch}/a").count() == len(TABLE_NAMES)
    drinks.drop("price").coalesce(1).write.mode("append").parquet(f"{scratch}/drinks.parquet")
    with pytest.raises(SchemaMismatch):
        quality.load_typed_tables(spark, scratch, f"{scratch}/b")


def test_restock_appends_orders_and_lines(spark, sf_small, scratch):
    for job, table in ((restock.restock_orders, "purchase_orders"), (restock.restock_order_lines, "purchase_lines")):
        new = job(spark, sf_small, scratch)
        old = read_table(spark, sf_small, table)
        columns = SCHEMAS[table].fieldNames()
        assert df_rows(spark.read.parquet(f"{scratch}/{table}")) == df_rows(old.unionByName(new.select(*columns)))


def test_archive_is_written(spark, scratch):
    old = make(spark, "bills", [{"sale_id": 1, "tip": 1}, {"sale_id": 2, "tip": 1}])
    changes.write_archive(old, make(spark, "bills", [{"sale_id": 2, "tip": 5}]), f"{scratch}/archive")
    rows = spark.read.parquet(f"{scratch}/archive").collect()
    assert sorted((r.sale_id, r.tip) for r in rows) == [(1, Decimal(1)), (2, Decimal(5))]


def test_questions_over_tables_and_reports(spark, sf_small):
    rows = reports.adhoc_sql(spark, sf_small).collect()
    monthly = {r.month: r.total_sales for r in reports.top_monthly_sales(spark, sf_small).where("month IS NOT NULL").collect()}
    assert {r.month: r.total_sales for r in rows} == monthly
    assert all(r.best_day_sales <= r.total_sales for r in rows)
    for name in (*TABLE_NAMES, "total_product_stock", "daily_sales", "top_monthly_sales", "sales_by_employee"):
        assert reports.adhoc_sql(spark, sf_small, f"SELECT count(*) AS n FROM {name}").first().n > 0


def test_planted_losses_stand_out_and_steady_ones_do_not(spark):
    months = [f"2024-{m:02d}-05" for m in range(1, 13)]
    losses = [(1, months[5], -500)] + [(2, m, -900 if m == months[7] else -1) for m in months[:8]]
    losses += [(p, m, -3 - (p + i) % 2) for p in range(3, 15) for i, m in enumerate(months)]
    adjustments = make(spark, "stock_adjustments", [
        {"adjustment_id": i, "product_id": p, "quantity_change": q, "reason": " Theft"} for i, (p, _, q) in enumerate(losses)]
        ).withColumn("adjustment_date", F.element_at(F.array(*[F.lit(m).cast("date") for _, m, _ in losses]),
                                                     (F.col("adjustment_id") + 1).cast("int")))
    products = make(spark, "products", [{"product_id": p, "name": "gin", "type": "spirits"} for p in range(1, 15)])
    staff = make(spark, "staff", [{"employee_id": e, "name": str(e)} for e in range(9)])
    bills = make(spark, "bills", [{"sale_id": m} for m in range(12)]).withColumn(
        "sale_date", F.make_date(F.lit(2024), (F.col("sale_id") + 1).cast("int"), F.lit(3)))
    lines = make(spark, "bill_lines", [
        {"sale_detail_id": (e * 12 + m) * 30 + i, "sale_id": m, "employee_id": e,
         "quantity": 0 if i < (20 if (e, m) == (4, 6) else 1) else 1}
        for e in range(6) for m in range(12) for i in range(30)]
        # A few lines: all of them void in one month, and a single void one in another.
        + [{"sale_detail_id": 9100 + i, "sale_id": 3, "employee_id": 7, "quantity": 0} for i in range(15)]
        + [{"sale_detail_id": 9200, "sale_id": 3, "employee_id": 8, "quantity": 0}])
    found = approx.shrinkage_anomalies(adjustments, products, lines, staff, bills).where("flagged").collect()
    assert {(r.entity_kind, r.entity_id, r.month) for r in found} == {
        ("product", 1, "2024-06"), ("product", 2, "2024-08"), ("employee", 4, "2024-07"),
        ("employee", 7, "2024-04")}


def test_anomalies_cover_every_month(spark, sf_small):
    rows = analytics.shrinkage_anomalies(spark, sf_small)
    per_product = rows.where("entity_kind = 'product'").groupBy("entity_id").count().select("count").distinct()
    assert per_product.count() == 1
