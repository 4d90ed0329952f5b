"""Closing the books year by year: post a year to stock, archive it, write the next run's tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import money, wide
from stockledger.operators import ledger
from stockledger.operators.common import bill_days
from stockledger.plans.base import output_dir, save, tables
from stockledger.plans.incremental import exists, move

YEARS = (2022, 2023, 2024)


def _split(rows: DataFrame, due: Column, name: str, out: str) -> DataFrame:
    """Write due rows to the archive and the others to the next run's table, in one pass; returns the due rows."""
    spark, columns = rows.sparkSession, [c for c in rows.columns if c != "_day"]
    staged = f"{out}/staged/{name}"
    rows.select(*columns, F.coalesce(due, F.lit(False)).alias("due")).write.partitionBy("due").parquet(staged)
    for value, path in (("true", f"{out}/archive/{name}"), ("false", f"{out}/{name}")):
        if exists(spark, f"{staged}/due={value}"):
            move(spark, f"{staged}/due={value}", path)
        else:
            save(spark.createDataFrame([], rows.select(*columns).schema), path)
    return spark.read.parquet(f"{out}/archive/{name}")


def close_year(spark: SparkSession, data_dir: str, year: int, out_dir: str) -> DataFrame:
    """Post all open lines and adjustments dated up to the end of ``year`` and return each product's balances.

    ``out_dir`` must be new. It gets the tables that the next year's run reads, with the new stock and without
    the posted rows, and those in ``archive``. Rows without a date stay open.
    """
    if exists(spark, out_dir):
        raise ValueError(f"{out_dir} holds a closed year already")
    t = tables(spark, data_dir, "products", "recipes", "bills", "bill_lines", "stock_adjustments")
    end = F.lit(dt.date(year, 12, 31))
    days = bill_days(t["bills"]).withColumnRenamed("sale_date", "_day")
    lines = t["bill_lines"].join(days, "sale_id", "left").select(*t["bill_lines"].columns, "_day")
    used = ledger.product_usage(_split(lines, F.col("_day") <= end, "bill_lines", out_dir), t["recipes"])
    adjusted = ledger.product_adjustments(
        _split(t["stock_adjustments"], F.col("adjustment_date") <= end, "stock_adjustments", out_dir))

    def posted(deltas: DataFrame, column: str) -> DataFrame:
        return deltas.select("product_id", F.struct(column).alias(f"_{column}"))

    def total(column: str) -> Column:
        return F.when(F.col(f"_{column}").isNull(), F.lit(0)).otherwise(F.col(f"_{column}.{column}"))

    balances = (t["products"].select("product_id", F.col("quantity").alias("opening_quantity"))
                .join(posted(used, "used"), "product_id", "left").join(posted(adjusted, "adjusted"), "product_id", "left")
                .select(F.lit(year).alias("year"), "product_id", "opening_quantity", wide(total("used")).alias("used"),
                        total("adjusted").cast("long").alias("adjusted")))
    closing = money(F.col("opening_quantity") - F.col("used") + F.col("adjusted"))
    balances = save(balances.withColumn("closing_quantity", closing), f"{out_dir}/balances")
    stock = balances.select("product_id", F.col("closing_quantity").alias("quantity"))
    save(t["products"].drop("quantity").join(stock, "product_id").select(*t["products"].columns), f"{out_dir}/products")
    for name in ("recipes", "bills"):
        save(t[name], f"{out_dir}/{name}")
    return balances


def year_end_rollover(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      years: Sequence[int] = YEARS) -> DataFrame:
    """Close several years in turn, each from what the one before wrote; returns all balances."""
    out = output_dir(spark, "year_end_rollover", out_dir, data_dir)
    balances = []
    for year in years:
        balances.append(close_year(spark, data_dir, year, f"{out}/{year}"))
        data_dir = f"{out}/{year}"
    return reduce(DataFrame.unionByName, balances)


YEAR_END_ROLLOVER_SQL = """
WITH years AS (SELECT unnest([2022, 2023, 2024]) AS year),
days AS (SELECT sale_id, MIN(sale_date) AS day FROM bills GROUP BY sale_id),
used AS (
  SELECT GREATEST(year(day), 2022) AS year, r.ingredient_id AS product_id,
         CAST(round(CAST(r.quantity AS BIGINT) * l.quantity / 22.0, 2) AS DECIMAL(10,2)) AS bottles
  FROM (SELECT DISTINCT * FROM bill_lines) l JOIN days d ON l.sale_id = d.sale_id
  JOIN recipes r ON l.drink_id = r.drink_id WHERE day IS NOT NULL
), adjusted AS (
  SELECT GREATEST(year(adjustment_date), 2022) AS year, product_id, quantity_change
  FROM (SELECT DISTINCT * FROM stock_adjustments) WHERE adjustment_date IS NOT NULL
), u AS (SELECT year, product_id, CASE WHEN COUNT(*) = COUNT(bottles) THEN SUM(bottles) END AS used
         FROM used GROUP BY ALL),
a AS (SELECT year, product_id, CASE WHEN COUNT(*) = COUNT(quantity_change) THEN SUM(quantity_change) END AS adjusted
      FROM adjusted GROUP BY ALL),
moves AS (
  SELECT y.year, p.product_id, p.quantity, CASE WHEN u.year IS NULL THEN 0 ELSE used END AS used,
         CASE WHEN a.year IS NULL THEN 0 ELSE adjusted END AS adjusted
  FROM products p CROSS JOIN years y
  LEFT JOIN u ON u.year = y.year AND u.product_id = p.product_id
  LEFT JOIN a ON a.year = y.year AND a.product_id = p.product_id
), closed AS (
  SELECT *, CASE WHEN COUNT(*) OVER w = COUNT(used - adjusted) OVER w
                 THEN quantity - SUM(used - adjusted) OVER w END AS closing
  FROM moves WINDOW w AS (PARTITION BY product_id ORDER BY year)
)
SELECT year, product_id,
       CAST(CASE WHEN year = 2022 THEN quantity ELSE LAG(closing) OVER (PARTITION BY product_id ORDER BY year) END
            AS DECIMAL(10,2)) AS opening_quantity,
       CAST(used AS DECIMAL(38,2)) AS used, CAST(adjusted AS BIGINT) AS adjusted,
       CAST(closing AS DECIMAL(10,2)) AS closing_quantity
FROM closed
"""
