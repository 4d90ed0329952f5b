"""The four standing reports: stock by product name, daily and monthly sales, sales by employee.

Each report is a lazy DataFrame; ordering is applied as the last step so it survives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import enum_label, line_value, month_of, name_group, wide
from stockledger.operators.common import distinct_bills
from stockledger.sources.schemas import ENUMS


def total_product_stock(products: DataFrame) -> DataFrame:
    """Stored stock in bottles per product name, summed across brands.

    Names equal to an enum value ignoring case are merged under the lower-case value; any
    other stored value is its own group, and NULL names form one group.
    """
    label = enum_label("name", ENUMS[("products", "name")])
    return (products.groupBy(label.alias("product_name"))
            .agg(wide(F.sum("quantity")).alias("total_product_stock")))


def daily_sales(bills: DataFrame) -> DataFrame:
    """Stored bill totals (tips included) per day, oldest first, NULL date first."""
    return (distinct_bills(bills).groupBy("sale_date")
            .agg(wide(F.sum("total_amount")).alias("total_sales"))
            .orderBy(F.col("sale_date").asc_nulls_first()))


def top_monthly_sales(bills: DataFrame) -> DataFrame:
    """Stored bill totals per 'YYYY-MM' month, largest first, every month returned."""
    return (distinct_bills(bills).groupBy(month_of("sale_date").alias("month"))
            .agg(wide(F.sum("total_amount")).alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("month").asc_nulls_first()))


def employee_line_revenue(bills: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Line revenue per employee id, counting lines of known bills and known staff once each.

    Copies collapse map-side before the shuffle; the sum is pre-aggregated per employee before
    any name lookup, so the name grouping works on one row per employee.
    """
    counted = (lines.select("sale_detail_id", "sale_id", "employee_id", "quantity", "unit_price")
               .where(F.col("sale_id").isNotNull() & F.col("employee_id").isNotNull())
               .distinct()
               .join(bills.select("sale_id"), "sale_id", "left_semi")
               .join(staff.select("employee_id"), "employee_id", "left_semi"))
    return counted.groupBy("employee_id").agg(F.sum(line_value()).alias("revenue"))


def sales_by_employee(bills: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Line revenue (tips excluded) per employee name, largest first; namesakes merge.

    Names are compared ignoring case and accents, with white space significant. The label is
    the smallest stored name of the group in code-point order.
    """
    return revenue_by_name(employee_line_revenue(bills, lines, staff), staff)


def revenue_by_name(per_employee: DataFrame, staff: DataFrame) -> DataFrame:
    """Merge per-employee revenue into name groups (case- and accent-insensitive), largest first."""
    named = per_employee.join(staff.select("employee_id", "name"), "employee_id")
    return (named.groupBy(name_group("name").alias("name_key"))
            .agg(F.min("name").alias("employee_name"), wide(F.sum("revenue")).alias("total_sales"))
            .select("employee_name", "total_sales")
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("employee_name").asc_nulls_first()))


REPORT_VIEWS = ("total_product_stock", "daily_sales", "top_monthly_sales", "sales_by_employee")


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Expose every table and the four reports as temporary views; return the view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    reports = {
        "total_product_stock": total_product_stock(tables["products"]),
        "daily_sales": daily_sales(tables["bills"]),
        "top_monthly_sales": top_monthly_sales(tables["bills"]),
        "sales_by_employee": sales_by_employee(tables["bills"], tables["bill_lines"], tables["staff"]),
    }
    for name, df in reports.items():
        df.createOrReplaceTempView(name)
    return list(tables) + list(reports)


def adhoc_sql(spark: SparkSession, tables: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Run user SQL over the tables and reports, registered under their names."""
    register_views(spark, tables)
    return spark.sql(text)


# A question over two of the reports: how much of a month's sales its best day brought in.
BEST_DAYS_QUESTION = """
SELECT month, total_sales, max(day_sales) AS best_day_sales, max_by(sale_date, day_sales) AS best_day
FROM (SELECT sale_date, total_sales AS day_sales, date_format(sale_date, 'yyyy-MM') AS month FROM daily_sales)
JOIN top_monthly_sales USING (month)
GROUP BY month, total_sales
ORDER BY month
"""

# Reference SQL of the reports, over views named after the tables.
TOTAL_PRODUCT_STOCK_SQL = """
SELECT CASE WHEN lower(name) IN ('whiskey', 'vodka', 'rum', 'gin', 'tequila') THEN lower(name)
            ELSE name END AS product_name,
       CAST(SUM(quantity) AS DECIMAL(38,2)) AS total_product_stock
FROM products GROUP BY 1
"""

DAILY_SALES_SQL = """
SELECT sale_date, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT DISTINCT sale_id, sale_date, sale_total, tip, total_amount FROM bills)
GROUP BY sale_date ORDER BY sale_date NULLS FIRST
"""

TOP_MONTHLY_SALES_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT DISTINCT sale_id, sale_date, sale_total, tip, total_amount FROM bills)
GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, month
"""

SALES_BY_EMPLOYEE_SQL = """
WITH counted AS (
  SELECT DISTINCT sale_detail_id, sale_id, employee_id, quantity, unit_price FROM bill_lines
  WHERE sale_id IN (SELECT sale_id FROM bills) AND employee_id IN (SELECT employee_id FROM staff)
), per_employee AS (
  SELECT employee_id, SUM(quantity * unit_price) AS revenue FROM counted GROUP BY employee_id
)
SELECT MIN(s.name) AS employee_name, CAST(SUM(p.revenue) AS DECIMAL(38,2)) AS total_sales
FROM per_employee p JOIN staff s USING (employee_id)
GROUP BY lower(strip_accents(s.name))
ORDER BY total_sales DESC NULLS LAST, employee_name
"""
