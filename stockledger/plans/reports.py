"""Report jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators import questions, reports as ops
from stockledger.plans.base import table, tables
from stockledger.sources.schemas import TABLE_NAMES


def total_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock per product name across brands."""
    return ops.total_product_stock(table(spark, data_dir, "products"))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bill totals per day, oldest first."""
    return ops.daily_sales(table(spark, data_dir, "bills"))


def top_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bill totals per month, largest first."""
    return ops.top_monthly_sales(table(spark, data_dir, "bills"))


def sales_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per employee name, largest first."""
    t = tables(spark, data_dir, "bills", "bill_lines", "staff")
    return ops.sales_by_employee(t["bills"], t["bill_lines"], t["staff"])


def adhoc_sql(spark: SparkSession, data_dir: str, text: str = ops.BEST_DAYS_QUESTION) -> DataFrame:
    """Run SQL text over every table and the four reports, registered by name."""
    return ops.adhoc_sql(spark, tables(spark, data_dir, *TABLE_NAMES), text)


#: Calls of the saved questions that :func:`saved_questions` answers together.
CALLS = (("stock_of", "Gin"), ("sales_between", dt.date(2024, 12, 24), dt.date(2024, 12, 31)), ("sales_in", "2024-12"),
         ("staff_above", Decimal("10000.00")))


def saved_questions(spark: SparkSession, data_dir: str, calls: Sequence[tuple] = CALLS) -> DataFrame:
    """Save the questions over the four reports in this session and answer ``calls``: ``question, label, amount``."""
    ops.register_views(spark, tables(spark, data_dir, "products", "bills", "bill_lines", "staff"))
    questions.save_questions(spark, questions.REPORT_QUESTIONS)
    answers = []
    for name, *arguments in calls:
        answer = questions.ask(spark, name, *arguments)
        label, amount = answer.columns
        answers.append(answer.select(F.lit(name).alias("question"), F.col(label).cast("string").alias("label"),
                                     F.col(amount).alias("amount")))
    return reduce(DataFrame.union, answers)


SAVED_QUESTIONS_SQL = questions.ASKED_QUESTIONS_SQL.format(
    total_product_stock=ops.TOTAL_PRODUCT_STOCK_SQL, daily_sales=ops.DAILY_SALES_SQL,
    top_monthly_sales=ops.TOP_MONTHLY_SALES_SQL, sales_by_employee=ops.SALES_BY_EMPLOYEE_SQL)
