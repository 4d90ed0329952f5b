"""Questions saved under names: SQL table functions that take arguments.

A question is one query over tables and reports whose parameters are typed. Users call it from SQL, as in
``SELECT * FROM sales_in('2024-12')``, or with :func:`ask`. Arguments are values and never become part of the query.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Question:
    """``query`` names its parameters as ``<name>.<parameter>`` and returns the columns ``returns``."""

    name: str
    parameters: str
    returns: str
    query: str


REPORT_QUESTIONS = (
    Question("stock_of", "name STRING", "product_name STRING, total_product_stock DECIMAL(38,2)",
             "SELECT * FROM total_product_stock WHERE lower(product_name) = lower(stock_of.name)"),
    Question("sales_between", "first DATE, last DATE", "sale_date DATE, total_sales DECIMAL(38,2)",
             "SELECT * FROM daily_sales WHERE sale_date BETWEEN sales_between.first AND sales_between.last"),
    Question("sales_in", "month STRING", "month STRING, total_sales DECIMAL(38,2)",
             "SELECT * FROM top_monthly_sales r WHERE r.month = sales_in.month"),
    Question("staff_above", "amount DECIMAL(38,2)", "employee_name STRING, total_sales DECIMAL(38,2)",
             "SELECT * FROM sales_by_employee WHERE total_sales > staff_above.amount"),
)


def save_questions(spark: SparkSession, questions: Iterable[Question]) -> None:
    """Let the session's users call the questions; a question of the same name is replaced.

    The tables and views that a question reads must be there already.
    """
    for q in questions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {q.name}({q.parameters}) RETURNS TABLE({q.returns}) RETURN {q.query}")


def ask(spark: SparkSession, name: str, *arguments) -> DataFrame:
    """The answer to a saved question."""
    if not name.isidentifier():
        raise ValueError(f"no question is called {name!r}")
    return spark.sql(f"SELECT * FROM {name}({', '.join('?' * len(arguments))})", args=list(arguments))


ASKED_QUESTIONS_SQL = """
SELECT 'stock_of' AS question, product_name AS label, total_product_stock AS amount FROM ({total_product_stock})
WHERE lower(product_name) = 'gin'
UNION ALL SELECT 'sales_between', CAST(sale_date AS VARCHAR), total_sales FROM ({daily_sales})
WHERE sale_date BETWEEN DATE '2024-12-24' AND DATE '2024-12-31'
UNION ALL SELECT 'sales_in', month, total_sales FROM ({top_monthly_sales}) WHERE month = '2024-12'
UNION ALL SELECT 'staff_above', employee_name, total_sales FROM ({sales_by_employee}) WHERE total_sales > 10000
"""
