"""Analytics jobs over sales, inventory, purchasing and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import month_of
from stockledger.operators import approx, inventory, movements, patrons, purchasing, sales
from stockledger.plans.base import output_dir, save, table, tables
from stockledger.sources.layout import write_interleaved


def sales_fact_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per bill line, written partitioned by month of the bill date."""
    t = tables(spark, data_dir, "bill_lines", "bills", "drinks", "staff")
    facts = sales.sales_fact_table(t["bill_lines"], t["bills"], t["drinks"], t["staff"])
    path = f"{output_dir(spark, 'sales_fact_table', out_dir, data_dir)}/sales_facts"
    written = save(facts.withColumn("sale_month", month_of("sale_date")), path, partition_by=["sale_month"])
    return written.select(*facts.columns)


def drink_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "bill_lines", "drinks")
    return sales.drink_sales_ranking(t["bill_lines"], t["drinks"])


def top_drinks_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "bill_lines", "bills")
    return sales.top_drinks_per_month(t["bill_lines"], t["bills"])


def employee_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "bill_lines", "bills")
    return sales.employee_daily_sales(t["bill_lines"], t["bills"])


def employee_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "bill_lines", "bills", "staff")
    return sales.employee_monthly_rank(t["bill_lines"], t["bills"], t["staff"])


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_sales_profile(table(spark, data_dir, "bills"))


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "bills", "bill_times")
    return sales.hourly_sales_profile(t["bills"], t["bill_times"])


def rolling_7day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.rolling_7day_sales(table(spark, data_dir, "bills"))


def month_over_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.month_over_month_sales(table(spark, data_dir, "bills"))


def bill_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "bills", "bill_lines")
    return sales.bill_line_reconciliation(t["bills"], t["bill_lines"])


def off_menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "bill_lines", "drinks")
    return sales.off_menu_prices(t["bill_lines"], t["drinks"])


def drink_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.drink_pair_counts(table(spark, data_dir, "bill_lines"))


def unsold_drinks_and_idle_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "drinks", "staff", "bill_lines")
    return sales.unsold_drinks_and_idle_staff(t["drinks"], t["staff"], t["bill_lines"])


def drink_cost_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "drinks", "recipes", "products")
    return sales.drink_cost_margin(t["drinks"], t["recipes"], t["products"])


def _movement_tables(spark, data_dir):
    return tables(spark, data_dir, "products", "recipes", "bill_lines", "bills", "stock_adjustments")


def daily_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _movement_tables(spark, data_dir)
    return inventory.daily_stock_balance(t["products"], t["recipes"], t["bill_lines"], t["bills"],
                                         t["stock_adjustments"])


def first_stockout_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.first_stockout_day(daily_stock_balance(spark, data_dir))


def daily_ledger_with_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _movement_tables(spark, data_dir)
    return inventory.daily_ledger_with_restock(t["products"], t["recipes"], t["bill_lines"], t["bills"],
                                               t["stock_adjustments"])


def monthly_ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "recipes", "bill_lines", "bills")
    return inventory.monthly_ingredient_usage(t["bill_lines"], t["bills"], t["recipes"])


def shrinkage_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.shrinkage_by_reason(table(spark, data_dir, "stock_adjustments"))


def shrinkage_value_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "stock_adjustments", "products")
    return inventory.shrinkage_value_by_type(t["stock_adjustments"], t["products"])


def late_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.late_adjustments(table(spark, data_dir, "stock_adjustments"))


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "products", "recipes", "bill_lines", "stock_adjustments")
    return inventory.dead_stock(t["products"], t["recipes"], t["bill_lines"], t["stock_adjustments"])


def stock_value_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_value_by_type(table(spark, data_dir, "products"))


def purchase_vs_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "products", "purchase_lines", "recipes", "bill_lines", "stock_adjustments")
    return inventory.purchase_vs_usage(t["products"], t["purchase_lines"], t["recipes"], t["bill_lines"],
                                       t["stock_adjustments"])


def monthly_pour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "recipes", "products", "bill_lines", "bills")
    return inventory.monthly_pour_cost(t["recipes"], t["products"], t["bill_lines"], t["bills"])


def vendor_spend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "purchase_orders", "purchase_lines")
    return purchasing.vendor_spend_monthly(t["purchase_orders"], t["purchase_lines"])


def purchase_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "purchase_lines", "products")
    return purchasing.purchase_price_variance(t["purchase_lines"], t["products"])


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "purchase_orders", "purchase_lines")
    return purchasing.order_reconciliation(t["purchase_orders"], t["purchase_lines"])


def patron_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return patrons.patron_spend(table(spark, data_dir, "patron_orders"))


def patron_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return patrons.patron_cohort_retention(table(spark, data_dir, "patron_orders"))


def patron_order_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "patron_orders", "bills")
    return patrons.patron_order_mismatch(t["patron_orders"], t["bills"])


def approx_distinct_patrons_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_patrons_monthly(table(spark, data_dir, "patron_orders"))


def approx_bill_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_bill_total_quantiles(table(spark, data_dir, "bills"))


def approx_top_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_drinks(table(spark, data_dir, "bill_lines"))


def cycle_count_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.cycle_count_sample(table(spark, data_dir, "products"))


def forecast_product_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "recipes", "bill_lines", "bills")
    return approx.forecast_product_usage(t["recipes"], t["bill_lines"], t["bills"])


def shrinkage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir, "stock_adjustments", "products", "bill_lines", "staff", "bills")
    return approx.shrinkage_anomalies(t["stock_adjustments"], t["products"], t["bill_lines"], t["staff"], t["bills"])


def stock_movements_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All stock movements per day and product, written so that filters on either skip most files."""
    out = output_dir(spark, "stock_movements_table", out_dir, data_dir)
    t = tables(spark, data_dir, "products", "recipes", "bills", "bill_lines", "stock_adjustments", "purchase_lines", "goods_receipts")
    moves = save(movements.stock_movements(*t.values()), f"{out}/unsorted_movements")
    write_interleaved(moves, f"{out}/stock_movements", "day", "product_id")
    return spark.read.parquet(f"{out}/stock_movements")
