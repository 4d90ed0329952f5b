"""Every job with a reference SQL statement returns exactly the rows DuckDB computes from it."""

import pytest

from stockledger.operators import changes, deliveries, ids, inventory, ledger, masters, movements, patrons
from stockledger.operators import availability, closed_years, purchasing, quality, reports, restock, sales, tips
from stockledger.plans import analytics as A
from stockledger.plans import changes as C
from stockledger.plans import deliveries as D
from stockledger.plans import ledger as L
from stockledger.plans import quality as Q
from stockledger.plans import reports as R
from stockledger.plans import restock as P
from stockledger.plans import rollover as Y
from stockledger.plans import streams as S
from stockledger.streaming import adjustments as stream_adj
from stockledger.streaming import lasting_low
from stockledger.streaming import ledgers as stream_ledgers
from stockledger.streaming import sales as stream_sales

from helpers import df_rows, sql_rows

CASES = [
    (R.total_product_stock, reports.TOTAL_PRODUCT_STOCK_SQL),
    (R.daily_sales, reports.DAILY_SALES_SQL),
    (R.top_monthly_sales, reports.TOP_MONTHLY_SALES_SQL),
    (R.sales_by_employee, reports.SALES_BY_EMPLOYEE_SQL),
    (R.saved_questions, R.SAVED_QUESTIONS_SQL),
    (A.stock_movements_table, movements.STOCK_MOVEMENTS_SQL),
    (L.ingredient_usage, ledger.INGREDIENT_USAGE_SQL),
    (L.close_stock, ledger.CLOSE_STOCK_SQL),
    (L.close_stock_as_written, ledger.CLOSE_STOCK_AS_WRITTEN_SQL),
    (L.close_order_totals, ledger.CLOSE_ORDER_TOTALS_SQL),
    (L.close_order_totals_as_written, ledger.CLOSE_ORDER_TOTALS_AS_WRITTEN_SQL),
    (C.restrict_delete, changes.RESTRICT_DELETE_SQL),
    (C.delete_old_bills, changes.DELETE_OLD_BILLS_SQL),
    (C.archive_and_report, changes.ARCHIVE_AND_REPORT_SQL),
    (C.apply_tip_updates, changes.APPLY_TIP_UPDATES_SQL),
    (C.dedupe_bills, changes.DEDUPE_BILLS_SQL),
    (C.dedupe_bill_lines, changes.DEDUPE_BILL_LINES_SQL),
    (C.quarantine_bill_lines, changes.QUARANTINE_BILL_LINES_SQL),
    (C.bill_total_mismatch, changes.BILL_TOTAL_MISMATCH_SQL),
    (C.assign_link_ids, ids.ASSIGN_LINK_IDS_SQL),
    (Q.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (Q.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (Q.check_enums, quality.CHECK_ENUMS_SQL),
    (Q.check_column_limits, quality.CHECK_COLUMN_LIMITS_SQL),
    (Q.validate_tables, quality.VALIDATE_TABLES_SQL),
    (P.reorder_candidates, restock.REORDER_CANDIDATES_SQL),
    (P.reorder_sourcing, restock.REORDER_SOURCING_SQL),
    (P.restock_orders, restock.RESTOCK_ORDERS_SQL),
    (P.restock_order_lines, restock.RESTOCK_ORDER_LINES_SQL),
    (P.replenish_stock, restock.REPLENISH_STOCK_SQL),
    (P.restock_until_covered, restock.RESTOCK_UNTIL_COVERED_SQL),
    (P.products_without_vendor, restock.PRODUCTS_WITHOUT_VENDOR_SQL),
    (P.restock_inventory, restock.RESTOCK_INVENTORY_SQL),
    (P.nightly_close, P.NIGHTLY_CLOSE_SQL),
    (A.sales_fact_table, sales.SALES_FACT_TABLE_SQL),
    (A.drink_sales_ranking, sales.DRINK_SALES_RANKING_SQL),
    (A.top_drinks_per_month, sales.TOP_DRINKS_PER_MONTH_SQL),
    (A.employee_daily_sales, sales.EMPLOYEE_DAILY_SALES_SQL),
    (A.employee_monthly_rank, sales.EMPLOYEE_MONTHLY_RANK_SQL),
    (A.weekday_sales_profile, sales.WEEKDAY_SALES_PROFILE_SQL),
    (A.rolling_7day_sales, sales.ROLLING_7DAY_SALES_SQL),
    (A.month_over_month_sales, sales.MONTH_OVER_MONTH_SALES_SQL),
    (A.bill_line_reconciliation, sales.BILL_LINE_RECONCILIATION_SQL),
    (A.off_menu_prices, sales.OFF_MENU_PRICES_SQL),
    (A.drink_pair_counts, sales.DRINK_PAIR_COUNTS_SQL),
    (A.unsold_drinks_and_idle_staff, sales.UNSOLD_DRINKS_AND_IDLE_STAFF_SQL),
    (A.drink_cost_margin, sales.DRINK_COST_MARGIN_SQL),
    (A.daily_stock_balance, inventory.DAILY_STOCK_BALANCE_SQL),
    (A.first_stockout_day, inventory.FIRST_STOCKOUT_DAY_SQL),
    (A.monthly_ingredient_usage, inventory.MONTHLY_INGREDIENT_USAGE_SQL),
    (A.shrinkage_by_reason, inventory.SHRINKAGE_BY_REASON_SQL),
    (A.shrinkage_value_by_type, inventory.SHRINKAGE_VALUE_BY_TYPE_SQL),
    (A.late_adjustments, inventory.LATE_ADJUSTMENTS_SQL),
    (A.dead_stock, inventory.DEAD_STOCK_SQL),
    (A.stock_value_by_type, inventory.STOCK_VALUE_BY_TYPE_SQL),
    (A.purchase_vs_usage, inventory.PURCHASE_VS_USAGE_SQL),
    (A.monthly_pour_cost, inventory.MONTHLY_POUR_COST_SQL),
    (A.daily_ledger_with_restock, inventory.DAILY_LEDGER_WITH_RESTOCK_SQL),
    (A.vendor_spend_monthly, purchasing.VENDOR_SPEND_MONTHLY_SQL),
    (A.purchase_price_variance, purchasing.PURCHASE_PRICE_VARIANCE_SQL),
    (A.order_reconciliation, purchasing.ORDER_RECONCILIATION_SQL),
    (A.patron_spend, patrons.PATRON_SPEND_SQL),
    (A.patron_cohort_retention, patrons.PATRON_COHORT_RETENTION_SQL),
    (A.patron_order_mismatch, patrons.PATRON_ORDER_MISMATCH_SQL),
    (A.hourly_sales_profile, sales.HOURLY_SALES_PROFILE_SQL),
    (C.rebuild_bill_totals, changes.REBUILD_BILL_TOTALS_SQL),
    (C.purge_unused_masters, masters.PURGE_UNUSED_MASTERS_SQL),
    (P.vendor_restock_orders, restock.VENDOR_RESTOCK_ORDERS_SQL),
    (D.receive_goods, deliveries.RECEIVE_GOODS_SQL),
    (D.vendor_lead_time, deliveries.VENDOR_LEAD_TIME_SQL),
    (D.fifo_stock_valuation, deliveries.FIFO_STOCK_VALUATION_SQL),
    (Y.year_end_rollover, Y.YEAR_END_ROLLOVER_SQL),
    (C.purge_closed_years, closed_years.PURGE_CLOSED_YEARS_SQL),
    (C.pay_out_tips, tips.PAY_OUT_TIPS_SQL),
    (D.drink_availability, availability.DRINK_AVAILABILITY_SQL),
    (S.stream_stock_levels, stream_ledgers.STREAM_STOCK_LEVELS_SQL),
    (S.stream_low_stock_alerts, stream_ledgers.STREAM_LOW_STOCK_ALERTS_SQL),
    (S.stream_lasting_low_stock, lasting_low.STREAM_LASTING_LOW_STOCK_SQL),
    (S.stream_order_totals, stream_ledgers.STREAM_ORDER_TOTALS_SQL),
    (S.stream_tip_updates, stream_sales.STREAM_TIP_UPDATES_SQL),
    (S.stream_daily_sales, stream_sales.STREAM_DAILY_SALES_SQL),
    (S.stream_hourly_sales, stream_sales.STREAM_HOURLY_SALES_SQL),
    (S.stream_sales_by_employee, stream_sales.STREAM_SALES_BY_EMPLOYEE_SQL),
    (S.stream_load_bill_lines, stream_sales.STREAM_LOAD_BILL_LINES_SQL),
    (S.stream_adjustments_by_day, stream_adj.STREAM_ADJUSTMENTS_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    assert df_rows(job(spark, sf_small)) == sql_rows(sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, job, sql):
    assert df_rows(job(spark, odd_dir)) == sql_rows(odd_dir, sql)
