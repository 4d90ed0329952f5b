"""Which rows the jobs send between tasks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stockledger.operators import changes, common, quality, sales
from stockledger.plans import incremental, requests, till_import
from tests.rows import make


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture()
def few_rows_are_many(monkeypatch):
    """Tables of more than one row are treated as large ones."""
    monkeypatch.setattr(common, "LARGE_TABLE_ROWS", 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_large_batch_is_not_merged_by_one_task(spark, scratch, large_tables):
    lines = make(spark, "bill_lines", [{"sale_detail_id": 1}]).selectExpr("*", "'one' AS batch_id")
    adjustments = make(spark, "stock_adjustments", [{"adjustment_id": 1}]).selectExpr("*", "'one' AS batch_id")
    places = spark.createDataFrame([("one", 0)], "batch_id string, place int")
    found = plan(incremental._new_rows(spark, scratch, lines, adjustments, places, "batch_id"))
    assert "hashpartitioning(id" in found or "hashpartitioning(kind" in found
    assert "hashpartitioning(batch_id" not in found


def test_references_to_bills_are_counted_without_joins(spark, large_tables):
    bills = make(spark, "bills", [{"sale_id": i, "sale_date": dt.date(2022, 1, 1)} for i in (1, 1, 2, None)])
    lines = make(spark, "bill_lines", [{"sale_detail_id": i, "sale_id": s} for i, s in ((5, 1), (5, 1), (6, 1), (7, 3), (8, None))])
    orders = make(spark, "patron_orders", [{"sale_id": 1}, {"sale_id": 1}, {"sale_id": 3}, {}])
    found = changes.restrict_delete(bills, lines, orders, dt.date(2023, 1, 1))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 2, True), (2, 0, 0, False), (None, 0, 0, False)}
    assert found.count() == 3 and "Join" not in plan(found)


def test_sales_facts_are_not_shuffled_for_names(spark, large_tables):
    t = {name: make(spark, name, [{}]) for name in ("bill_lines", "bills", "drinks", "staff")}
    found = plan(sales.sales_fact_table(t["bill_lines"], t["bills"], t["drinks"], t["staff"]))
    assert "hashpartitioning(sale_id" in found and found.count("SortMergeJoin") == 1


def test_rows_to_delete_are_shuffled_once(spark, large_tables):
    rows = make(spark, "patron_orders", [{"customer_order_id": i, "sale_id": 1} for i in (1, 1, 2, 3)])
    gone = spark.createDataFrame([(3,)], "id long")
    edges = [("patron_orders", "sale_id", "bills", "sale_id")]
    found = requests._kept_references(rows, "customer_order_id", gone, edges)
    assert [tuple(r) for r in found.collect()] == [("bills", 1, 2)]
    assert plan(found).split("Initial Plan")[-1].count("Exchange") == 3


def test_imported_rows_are_computed_once(spark, scratch):
    seen = {name: spark.sparkContext.accumulator(0) for name in ("bills", "lines")}

    def counted(name, rows, schema):
        def count(parts, total=seen[name]):
            for part in parts:
                total.add(part.num_rows)
                yield part
        return spark.createDataFrame(rows, schema).mapInArrow(count, schema)

    for name in ("products", "recipes", "bills", "bill_lines"):
        make(spark, name, []).write.parquet(f"{scratch}/tables/{name}")
    bills = counted("bills", [("a", None, None, None), ("b", None, None, None)],
                    "till_ref string, sale_date date, sale_total decimal(10,2), total_amount decimal(10,2)")
    lines = counted("lines", [(1, "a", 1, 1, None, 1), (2, "c", 1, 1, None, 1), (3, "b", 1, 1, None, 1)],
                    "line_ref long, till_ref string, drink_id long, quantity int, unit_price decimal(10,2), employee_id long")
    assert till_import.import_till_sales(spark, f"{scratch}/tables", bills, lines, f"{scratch}/import").count() == 2
    assert (seen["bills"].value, seen["lines"].value) == (2, 3)


def test_checked_lines_are_not_shuffled_for_the_menu_or_the_staff_list(spark, large_tables):
    t = {name: make(spark, name, [{}]) for name in ("bill_lines", "bills", "drinks", "staff")}
    found = plan(changes.quarantine_bill_lines(t["bill_lines"], t["bills"], t["drinks"], t["staff"]))
    assert "hashpartitioning(sale_id" in found and found.count("SortMergeJoin") == 1


def tasks(df) -> int:
    """How many tasks the last step of a query has once adaptive execution has merged partitions."""
    return df.rdd.getNumPartitions()


def test_references_to_a_large_table_are_checked_by_all_tasks(spark, large_tables, few_rows_are_many):
    bills = make(spark, "bills", [{"sale_id": i} for i in (1, 1, 2, None)])
    orders = make(spark, "patron_orders", [{"sale_id": i} for i in (1, 3, 3, None)])
    found = quality.check_foreign_keys({"bills": bills, "patron_orders": orders})
    assert [tuple(r) for r in found.collect()] == [("patron_orders", "sale_id", "orphan", "3", 2)]
    assert tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tips_of_a_large_table_are_merged_by_all_tasks(spark, large_tables, few_rows_are_many):
    bills = make(spark, "bills", [{"sale_id": i, "sale_total": 5, "tip": 1} for i in (1, 1, 2, None)])
    updates = make(spark, "tip_updates", [{"update_id": 1, "sale_id": 1, "seq": 1, "tip": 2}])
    found = changes.apply_tip_updates(bills, updates)
    assert {(r.sale_id, r.tip, r.total_amount) for r in found.collect()} == {(1, 2, 7), (2, 1, None), (None, 1, None)}
    assert found.count() == 3 and tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeated_keys_of_a_large_table_are_counted_by_all_tasks(spark, few_rows_are_many):
    bills = make(spark, "bills", [{"sale_id": i} for i in (1, 1, 2, None)])
    found = quality.check_primary_keys({"bills": bills})
    assert {(r.rule, r.bad_value, r.row_count) for r in found.collect()} == {("duplicate_key", "1", 2), ("null_key", None, 1)}
    assert tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_to_merge_are_shuffled_once(spark, scratch, large_tables):
    lines = make(spark, "bill_lines", [{"sale_detail_id": i} for i in (1, 2, 2)])
    adjustments = make(spark, "stock_adjustments", [{"adjustment_id": 1}])
    recipes = make(spark, "recipes", [{}])
    assert incremental.merge_stock_batch(spark, scratch, "one", recipes, lines.where("sale_detail_id = 1"), adjustments)
    again = [df.selectExpr("*", "'two' AS batch_id") for df in (lines, adjustments)]
    places = spark.createDataFrame([("two", 0)], "batch_id string, place int")
    found = incremental._new_rows(spark, scratch, *again, places, "batch_id")
    assert plan(found).count("hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [("line", 2, None, None, 0)]
