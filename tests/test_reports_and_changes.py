"""Reports, bill changes, restocking and checks on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from stockledger.operators import changes, ids, quality, reports, restock, sales

from rows import D, day, make


def test_namesakes_merge_ignoring_case_and_accents(spark):
    staff = make(spark, "staff", [{"employee_id": 1, "name": "Zoe"}, {"employee_id": 2, "name": "zoe"},
                                  {"employee_id": 3, "name": "Zoë"}, {"employee_id": 4, "name": "Zoe "},
                                  {"employee_id": 5, "name": "Max"}])
    bills = make(spark, "bills", [{"sale_id": 1}])
    lines = make(spark, "bill_lines", [
        {"sale_detail_id": i, "sale_id": 1, "employee_id": e, "quantity": 1, "unit_price": 10}
        for i, e in enumerate([1, 2, 3, 4, 5])] + [
        {"sale_detail_id": 9, "sale_id": None, "employee_id": 5, "quantity": 1, "unit_price": 99},
        {"sale_detail_id": 10, "sale_id": 1, "employee_id": None, "quantity": 1, "unit_price": 99},
        {"sale_detail_id": 11, "sale_id": 2, "employee_id": 5, "quantity": 1, "unit_price": 99}])
    got = [tuple(r) for r in reports.sales_by_employee(bills, lines, staff).collect()]
    assert got == [("Zoe", D(30)), ("Max", D(10)), ("Zoe ", D(10))]


def test_daily_and_monthly_sales(spark):
    bills = make(spark, "bills", [
        {"sale_id": 1, "sale_date": day("2023-01-05"), "total_amount": 10},
        {"sale_id": 2, "sale_date": day("2023-01-05"), "total_amount": 5},
        {"sale_id": 2, "sale_date": day("2023-01-05"), "total_amount": 5},
        {"sale_id": 3, "sale_date": day("2024-01-07"), "total_amount": 1},
        {"sale_id": 4, "sale_date": None, "total_amount": 2}])
    assert [tuple(r) for r in reports.daily_sales(bills).collect()] == [
        (None, D(2)), (day("2023-01-05"), D(15)), (day("2024-01-07"), D(1))]
    assert [tuple(r) for r in reports.top_monthly_sales(bills).collect()] == [
        ("2023-01", D(15)), (None, D(2)), ("2024-01", D(1))]


def test_append_defaults_tip_only_when_omitted(spark):
    existing = make(spark, "bills", [{"sale_id": 1, "tip": None, "sale_total": 5}])
    new = spark.createDataFrame([(2, 7)], "sale_id long, sale_total int")
    got = {r["sale_id"]: r["tip"] for r in changes.append_rows(existing, new, "bills").collect()}
    assert got == {1: None, 2: D(0)}


def test_tip_updates_pick_the_last_change(spark):
    bills = make(spark, "bills", [{"sale_id": 1, "sale_total": 10, "tip": 1, "total_amount": 11},
                                  {"sale_id": 2, "sale_total": 10, "tip": 1, "total_amount": 11},
                                  {"sale_id": 3, "sale_total": 10, "tip": 1, "total_amount": 99}])
    t = dt.datetime(2024, 1, 1)
    updates = make(spark, "tip_updates", [
        {"update_id": 1, "sale_id": 1, "seq": 2, "tip": 5, "updated_at": t},
        {"update_id": 2, "sale_id": 1, "seq": 1, "tip": 7, "updated_at": t + dt.timedelta(days=3)},
        {"update_id": 3, "sale_id": 2, "seq": 1, "tip": None, "updated_at": t},
        {"update_id": 4, "sale_id": 9, "seq": 1, "tip": 3, "updated_at": t}])
    got = {r["sale_id"]: (r["tip"], r["total_amount"]) for r in changes.apply_tip_updates(bills, updates).collect()}
    assert got == {1: (D(5), D(15)), 2: (None, None), 3: (D(1), D(99))}
    again = changes.apply_tip_updates(changes.apply_tip_updates(bills, updates), updates)
    assert {r["sale_id"]: (r["tip"], r["total_amount"]) for r in again.collect()} == got


def test_delete_blocks_referenced_bills(spark):
    bills = make(spark, "bills", [{"sale_id": i, "sale_date": day("2022-05-01"), "total_amount": i} for i in (1, 2, 3)]
                 + [{"sale_id": 4, "sale_date": day("2023-05-01")}, {"sale_id": 5, "sale_date": None}])
    lines = make(spark, "bill_lines", [{"sale_detail_id": 1, "sale_id": 1}])
    orders = make(spark, "patron_orders", [{"customer_order_id": 1, "sale_id": 2}])
    outcomes, remaining, archived = changes.delete_bills(bills, lines, orders, dt.date(2023, 1, 1))
    assert {r["sale_id"]: r["outcome"] for r in outcomes.collect()} == {1: "blocked", 2: "blocked", 3: "archived"}
    assert sorted(r["sale_id"] for r in remaining.collect()) == [1, 2, 4, 5]
    assert [r["sale_id"] for r in archived.collect()] == [3]


def test_archive_upsert_replaces_earlier_copy(spark):
    archive = make(spark, "bills", [{"sale_id": 1, "tip": 1}, {"sale_id": 2, "tip": 2}])
    deleted = make(spark, "bills", [{"sale_id": 2, "tip": 9}])
    assert sorted((r["sale_id"], r["tip"]) for r in changes.archive_sales(archive, deleted).collect()) == [
        (1, D(1)), (2, D(9))]


def test_replenish_and_until_covered(spark):
    products = make(spark, "products", [{"product_id": i, "quantity": q}
                                        for i, q in enumerate(["35.99", "36.00", None, "-50.00", "-200.01"])])
    got = {r["product_id"]: r["quantity"] for r in restock.replenish_stock(products).collect()}
    assert got == {0: D("107.99"), 1: D("36.00"), 2: None, 3: D("22.00"), 4: D("-128.01")}
    runs = {r["product_id"]: (r["runs"], r["final_quantity"]) for r in restock.restock_until_covered(products).collect()}
    expected = {}
    for i, q in [(0, D("35.99")), (3, D("-50.00")), (4, D("-200.01"))]:
        n = 0
        while q < 36 or n == 0:
            q, n = q + 72, n + 1
            if q >= 36:
                break
        expected[i] = (n, q)
    assert runs == expected


def test_sourcing_picks_lowest_vendor(spark):
    products = make(spark, "products", [{"product_id": 1, "quantity": 1, "unit_price": 20},
                                        {"product_id": 2, "quantity": 1, "unit_price": 5}])
    links = make(spark, "supplier_products", [{"supplier_id": 7, "product_id": 1}, {"supplier_id": 3, "product_id": 1},
                                              {"supplier_id": 3, "product_id": 1}])
    got = {r["product_id"]: (r["supplier_id"], r["vendor_count"]) for r in restock.reorder_sourcing(products, links).collect()}
    assert got == {1: (3, 2), 2: (None, 0)}


def test_restock_plan_counts_order_value_once(spark):
    products = make(spark, "products", [{"product_id": 5, "quantity": 10, "unit_price": 20},
                                        {"product_id": 6, "quantity": 40, "unit_price": 20}])
    links = make(spark, "supplier_products", [{"supplier_id": 2, "product_id": 5}])
    orders = make(spark, "purchase_orders", [{"order_id": 41}])
    lines = make(spark, "purchase_lines", [{"order_detail_id": 90}])
    plan = restock.restock_plan(products, links, orders, lines, dt.date(2025, 1, 1)).collect()
    assert [(r["order_id"], r["order_detail_id"], r["supplier_id"], r["order_total"], r["line_quantity"],
             r["new_quantity"]) for r in plan] == [(42, 91, 2, D(1440), 72, D(82))]


def test_ids_do_not_depend_on_partitioning(spark):
    links = make(spark, "supplier_products", [{"supplier_id": s, "product_id": p}
                                              for p in (None, 3, 1, 2, 2) for s in (None, 9, 4, 4)])
    one = ids.assign_ids(links.coalesce(1), ["product_id", "supplier_id"], "link_id")
    many = ids.assign_ids(links.repartition(7), ["product_id", "supplier_id"], "link_id")
    rows_one = sorted((r["link_id"], r["product_id"], r["supplier_id"]) for r in one.collect())
    rows_many = sorted((r["link_id"], r["product_id"], r["supplier_id"]) for r in many.collect())
    assert rows_one == rows_many
    assert [r[0] for r in rows_one] == list(range(1, 21))
    assert rows_one[0][1:] == (None, None)


def test_enum_and_length_rules(spark):
    products = make(spark, "products", [{"product_id": 1, "name": "GIN", "brand": "b" * 50},
                                        {"product_id": 2, "name": "brandy", "brand": "b" * 51},
                                        {"product_id": 3, "name": None}, {"product_id": 4, "name": "rum "},
                                        {"product_id": 4, "name": ""}])
    enums = {(r["column_name"], r["bad_value"]) for r in quality.check_enums({"products": products}).collect()}
    assert enums == {("name", "brandy"), ("name", "rum "), ("name", "")}
    limits = [(r["bad_value"], r["row_count"]) for r in quality.check_column_limits({"products": products}).collect()]
    assert limits == [("b" * 51, 1)]
    keys = [(r["rule"], r["bad_value"], r["row_count"]) for r in quality.check_primary_keys({"products": products}).collect()]
    assert keys == [("duplicate_key", "4", 2)]


def test_validation_split_keeps_every_row(spark):
    products = make(spark, "products", [{"product_id": 1, "name": "gin"}, {"product_id": 1, "name": "gin"},
                                        {"product_id": 2, "name": "cider"}, {"product_id": None, "name": "rum"},
                                        {"product_id": 3, "name": "Vodka"}])
    tables = {"products": products}
    v = quality.all_violations(tables)
    clean, bad = quality.split_failing_rows("products", products, v)
    assert sorted(r["product_id"] for r in clean.collect()) == [3]
    assert clean.count() + bad.count() == products.count()


def test_drink_pairs_match_brute_force(spark):
    import itertools

    rows = [(1, 1), (1, 2), (1, 2), (1, 3), (2, 2), (2, 3), (3, 1), (3, None), (None, 1), (4, 5)]
    lines = make(spark, "bill_lines", [{"sale_detail_id": i, "sale_id": s, "drink_id": d} for i, (s, d) in enumerate(rows)])
    got = {(r["drink_a"], r["drink_b"]): r["bills"] for r in sales.drink_pair_counts(lines).collect()}
    per_bill = {}
    for s, d in rows:
        if s is not None and d is not None:
            per_bill.setdefault(s, set()).add(d)
    expected = {}
    for drinks in per_bill.values():
        for a, b in itertools.combinations(sorted(drinks), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_no_python_udfs_and_filters_reach_the_scan(spark, sf_small):
    from stockledger.plans import analytics, reports as report_jobs, restock as restock_jobs

    for df in (report_jobs.sales_by_employee(spark, sf_small), analytics.monthly_pour_cost(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = restock_jobs.reorder_candidates(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quantity), LessThan(quantity" in plan
    scan = report_jobs.daily_sales(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sale_id:bigint,sale_date:date,sale_total:decimal(10,2),tip" in scan
    pruned = analytics.late_adjustments(spark, sf_small).select("adjustment_id")
    assert "reason" not in pruned._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1].split("\n")[0]


def test_schema_mismatch_is_refused(spark, scratch):
    import pytest

    from stockledger.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([(1, "x")], "product_id int, name string").write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "products")


def test_write_tables_refuses_its_input(spark, sf_small):
    import pytest

    from stockledger.plans.quality import write_tables

    with pytest.raises(ValueError):
        write_tables(spark, sf_small, out_dir=sf_small)


def test_fact_table_is_partitioned_by_month(spark, sf_small, scratch):
    import os

    from stockledger.plans.analytics import sales_fact_table

    facts = sales_fact_table(spark, sf_small, out_dir=scratch)
    assert facts.count() == spark.read.parquet(f"{sf_small}/bill_lines.parquet").distinct().count()
    assert any(p.startswith("sale_month=") for p in os.listdir(f"{scratch}/sales_facts"))
    assert facts.where(F.col("line_value").isNull() & F.col("quantity").isNotNull()
                       & F.col("unit_price").isNotNull()).count() == 0
