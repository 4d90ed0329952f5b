"""Sales without ids, and tables that arrive as text. All sales and faults are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockledger.plans import till_import
from stockledger.plans.quality import load_text_extracts
from stockledger.sources.tables import read_table, write_tables
from stockledger.sources.text import read_text_table
from tests.helpers import df_rows
from tests.rows import make

BILLS = "till_ref string, sale_date date, sale_total decimal(10,2), total_amount decimal(10,2)"
LINES = "line_ref long, till_ref string, drink_id long, quantity int, unit_price decimal(10,2), employee_id long"
DAY = dt.date(2024, 5, 1)


def till_rows(spark, parts):
    bills = [("b", DAY, Decimal(5), None), ("a", DAY, Decimal(4), Decimal(4)), ("b", DAY, Decimal(5), None),
             ("odd", DAY, Decimal(1), None), ("odd", DAY, Decimal(2), None), (None, DAY, None, None)]
    lines = [(7, "b", 1, 22, Decimal(1), 3), (2, "b", 1, 22, Decimal(1), 3), (7, "b", 1, 22, Decimal(1), 3),
             (1, "odd", 1, 99, None, None), (3, "unknown", 1, 99, None, None), (4, None, 1, 99, None, None)]
    return (spark.createDataFrame(bills, BILLS).repartition(parts), spark.createDataFrame(lines, LINES).repartition(parts))


def test_children_get_their_parents_new_ids_once(spark, scratch):
    for parts in (1, 5):
        target, out = f"{scratch}/{parts}", f"{scratch}/{parts}-import"
        write_tables({"products": make(spark, "products", [{"product_id": 1, "quantity": 10}, {"product_id": 2, "quantity": 3}]),
                      "recipes": make(spark, "recipes", [{"drink_ingredient": 1, "drink_id": 1, "ingredient_id": 1, "quantity": 1}]),
                      "bills": make(spark, "bills", [{"sale_id": 40}]),
                      "bill_lines": make(spark, "bill_lines", [{"sale_detail_id": 90, "sale_id": 40, "drink_id": 1, "quantity": 22}])},
                     target)
        for _ in range(2):  # the second run finds everything done
            found = till_import.import_till_sales(spark, target, *till_rows(spark, parts), out)
            assert sorted(map(tuple, found.collect())) == [
                ("a", 41, DAY, Decimal(4), Decimal(0), Decimal(4), 0, None),
                ("b", 42, DAY, Decimal(5), Decimal(0), None, 2, 91)]
            assert sorted(r.sale_id for r in read_table(spark, target, "bills").collect()) == [40, 41, 42]
            lines = read_table(spark, target, "bill_lines").where("sale_id = 42").collect()
            assert sorted(r.sale_detail_id for r in lines) == [91, 92]
            assert {r.product_id: r.quantity for r in spark.read.parquet(f"{out}/products").collect()} == {1: 8, 2: 3}
        assert spark.read.parquet(f"{out}/quarantine/bills").count() == 3
        assert spark.read.parquet(f"{out}/quarantine/bill_lines").count() == 3


def test_text_is_typed_or_says_why_not(spark, scratch, tmp_path):
    rows = {
        "1,2024-02-29,1.005,-1.005,": (1, dt.date(2024, 2, 29), Decimal("1.01"), Decimal("-1.01"), None, None, None, None),
        "2,2023-02-29,,,": (2, None, None, None, None, "sale_date", "2023-02-29", "bad_date"),
        "3,2024-1-1,,,": (3, None, None, None, None, "sale_date", "2024-1-1", "bad_date"),
        "4,,99999999.994,,99999999.995": (4, None, Decimal("99999999.99"), None, None, "total_amount", "99999999.995", "out_of_range"),
        "5,,1e3,NaN,": (5, None, None, None, None, "sale_total", "1e3", "bad_number"),
        "1.5,,,,": (None, None, None, None, None, "sale_id", "1.5", "bad_number"),
        "99999999999999999999,,,,": (None, None, None, None, None, "sale_id", "99999999999999999999", "out_of_range"),
        ",,,,": (None,) * 8,
        "6,2024-01-01": (6, dt.date(2024, 1, 1), None, None, None, None, "6,2024-01-01", "bad_line"),
    }
    lines = list(rows)
    for i in range(3):
        (tmp_path / f"{i}.txt").write_text("\n".join(lines[i::3]) + "\n")
    found = load_text_extracts(spark, str(tmp_path), "bills", scratch)
    assert {tuple(r) for r in found.collect()} == set(rows.values()) and found.count() == len(rows)
    assert read_table(spark, scratch, "bills").count() == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == len(rows) - 2
    (tmp_path / "drinks").write_text(f'1;"{"x" * 51}";3\n2;"a;b";\n')
    drinks = read_text_table(spark, str(tmp_path / "drinks"), "drinks", sep=";")
    assert df_rows(drinks.select("drink_id", "reason")) == [(1, "too_long"), (2, None)]
