"""Rows that come again in a later micro-batch count once, and no id is held in memory for that. All rows are made up."""

import datetime as dt

import pytest

from stockledger.plans import streams
from stockledger.streaming.changelog import path_exists
from tests.rows import D, make

SOLD = dt.datetime(2024, 5, 1, 20, 30, tzinfo=dt.timezone.utc)
LINE = {"sale_id": 1, "drink_id": 1, "quantity": 22, "unit_price": 2, "employee_id": 1}


@pytest.fixture()
def arriving(spark, scratch):
    """Tables whose rows arrive in three files: the last two repeat a row and add one."""
    def files(name, *parts):
        for rows in parts:
            make(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    files("products", [{"product_id": 1, "name": "gin", "quantity": 40}])
    files("recipes", [{"drink_ingredient": 1, "drink_id": 1, "ingredient_id": 1, "quantity": 1}])
    files("staff", [{"employee_id": 1, "name": "Ann"}])
    one, two, three = ({"sale_detail_id": i, **LINE} for i in (1, 2, 3))
    files("bill_lines", [one, one], [one, two], [two, three])
    files("stock_adjustments", *[[{"adjustment_id": i, "product_id": 1, "quantity_change": -1} for i in ids]
                                 for ids in ((1,), (1, 2), (2,))])
    bills = [{"sale_id": i, "total_amount": i} for i in (1, 2, 3)]
    files("bills", [bills[0]], [bills[0], bills[1]], [bills[2], {"sale_id": 1, "total_amount": 5}])
    files("bill_times", [{"sale_id": 3, "sold_at": SOLD}], [{"sale_id": 3, "sold_at": SOLD}, {"sale_id": 1, "sold_at": SOLD}],
          [{"sale_id": 1, "sold_at": SOLD}])
    return scratch


@pytest.mark.parametrize("name, expected", [
    ("stream_stock_levels", [(1, "gin", D(35))]),
    ("stream_low_stock_alerts", [(1, D(35))]),
    ("stream_sales_by_employee", [("Ann", D(132))]),
    ("stream_hourly_sales", [(2, D(9))]),
    ("stream_load_bill_lines", [(1,), (2,), (3,)]),
])
def test_repeats_count_once(spark, arriving, name, expected):
    out = f"{arriving}/out"
    for files in (1, None):  # the second run finds nothing new
        found = getattr(streams, name)(spark, arriving, out, max_files_per_trigger=files)
        found = found.drop("sold_hour") if name == "stream_hourly_sales" else found
        found = found.select("sale_detail_id") if name == "stream_load_bill_lines" else found
        assert sorted(map(tuple, found.collect())) == expected
    assert not path_exists(spark, f"{out}/_checkpoint/state")


def test_rows_are_remembered_as_numbers(spark, arriving):
    streams.stream_low_stock_alerts(spark, arriving, f"{arriving}/out")
    remembered = spark.read.parquet(f"{arriving}/out/rows")
    assert "string" not in dict(remembered.dtypes).values()
