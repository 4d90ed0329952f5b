"""Changes between two extracts of the tables."""

from pyspark.sql import functions as F

from stockledger.operators.extracts import apply_changes
from stockledger.plans.extracts import extract_changes

from helpers import df_rows
from rows import make


def test_lists_every_change_and_applies_them(spark, scratch):
    old = make(spark, "drinks", [{"drink_id": 1, "name": "Sour", "price": 5}, {"drink_id": 2, "name": None, "price": 6},
                                 {"drink_id": 3, "name": "Fizz", "price": None}, {"drink_id": 4, "name": "Flip", "price": 7}])
    new = make(spark, "drinks", [{"drink_id": 1, "name": "sour", "price": 8}, {"drink_id": 2, "name": None, "price": 6},
                                 {"drink_id": 3, "name": "Fizz", "price": 1}, {"drink_id": 5, "name": None, "price": None}])
    changes = extract_changes(spark, {"drinks": old}, {"drinks": new}, scratch)
    assert df_rows(changes) == df_rows(spark.createDataFrame(
        [("drinks", 1, "changed", "name"), ("drinks", 1, "changed", "price"), ("drinks", 3, "changed", "price"),
         ("drinks", 4, "removed", None), ("drinks", 5, "added", None)],
        "table_name string, id long, change string, column_name string"))
    written = [spark.read.parquet(f"{scratch}/{part}/drinks") for part in ("upserts", "removed")]
    assert df_rows(apply_changes(old, *written, "drink_id")) == df_rows(new)


def test_equal_extracts_have_no_changes(spark, scratch):
    rows = make(spark, "drinks", [{"drink_id": 1, "name": None, "price": 5}])
    assert extract_changes(spark, {"drinks": rows}, {"drinks": rows.select(*[F.col(c) for c in rows.columns])}, scratch).count() == 0
