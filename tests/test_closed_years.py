"""Deleting closed years: records go whole, and a second run finds nothing more to delete."""

from stockledger.operators.closed_years import without_closed
from stockledger.plans.changes import purge_closed_years
from stockledger.sources.tables import read_table
from tests.rows import make


def test_a_second_run_deletes_nothing_and_no_row_goes_uncounted(spark, odd_dir, scratch):
    first = purge_closed_years(spark, odd_dir, out_dir=f"{scratch}/first")
    again = purge_closed_years(spark, f"{scratch}/first", out_dir=f"{scratch}/second")
    assert first.where("outcome = 'deleted'").count() > 0
    assert again.where("outcome = 'deleted'").count() == 0
    names = ("bills", "bill_lines", "patron_orders", "bill_times", "tip_updates", "purchase_orders", "purchase_lines",
             "goods_receipts")
    gone = sum(read_table(spark, odd_dir, n).distinct().count() - read_table(spark, f"{scratch}/first", n).distinct().count()
               for n in names)
    assert gone == first.where("outcome = 'deleted'").agg({"row_count": "sum"}).first()[0]


def test_deleted_ids_are_not_broadcast(spark):
    """They grow with the tables, and eight tables are written at once."""
    columns = {name: make(spark, name, []) for name in ("bills", "bill_lines", "patron_orders", "bill_times", "tip_updates",
                                                        "purchase_orders", "purchase_lines", "goods_receipts")}
    outcomes = spark.createDataFrame([("bills", 1, "deleted")], "table_name string, id long, outcome string")
    for rows in without_closed(columns, outcomes).values():
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
