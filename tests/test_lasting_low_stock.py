"""Alerts for stock that stays low: late rows, restarts and single spells."""

from stockledger.plans.base import table
from stockledger.plans.streams import stream_lasting_low_stock
from stockledger.streaming.changelog import path_exists, read_log
from stockledger.streaming.lasting_low import STREAM_LASTING_LOW_STOCK_SQL, low_spells

from helpers import df_rows, sql_rows


def test_low_spells():
    changes = {1: -20, 5: -1, 15: 30, 20: -25, 30: None, 40: 100}
    assert low_spells(50, changes, 36, 100, 14) == {1: 15}
    assert low_spells(50, changes, 36, 100, 10) == {1: 15, 20: 30}
    assert low_spells(50, {1: -20}, 36, 15, 14) == {1: None}
    assert low_spells(50, {1: -20}, 36, 14, 14) == {}
    assert low_spells(None, {1: -20}, 36, 100, 14) == {}


def test_rows_that_arrive_late_after_a_restart_move_and_withdraw_alerts(spark, sf_small, scratch):
    for name in ("products", "recipes", "bills"):
        table(spark, sf_small, name).write.parquet(f"{scratch}/in/{name}")
    events = {}
    for late in (False, True):
        for name, column in (("bill_lines", "sale_detail_id"), ("stock_adjustments", "adjustment_id")):
            rows = table(spark, sf_small, name)
            rows.where((rows[column] % 3 == 0) == late).repartition(2).write.mode("append").parquet(f"{scratch}/in/{name}")
        got = stream_lasting_low_stock(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
        events[late] = read_log(spark, f"{scratch}/out/alerts")
    assert df_rows(got) == sql_rows(sf_small, STREAM_LASTING_LOW_STOCK_SQL)
    assert events[True].where("NOT raised").count() > 0
    assert not path_exists(spark, f"{scratch}/out/_movements_checkpoint/state")  # no id is held in memory


def test_without_movements_nothing_is_reported(spark, sf_small, scratch):
    for name in ("products", "recipes", "bills", "bill_lines", "stock_adjustments"):
        rows = table(spark, sf_small, name)
        (rows if name == "products" else rows.limit(0)).write.parquet(f"{scratch}/in/{name}")
    assert stream_lasting_low_stock(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
