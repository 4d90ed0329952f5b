"""Stored tables that runs change in place: broken-off and repeated runs."""

import pytest

from stockledger.operators import ledger
from stockledger.plans import stored
from stockledger.sources.tables import read_tables

from helpers import df_rows


def test_runs_change_the_stored_tables_once_and_whole(spark, sf_small, scratch, monkeypatch):
    t = read_tables(spark, sf_small)
    store = f"{scratch}/store"
    assert stored.open_store(spark, store, t["products"], t["purchase_orders"])
    assert not stored.open_store(spark, store, t["products"], t["purchase_orders"])
    opening = df_rows(stored.stored_amounts(spark, store))

    def post(run: str, rest: int) -> bool:
        rows = [t[name].where(t[name][t[name].columns[0]] % 2 == rest)
                for name in ("bill_lines", "stock_adjustments", "purchase_lines")]
        return stored.post_run(spark, store, run, t["recipes"], *rows)

    def broken(*_):
        raise OSError("stopped before the new version was in place")

    with monkeypatch.context() as patch:
        patch.setattr(stored, "move", broken)
        with pytest.raises(OSError):
            post("monday", 1)
    assert df_rows(stored.stored_amounts(spark, store)) == opening

    assert post("monday", 1) and post("tuesday", 0)
    assert not post("monday", 1)
    now = read_tables(spark, stored.current(spark, store), ["products", "purchase_orders"])
    closing = ledger.close_stock(t["products"], t["recipes"], t["bill_lines"], t["stock_adjustments"])
    assert df_rows(now["products"].select("product_id", "name", "quantity")) == df_rows(closing)
    assert df_rows(now["products"].drop("quantity")) == df_rows(t["products"].drop("quantity"))
    assert df_rows(now["purchase_orders"]) == df_rows(ledger.close_order_totals(t["purchase_orders"], t["purchase_lines"]))


def test_a_folder_without_stored_tables_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        stored.current(spark, scratch)
