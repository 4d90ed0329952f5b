"""Delete requests against a plain search on small random graphs, circles included."""

from __future__ import annotations

import random

import pytest

from stockledger.plans import requests
from stockledger.plans.requests import children_first, settle_requests
from stockledger.plans.changes import delete_requested_rows
from stockledger.sources.schemas import SCHEMAS
from stockledger.sources.tables import write_tables
from tests.rows import make

KEYS = {"a": "a_id", "b": "b_id"}
CHAIN = [("b", "to_a", "a", "a_id"), ("c", "to_b", "b", "b_id")]
CIRCLE = [*CHAIN, ("a", "to_b", "b", "b_id"), ("b", "to_b", "b", "b_id")]


def plain(rows, requested, edges):
    """Requested ids, taken back one at a time while a row that stays refers to them."""
    gone = {(t, i) for t, ids in requested.items() for i in ids}

    def kept(table, i):
        return sum(row[column] == i for child, column, parent, _ in edges if parent == table
                   for row in {tuple(r.items()): r for r in rows[child]}.values()
                   if (child, row.get(KEYS.get(child))) not in gone)
    while blocked := {x for x in gone if kept(*x)}:
        gone -= blocked
    return {(t, i, kept(t, i)) for t, ids in requested.items() for i in ids}


@pytest.mark.parametrize(("edges", "seed"), [(CHAIN, 0), (CIRCLE, 2)])
def test_equals_a_plain_search(spark, scratch, edges, seed):
    rng = random.Random(seed)
    some = lambda: rng.choice([None, *range(14)])  # also ids that no row has
    rows = {"a": [{"a_id": i, "to_b": some()} for i in range(10)],
            "b": [{"b_id": i, "to_a": some(), "to_b": some() if i % 3 else None} for i in range(12)],
            "c": [{"to_b": x} for x in (1, 1, None, 13)]}
    rows["b"] += rows["b"][:2]
    requested = {"a": range(9), "b": range(0, 12 - seed)}
    frames = {name: spark.createDataFrame([tuple(r.values()) for r in own], ", ".join(f"{c} long" for c in own[0]))
              for name, own in rows.items()}
    found = settle_requests(frames, {name: spark.createDataFrame([(i,) for i in ids], "id long")
                                     for name, ids in requested.items()}, f"{scratch}/{seed}", KEYS, edges)
    assert {(name, *row) for name, df in found.items() for row in df.collect()} == plain(rows, requested, edges)


def test_order_of_tables():
    assert children_first(["a", "b", "c"], CHAIN) == (["c", "b", "a"], False)
    assert children_first(["a", "b", "c"], CIRCLE)[1]


def test_tables_and_archive_are_written(spark, scratch):
    tables = {name: make(spark, name, []) for name in SCHEMAS}
    tables["bills"] = make(spark, "bills", [{"sale_id": i} for i in (1, 2, 2, 3)])
    tables["bill_lines"] = make(spark, "bill_lines", [{"sale_detail_id": 10 + i, "sale_id": i} for i in (1, 2)])
    write_tables(tables, f"{scratch}/tables")
    asked = {"bills": [1, 2, 4], "bill_lines": [12]}
    found = delete_requested_rows(spark, f"{scratch}/tables", {
        name: spark.createDataFrame([(i,) for i in ids], "id long") for name, ids in asked.items()}, f"{scratch}/out")
    assert set(map(tuple, found.collect())) == {("bills", 1, 1, "blocked"), ("bills", 2, 0, "deleted"), ("bills", 4, 0, "deleted"),
                                                ("bill_lines", 12, 0, "deleted")}
    left = {name: [r[0] for r in spark.read.parquet(f"{scratch}/out/{name}").collect()] for name in (*asked, "sales_archive")}
    assert {name: sorted(ids) for name, ids in left.items()} == {"bills": [1, 3], "bill_lines": [11], "sales_archive": [2]}


def test_references_are_counted_on_the_rows_that_were_kept(spark, scratch, monkeypatch):
    tables = {name: make(spark, name, []) for name in SCHEMAS}
    tables["bills"] = make(spark, "bills", [{"sale_id": i} for i in (1, 2, 3)])
    # Made up: a line twice, lines of one id that differ, and one without a bill.
    tables["bill_lines"] = make(spark, "bill_lines", [
        {"sale_detail_id": i, "sale_id": sale, "quantity": n}
        for i, sale, n in ((11, 1, 1), (11, 1, 1), (12, 1, 1), (12, 1, 2), (13, 2, 1), (13, 2, 1), (14, None, 1))])
    write_tables(tables, f"{scratch}/tables")
    files, count = {}, requests._kept_references

    def counted(rows, key, gone, edges):
        files[edges[0][0]] = rows.inputFiles()
        return count(rows, key, gone, edges)

    monkeypatch.setattr(requests, "_kept_references", counted)
    asked = {"bills": [1, 2, 3, None], "bill_lines": [13, 14, None]}
    found = delete_requested_rows(spark, f"{scratch}/tables", {
        name: spark.createDataFrame([(i,) for i in ids], "id long") for name, ids in asked.items()}, f"{scratch}/out")
    assert set(map(tuple, found.collect())) == {
        ("bills", 1, 3, "blocked"), ("bills", 2, 0, "deleted"), ("bills", 3, 0, "deleted"),
        ("bill_lines", 13, 0, "deleted"), ("bill_lines", 14, 0, "deleted")}
    assert all("/out/bill_lines/" in file for file in files["bill_lines"])
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/out/bill_lines").collect()) == [11, 11, 12, 12]
