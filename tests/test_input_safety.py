"""Jobs never replace the tables they read, and all of them find a table in the same place."""

from __future__ import annotations

import inspect

import pytest

from stockledger.plans import analytics, changes, deliveries, ingest, ledger, quality, restock, rollover, streams
from stockledger.sources.schemas import TABLE_NAMES
from stockledger.sources.tables import read_table, read_tables, write_parquet, write_tables
from tests.helpers import df_rows
from tests.rows import make

WRITING_JOBS = [job for module in (analytics, changes, deliveries, ledger, quality, restock, rollover, streams)
                for name, job in inspect.getmembers(module, inspect.isfunction)
                if job.__module__ == module.__name__ and not name.startswith("_")
                and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
                and "out_dir" in inspect.signature(job).parameters and name != "close_year"]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """The sample tables as jobs write them, in a folder whose name has a space."""
    import os

    root = str(tmp_path_factory.mktemp("with space"))
    write_tables(read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), root)
    return root


def test_no_job_writes_into_its_data_folder(spark, written):
    assert len(WRITING_JOBS) > 20
    counts = {name: read_table(spark, written, name).count() for name in TABLE_NAMES}
    for job in WRITING_JOBS:
        others = {p.name: {} for p in list(inspect.signature(job).parameters.values())[2:] if p.default is p.empty}
        for out in (written, f"file://{written}/", f"{written}/bills"):
            with pytest.raises(ValueError, match="refusing"):
                job(spark, written, out_dir=out, **others)
    assert counts == {name: read_table(spark, written, name).count() for name in TABLE_NAMES}


def test_an_input_with_a_space_in_its_path_is_kept(spark, written):
    drinks = read_table(spark, written, "drinks")
    for write in (lambda: write_parquet(drinks, f"{written}/drinks"), lambda: write_tables({"drinks": drinks}, written)):
        with pytest.raises(ValueError, match="refusing"):
            write()
    assert drinks.count() > 0


def test_streams_equal_batch_results_on_written_tables(spark, written, scratch):
    make(spark, "purchase_lines", [{"order_detail_id": 1}]).write.parquet(f"{written}/purchase_lines.parquet.bak")
    assert df_rows(streams.stream_order_totals(spark, written)) == df_rows(ledger.close_order_totals(spark, written))


def test_an_ingest_keeps_the_old_rows(spark, scratch):
    old = {name: make(spark, name, []) for name in ingest.PARENTS_FIRST}
    old["drinks"] = make(spark, "drinks", [{"drink_id": i, "price": 3} for i in range(40)])
    write_tables(old, f"{scratch}/tables")
    ingest.ingest_batch(spark, f"{scratch}/tables", {"drinks": make(spark, "drinks", [{"drink_id": 99}])}, f"{scratch}/out")
    assert read_table(spark, f"{scratch}/tables", "drinks").count() == 41
