"""Running sales reports under corrections and deletions against reports over the bills that are left."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from stockledger.operators.changes import apply_tip_updates
from stockledger.operators.reports import daily_sales, top_monthly_sales
from stockledger.streaming.changelog import path_exists
from stockledger.streaming.corrections import corrected_daily_sales, corrected_monthly_sales, corrected_sales
from tests.helpers import df_rows
from tests.rows import make

CHANGES = "update_id long, sale_id long, seq int, tip decimal(10,2), updated_at timestamp, deleted boolean"


def test_reports_follow_any_mix_of_changes(spark, scratch):
    rng = random.Random(4)
    days = [None, *(dt.date(2024, m, 1) for m in range(1, 6))]
    bills = [{"sale_id": i % 36, "sale_date": days[i % 6], "sale_total": rng.choice([None, 5, 7]), "tip": i % 3,
              "total_amount": rng.choice([None, 9])} for i in range(40)]
    bills = make(spark, "bills", bills + bills[:4])
    # Made-up changes: late ones, repeated ones, unknown bills and explicit nulls.
    changes = [(i, rng.choice([None, *range(40)]), rng.randint(1, 3), rng.choice([None, Decimal(2)]),
                dt.datetime(2024, 6, rng.randint(1, 3)), rng.random() < 0.4) for i in range(150)]
    changes += changes[::7]
    run = lambda: corrected_sales(
        spark, bills, spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/changes"),
        f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    for low in range(0, len(changes), 60):
        spark.createDataFrame(changes[low:low + 60], CHANGES).repartition(2).write.mode("append").parquet(f"{scratch}/changes")
        run()  # stops when all is read, and starts again with the next files
        seen = spark.read.schema(CHANGES).parquet(f"{scratch}/changes")
        win = F.max_by("deleted", F.struct("seq", "updated_at", "update_id")).alias("deleted")
        gone = seen.groupBy("sale_id").agg(win).where("deleted").select("sale_id")
        left = apply_tip_updates(bills, seen.drop("deleted")).join(gone, "sale_id", "left_anti")
        assert df_rows(corrected_daily_sales(spark, f"{scratch}/out")) == df_rows(daily_sales(left))
        assert df_rows(corrected_monthly_sales(spark, f"{scratch}/out")) == df_rows(top_monthly_sales(left))


def test_winning_changes_are_remembered_without_state_in_memory(spark, scratch):
    day = dt.date(2024, 5, 1)
    bills = make(spark, "bills", [{"sale_id": i, "sale_date": day, "sale_total": 5, "tip": 0, "total_amount": 5} for i in (1, 2)])
    at = dt.datetime(2024, 6, 1)
    # Made-up changes: bill 1 is deleted, then an older change of it arrives with a new tip for bill 2.
    for changes in ([(1, 1, 2, None, at, True)], [(2, 1, 1, Decimal(3), at, False), (3, 2, 1, Decimal(2), at, False)]):
        spark.createDataFrame(changes, CHANGES).write.mode("append").parquet(f"{scratch}/changes")
        corrected_sales(spark, bills, spark.readStream.schema(CHANGES).parquet(f"{scratch}/changes"), f"{scratch}/out",
                        f"{scratch}/checkpoint").awaitTermination()
    assert df_rows(corrected_daily_sales(spark, f"{scratch}/out")) == [(day, Decimal(7))]
    assert not path_exists(spark, f"{scratch}/checkpoint/state")
