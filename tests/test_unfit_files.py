"""A line file with another schema is quarantined and the others are loaded, over a restart. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockledger.plans.streams import stream_load_bill_lines
from tests.rows import make


def test_unfit_files_do_not_stop_the_load(spark, scratch):
    def lines(first: int):
        return make(spark, "bill_lines", [{"sale_detail_id": first + i, "quantity": 1} for i in range(4)]).coalesce(1)

    folder = f"{scratch}/data/bill_lines"
    lines(0).write.parquet(folder)
    lines(10).withColumn("quantity", F.lit("two")).write.mode("append").parquet(folder)
    assert stream_load_bill_lines(spark, f"{scratch}/data", f"{scratch}/out").count() == 4
    lines(2).write.mode("append").parquet(folder)
    lines(20).drop("employee_id").write.mode("append").parquet(folder)
    loaded = stream_load_bill_lines(spark, f"{scratch}/data", f"{scratch}/out")
    faults = spark.read.parquet(f"{scratch}/out/quarantined_files")
    ids = sorted(r.sale_detail_id for r in loaded.collect())
    assert faults.groupBy("file").count().select("count").collect() == [(4,), (4,)]
    assert faults.where("row LIKE '%\"quantity\":\"two\"%'").count() == 4
    assert ids == [0, 1, 2, 3, 4, 5]
