"""Consecutive identifiers that do not depend on how the input is partitioned.

A global ``row_number()`` moves every row into one task, and ``monotonically_increasing_id``
changes with the partitioning. Instead rows are range-partitioned on the ordering key and
sorted within partitions; each row's id is then its position inside its partition plus the
number of rows in all earlier partitions. Only one count per partition travels to the
driver side of the plan, so the cost is one shuffle whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def assign_ids(df: DataFrame, order_by: Sequence[str], id_col: str,
               offset: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = offset + 1..n in the order of ``order_by`` (NULLs first).

    Rows equal on every ordering column get consecutive ids in an arbitrary order among
    themselves. The numbered rows are checkpointed before the per-partition counts are taken,
    so counts and positions come from one evaluation and the lineage is cut.
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_by]
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    _ensure_checkpoint_dir(spark)
    numbered = numbered.checkpoint(eager=True)
    numbered = (numbered.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    bases = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    return (numbered.join(F.broadcast(bases), "_part")
            .withColumn(id_col, (offset_col + F.col("_base") + F.col("_pos") + 1).cast("long"))
            .drop("_mid", "_part", "_pos", "_base"))


def _ensure_checkpoint_dir(spark) -> None:
    from stockledger.session import shared_dir

    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


ASSIGN_LINK_IDS_SQL = """
SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, supplier_id NULLS FIRST) AS link_id,
       supplier_id, product_id
FROM supplier_products
"""
