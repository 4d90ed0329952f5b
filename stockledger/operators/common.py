"""Shared row-set steps: removing replayed copies and dating bill lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A table with more rows than this is dealt out to all shuffle partitions.
LARGE_TABLE_ROWS = 10_000_000


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Deal a large table out by ``key`` to all shuffle partitions of the session; a smaller one stays as it is.

    Adaptive execution merges partitions by their compressed bytes. Ids compress so well that a merged partition
    may hold tens of millions of rows, which one task then sorts or counts in memory. Partitions whose number is
    given aren't merged, nor are those that are joined to them.
    """
    if rows.count() <= LARGE_TABLE_ROWS:
        return rows
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def distinct_bills(bills: DataFrame) -> DataFrame:
    """Bills with identical repeated rows collapsed; differing rows of one id are all kept.

    Map-side partial aggregation collapses copies before the shuffle, so a replayed batch
    that repeats one bill many times does not land whole in one task.
    """
    return bills.select("sale_id", "sale_date", "sale_total", "tip", "total_amount").distinct()


def distinct_lines(lines: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bill lines once per ``sale_detail_id``, projected to ``cols`` before the shuffle.

    Rows sharing a ``sale_detail_id`` are copies of one line, so a distinct over the id and
    the needed columns counts every line once while shuffling only those columns.
    """
    keep = ["sale_detail_id"] + [c for c in cols if c != "sale_detail_id"]
    return lines.select(*keep).distinct()


def bill_days(bills: DataFrame) -> DataFrame:
    """One business date per bill id: the earliest non-null date among its copies."""
    return (bills.where(F.col("sale_id").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("sale_id").agg(F.min("sale_date").alias("sale_date")))


def dated_lines(lines: DataFrame, bills: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct bill lines that belong to a dated bill, with the bill's ``sale_date``.

    Copies are collapsed before the join (map-side first), so a replayed batch never lands
    whole in the task of one bill; a bill that is hot in its own right is split by adaptive
    skew-join handling.
    """
    keep = ["sale_detail_id", "sale_id"] + [c for c in cols if c not in ("sale_detail_id", "sale_id")]
    distinct = lines.select(*keep).where(F.col("sale_id").isNotNull()).distinct()
    return distinct.join(bill_days(bills), "sale_id")
