"""Alerts for stock that stays low, kept right while bill lines and adjustments stream in.

Two streams follow each other. :func:`daily_movements` adds up the net change of every product and day, and each of its
micro-batches writes the new totals of the days that it changed. :func:`lasting_low_alerts` reads those totals, keeps
each product's days in its checkpointed state and writes only the alerts that are raised or withdrawn. Totals are summed
before they are dealt by product, so a product that is on most lines costs no more than one sold every day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockledger.functions import pour_bottles
from stockledger.operators.common import bill_days
from stockledger.operators.inventory import DAILY_STOCK_BALANCE_SQL
from stockledger.sources.schemas import REORDER_LEVEL
from stockledger.streaming.changelog import latest, new_rows, path_exists, read_log, start, write_batch

_MOVEMENTS = "product_id long, day int, change long, batch long"
_STATE = ("days array<int>, batches array<long>, changes array<long>, "
          "low_since array<int>, low_until array<int>")
_EVENTS = "product_id long, low_since int, low_until int, raised boolean"


def daily_movements(recipes: DataFrame, bills: DataFrame, line_stream: DataFrame, adjustment_stream: DataFrame,
                    out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep the net change in hundredths of a bottle per product and day; null if one of its changes is unknown.

    Each line and each adjustment counts once and on its own day, however late it or its copies arrive.
    """
    recipe = recipes.where("ingredient_id IS NOT NULL").select(
        "drink_id", F.col("ingredient_id").alias("product_id"), F.col("quantity").alias("pours"))
    rows = (line_stream.select("sale_detail_id", F.lit(True).alias("sold"), "sale_id", "drink_id",
                               F.lit(None).cast("date").alias("day"), "quantity")
            .union(adjustment_stream.select("adjustment_id", F.lit(False), F.lit(None).cast("long"), "product_id",
                                            "adjustment_date", "quantity_change"))
            .toDF("id", "sold", "sale_id", "of_id", "day", "quantity"))

    def sink(df: DataFrame, batch_id: int) -> None:
        new = new_rows(df, f"{out_dir}_rows", batch_id, ["id", "sold"])
        lines = (new.where("sold AND of_id IS NOT NULL").drop("day").join(bill_days(bills), "sale_id")
                 .groupBy(F.col("of_id").alias("drink_id"), F.col("sale_date").alias("day"), "quantity").agg(F.count("*").alias("rows")))
        used = lines.join(recipe, "drink_id").select("product_id", "day", (-pour_bottles("pours", "quantity")).cast("decimal(12,2)").alias("change"), "rows")
        adjusted = (new.where("NOT sold AND of_id IS NOT NULL AND day IS NOT NULL")
                    .select("of_id", "day", F.col("quantity").cast("decimal(12,2)"), F.lit(1).cast("long")))
        write_batch(used.union(adjusted).groupBy("product_id", F.unix_date("day").alias("day"))
                    .agg(F.sum((F.col("change") * 100).cast("long") * F.col("rows")).alias("change"),
                         F.bool_and(F.col("change").isNotNull()).alias("known")), f"{out_dir}_added", batch_id)
        totals = (read_log(df.sparkSession, f"{out_dir}_added", batch_id).groupBy("product_id", "day")
                  .agg(F.when(F.bool_and("known"), F.sum("change")).alias("change"), F.max("batch").alias("batch")))
        write_batch(totals.where(F.col("batch") == batch_id).drop("batch"), out_dir, batch_id)

    return start(rows, sink, checkpoint, "append", trigger)


def low_spells(opening: int | None, changes: dict[int, int | None], level: int, last_day: int,
               least_days: int) -> dict[int, int | None]:
    """Start and end of each time a balance stays below ``level`` for ``least_days`` or more.

    ``changes`` maps days to changes; an unknown change makes all later balances unknown. A spell ends on the next day
    whose balance isn't low. One that never ends maps to None and counts until ``last_day``.
    """
    spells, balance, since = {}, opening, None
    for day in sorted(changes):
        known = balance is not None and changes[day] is not None
        balance = balance + changes[day] if known else None
        low = known and balance < level
        if low and since is None:
            since = day
        elif since is not None and not low:
            if day - since >= least_days:
                spells[since] = day
            since = None
    if since is not None and last_day - since >= least_days:
        spells[since] = None
    return spells


def lasting_low_alerts(spark: SparkSession, products: DataFrame, movements_dir: str, out_dir: str, checkpoint: str,
                       last_day: dt.date, level: int = REORDER_LEVEL, least_days: int = 14, trigger: dict | None = None):
    """Write the alerts that new daily totals raise, change or withdraw.

    A total carries the number of the micro-batch that wrote it and replaces the day's earlier ones, so totals may come
    again or in any order.
    """
    opening = products.select("product_id", (F.col("quantity") * 100).cast("long").alias("opening"))
    totals = spark.readStream.schema(_MOVEMENTS).parquet(movements_dir).join(opening, "product_id")
    end = (last_day - dt.date(1970, 1, 1)).days

    def judge(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, batches, changes, low_since, low_until = state.get if state.exists else ([], [], [], [], [])
        known = {day: (batch, change) for day, batch, change in zip(days, batches, changes)}
        before = dict(zip(low_since, low_until))
        start_stock = None
        for part in parts:
            for day, change, batch, start_stock in zip(*(part[c].tolist() for c in ("day", "change", "batch", "opening"))):
                if day not in known or known[day][0] <= batch:
                    known[day] = batch, None if pd.isna(change) else int(change)
        now = low_spells(None if pd.isna(start_stock) else int(start_stock), {day: c for day, (_, c) in known.items()},
                         level * 100, end, least_days)
        state.update((list(known), [b for b, _ in known.values()], [c for _, c in known.values()],
                      list(now), list(now.values())))
        events = [(key[0], since, until, True) for since, until in now.items()
                  if since not in before or before[since] != until]
        events += [(key[0], since, None, False) for since in before if since not in now]
        if events:
            yield pd.DataFrame(events, columns=["product_id", "low_since", "low_until", "raised"]).astype(
                {"product_id": "int64", "low_since": "int32", "low_until": "Int32", "raised": "bool"})

    events = totals.groupBy("product_id").applyInPandasWithState(
        judge, _EVENTS, _STATE, "append", GroupStateTimeout.NoTimeout)
    days = events.select("product_id", F.date_from_unix_date("low_since").alias("low_since"),
                         F.date_from_unix_date(F.col("low_since") + least_days).alias("alert_day"),
                         F.date_from_unix_date("low_until").alias("low_until"), "raised")
    return start(days, lambda df, batch_id: write_batch(df, out_dir, batch_id), checkpoint, "append", trigger)


def standing_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that were raised and not withdrawn."""
    log = read_log(spark, out_dir)
    if log is None:
        return spark.createDataFrame([], "product_id long, low_since date, alert_day date, low_until date")
    return (latest(log, ["product_id", "low_since"], ["alert_day", "low_until", "raised"])
            .where("raised").drop("raised"))


def has_movements(spark: SparkSession, movements_dir: str) -> bool:
    """Whether any daily total was written yet."""
    return path_exists(spark, movements_dir)


STREAM_LASTING_LOW_STOCK_SQL = f"""
WITH balances AS MATERIALIZED (
  SELECT product_id, day, COALESCE(balance < 36, FALSE) AS low FROM ({DAILY_STOCK_BALANCE_SQL})),
turns AS (
  SELECT *, lag(low, 1, FALSE) OVER (PARTITION BY product_id ORDER BY day) AS was_low FROM balances),
spells AS (
  SELECT product_id, day AS low_since, low, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS low_until
  FROM turns WHERE low <> was_low)
SELECT product_id, low_since, CAST(low_since + INTERVAL 14 DAY AS DATE) AS alert_day, low_until
FROM spells WHERE low AND COALESCE(low_until, DATE '2024-12-31') - low_since >= 14
"""
