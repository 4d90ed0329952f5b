"""Approximate and statistical jobs: sketches, stratified samples, usage forecasts, anomaly flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions import month_of
from stockledger.operators.common import dated_lines, distinct_bills
from stockledger.operators.inventory import dated_usage, distinct_adjustments
from stockledger.sources.schemas import ENUMS


def approx_distinct_patrons_monthly(patron_orders: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct customers per month, with the exact order count.

    Uses a DataSketches HyperLogLog sketch with 2**lg_k buckets (relative standard error about
    1.04 / sqrt(2**lg_k), 0.4% at the default; small months are counted exactly). Partial
    sketches are built map-side, so the shuffle moves one sketch per month per task. The
    sketches are mergeable: :func:`monthly_patron_sketches` keeps them for later roll-ups.
    """
    return (monthly_patron_sketches(patron_orders, lg_k)
            .select("month", F.hll_sketch_estimate("sketch").alias("customers"), "orders"))


def monthly_patron_sketches(patron_orders: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per month: a HyperLogLog sketch of customer ids (binary) and the exact order count.

    Union the sketches of several months with ``hll_union_agg`` to count distinct customers
    over a quarter or a year without rereading the orders.
    """
    rows = patron_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return (rows.groupBy(month_of("order_date").alias("month"))
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"),
                 F.count(F.lit(1)).alias("orders")))


def approx_bill_total_quantiles(bills: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of distinct bill totals per month (rank error 1/accuracy)."""
    rows = distinct_bills(bills).where(F.col("sale_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (rows.groupBy(month_of("sale_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("bills"), q.alias("q"))
            .select("month", "bills", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90")))


def approx_top_drinks(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Drinks holding at least ``share`` of all line rows (repeats included), with their counts.

    Counting per drink pre-aggregates map-side to one row per drink per task, so the counts are
    exact at the cost of a sketch; the total comes from a scalar subquery.
    """
    rows = lines.select("drink_id").where(F.col("drink_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (rows.groupBy("drink_id").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= F.lit(share) * total))


def cycle_count_sample(products: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Uniform random sample of ceil(fraction * n) products from each product-name stratum.

    Names are compared ignoring case; NULL and out-of-domain names form the stratum 'other'.
    The draw orders each stratum by a seeded hash of the product id, so it is repeatable and
    independent of partitioning. Products are a fixed-size dimension, so each stratum fits a
    window partition.
    """
    domain = ENUMS[("products", "name")]
    stratum = F.when(F.lower("name").isin(*domain), F.lower("name")).otherwise("other")
    w = Window.partitionBy("stratum")
    ordered = w.orderBy("_key", "product_id")
    return (products.select("product_id", "quantity", stratum.alias("stratum"))
            .withColumn("_key", F.xxhash64(F.lit(seed), "product_id"))
            .withColumn("_k", F.ceil(F.count(F.lit(1)).over(w) * F.lit(fraction)))
            .withColumn("_rank", F.row_number().over(ordered))
            .where(F.col("_rank") <= F.col("_k"))
            .select("stratum", "product_id", "quantity"))


def _daily_usage(recipes: DataFrame, lines: DataFrame, bills: DataFrame) -> DataFrame:
    return (dated_usage(lines, bills, recipes).groupBy("product_id", "day")
            .agg(F.coalesce(F.sum("bottles"), F.lit(0)).cast("double").alias("used")))


def forecast_product_usage(recipes: DataFrame, lines: DataFrame, bills: DataFrame,
                           horizon_start: dt.date = dt.date(2024, 12, 1),
                           horizon_end: dt.date = dt.date(2024, 12, 31),
                           history_weeks: int = 12) -> DataFrame:
    """Daily bottle usage forecast per product for the horizon, trained only on earlier days.

    Level: per product and weekday, the median usage over the last ``history_weeks`` weeks
    (days without usage count as zero). Season: the ratio of horizon-calendar usage to the
    preceding ``history_weeks`` weeks in earlier years, over all products. Forecast = level x
    season. Products are those with usage in the horizon's year.
    """
    usage = _daily_usage(recipes, lines, bills)
    train_end = horizon_start - dt.timedelta(days=1)
    train_start = horizon_start - dt.timedelta(weeks=history_weeks)
    train = usage.where(F.col("day") <= F.lit(train_end))

    # Season factor from earlier years: same calendar window over the preceding weeks.
    ratios = []
    for back in (1, 2):
        hs, he = horizon_start.replace(year=horizon_start.year - back), horizon_end.replace(year=horizon_end.year - back)
        ps = hs - dt.timedelta(weeks=history_weeks)
        span_h, span_p = (he - hs).days + 1, (hs - ps).days
        h = F.sum(F.when((F.col("day") >= F.lit(hs)) & (F.col("day") <= F.lit(he)), F.col("used"))) / span_h
        p = F.sum(F.when((F.col("day") >= F.lit(ps)) & (F.col("day") < F.lit(hs)), F.col("used"))) / span_p
        ratios.append(F.try_divide(h, p))
    season = train.agg(F.coalesce((ratios[0] + ratios[1]) / 2, ratios[0], ratios[1], F.lit(1.0))).scalar()

    products = (usage.where(F.year("day") == horizon_start.year).select("product_id").distinct())
    grid = products.select("product_id", F.explode(F.sequence(F.lit(train_start), F.lit(train_end))).alias("day"))
    recent = (grid.join(train, ["product_id", "day"], "left")
              .select("product_id", F.dayofweek("day").alias("wd"), F.coalesce("used", F.lit(0.0)).alias("used")))
    level = recent.groupBy("product_id", "wd").agg(F.median("used").alias("level"))
    horizon = products.select("product_id",
                              F.explode(F.sequence(F.lit(horizon_start), F.lit(horizon_end))).alias("day"))
    return (horizon.withColumn("wd", F.dayofweek("day")).join(level, ["product_id", "wd"], "left")
            .select("product_id", "day",
                    F.greatest(F.lit(0.0), F.coalesce("level", F.lit(0.0)) * season).alias("forecast_bottles")))


def _stands_out(value: str, *group: str, least_spread: float, weight: str | None = None, error: Column | None = None) -> Column:
    """Deviations of a value from the others of its group, which it isn't part of itself.

    Others count by their ``weight``, or all alike. ``error`` is the value's own uncertainty, which widens the spread.
    """
    w = Window.partitionBy(*group)
    x, own = F.col(value), F.col(weight) if weight else F.lit(1)
    others = F.sum(own).over(w) - own
    mean = (F.sum(own * x).over(w) - own * x) / others
    variance = (F.sum(own * x * x).over(w) - own * x * x) / others - mean * mean
    spread = F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), F.sqrt(F.greatest(mean, F.lit(0.0))) * least_spread,
                        F.lit(least_spread))
    if error is not None:
        spread = F.sqrt(spread * spread + error * error)
    return F.when(others > 0, (x - mean) / spread).otherwise(0.0)


def shrinkage_anomalies(adjustments: DataFrame, products: DataFrame, lines: DataFrame, staff: DataFrame,
                        bills: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Flag unusual losses per month: theft and spills of products, void lines of employees.

    A month is compared with those of peers (products of the same type, or all employees, in that month)
    and with the other months of the same product or employee. The judged month is never part of its own
    baseline, and months without loss count as zero. Employees are judged in every month in which they rang
    lines, dated by their bills. The fewer lines, the further their void share must stand out, and the less it counts
    in the baseline of others. Spreads have a floor, so steady entities don't stand out by small changes.

    Columns: entity_kind ('product' or 'employee'), entity_id, name, month, measure (bottles lost, or void
    share), peer_z, self_z, flagged.
    """
    losses = (distinct_adjustments(adjustments, ["product_id", "reason", "adjustment_date", "quantity_change"])
              .where(F.lower(F.trim("reason")).isin("theft", "spilled") & (F.col("quantity_change") < 0)
                     & F.col("product_id").isNotNull() & F.col("adjustment_date").isNotNull())
              .groupBy("product_id", month_of("adjustment_date").alias("month"))
              .agg((-F.sum("quantity_change")).cast("double").alias("lost")))
    months = (adjustments.agg(F.min("adjustment_date").alias("a"), F.max("adjustment_date").alias("b"))
              .select(F.explode(F.sequence(F.trunc("a", "month"), F.col("b"), F.expr("INTERVAL 1 MONTH"))).alias("day"))
              .select(month_of("day").alias("month")))
    named = losses.select("product_id").distinct().join(
        products.select("product_id", "name", F.lower("type").alias("peers")), "product_id")
    goods = (named.withColumn("month", F.explode(months.agg(F.collect_set("month")).scalar()))
             .join(losses, ["product_id", "month"], "left").withColumn("measure", F.coalesce("lost", F.lit(0.0)))
             .select(F.lit("product").alias("entity_kind"), F.col("product_id").alias("entity_id"), "name", "month",
                     "measure",
                     _stands_out("measure", "peers", "month", least_spread=1.0).alias("peer_z"),
                     _stands_out("measure", "product_id", least_spread=1.0).alias("self_z")))
    rung = (dated_lines(lines, bills, ["employee_id", "quantity"]).where(F.col("employee_id").isNotNull())
            .groupBy("employee_id", month_of("sale_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("quantity") <= 0, 1)).alias("voids"))
            .withColumn("measure", F.col("voids") / F.col("lines")))
    share = (F.col("voids") + 1) / (F.col("lines") + 2)
    error = F.sqrt(share * (1 - share) / (F.col("lines") + 2))
    people = (rung.join(staff.select("employee_id", "name"), "employee_id")
              .select(F.lit("employee").alias("entity_kind"), F.col("employee_id").alias("entity_id"), "name", "month",
                      "measure", _stands_out("measure", "month", least_spread=0.05, weight="lines", error=error).alias("peer_z"),
                      _stands_out("measure", "employee_id", least_spread=0.05, weight="lines", error=error).alias("self_z")))
    both = goods.unionByName(people)
    return both.withColumn("flagged", (F.col("peer_z") > threshold) | (F.col("self_z") > threshold))


APPROX_BILL_TOTAL_COUNTS_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, COUNT(*) AS bills
FROM (SELECT DISTINCT * FROM bills) WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1
"""
