"""File layouts that let filters on either of two columns skip most of a table's files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into 2^BITS ranges of about as many rows.
BITS = 6


def _range_number(column: Column, cuts: list) -> Column:
    """Which range a value lies in; null comes before all others."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= column)), F.lit(0))


def interleaved(df: DataFrame, first: str, second: str, bits: int = BITS) -> Column:
    """A sort key that takes turns between the bits of both columns' ranges.

    Rows that lie close in this order lie close in both columns. A file then covers few values of either, which its
    statistics show to readers. Columns are numbers or dates; their quantiles are read from ``df`` first.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    values = {c: F.unix_date(c) if dict(df.dtypes)[c] == "date" else F.col(c) for c in (first, second)}
    cuts = df.agg(*(F.percentile_approx(v, shares) for v in values.values())).first()
    key = F.lit(0)
    for place, (value, own) in enumerate(zip(values.values(), cuts)):
        # Equal cuts of a very frequent value would skip numbers, which does no harm.
        number = F.when(value.isNotNull(), _range_number(value, own or [])).otherwise(0)
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), 2 * bit + place)
    return key


def write_interleaved(df: DataFrame, path: str, first: str, second: str, rows_per_file: int = 1_000_000,
                      least_files: int = 16) -> None:
    """Write ``df`` to a new folder in files that each cover few values of either column."""
    files = max(least_files, -(-df.count() // rows_per_file))
    key = interleaved(df, first, second).alias("_key")
    (df.select("*", key).repartitionByRange(files, "_key").sortWithinPartitions("_key", first, second).drop("_key")
     .write.parquet(path))
