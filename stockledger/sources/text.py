"""Delimited text extracts: every line becomes a typed row, and a faulty one says what is wrong with it.

A field that its declared type can't hold is null in the typed row, and the row carries the first such column, its
text and the reason:

- ``bad_date``, ``bad_time``, ``bad_flag``, ``bad_number``: not a value of that kind at all;
- ``out_of_range``: a number that is too large for its column;
- ``too_long``: more characters than the column may have;
- ``bad_line``: more or fewer fields than the table has columns; ``bad_value`` is the whole line.

Surplus decimals round to the nearest, halves away from zero. Empty fields are null and sound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sources.schemas import LENGTH_LIMITS, SCHEMAS

_LINE = "_line"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_WHOLE = r"^[+-]?[0-9]+$"
FAULT_COLUMNS = ("bad_column", "bad_value", "reason")


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast(dtype))
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        return F.when(text.rlike(_NUMBER if isinstance(dtype, T.DecimalType) else _WHOLE), text.try_cast(dtype))
    return text.try_cast(dtype)


def _reason(text: Column, dtype: T.DataType, limit: int | None) -> Column:
    """Why ``text`` is no value of the column; null if it is one."""
    wrong = text.isNotNull() & _typed(text, dtype).isNull()
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        pattern = _NUMBER if isinstance(dtype, T.DecimalType) else _WHOLE
        return F.when(wrong, F.when(text.rlike(pattern), "out_of_range").otherwise("bad_number"))
    if isinstance(dtype, T.StringType):
        return F.when(F.char_length(text) > limit, "too_long") if limit else F.lit(None).cast("string")
    kind = "bad_date" if isinstance(dtype, T.DateType) else "bad_flag" if isinstance(dtype, T.BooleanType) else "bad_time"
    return F.when(wrong, kind)


def _fault(reason: Column, column: str | None, text: Column) -> Column:
    parts = (F.lit(column).cast("string"), text, reason)
    return F.when(reason.isNotNull(), F.struct(*(part.alias(name) for part, name in zip(parts, FAULT_COLUMNS))))


def read_text_table(spark: SparkSession, path: str, table: str, **options) -> DataFrame:
    """The lines of the text files at ``path`` as typed rows of ``table``, with ``bad_column, bad_value, reason``.

    The files have no header; ``options`` are those of Spark's CSV reader, such as ``sep``.
    """
    schema = SCHEMAS[table]
    raw = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField(_LINE, T.StringType())])
    lines = (spark.read.schema(raw).options(mode="PERMISSIVE", columnNameOfCorruptRecord=_LINE, **options).csv(path))
    faults = [_fault(F.when(F.col(_LINE).isNotNull(), "bad_line"), None, F.col(_LINE))]
    for field in schema:
        text = F.col(field.name)
        faults.append(_fault(_reason(text, field.dataType, LENGTH_LIMITS.get((table, field.name))), field.name, text))
    return (lines.withColumn("_fault", F.coalesce(*faults))
            .select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema], "_fault.*"))
