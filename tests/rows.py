"""Build small typed tables from dicts; omitted columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockledger.sources.schemas import SCHEMAS


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def make(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    money_cols = {f.name for f in schema.fields if f.dataType.typeName() == "decimal"}
    data = []
    for r in rows:
        data.append(tuple(D(r.get(f.name)) if f.name in money_cols else r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)
