"""Column expressions shared by the operators.

All money and bottle arithmetic stays in exact decimals; nothing here leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.sources.schemas import MONEY, POURS_PER_BOTTLE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName) -> Column:
    """Cast to the stored money / bottle type, ``decimal(10,2)``."""
    return _col(c).cast(MONEY)


def wide(c: ColumnOrName, scale: int = 2) -> Column:
    """Cast to ``decimal(38, scale)``, the type reported totals use."""
    return _col(c).cast(T.DecimalType(38, scale))


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is NULL when any input is NULL, as chained ``+`` would be.

    Plain ``sum`` skips NULLs, which would confuse "no change" with "unknown change".
    """
    c = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def pour_bottles(pours: ColumnOrName, sold: ColumnOrName,
                 pours_per_bottle: int = POURS_PER_BOTTLE) -> Column:
    """Bottles used by one recipe line for one sold line: pours * sold / 22, to the cent.

    Rounding is half up, applied per pair, which equals posting each pair to a stored
    two-decimal balance one at a time.
    """
    units = (_col(pours).cast("long") * _col(sold).cast("long")).cast(T.DecimalType(20, 0))
    return money(F.round(units / F.lit(pours_per_bottle), 2))


def line_value(quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price") -> Column:
    """quantity * unit_price as ``decimal(21,2)``; NULL if either is NULL."""
    return (_col(quantity).cast(T.DecimalType(10, 0)) * _col(price)).cast(T.DecimalType(21, 2))


def month_of(c: ColumnOrName) -> Column:
    """Calendar month of a date as 'YYYY-MM' (NULL for NULL)."""
    return F.date_format(_col(c), "yyyy-MM")


def enum_label(c: ColumnOrName, domain: Sequence[str]) -> Column:
    """Lower-case a value that equals a domain value ignoring case; keep others as stored."""
    c = _col(c)
    return F.when(F.lower(c).isin(*domain), F.lower(c)).otherwise(c)


def name_group(c: ColumnOrName) -> Column:
    """Grouping key for person names: equal ignoring case and accents, white space significant."""
    return F.collate(_col(c), "UNICODE_CI_AI")


def same(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Null-safe equality: NULL equals NULL."""
    return _col(a).eqNullSafe(_col(b))
