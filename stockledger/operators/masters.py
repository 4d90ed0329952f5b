"""Master rows that nothing refers to any more."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS

MASTERS = ("products", "drinks", "staff", "purchase_orders")


def _references(master: str) -> list[tuple[str, str]]:
    return [(child, column) for child, column, parent, _ in FOREIGN_KEYS if parent == master]


def master_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each master row with its number of child rows and 'deleted' if it has none, else 'blocked'.

    Copies of a child row count once. They are collapsed and counted on the map side first, so a drink that
    most lines name doesn't land in one task.
    """
    outcomes = []
    for master in MASTERS:
        key = PRIMARY_KEYS[master]
        counts = []
        for child, column in _references(master):
            identity = [PRIMARY_KEYS[child]] if child in PRIMARY_KEYS else tables[child].columns
            rows = tables[child].select(*dict.fromkeys([*identity, column])).distinct()
            counts.append(rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id"))
                          .agg(F.count(F.lit(1)).alias("refs")))
        refs = reduce(DataFrame.unionByName, counts).groupBy("id").agg(F.sum("refs").alias("refs"))
        outcomes.append(tables[master].select(F.lit(master).alias("table_name"), F.col(key).alias("id"))
                        .join(refs, "id", "left"))
    refs = F.coalesce("refs", F.lit(0))
    return reduce(DataFrame.unionByName, outcomes).select(
        "table_name", "id", refs.alias("refs"), F.when(refs == 0, "deleted").otherwise("blocked").alias("outcome"))


def without_deleted(master: str, rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """A master table without the rows that ``outcomes`` lists as deleted."""
    key = PRIMARY_KEYS[master]
    gone = outcomes.where((F.col("table_name") == master) & (F.col("outcome") == "deleted")).select(F.col("id").alias(key))
    return rows.join(gone, key, "left_anti").select(*rows.columns)


def _outcome_sql(master: str) -> str:
    key = PRIMARY_KEYS[master]
    children = " UNION ALL ".join(f"SELECT {column} AS id FROM (SELECT DISTINCT * FROM {child})"
                                  for child, column in _references(master))
    return (f"SELECT '{master}' AS table_name, m.{key} AS id, COUNT(c.id) AS refs, "
            f"CASE WHEN COUNT(c.id) = 0 THEN 'deleted' ELSE 'blocked' END AS outcome "
            f"FROM {master} m LEFT JOIN ({children}) c ON m.{key} = c.id GROUP BY m.{key}")


PURGE_UNUSED_MASTERS_SQL = "\nUNION ALL\n".join(_outcome_sql(m) for m in MASTERS)
