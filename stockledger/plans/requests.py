"""Delete requests over several tables at once, under restricted references.

A requested row may go if every row that refers to it goes too. Rows that refer only to each other therefore go
together, and one row that stays can block a whole chain. Tables are settled children first, so where no table
refers back to itself, each is read once. Where references form a circle, all requested rows are
taken to go at first, and those that turn out blocked are taken back until nothing changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.plans.base import save
from stockledger.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS

KEYS = PRIMARY_KEYS | {"goods_receipts": "receipt_id"}
REFERENCES = (*FOREIGN_KEYS, ("goods_receipts", "order_detail_id", "purchase_lines", "order_detail_id"))
_REFS = "parent string, id long, n long"


def children_first(tables: Sequence[str], references: Sequence[tuple]) -> tuple[list[str], bool]:
    """The tables in an order where those that refer to a table come before it, and whether a circle prevents that."""
    left, order, circle = list(tables), [], False
    while left:
        waiting = {parent for child, _, parent, _ in references if child in left}
        free = [name for name in left if name not in waiting]
        circle |= not free
        order += free or left[:1]
        left = [name for name in left if name not in order]
    return order, circle


def _kept_references(rows: DataFrame, key: str | None, gone: DataFrame | None, edges: Sequence[tuple]) -> DataFrame:
    """How many different rows that stay refer to each id, over all of a table's references."""
    stay = rows
    if gone is not None:
        stay = stay.join(gone.withColumnRenamed("id", key), key, "left_anti")
    stay = stay.distinct()  # after the join, which has brought copies together already
    found = F.inline(F.array(*(F.struct(F.lit(parent).alias("parent"), F.col(column).alias("id")) for _, column, parent, _ in edges)))
    return stay.select(found).where("id IS NOT NULL").groupBy("parent", "id").agg(F.count(F.lit(1)).alias("n"))


def settle_requests(tables: Mapping[str, DataFrame], requested: Mapping[str, DataFrame], work: str,
                    keys: Mapping[str, str] = KEYS, references: Sequence[tuple] = REFERENCES,
                    keep: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """``id, kept_refs`` of every requested id per table; rows without references that stay may be deleted.

    ``requested`` has a column ``id`` for each table in question. Rows without a key and unknown or null references
    block nothing but stay themselves. Intermediate results are written under the folder ``work``.

    ``keep`` takes the name and the settled requests of a table, stores the table's rows that stay and returns them as
    stored. Where no circle prevents that, references are then counted on those, and deleted rows aren't looked up again.
    """
    references = [edge for edge in references if edge[0] in tables and edge[2] in requested]
    order, circle = children_first(list(tables), references)
    requested = {name: ids.select(F.col("id").cast("long")).where("id IS NOT NULL").distinct() for name, ids in requested.items()}
    spark = next(iter(tables.values())).sparkSession
    gone, outcomes, before = dict(requested), {}, None
    for turn in range(1 << 30):
        refs: dict[str, DataFrame] = {}

        def references_of(name: str) -> DataFrame:
            edges = [edge for edge in references if edge[0] == name]
            if name not in refs:
                rows, left_out = tables[name], gone.get(name)
                if keep and name in requested and not circle:
                    rows, left_out = keep(name, outcomes[name]), None
                refs[name] = save(_kept_references(rows, keys.get(name), left_out, edges),
                                  f"{work}/{turn}/references/{name}")
            return refs[name]

        for name in order:
            if name in requested:
                children = sorted({child for child, _, parent, _ in references if parent == name})
                kept = reduce(DataFrame.union, (references_of(child) for child in children), spark.createDataFrame([], _REFS))
                kept = kept.where(F.col("parent") == name).groupBy("id").agg(F.sum("n").alias("kept_refs"))
                outcomes[name] = save(requested[name].join(kept, "id", "left").na.fill(0, ["kept_refs"]),
                                      f"{work}/{turn}/outcomes/{name}")
                gone[name] = outcomes[name].where("kept_refs = 0").select("id")
                if circle:
                    refs.pop(name, None)
        if not circle:
            return outcomes
        state = [gone[name].count() for name in requested]
        if state == before:
            return outcomes
        before = state


def without_deleted(rows: DataFrame, key: str, outcomes: DataFrame) -> DataFrame:
    """Rows of a table that stay after its requests are carried out."""
    gone = outcomes.where("kept_refs = 0").select(F.col("id").alias(key))
    return rows.join(gone, key, "left_anti").select(*rows.columns)
