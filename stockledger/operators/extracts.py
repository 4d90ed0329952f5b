"""What changed between two full extracts of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def compare_extracts(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that only one extract holds or that differ: the columns of ``after``, ``change`` and ``changed_columns``.

    ``key`` is unique and not NULL in each extract. A removed row has its key alone. NULL equals NULL, and text is
    compared exactly. Both extracts have the same columns.
    """
    columns = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(F.lit(True).alias("here"), *columns).alias("old"))
    new = after.select(key, F.struct(F.lit(True).alias("here"), *columns).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).when(F.size(differing) > 0, CHANGED)
    return (old.join(new, key, "full")
            .select(key, *[F.col("new")[c].alias(c) for c in columns], change.alias("change"),
                    F.when(change == CHANGED, differing).alias("changed_columns"))
            .where("change IS NOT NULL"))


def change_list(changes: DataFrame, table: str, key: str) -> DataFrame:
    """``table_name, id, change, column_name``: one row per added or removed id and per column that changed."""
    return changes.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "change",
                          F.explode_outer("changed_columns").alias("column_name"))


def apply_changes(before: DataFrame, upserts: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """The later extract, from the earlier one, its added and changed rows in full and its removed ids."""
    gone = upserts.select(key).union(removed.select(key))
    return before.join(gone, key, "left_anti").select(*before.columns).unionByName(upserts)
