"""Integrity checks: primary keys, references, enum domains and text lengths.

Every check returns violations as ``(table_name, column_name, rule, bad_value, row_count)``,
one row per offending distinct value. Values are pre-aggregated before any join, so a check
shuffles counts per value rather than raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.operators.common import spread
from stockledger.sources.schemas import ENUMS, FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS

VIOLATION_COLUMNS = ("table_name", "column_name", "rule", "bad_value", "row_count")


def _violation(df: DataFrame, table: str, column: str, rule, value) -> DataFrame:
    rule = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     rule.alias("rule"), value.cast("string").alias("bad_value"),
                     F.col("row_count").cast("long").alias("row_count"))


VIOLATION_SCHEMA = ("table_name string, column_name string, rule string, bad_value string, "
                    "row_count bigint")


def _union(parts: list[DataFrame], tables: Mapping[str, DataFrame]) -> DataFrame:
    if not parts:
        if not tables:
            raise ValueError("no tables to check")
        return next(iter(tables.values())).sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL keys (rule 'null_key', bad_value NULL) and keys held by several rows ('duplicate_key')."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        if table not in tables:
            continue
        counts = spread(tables[table].select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
        rule = F.when(F.col(key).isNull(), "null_key").otherwise("duplicate_key")
        parts.append(_violation(bad, table, key, rule, F.col(key)))
    return _union(parts, tables)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL reference values absent from their parent key (rule 'orphan')."""
    parts = []
    parents = {(parent, key) for child, _, parent, key in FOREIGN_KEYS if child in tables and parent in tables}
    known = {parent: spread(tables[parent].select(key), key) for parent, key in parents}
    for child, column, parent, key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        counts = (tables[child].where(F.col(column).isNotNull())
                  .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
        parent_keys = known[parent].select(F.col(key).alias(column))
        orphans = counts.join(parent_keys, column, "left_anti")
        parts.append(_violation(orphans, child, column, "orphan", F.col(column)))
    return _union(parts, tables)


def check_enums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside their domain ignoring case (rule 'enum'); white space is significant."""
    parts = []
    for (table, column), domain in ENUMS.items():
        if table not in tables:
            continue
        c = F.col(column)
        bad = (tables[table].where(c.isNotNull() & ~F.lower(c).isin(*domain))
               .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(_violation(bad, table, column, "enum", c))
    return _union(parts, tables)


def check_column_limits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Text values longer than the declared limit in characters (rule 'too_long')."""
    parts = []
    for (table, column), limit in LENGTH_LIMITS.items():
        if table not in tables:
            continue
        c = F.col(column)
        bad = (tables[table].where(F.char_length(c) > limit)
               .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(_violation(bad, table, column, "too_long", c))
    return _union(parts, tables)


def all_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union of every key, reference, domain and length rule."""
    return reduce(DataFrame.unionByName, [
        check_primary_keys(tables), check_foreign_keys(tables),
        check_enums(tables), check_column_limits(tables)])


def _breaks_value_rule(table: str) -> Column:
    """Whether a row's own values break an enum domain or a length limit."""
    rules = [~F.lower(column).isin(*domain) for (name, column), domain in ENUMS.items() if name == table]
    rules += [F.char_length(column) > limit for (name, column), limit in LENGTH_LIMITS.items() if name == table]
    return reduce(lambda a, b: a | b, (F.coalesce(rule, F.lit(False)) for rule in rules), F.lit(False))


def split_failing_rows(table: str, df: DataFrame, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that pass every rule and rows that fail one.

    Domains and lengths are judged on the row itself. Keys and references need other rows, so their values are looked
    up among the violations of that table and column; a NULL primary key always fails.
    """
    key = PRIMARY_KEYS.get(table)
    failing = _breaks_value_rule(table)
    if key:
        failing = failing | F.col(key).isNull()
    marked = df.withColumn("_failing", failing)
    references = [column for child, column, _, _ in FOREIGN_KEYS if child == table]
    for column in dict.fromkeys([key, *references] if key else references):
        bad = (violations.where((F.col("table_name") == table) & (F.col("column_name") == column)
                                & F.col("bad_value").isNotNull())
               .select(F.col("bad_value").cast(df.schema[column].dataType).alias("_value")).distinct()
               .withColumn("_bad", F.lit(True)))
        marked = (marked.join(bad, marked[column] == bad["_value"], "left")
                  .withColumn("_failing", F.col("_failing") | F.col("_bad").isNotNull()).drop("_value", "_bad"))
    clean = marked.where(~F.col("_failing")).select(*df.columns)
    quarantined = marked.where("_failing").select(F.lit(table).alias("table_name"), *df.columns)
    return clean, quarantined


_PK_PARTS = [
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, "
    f"CASE WHEN {k} IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, "
    f"CAST({k} AS VARCHAR) AS bad_value, COUNT(*) AS row_count FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in PRIMARY_KEYS.items()
]
CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_PK_PARTS)

_FK_PARTS = [
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, 'orphan' AS rule, "
    f"CAST({col} AS VARCHAR) AS bad_value, COUNT(*) AS row_count FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) GROUP BY {col}"
    for c, col, p, k in FOREIGN_KEYS
]
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_FK_PARTS)

_ENUM_PARTS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'enum' AS rule, {c} AS bad_value, "
    f"COUNT(*) AS row_count FROM {t} WHERE {c} IS NOT NULL AND lower({c}) NOT IN "
    f"({', '.join(repr(v) for v in dom)}) GROUP BY {c}"
    for (t, c), dom in ENUMS.items()
]
CHECK_ENUMS_SQL = "\nUNION ALL\n".join(_ENUM_PARTS)

_LIMIT_PARTS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'too_long' AS rule, {c} AS bad_value, "
    f"COUNT(*) AS row_count FROM {t} WHERE length({c}) > {n} GROUP BY {c}"
    for (t, c), n in LENGTH_LIMITS.items()
]
CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(_LIMIT_PARTS)

VALIDATE_TABLES_SQL = "\nUNION ALL\n".join(_PK_PARTS + _FK_PARTS + _ENUM_PARTS + _LIMIT_PARTS)
