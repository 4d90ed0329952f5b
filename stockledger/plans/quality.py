"""Data-quality jobs: typed loads, rule checks, validation with quarantine, table saves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import enum_label
from stockledger.operators import quality as ops
from stockledger.plans.base import output_dir, save, tables
from stockledger.sources.schemas import ENUMS, TABLE_NAMES
from stockledger.sources.text import FAULT_COLUMNS, read_text_table
from stockledger.sources.tables import check_files, stored_path, write_parquet_all, write_tables as write_table_set


def _all(spark, data_dir):
    return tables(spark, data_dir, *TABLE_NAMES)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated primary key values."""
    return ops.check_primary_keys(_all(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference values with no parent row."""
    return ops.check_foreign_keys(_all(spark, data_dir))


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the four enum domains."""
    return ops.check_enums(_all(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their column limit."""
    return ops.check_column_limits(_all(spark, data_dir))


def validate_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every rule, write the violations, and split each table into clean and quarantined rows."""
    out = output_dir(spark, "validate_tables", out_dir, data_dir)
    t = _all(spark, data_dir)
    # Each table is compared with the violations, so they are gathered in a few files.
    violations = save(ops.all_violations(t).hint("rebalance"), f"{out}/violations")
    writes = []
    for name, df in t.items():
        clean, quarantined = ops.split_failing_rows(name, df, violations)
        writes += [(clean, f"{out}/clean/{name}", None), (quarantined, f"{out}/quarantine/{name}", None)]
    write_parquet_all(writes)
    return violations


def _row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, path in written.items()]
    return reduce(DataFrame.unionByName, parts)


def normalise_enums(name: str, df: DataFrame) -> DataFrame:
    """Store enum values in lower case when they equal a domain value ignoring case."""
    for (table_name, column), domain in ENUMS.items():
        if table_name == name:
            df = df.withColumn(column, enum_label(column, domain))
    return df


def load_typed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the twelve raw tables with their declared schemas, normalise enum case, write them.

    A stored file whose columns or types differ from the declaration is an error. Every row
    is kept. Returns the row count of each written table.
    """
    out = output_dir(spark, "load_typed_tables", out_dir, data_dir)
    for name in TABLE_NAMES:
        check_files(spark, name, stored_path(spark, data_dir, name))
    typed = {name: normalise_enums(name, df) for name, df in _all(spark, data_dir).items()}
    return _row_counts(spark, write_table_set(typed, out))


def write_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the full set of typed tables, one folder each, replacing earlier output there."""
    out = output_dir(spark, "write_tables", out_dir, data_dir)
    return _row_counts(spark, write_table_set(_all(spark, data_dir), out))


def load_text_extracts(spark: SparkSession, path: str, table: str, out_dir: str, **options) -> DataFrame:
    """Load a table from text files: sound rows to ``<out_dir>/<table>``, faulty ones to ``<out_dir>/quarantine``.

    Returns every row with its fault, if any; see :mod:`stockledger.sources.text`.
    """
    read = save(read_text_table(spark, path, table, **options), f"{out_dir}/read")
    save(read.where("reason IS NULL").drop(*FAULT_COLUMNS), f"{out_dir}/{table}")
    save(read.where("reason IS NOT NULL"), f"{out_dir}/quarantine")
    return read
