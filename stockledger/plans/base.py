"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockledger.session import run_dir
from stockledger.sources.tables import keep_apart, read_table, read_tables, write_parquet


def tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, names)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def output_dir(spark: SparkSession, job: str, out_dir: str | None, data_dir: str) -> str:
    """Where a job writes: the folder given, unless that would replace tables it reads, or a fresh one."""
    if not out_dir:
        return run_dir(spark, job)
    keep_apart(spark, out_dir, data_dir)
    return out_dir.rstrip("/")


def save(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
