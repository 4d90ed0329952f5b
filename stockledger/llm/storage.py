"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockledger.session import run_dir


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps survive lost executors."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
