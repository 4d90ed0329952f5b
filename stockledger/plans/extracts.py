"""Change extraction: later jobs read what changed since yesterday instead of whole extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stockledger.operators import extracts as ops
from stockledger.plans.base import save
from stockledger.sources.tables import write_parquet_all


def extract_changes(spark: SparkSession, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame],
                    out_dir: str) -> DataFrame:
    """Compare two extracts of the same tables, whose first column is their key, and list every change.

    Writes added and changed rows in full to ``<out_dir>/upserts/<table>`` and removed ids to
    ``<out_dir>/removed/<table>``; :func:`~stockledger.operators.extracts.apply_changes` takes them.
    """
    keys = {name: rows.columns[0] for name, rows in after.items()}
    write_parquet_all([(ops.compare_extracts(before[name], rows, keys[name]), f"{out_dir}/compared/{name}", None)
                       for name, rows in after.items()])
    compared = {name: spark.read.parquet(f"{out_dir}/compared/{name}") for name in after}
    write_parquet_all([item for name, rows in compared.items() for item in (
        (rows.where(rows["change"] != ops.REMOVED).select(*after[name].columns), f"{out_dir}/upserts/{name}", None),
        (rows.where(rows["change"] == ops.REMOVED).select(keys[name]), f"{out_dir}/removed/{name}", None))])
    return save(reduce(DataFrame.union, (ops.change_list(rows, name, keys[name]) for name, rows in compared.items())),
                f"{out_dir}/changes")
