"""Typed reads and writes of the tables.

Reads always use the declared schema and refuse a file whose columns or types differ, so a
changed extract fails loudly instead of being cast silently.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockledger.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder (a Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table lies: ``<name>.parquet`` as extracted, else ``<name>`` as the jobs write it."""
    extracted = table_path(data_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(extracted)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return extracted if fs.exists(hadoop_path) else f"{data_dir.rstrip('/')}/{name}"


def _normalise(dtype: T.DataType) -> T.DataType:
    # Parquet stores UTC instants; they read back as the session's TIMESTAMP type.
    if isinstance(dtype, T.TimestampNTZType):
        return T.TimestampType()
    return dtype


def check_schema(name: str, found: T.StructType, expected: T.StructType | None = None) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has exactly the declared columns and types."""
    expected = expected or SCHEMAS[name]
    got = [(f.name, _normalise(f.dataType)) for f in found.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")


def check_files(spark: SparkSession, name: str, path: str) -> None:
    """Check the schema that each of a table's files declares; only file footers are read."""
    files = spark.read.parquet(path).inputFiles()
    with ThreadPoolExecutor(max_workers=16) as pool:
        for schema in pool.map(lambda file: spark.read.parquet(file).schema, files):
            check_schema(name, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema after checking the stored schema matches.

    Spark takes the stored schema from one file; :func:`check_files` looks at all of them.
    """
    path = stored_path(spark, data_dir, name)
    check_schema(name, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str,
                names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Read several tables into a name -> DataFrame mapping."""
    return {name: read_table(spark, data_dir, name) for name in names}


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, in one spelling: ``/x`` and ``file:///x/`` are the same folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def input_files(df: DataFrame) -> set[str]:
    """The files that ``df`` reads, spelled as :func:`qualified` spells paths; Spark reports them as encoded URLs."""
    found = [unquote(file).rpartition("/") for file in df.inputFiles()]
    folders = {folder: qualified(df.sparkSession, folder) for folder in {folder for folder, _, _ in found}}
    return {f"{folders[folder]}/{name}" for folder, _, name in found}


def keep_apart(spark: SparkSession, out_dir: str, data_dir: str) -> None:
    """Refuse an output folder in which a job would replace the tables of its data folder."""
    out, data = qualified(spark, out_dir), qualified(spark, data_dir)
    tables = {name + ending for name in SCHEMAS for ending in ("", ".parquet")}
    if out == data or any(inner.startswith(f"{outer}/") and inner[len(outer) + 1:].split("/")[0] in tables
                          for inner, outer in ((out, data), (data, out))):
        raise ValueError(f"refusing to write into the tables of {data_dir}")


def write_tables(tables: Mapping[str, DataFrame], target: str,
                 partition_by: Mapping[str, list[str]] | None = None) -> dict[str, str]:
    """Write each table to its own folder under ``target``, replacing earlier output there.

    Writing onto a path that one of the tables reads is refused: an overwrite would delete
    the input while it is still being read.
    """
    written = {name: f"{target.rstrip('/')}/{name}" for name in tables}
    for df in tables.values():
        root, files = qualified(df.sparkSession, target), input_files(df)
        for path in written.values():
            refuse_inputs(df.sparkSession, files, path)
        if any(file.rpartition("/")[0] == root for file in files):
            raise ValueError(f"refusing to write into the input {target}")
    write_parquet_all([(df, written[name], (partition_by or {}).get(name)) for name, df in tables.items()])
    return written


def refuse_inputs(spark: SparkSession, files: Iterable[str], path: str) -> None:
    """Raise ValueError if replacing ``path`` would delete one of ``files``."""
    target = f"{qualified(spark, path)}/"
    for file in files:
        if f"{file}/".startswith(target):
            raise ValueError(f"refusing to write onto the input {file}")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output there but never what ``df`` reads."""
    refuse_inputs(df.sparkSession, input_files(df), path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_parquet_all(items: Sequence[tuple[DataFrame, str, Sequence[str] | None]],
                      concurrency: int = 8) -> None:
    """Write independent tables as concurrent Spark jobs.

    Each write is its own job; submitting them from several threads lets the scheduler run
    the tasks of small writes side by side instead of leaving most executors idle while one
    small table is written. Any failed write is raised after all have finished.
    """
    if len(items) <= 1 or concurrency <= 1:
        for df, path, cols in items:
            write_parquet(df, path, cols)
        return
    with ThreadPoolExecutor(max_workers=min(concurrency, len(items))) as pool:
        futures = [pool.submit(write_parquet, df, path, cols) for df, path, cols in items]
    for future in futures:
        future.result()


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back a table written by :func:`write_tables` or a job."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
