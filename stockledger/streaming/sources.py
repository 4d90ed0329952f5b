"""Typed file-stream sources."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.sources.schemas import SCHEMAS
from stockledger.sources.tables import SchemaMismatch, check_schema, stored_path
from stockledger.streaming.changelog import start, write_batch


def stream_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table's files arrive: the folder or file that batch reads find.

    A stream takes a folder or a pattern, so a table stored as one file becomes a pattern that only it matches.
    """
    path = stored_path(spark, data_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(hadoop_path).isDirectory() else f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None,
                 unfit: DataFrame | None = None) -> DataFrame:
    """Read new Parquet files of ``table`` at ``location`` as a stream with the declared schema.

    A file that can't be read so stops the stream. With ``unfit``, what :func:`unfit_files` has quarantined, such files
    and those named there are left out.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("ignoreCorruptFiles", unfit is not None)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(location)
    if unfit is None:
        return stream
    named = stream.select("*", F.col("_metadata.file_path").alias("file"))
    return named.join(unfit.select("file").distinct(), "file", "left_anti").drop("file")


def unfit_files(spark: SparkSession, location: str, table: str, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Quarantine the rows of new files whose columns or types aren't those of ``table``, as JSON with the reason.

    Only the files' footers are read, and then the rows of those that don't fit. A file that isn't Parquet at all has
    one row without content.
    """
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length long, content binary").load(location)
             .select("path", F.col("_metadata.file_path").alias("file")))

    def fault(path: str) -> str | None:
        try:
            check_schema(table, spark.read.parquet(path).schema)
        except SchemaMismatch as mismatch:
            return str(mismatch)
        except AnalysisException as unreadable:
            return unreadable.getCondition() or "unreadable"
        except Py4JJavaError:
            return "unreadable"

    def sink(df: DataFrame, batch_id: int) -> None:
        arrived = df.collect()
        with ThreadPoolExecutor(max_workers=16) as pool:
            faults = list(pool.map(fault, [row.path for row in arrived]))
        rows = spark.createDataFrame([], "file string, reason string, row string")
        for (path, file), reason in zip(arrived, faults):
            if reason:
                found = spark.read.parquet(path) if reason.startswith(table) else spark.range(1).select(F.lit(None).alias("none"))
                rows = rows.union(found.select(F.lit(file), F.lit(reason), F.to_json(F.struct("*"))))
        write_batch(rows, out_dir, batch_id)

    return start(files, sink, checkpoint, output_mode="append", trigger=trigger)
