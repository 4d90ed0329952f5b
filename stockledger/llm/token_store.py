"""Token ids of documents in ORC files that can be read in parts.

Documents are ranged and sorted by id, so each stripe holds a run of ids. ORC stores the ids with its
integer run-length encoding. Row indexes and a Bloom filter on ``doc_id`` let a reader that looks for
some documents skip the other stripes, and stripes are read side by side.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.byte_pairs import encoder
from stockledger.llm.storage import keep

LAYOUT = {"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "1000",
          "orc.stripe.size": str(16 << 20), "compression": "zstd"}


def encode(text: Column, tokenizer_path: str, end_id: int = 0) -> Column:
    """Token ids of each whole text and the end id; a null text is empty."""
    def run(texts: pa.Array) -> pa.Array:
        tokenizer = encoder(tokenizer_path)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        encoded = [ids + end for ids in tokenizer.encode_all(texts.to_pylist())]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // tokenizer.dtype.itemsize
        values = np.frombuffer(b"".join(encoded), tokenizer.dtype).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))

    return F.arrow_udf(run, "array<int>")(text)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write ``doc_id`` and ``ids`` of ``docs`` (``doc_id``, ``text``) in ascending order of ``doc_id``.

    File names ascend with the ids in them. Documents with a null id come first; repeated ids follow
    each other.
    """
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", encode(F.col("text"), tokenizer_path, end_id).alias("ids"))
     .write.options(**LAYOUT).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored documents, or only those with the given ids, skipping stripes without them."""
    stored = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return stored if doc_ids is None else stored.where(F.col("doc_id").isin(doc_ids))


def _digest(ids: pa.Array) -> pa.Array:
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets).astype(np.int64)),
         pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())],
        ["n_tokens", "ids_crc32"])


def layout(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each stored document.

    ``start`` counts the ids of all documents before it: a running sum within each file, and one over
    the files' totals.
    """
    digest = F.arrow_udf(_digest, "struct<n_tokens:long, ids_crc32:long>")(F.col("ids"))
    found = keep(read_tokens(spark, path).select("doc_id", F.col("_metadata.file_name").alias("file"),
                                                 digest.alias("digest")).select("doc_id", "file", "digest.*"),
                 "token-layout")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", F.sum("total").over(before.orderBy("file")).alias("base"))
    within = F.sum("n_tokens").over(before.partitionBy("file").orderBy("doc_id"))
    return (found.withColumn("within", within).join(files, "file")
            .select("doc_id", (F.coalesce("base", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("start"),
                    "n_tokens", "ids_crc32"))
