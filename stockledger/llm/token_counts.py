"""Token counts of the documents in flat token files.

Such a file is one stream of fixed-width ids without an index; only the end id tells documents apart.
Each block is searched for it with one array comparison. A document may begin in an earlier block or
file, so two running values over the blocks, tokens so far and the place of the last end, join the ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.byte_pairs import encoder
from stockledger.llm.storage import keep

BLOCK_TOKENS = 1 << 20
#: Ends a document in files of two-byte ids. Vocabularies of fewer tokens have no such id, so no text holds it.
END_ID = 65535
#: Workers go on to read the files, so they remember fewer words than those that only encode.
KEPT_WORDS = 300_000
_BLOCKS = "file string, block int, tokens long, ends array<long>"


def write_flat_tokens(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write each text's two-byte ids and then END_ID, without anything else between them; a null text has no ids.

    The text writer puts raw bytes as they are, and its line separator serves as the end id. In Latin-1
    each character of the separator is one byte.
    """
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(tokenizer_path, KEPT_WORDS).encode_all(texts.to_pylist()), pa.binary())

    (docs.select(F.arrow_udf(ids, "binary")(F.col("text")).cast("string").alias("value"))
     .write.options(lineSep=END_ID.to_bytes(2, "little").decode("latin-1"), encoding="ISO-8859-1").text(path))


def _find_ends(end_id: int, width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                stream = np.frombuffer(content.as_buffer(), f"<u{width}")
                for block, low in enumerate(range(0, len(stream), BLOCK_TOKENS)):
                    own = stream[low:low + BLOCK_TOKENS]
                    ends = np.flatnonzero(own == end_id) + 1
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([path.as_py()]), "block": pa.array([block], pa.int32()),
                        "tokens": pa.array([len(own)], pa.int64()), "ends": pa.array([ends], pa.list_(pa.int64()))})
    return scan


def document_lengths(spark: SparkSession, path: str, end_id: int = 0, width: int = 2) -> DataFrame:
    """``document, start, n_tokens, ended`` of each document in the files under ``path``, in name order.

    ``document`` counts from 0 and ``n_tokens`` includes the end id. Tokens after the last end id are a
    document that hasn't ended. No files or empty ones give no rows. A file is read as one value, so it
    must stay below 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInArrow(_find_ends(end_id, width), _BLOCKS)
    blocks = keep(blocks, "token-ends")
    n, last = F.size("ends"), F.element_at("ends", -1)
    sized = blocks.select("file", "block", "tokens", n.alias("n"), F.when(n > 0, last).alias("last"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    own = before.partitionBy("file").orderBy("block")
    inner = (sized.withColumn("at", F.coalesce(F.sum("tokens").over(own), F.lit(0)))
             .withColumn("documents", F.coalesce(F.sum("n").over(own), F.lit(0)))
             .withColumn("open", F.max(F.col("at") + F.col("last")).over(own)))
    totals = inner.groupBy("file").agg(F.sum("tokens").alias("size"), F.sum("n").alias("count"),
                                       F.max(F.col("at") + F.col("last")).alias("end"))
    files_before = before.orderBy("file")
    bases = (totals.withColumn("base", F.coalesce(F.sum("size").over(files_before), F.lit(0)))
             .withColumn("first", F.coalesce(F.sum("count").over(files_before), F.lit(0)))
             .withColumn("end", F.col("base") + F.col("end")))
    final = bases.agg(F.max(F.col("base") + F.col("size")).alias("size"), F.coalesce(F.max("end"), F.lit(0)).alias("end"),
                      F.sum("count").alias("document"))
    bases = bases.select("file", "base", "first", F.coalesce(F.max("end").over(files_before), F.lit(0)).alias("open_file"))
    placed = (inner.join(bases, "file")
              .select("file", "block", (F.col("base") + F.col("at")).alias("at"),
                      (F.col("first") + F.col("documents")).alias("first"),
                      F.coalesce(F.col("base") + F.col("open"), "open_file").alias("open")))
    ended = (blocks.join(placed, ["file", "block"])
             .withColumn("begins", F.concat(F.array(F.col("open") - F.col("at")), "ends"))
             .select("at", "first", F.posexplode(F.arrays_zip("begins", "ends")).alias("i", "document"))
             .where("document.ends IS NOT NULL")
             .select("at", "first", "i", F.col("document.ends").alias("end"),
                     (F.col("at") + F.col("document.begins")).alias("start"))
             .select((F.col("first") + F.col("i")).alias("document"), "start",
                     (F.col("at") + F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended")))
    rest = final.where("size > end").select("document", F.col("end").alias("start"),
                                            (F.col("size") - F.col("end")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.union(rest)
