"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on the documents that its predecessor kept.
:func:`run` writes every stage's result to the shared folder and reads it back for the next one, so a
lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import importance, language, queries, simhash
from stockledger.llm.decontamination import benchmark_leaks
from stockledger.llm.storage import keep
from stockledger.sources.tables import table_path

#: A text that its best language model can't shorten is in none of the languages.
RAW_BITS_PER_BYTE = 8.0


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents drawn by importance; a null text weighs nothing for or against."""
    return importance.keep_drawn(docs, queries.good_documents(spark, data_dir))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no learned language."""
    model = language.train(docs.where(~queries.held_out()))
    found = language.predict(F.col("text"), spark, model)
    return docs.where((found["lang"] != language.UNKNOWN) & (found["bits_per_byte"] < RAW_BITS_PER_BYTE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return docs.where(F.size(benchmark_leaks(F.col("text"), benchmark)) == 0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each document."""
    return queries.encode_documents(spark, docs)


STAGES = [
    ("quality", select_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
