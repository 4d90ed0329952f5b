"""The operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import (collocations, host_reputation, importance, language, licenses, personal_data, simhash,
                             token_store, vector_search)
from stockledger.llm.decontamination import benchmark_leaks
from stockledger.llm.pieces import encoded_and_restored
from stockledger.session import run_dir
from stockledger.sources.tables import table_path

URL_RULES = (
    host_reputation.Rule("allow", "com/"),
    host_reputation.Rule("block", "example.com/en/"),
    host_reputation.Rule("allow", "www.example.com/en/"),
    host_reputation.Rule("block", "net/es/"),
    host_reputation.Rule("block", "net/fr/"),
)
#: Labelled good documents that the target model of the quality selection learns from, at most.
TARGET_DOCUMENTS = 20_000


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the folder with the public tokenizers, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """The quarter of documents that the language models don't learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    return language.train(_read(spark, data_dir, "documents").where(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    found = language.predict(F.col("text"), spark, language_model(spark, data_dir))
    return (_read(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for each twentieth one."""
    vectors = _read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of the pages whose document is labelled: bad if it is of low quality or toxic.

    The last number in a page's path is the id of the document that was extracted from it.
    """
    _, path = host_reputation.host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/(\d{1,18})(?:/|\.html)?\z", 1)
    known = labels.select("doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1)
                          .when(F.col("quality").isNotNull(), 0).alias("bad"))
    return (pages.select("page_id", number.try_cast("long").alias("doc_id")).join(known, "doc_id")
            .select("page_id", "bad"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's url, by rule or by its host's reputation."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return host_reputation.judge_pages(pages, page_outcomes(pages, _read(spark, data_dir, "labels")), URL_RULES)


def stored_token_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back and say where each document lies."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(_read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.layout(spark, path)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives the text back."""
    return encode_documents(spark, _read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``ids``, ``n_ids`` and ``restored`` in place of columns of these names."""
    found = encoded_and_restored(F.col("text"), spark, tokenizer_file("piece_bpe_32k.model"))
    return (docs.withColumn("ids", found).withColumn("restored", F.col("ids.restored"))
            .withColumn("ids", F.col("ids.ids")).withColumn("n_ids", F.size("ids")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    docs = _read(spark, data_dir, "documents")
    return docs.select("doc_id", licenses.license_notices(docs).alias("found")).select("doc_id", "found.*")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of up to TARGET_DOCUMENTS documents that are labelled good."""
    return (_read(spark, data_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS).select("doc_id"))


def quality_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document and whether it is drawn."""
    return importance.resample(_read(spark, data_dir, "documents"), good_documents(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it repeats."""
    leaks = benchmark_leaks(F.col("text"), _read(spark, data_dir, "benchmark"))
    return (_read(spark, data_dir, "documents").select("doc_id", F.explode(leaks).alias("leak"))
            .select("doc_id", "leak.*"))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in each document: how many of each plain kind, a digest of those, and all of them."""
    kinds = personal_data.PLAIN_KINDS
    places = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(places) - F.size(F.array_remove(places, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    plain = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return (_read(spark, data_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
            .select("doc_id", *counts, F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans")))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_read(spark, data_dir, "documents"))
