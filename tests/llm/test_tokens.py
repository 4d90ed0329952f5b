"""Token ids, their stores and their counts against the tokenizers' own results."""

import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from text_rows import ODD_TEXTS, documents, prose
from stockledger.llm import token_counts, token_store
from stockledger.llm.byte_pairs import encoder
from stockledger.llm import pieces
from stockledger.llm.pieces import encoded_and_restored, piece_codec

TEXTS = [*ODD_TEXTS, "It's  two   spaces \t\n and\u3000wide\u00a0ones ", "x <|endoftext|> y", "<|endoftext|><|endoftext|>a  <|endoftext|>  b<|endoftext|",
         "日本語 123 ½ MERCHANTABILITY,",
         " lead", "tail ", "a\x1c b \x85 c", *[prose(i, 50, g) for i in range(8) for g in ("aa", "bb")]]


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_stored_tokens_equal_the_library(spark, byte_file, scratch):
    want = [ids + [0] for ids in library_ids(byte_file, TEXTS)]
    path = f"{scratch}/tokens"
    token_store.write_tokens(documents(spark, TEXTS).repartition(5), path, byte_file)
    stored = {r.doc_id: r.ids for r in token_store.read_tokens(spark, path).collect()}
    assert [stored[i] for i in range(len(TEXTS))] == want
    start = np.cumsum([0, *map(len, want)])
    assert sorted(map(tuple, token_store.layout(spark, path).collect())) == [
        (i, start[i], len(ids), zlib.crc32(np.array(ids, "<u4"))) for i, ids in enumerate(want)]
    some = token_store.read_tokens(spark, path, [3, 12])
    assert re.search(r"PushedFilters: \[In\(doc_id, \[(3,12|12,3)\]\)", some._jdf.queryExecution().toString()) and some.count() == 2


def test_store_with_null_ids_and_without_rows(spark, byte_file, scratch):
    docs = documents(spark, ["b", "a", "b c"], ids=[None, 5, 5])
    token_store.write_tokens(docs, f"{scratch}/a", byte_file)
    rows = token_store.layout(spark, f"{scratch}/a").orderBy(F.col("doc_id").asc_nulls_first()).collect()
    assert [(r.doc_id, r.n_tokens) for r in rows][0] == (None, 2) and rows[0].start == 0
    token_store.write_tokens(docs.limit(0), f"{scratch}/b", byte_file)
    assert token_store.layout(spark, f"{scratch}/b").count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark, piece_file):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    docs = documents(spark, TEXTS).withColumn("ids", F.lit("clash"))
    encode, decode = piece_codec(spark, piece_file)
    rows = docs.select("doc_id", encode(F.col("text")).alias("got"), decode(encode(F.col("text"))).alias("back"),
                       encoded_and_restored(F.col("text"), spark, piece_file)["restored"].alias("same")).collect()
    texts = [t or "" for t in TEXTS]
    assert {r.doc_id: r.got for r in rows} == dict(enumerate(library.encode(texts)))
    assert {r.doc_id: r.back for r in rows} == dict(enumerate(texts))
    assert all(r.same for r in rows)


def test_lengths_across_blocks_and_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_TOKENS", 7)
    rng = np.random.default_rng(1)
    streams = [rng.integers(0, 9, n) for n in (0, 100, 3, 50)] + [np.arange(1, 40), np.array([0, 0, 5, 6])]
    os.makedirs(f"{scratch}/flat")
    for i, stream in enumerate(streams):
        stream.astype("<u2").tofile(f"{scratch}/flat/part-{i}.bin")
    flat = np.concatenate(streams)
    ends = np.flatnonzero(flat == 0) + 1
    starts = np.append(0, ends)
    want = [(i, s, e - s, True) for i, (s, e) in enumerate(zip(starts, ends))] + [(len(ends), ends[-1], 2, False)]
    assert sorted(map(tuple, token_counts.document_lengths(spark, f"{scratch}/flat").collect())) == want


def test_ids_equal_the_library_with_its_default_settings(byte_file):
    tokenizer = encoder(byte_file)
    got = [np.frombuffer(ids, tokenizer.dtype).tolist() for ids in tokenizer.encode_all(TEXTS)]
    assert got == library_ids(byte_file, TEXTS)


def test_remembered_words_don_t_change_ids(byte_file):
    tokenizer = encoder(byte_file)
    first = tokenizer.encode_all(TEXTS)
    assert first == tokenizer.encode_all(TEXTS)


def test_groups_of_texts_don_t_change_piece_ids(piece_file, monkeypatch):
    model = pieces.PieceModel.load(piece_file)
    whole = pieces.PieceEncoder(model).encode(TEXTS)
    monkeypatch.setattr(pieces, "_SPLIT_CHARS", 5)
    monkeypatch.setattr(pieces, "_INDEX_CHARS", 20)
    assert pieces.PieceEncoder(model).encode(TEXTS) == whole


def test_flat_files_hold_every_text(spark, byte_file, scratch):
    texts = [*ODD_TEXTS, "Stop! Go", "!", prose(3, 30_000)]
    token_counts.write_flat_tokens(documents(spark, texts).coalesce(1), scratch + "/flat", byte_file)
    library = Tokenizer.from_file(byte_file)
    sizes = [len(library.encode(text or "", add_special_tokens=False).ids) + 1 for text in texts]
    rows = sorted(map(tuple, token_counts.document_lengths(spark, scratch + "/flat", token_counts.END_ID).collect()))
    assert rows == [(i, sum(sizes[:i]), n, True) for i, n in enumerate(sizes)]
    token_counts.write_flat_tokens(documents(spark, []), scratch + "/none", byte_file)
    assert token_counts.document_lengths(spark, scratch + "/none", token_counts.END_ID).count() == 0


def test_long_words_equal_the_library(piece_file):
    rng = np.random.default_rng(1)
    encoder = pieces.PieceEncoder(pieces.PieceModel.load(piece_file))
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    texts = [rng.bytes(100_000).hex(), "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 50_000))), "-" * 20_001,
             "".join(rng.choice(list("etaoinshr"), 200_000)), "x " + "=" * 3_000 + "ab\n" + "a" * 2_500]
    for text in texts:
        assert np.frombuffer(encoder.encode([text])[0], np.int32).tolist() == library.encode(text)
