"""Benchmark leaks that the test plants in prose."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from text_rows import ODD_TEXTS, documents, prose
from stockledger.llm.decontamination import ItemIndex, benchmark_leaks, split_item
from stockledger.llm.words import hash_words

ITEMS = [(i, prose(100 + i, n)) for i, n in enumerate([9, 14, 25, 40, 60, 90, 200] * 6)]


def leaks(docs, items, **parameters):
    benchmark = docs.sparkSession.createDataFrame(items, "item_id long, text string")
    found = F.explode(benchmark_leaks(F.col("text"), benchmark, **parameters))
    return {(r[0], r[1].item_id) for r in docs.select("doc_id", found).collect()}


def test_every_planted_item_is_found_and_nothing_else(spark):
    texts = [f"{prose(i, 37 * i)} {text.upper()} {prose(900 + i, 150)}" for i, text in ITEMS]
    half = [" ".join(t.split()[:len(t.split()) // 2]) for _, t in ITEMS]
    question_only = [split_item(t)[0] for _, t in ITEMS if split_item(t)[1]]
    docs = documents(spark, texts + half + question_only + ODD_TEXTS + [prose(5000 + i, 300) for i in range(20)])
    want = {(i, i) for i, _ in ITEMS}
    odd = [(None, "no id for this item but enough words to be one"), (77, None), (78, "too short")]
    assert leaks(docs, ITEMS + odd) == want
    assert leaks(docs, ITEMS + odd, index_words=300) == want


#: Made-up trivia and arithmetic.
SHORT = [(500, "Capital of France?\nParis"), (501, "7 + 5 = 12"), (502, "Capital of France? Paris"), (503, "yes")]


def test_short_items_are_found_as_one_unbroken_run(spark):
    texts = ["Quiz. Capital of France? Paris! Next", "Paris is the capital of France", "so 7 + 5 = 12.", "7 and 5, 12",
             "capital of France", "Paris, yes", f"{prose(1, 300)} {ITEMS[3][1]} 7 + 5 = 12"]
    want = {(0, 500), (0, 502), (2, 501), (6, 501)}
    assert leaks(documents(spark, texts), SHORT) == want
    assert leaks(documents(spark, texts), SHORT + ITEMS) == want | {(6, ITEMS[3][0])}


@pytest.mark.parametrize("items", [SHORT[:2], SHORT[:2] + ITEMS[:7]])
def test_short_items_don_t_run_from_one_text_to_the_next(items):
    terms = {int(t): 1 for _, text in items for t in hash_words(text).view("int64")}
    index = ItemIndex(items, terms, len(items), 20.0, 0.7, 8)
    found = index.leaks(pa.array(["7 + 5", "12 capital of", None, "France Paris", "", "7 5 12"]), 0.8).to_pylist()
    assert [[leak["item_id"] for leak in own] for own in found] == [[], [], [], [], [], [501]]


def test_question_and_answer_must_both_overlap():
    assert split_item("What is it?\nA thing.") == ("What is it?", "A thing.")
    assert split_item("One. Two three.") == ("One.", "Two three.")
    assert split_item("Only one sentence") == ("Only one sentence", "")


def test_empty_tables(spark):
    docs = documents(spark, ["some text"])
    assert leaks(docs, []) == set()
    assert leaks(docs.limit(0), ITEMS[:3]) == set()
