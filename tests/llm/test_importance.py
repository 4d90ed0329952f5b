"""Quality selection: held-out junk goes, prose stays, and the exact selection limit."""

import math
import random

import pytest

from text_rows import ODD_TEXTS, documents, prose
from stockledger.llm import importance


def test_junk_goes_and_prose_stays(spark):
    clean = [prose(i, 60) for i in range(160)]
    junk = [" ".join(f"{w}$$$ ###" for w in prose(i, 40).split()) for i in range(30)] + ["spam " * 50] * 10
    docs = documents(spark, clean + junk + ODD_TEXTS[:4])
    target = spark.createDataFrame([(i,) for i in range(0, 160, 2)] + [(None,), (0,)], "doc_id long")
    rows = importance.resample(docs, target).collect()
    assert len(rows) == len(clean + junk) + 4
    assert all(r.selected for r in rows if r.doc_id < 160)
    assert not any(r.selected for r in rows if 160 <= r.doc_id < 200)
    kept = importance.keep_drawn(docs, target)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.selected}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_documents_are_drawn_as_often_as_their_weights_say(spark, seed):
    kinds = [prose(i, 300) for i in range(4)]
    docs = documents(spark, [kinds[i % 4] for i in range(8000)])
    # Slightly more targets of each kind than of the next make slightly larger weights.
    target = spark.createDataFrame([(i,) for kind in range(4) for i in range(kind, 4000 - 40 * kind, 4)], "doc_id long")
    rows = importance.resample(docs, target, count=2400, seed=seed).collect()
    assert sum(r.selected for r in rows) == 2400
    weights = [math.exp(r.log_weight) for r in sorted(rows, key=lambda r: r.doc_id)[:4]]
    # Drawing without replacement: each document is gone by time t with probability 1 - exp(-weight * t).
    low, high = 0.0, 1e12
    for _ in range(200):
        t = (low + high) / 2
        low, high = (t, high) if sum(2000 * -math.expm1(-w * t) for w in weights) < 2400 else (low, t)
    drawn = [sum(r.selected for r in rows if r.doc_id % 4 == kind) for kind in range(4)]
    assert all(abs(n - 2000 * -math.expm1(-weight * t)) < 100 for n, weight in zip(drawn, weights))
    assert sum(50 < n < 1950 for n in drawn) >= 2


def test_counts_beyond_the_documents_and_of_none(spark):
    docs, target = documents(spark, ["a b", None, "a b"]), spark.createDataFrame([(0,)], "doc_id long")
    assert importance.keep_drawn(docs, target, count=9).count() == 3
    assert importance.keep_drawn(docs, target, count=0).count() == 0


def test_no_documents_and_no_target(spark):
    target = spark.createDataFrame([], "doc_id long")
    docs = documents(spark, ["a b", None])
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.keep_drawn(docs, target).count() == 2


@pytest.mark.parametrize("k", [1, 7, 500, 1999, 2000])
def test_kth_largest(spark, k):
    rng = random.Random(k)
    values = [rng.choice([0.5, rng.gauss(0, 1), rng.gauss(0, 1e6)]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert importance.kth_largest(df, k, bins=10, small=20) == sorted(values, reverse=True)[k - 1]
    assert importance.kth_largest(df, 2001) is None
