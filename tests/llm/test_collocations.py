"""Phrases against a plain count of all of them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from text_rows import ODD_TEXTS, documents, prose

from stockledger.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, support=10, best=2000, inside=50):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= support}
        scored = []
        for p, a in candidates.items():
            if any(100 * n >= inside * a and p in (q[:2], q[1:]) for q, n in candidates.items() if len(q) > len(p)):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def texts():
    rng = random.Random(5)
    common = ["new york city", "Of the", "state of the art", "x, y", "é è", "same same same same"]
    rows = [(prose(i, 120, "aa" if i % 2 else "bb") + "\n" + " ".join(rng.choices(common, k=30)), ["en", "fr", None][i % 3])
            for i in range(60)]
    return rows + [(t, "en") for t in ODD_TEXTS] + [("new\tyork  city;" * 12, "en")] * 3


@pytest.mark.parametrize("sample", [1, 8, 1000])
def test_equals_a_plain_count_whatever_the_sample(spark, sample):
    rows = texts()
    docs = documents(spark, *zip(*rows)).withColumnRenamed("source", "word")
    found = collocations(docs.repartition(5), sample_documents=sample, best=300)
    assert sorted(map(tuple, found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())) == plain(rows, best=300)


def test_no_documents(spark):
    assert collocations(documents(spark, [])).count() == 0
