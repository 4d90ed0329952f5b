"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"aa": "abcdeilmnorstu", "bb": "fghjkpqvwxyzéà"}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    """Words of one made-up language, in short sentences."""
    rng = random.Random(lang)
    vocabulary = ["".join(rng.choices(ALPHABETS[lang], k=rng.randint(2, 8))) for _ in range(400)]
    out = random.Random(seed).choices(vocabulary, k=words)
    return ". ".join(" ".join(out[i:i + 9]).capitalize() for i in range(0, words, 9)) + "."


def documents(spark, texts, langs=None, ids=None):
    """A documents table; ``ids`` default to the texts' places."""
    ids = range(len(texts)) if ids is None else ids
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, "s", len(t or "")) for i, t, g in zip(ids, texts, langs)], SCHEMA)


#: Texts that operators must take without failing.
ODD_TEXTS = [None, "", " ", "\n\n", "x", "...!?", "\u0000", "é", "😀 😀", "word " * 30_000, "a" * 20_000]
