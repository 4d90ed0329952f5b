"""License notices against regular expressions and plain set comparison."""

import re

import pyarrow as pa

from text_rows import ODD_TEXTS, documents, prose
from stockledger.llm import licenses
from stockledger.llm.words import words

WRAPPED = {
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
    " * This program is free software: you can redistribute it and/or modify\n"
    " * it under the terms of the GNU General Public\n": "gpl",
    "// Copyright. Permission is hereby granted, free\n// of charge, to any person\n\n// obtaining a copy of this software": "mit",
}
NOTICES = ["Released under the MIT License.", "MIT-license, mit LICENSE! Mit\nLicense", "summit license", "mit licenses",
           "GNU General  Public (License)", "Licensed under CC BY-NC 4.0.", "licensed under cc by nc",
           "This work is licensed under the GNU General Public License, version 3.\nApache License",
           *WRAPPED, "apache\nlicense version 2.0 licensed under the", "Licensed beneath the Apache License, Version 2.0."]


def plain(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += at
        base |= {label} if at else set()
    lines = [set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line)) for line in low.split("\n")]
    for label, notice in licenses.TEMPLATES:
        in_order = re.findall(r"[a-z0-9]+", notice.lower())
        wanted, n = set(in_order), len(in_order)
        for block in (*lines, *(words[i:i + n] for i in range(len(words)))):
            share = len(wanted.intersection(block)) / len(wanted)
            if share >= 0.8:
                labels.add(label)
                score = max(score, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), score)


def test_notices_equal_plain_search(spark):
    texts = [*ODD_TEXTS, *NOTICES, *[f"{prose(i, 40)}\n{n}\n{prose(i, 9)}" for i, n in enumerate(NOTICES)], "mit", "license"]
    docs = documents(spark, texts)
    rows = docs.select("doc_id", licenses.license_notices(docs).alias("f")).orderBy("doc_id").collect()
    assert [tuple(r.f) for r in rows] == [plain(t) for t in texts]


def test_notices_wrapped_over_lines_are_found():
    known = licenses.Templates(licenses.TEMPLATES, 0.8)
    found, = words(pa.array([*WRAPPED, "Redistribution and use in source\nand binary forms"]))
    assert {(i, label) for i, label, _ in known.matches(found, found.hashes())} == set(enumerate(WRAPPED.values()))


def test_no_documents(spark):
    docs = documents(spark, []).limit(0)
    assert docs.select(licenses.license_notices(docs)).count() == 0
