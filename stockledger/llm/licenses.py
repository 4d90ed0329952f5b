"""License notices in texts, by phrases and by an exact set-similarity join with notice templates.

A text's lines are its blocks, and so is every stretch of as many words as the template has that runs
over a line's end, as notices are often wrapped. A block meets a template if it holds at least the
threshold's share of the template's distinct words. Template words are ordered by how often they occur in all texts, rarest
first. A block that meets the threshold must hold one of the template's first words (the prefix), have
enough words (length), and have enough template words left after the first shared one (position); only
the blocks that pass all three are compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.words import Words, hash_words, words

#: Words that name a license when they stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual notices of each license.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
)
FOUND = "struct<n_words:long, n_base:long, first_word:long, last_word:long, base_labels:string, labels:string, score:double>"


class Templates:
    """The templates' words in the order of their frequency, and each template's prefix."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        self.labels = [label for label, _ in templates]
        in_order = [hash_words(text) for _, text in templates]
        self.lengths = [len(own) for own in in_order]
        self.sets = [np.unique(own) for own in in_order]
        self.words = np.unique(np.concatenate(self.sets))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.words & np.uint64(0xFFFF)] = True
        self.threshold = threshold
        self.need = [math.ceil(threshold * len(s) - 1e-9) for s in self.sets]
        self.order_by(np.zeros(len(self.words), np.int64))

    def order_by(self, frequency: np.ndarray) -> None:
        """Put the rarest words first; ties by hash."""
        rank = np.empty(len(self.words), np.int64)
        rank[np.lexsort((self.words, frequency))] = np.arange(len(self.words))
        self.rank = rank
        self.ordered = [np.sort(rank[np.searchsorted(self.words, s)]) for s in self.sets]
        self.prefixes: dict[int, list[int]] = defaultdict(list)
        for i, (own, need) in enumerate(zip(self.ordered, self.need)):
            for word in own[:len(own) - need + 1].tolist():
                self.prefixes[word].append(i)
        self.leading = np.isin(np.arange(len(self.words)), list(self.prefixes))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are in any template, and their ranks."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        real = self.words[place] == hashes[at]
        return at[real], self.rank[place[real]]

    def share(self, own: np.ndarray, template: int) -> float:
        """The template's containment in a block with these distinct ranks; 0 below the threshold."""
        wanted, need = self.ordered[template], self.need[template]
        if len(own) < need:
            return 0.0
        shared = np.isin(wanted, own, assume_unique=True)
        first = int(shared.argmax())
        if min(len(wanted) - first, len(own) - np.searchsorted(own, wanted[first])) < need:
            return 0.0
        return shared.sum() / len(wanted) if shared.sum() >= need else 0.0

    def matches(self, found: Words, hashes: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """``(document, label, containment)`` of each block and template that meet the threshold."""
        at, rank = self.find(hashes)
        lines = np.searchsorted(np.flatnonzero(found.data == 10), found.start[at])
        document = np.searchsorted(found.heads, at, "right") - 1
        block = lines + document  # ascending, and different for lines of different documents
        edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        for i in np.unique(np.searchsorted(edges, np.flatnonzero(self.leading[rank]), "right") - 1):
            own = np.unique(rank[edges[i]:edges[i + 1]])
            for template in sorted({t for word in own.tolist() for t in self.prefixes.get(word, ())}):
                if share := self.share(own, template):
                    yield int(document[edges[i]]), self.labels[template], share
        ends = (found.heads + found.counts)[document]
        for template, (wanted, need) in enumerate(zip(self.ordered, self.need)):
            member = np.flatnonzero(np.isin(rank, wanted))
            if len(member) < need:
                continue
            # A stretch may as well begin at a word of the template.
            place, own = at[member], rank[member]
            stop = np.searchsorted(place, np.minimum(place + self.lengths[template], ends[member]))
            begin = np.arange(len(member))
            leading = np.append(0, np.cumsum(np.isin(own, wanted[:len(wanted) - need + 1])))
            wrapped = block[member] != block[member[stop - 1]]
            for i in np.flatnonzero(wrapped & (stop - begin >= need) & (leading[stop] > leading[begin])):
                if share := self.share(np.unique(own[i:stop[i]]), template):
                    yield int(document[member[i]]), self.labels[template], share


def _places(found: Words, hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Numbers of the words at which the phrase starts, within one document each."""
    n = len(phrase)
    starts = np.flatnonzero(hashes[:len(hashes) - n + 1] == phrase[0]) if len(hashes) >= n else np.zeros(0, np.int64)
    for i in range(1, n):
        starts = starts[hashes[starts + i] == phrase[i]]
    document = np.searchsorted(found.heads, starts, "right") - 1
    return starts[starts + n <= found.heads[document] + found.counts[document]]


def license_notices(docs: DataFrame, text_col: str = "text", threshold: float = 0.8,
                    templates: Sequence[tuple[str, str]] = TEMPLATES,
                    phrases: Mapping[str, str] = PHRASES) -> Column:
    """A struct for the text column of ``docs``; counting the templates' words reads all its rows first.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are their smallest and
    largest word number (from 0). ``base_labels`` are the phrases' labels, ``labels`` also those of
    matching templates, both sorted and joined by commas, or empty. ``score`` is the largest containment
    of a matching template, else 0. A null text is empty.
    """
    known = Templates(templates, threshold)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(known.words), np.int64)
        for batch in batches:
            for found in words(batch["text"]):
                seen += np.bincount(known.find(found.hashes())[1], minlength=len(seen))
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(len(seen))), "n": pa.array(seen)})

    ranks = np.argsort(known.rank)
    frequency = np.zeros(len(known.words), np.int64)
    for word, n in (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long")
                    .groupBy("word").agg(F.sum("n")).collect()):
        frequency[ranks[word]] = n
    known.order_by(frequency)
    wanted = [(hash_words(phrase), label) for phrase, label in phrases.items()]

    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for found in words(texts):
            hashes = found.hashes()
            places, base = defaultdict(list), defaultdict(set)
            for phrase, label in wanted:
                for start in _places(found, hashes, phrase).tolist():
                    document = int(np.searchsorted(found.heads, start, "right")) - 1
                    places[document].append(start - int(found.heads[document]))
                    base[document].add(label)
            more, score = defaultdict(set), defaultdict(float)
            for document, label, share in known.matches(found, hashes):
                more[document].add(label)
                score[document] = max(score[document], share)
            for i, n in enumerate(found.counts.tolist()):
                own = places.get(i, [])
                out.append({"n_words": n, "n_base": len(own), "first_word": min(own, default=None),
                            "last_word": max(own, default=None), "base_labels": ",".join(sorted(base.get(i, ()))),
                            "labels": ",".join(sorted(base.get(i, set()) | more.get(i, set()))),
                            "score": score.get(i, 0.0)})
        return pa.array(out, pa.struct([(n, pa.string() if "labels" in n else pa.float64() if n == "score" else pa.int64())
                                        for n in ("n_words", "n_base", "first_word", "last_word", "base_labels",
                                                  "labels", "score")]))

    return F.arrow_udf(scan, FOUND)(F.col(text_col))
