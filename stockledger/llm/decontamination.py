"""Training texts that repeat benchmark items.

The benchmark items are the indexed documents and each passage of a training text is a query. BM25
scores come from an inverted index whose postings lie in blocks of items with similar self-scores. Each
block keeps the largest impact of every term, so the sum over a passage's terms bounds the score of all
its items, and only blocks whose bound reaches the threshold are scored exactly. Items that score are
then verified: the passage must hold most word shingles of the item's question and of its answer.
Short items have too few words for that. They are looked up by the hash of all their words in a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.words import Words, hash_words, mix, words

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
SHINGLE_WORDS = 5
_FILTER_BITS = np.uint64((1 << 20) - 1)
FOUND = "array<struct<item_id:long, score:double, question_overlap:double, answer_overlap:double>>"


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: the answer is the last line, or else the last of several sentences."""
    text = text.strip()
    for mark in ("\n", ". ", "? ", "! "):
        question, found, answer = text.rpartition(mark)
        if found:
            return question + found.strip(), answer
    return text, ""


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    count = len(hashes) - n + 1
    total = np.zeros(max(count, 0), np.uint64)
    for i in range(n):
        total = mix(total + hashes[i:i + count]) if count > 0 else total
    return total


@dataclass
class Part:
    """The distinct shingles of a question or an answer; a short part is one shingle."""

    n: int
    distinct: np.ndarray

    @classmethod
    def of(cls, text: str) -> Part:
        hashes = hash_words(text)
        n = min(SHINGLE_WORDS, len(hashes))
        return cls(n, np.unique(shingles(hashes, n)) if n else np.zeros(0, np.uint64))

    def overlap(self, passage: np.ndarray) -> float:
        """Share of the shingles that the passage holds; 1 for an empty part."""
        if not self.n:
            return 1.0
        return float(np.isin(self.distinct, shingles(passage, self.n)).mean())


@dataclass
class Block:
    """Up to BLOCK_ITEMS items: their numbers, the terms of any of them and ``impacts[term, item]``."""

    items: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


class ItemIndex:
    """Inverted index of some benchmark items, with the term statistics of all of them."""

    def __init__(self, items: list[tuple[int, str]], frequencies: dict[int, int], total: int,
                 mean_words: float, threshold: float, least_words: int):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.parts = [tuple(Part.of(x) for x in split_item(text)) for _, text in items]
        hashes = [hash_words(text) for _, text in items]
        self.half = max([64, *map(len, hashes)])
        self.terms = np.unique(np.concatenate(hashes))
        self.maybe = np.zeros(int(_FILTER_BITS) + 1, bool)
        self.maybe[self.terms & _FILTER_BITS] = True
        found = np.array([frequencies[int(t)] for t in self.terms.view(np.int64)], float)
        idf = np.log1p((total - found + 0.5) / (found + 0.5))
        postings = []
        for own in hashes:
            term, n = np.unique(np.searchsorted(self.terms, own), return_counts=True)
            postings.append((term, idf[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(own) / mean_words))))
        self.own_scores = np.array([impact.sum() for _, impact in postings])
        self.least = threshold * self.own_scores
        order = np.argsort(self.least, kind="stable")
        short = np.array([len(own) < least_words for own in hashes])
        self.short: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero(short).tolist():
            n = len(hashes[i])
            self.short.setdefault(n, {}).setdefault(int(shingles(hashes[i], n)[0]), []).append(i)
        order = order[~short[order]]
        self.blocks = [self._block(order[i:i + BLOCK_ITEMS], postings) for i in range(0, len(order), BLOCK_ITEMS)]
        self.block_least = np.array([self.least[b.items].min() for b in self.blocks])
        self.block_max = np.zeros((len(self.terms), len(self.blocks)), np.float32)
        for i, block in enumerate(self.blocks):
            self.block_max[block.terms, i] = block.impacts.max(1)

    @staticmethod
    def _block(items: np.ndarray, postings: list) -> Block:
        terms = np.unique(np.concatenate([postings[i][0] for i in items]))
        impacts = np.zeros((len(terms), len(items)))
        for place, i in enumerate(items):
            impacts[np.searchsorted(terms, postings[i][0]), place] = postings[i][1]
        return Block(items, terms, impacts)

    def short_items(self, found: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(document, item)`` for each short item whose words stand in the document in one unbroken run."""
        ends = found.heads + found.counts
        for n, items in self.short.items():
            keys, runs = np.sort(np.array(list(items), np.uint64)), shingles(hashes, n)
            key = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            at = np.flatnonzero(keys[key] == runs)
            document = np.searchsorted(found.heads, at, "right") - 1
            whole = at + n <= ends[document]
            for pair in np.unique(document[whole] * len(keys) + key[at[whole]]).tolist():
                for item in items[int(keys[pair % len(keys)])]:
                    yield pair // len(keys), item

    def search(self, found: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """``(document, item, score, passage)`` for each passage and item that reach the threshold.

        A text is cut into stretches at least as long as the longest item, and a passage is a stretch
        with the next one, so every item that a text repeats lies whole in one passage.
        """
        at = np.flatnonzero(self.maybe[hashes & _FILTER_BITS])
        term = np.searchsorted(self.terms, hashes[at])
        real = self.terms[np.minimum(term, len(self.terms) - 1)] == hashes[at]
        at, term = at[real], term[real]
        if not len(at) or not self.blocks:
            return
        stretches = -(-found.counts // self.half)
        first = np.cumsum(stretches) - stretches
        document = found.documents()[at]
        stretch = first[document] + (at - found.heads[document]) // self.half
        key = np.unique(stretch * len(self.terms) + term)
        stretch, term = np.divmod(key, len(self.terms))
        heads = np.flatnonzero(np.diff(stretch, prepend=-1))
        bound = np.zeros((int(stretches.sum()) + 1, len(self.blocks)), np.float32)
        bound[stretch[heads]] = np.add.reduceat(self.block_max[term], heads, axis=0)
        owner = np.repeat(np.arange(len(stretches)), stretches)
        joined = np.append(owner[:-1] == owner[1:], False)
        bound[:-1][joined] += bound[1:][joined]
        edges = np.searchsorted(stretch, np.arange(int(stretches.sum()) + 2))
        place = np.zeros(len(self.terms), np.int64)
        windows, blocks = np.nonzero(bound[:-1] * 1.0001 >= self.block_least)
        for b in np.unique(blocks):
            block = self.blocks[b]
            place[:] = -1
            place[block.terms] = np.arange(len(block.terms))
            for window in windows[blocks == b]:
                own = place[term[edges[window]:edges[window + 1 + joined[window]]]]
                scores = block.impacts[np.unique(own[own >= 0])].sum(0)
                for hit in np.flatnonzero(scores >= self.least[block.items]):
                    document = int(owner[window])
                    low = found.heads[document] + (window - first[document]) * self.half
                    high = min(low + 2 * self.half, found.heads[document] + found.counts[document])
                    yield document, int(block.items[hit]), float(scores[hit]), hashes[low:high]

    def leaks(self, texts: pa.Array, overlap: float) -> pa.Array:
        """The verified items of each text, with the best passage's figures."""
        out = [{} for _ in range(len(texts))]
        for found in words(texts):
            hashes = found.hashes()
            for document, item in self.short_items(found, hashes):
                out[found.first + document][item] = float(self.own_scores[item]), 1.0, 1.0
            for document, item, score, passage in self.search(found, hashes):
                question, answer = (part.overlap(passage) for part in self.parts[item])
                own = out[found.first + document]
                if min(question, answer) >= overlap and score > own.get(item, (0,))[0]:
                    own[item] = score, question, answer
        return pa.array([[{"item_id": int(self.ids[i]), "score": s, "question_overlap": q, "answer_overlap": a}
                          for i, (s, q, a) in sorted(own.items())] for own in out],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                            ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words and distinct terms of each item."""
    for batch in batches:
        own = [hash_words(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "item_id": batch["item_id"], "text": batch["text"], "words": pa.array([len(x) for x in own], pa.int64()),
            "terms": pa.array([np.unique(x).view(np.int64) for x in own], pa.list_(pa.int64()))})


def benchmark_leaks(text: Column, benchmark: DataFrame, threshold: float = 0.7, overlap: float = 0.8,
                    least_words: int = 8, index_words: int = 200_000) -> Column:
    """The benchmark items that each text repeats, as an array; empty for clean, empty and null texts.

    ``benchmark`` has ``item_id`` and ``text``. ``threshold`` is the least BM25 score as a share of the
    item's score against itself, ``overlap`` the least share of the question's and of the answer's
    shingles. Of an item of fewer than ``least_words`` words, the text must hold all words, question and
    answer, in one unbroken run. Items of one word or none, null ones included, can't hold a question with
    its answer and are left out. A benchmark of more than ``index_words`` words gets several indexes of about that size, and
    each text is searched in all of them in one pass.
    """
    items = (benchmark.select(F.col("item_id").cast("long"), "text")
             .mapInArrow(_terms, "item_id long, text string, words long, terms array<long>")
             .where("words >= 2 AND item_id IS NOT NULL"))
    total, size = items.agg(F.count(F.lit(1)), F.sum("words")).first()
    none = F.from_json(F.lit("[]"), FOUND)
    if not total:
        return none
    frequencies = items.select(F.explode("terms").alias("term")).groupBy("term").count()
    context, found, parts = benchmark.sparkSession.sparkContext, [], math.ceil(size / index_words)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        texts = [tuple(r) for r in own.select("item_id", "text").distinct().orderBy("item_id", "text").collect()]
        if texts:
            terms = own.select(F.explode("terms").alias("term")).distinct()
            known = {r["term"]: r["count"] for r in frequencies.join(terms, "term").collect()}
            found.append(_search(text, context.broadcast(ItemIndex(texts, known, total, size / total, threshold,
                                                                     least_words)), overlap))
    return found[0] if len(found) == 1 else F.concat(*found)


def _search(text: Column, index, overlap: float) -> Column:
    return F.coalesce(F.arrow_udf(lambda texts: index.value.leaks(texts, overlap), FOUND)(text),
                      F.from_json(F.lit("[]"), FOUND))
