"""Words that stand together more often than their own frequencies explain, found by Toivonen's method.

A sample proposes frequent words and pairs. One pass over all texts then counts exactly every word, and every
longer phrase whose shorter parts were all proposed: the proposals themselves and their negative border. If a
phrase at the border turns out frequent, phrases that contain it may be frequent too. A further pass counts
those, until no border phrase is frequent. The sample thus decides how much is counted when, but not the result.

Tasks learn what was proposed from bitmaps over hashes. These have a largest size whatever the number of
phrases. If they fill up, more phrases are counted than need be, and each of them still exactly. A word is known by
64 bits of its hash within its language, a phrase by those of all its words. Most phrases at the border occur once,
so only these numbers are shuffled; the words of the best phrases are looked up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.llm.storage import keep
from stockledger.llm.words import Words, mix, words

UNKNOWN = "und"
#: Documents of the sample, about; it is all of a smaller table.
SAMPLE_DOCUMENTS = 5_000
MAX_BITMAP_BITS = 28
_BUCKET = 32_768

_IN_PIECE = np.ones(256, np.uint8)
_IN_PIECE[[*b"\t .,;:!?\n\x0b\x0c\r"]] = 0
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True

#: A word has its language and no ``b``, a pair no ``c``; a row without ``a`` is the total of its language.
_COUNTS = "lang string, a long, b long, c long, proposed boolean, n long"
_WORD, _PAIR = "a IS NOT NULL AND b IS NULL", "b IS NOT NULL AND c IS NULL"


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a ^ ((b << np.uint64(1)) | (b >> np.uint64(63)))


def _pair_column() -> Column:
    b = F.col("b")
    return F.col("a").bitwiseXOR(F.shiftleft(b, 1).bitwiseOR(F.shiftrightunsigned(b, 63)))


class Proposals:
    """A set of hashes that never lacks a member and may hold some others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.mask = np.uint64(8 * len(bits) - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & self.mask
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    @classmethod
    def of(cls, hashes: DataFrame) -> Proposals:
        """From a column ``h``; the bitmap is put together by Spark, in pieces of 4 KB."""
        size = min(max(int(16 * hashes.count()).bit_length(), 20), MAX_BITMAP_BITS)
        at = F.col("h").bitwiseAND(F.lit((1 << size) - 1))
        pieces = (hashes.select(at.alias("at"))
                  .groupBy(F.expr(f"at div {_BUCKET}").alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.col("at") % _BUCKET).alias("bits")))
        bits = np.zeros(1 << (size - 3), np.uint8)
        for bucket, piece in pieces.toLocalIterator():
            low = bucket * (_BUCKET // 8)
            bits[low:low + len(piece)] = np.frombuffer(piece, np.uint8)
        return cls(bits)


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as strings."""
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(end - start, out=offsets[1:])
    at = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _tally(key: np.ndarray, *parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first of each different combination of ``parts`` in order of ``key``, and how many there are."""
    order = np.argsort(key, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([p[order[1:]] != p[order[:-1]] for p in parts])
    heads = np.flatnonzero(new)
    return order[heads], np.diff(heads, append=len(order))


def _rows(n: np.ndarray, proposed: np.ndarray | None = None, **columns) -> pa.RecordBatch:
    def long(x) -> pa.Array:
        return pa.nulls(len(n), pa.int64()) if x is None else pa.array(x.view(np.int64))

    lang = columns["lang"] if "lang" in columns else pa.nulls(len(n), pa.string())
    flags = pa.nulls(len(n), pa.bool_()) if proposed is None else pa.array(proposed)
    return pa.RecordBatch.from_pydict({"lang": lang} | {c: long(columns.get(c)) for c in "abc"}
                                      | {"proposed": flags, "n": pa.array(n.astype(np.int64))})


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, pa.Array]]:
    """Words of stretches of texts, with each word's number and language, and the languages' names."""
    for batch in batches:
        coded = batch["lang"].dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                          for x in coded.dictionary.to_pylist()], np.uint64)
        langs = coded.indices.to_numpy()
        for own in words(batch["text"], _IN_PIECE):
            if len(own.start):
                lang = langs[own.first:own.last][own.documents()]
                yield own, mix(own.hashes() ^ salts[lang]), lang, coded.dictionary


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts all words and pairs."""
    for own, word, lang, names in _words(batches):
        first, n = _tally(word, word)
        yield _rows(n, a=word[first], lang=names.take(pa.array(lang[first])))
        a, b = word[:-1][near := _near(own)], word[1:][near]
        first, n = _tally(_pair(a, b), a, b)
        yield _rows(n, a=a[first], b=b[first])


def _near(own: Words) -> np.ndarray:
    """Whether each word but the last stands in one piece with the next."""
    place = np.cumsum(_BREAKS[own.data])[own.start]
    docs = own.documents()
    return (place[1:] == place[:-1]) & (docs[1:] == docs[:-1])


def _counter(proposed, before=None):
    """Counts words, and phrases whose parts are all in ``proposed`` but weren't all in ``before``.

    Both are broadcast pairs of :class:`Proposals`, of words and of pairs. Words are counted only if there is no
    ``before``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_words, new_pairs = proposed.value
        for own, word, lang, names in _words(batches):
            if before is None:
                first, n = _tally(word, word)
                yield _rows(n, new_words.holds(word[first]), a=word[first], lang=names.take(pa.array(lang[first])))
                yield _rows(np.bincount(lang, minlength=len(names)), lang=names)
            held = new_words.holds(word)
            at = np.flatnonzero(_near(own) & held[1:] & held[:-1])
            a, b = word[at], word[at + 1]
            key = _pair(a, b)
            old = np.zeros(len(at), bool)
            if before is not None:
                old = before.value[0].holds(a) & before.value[0].holds(b)
            first, n = _tally(key[~old], a[~old], b[~old])
            yield _rows(n, new_pairs.holds(key[~old][first]), a=a[~old][first], b=b[~old][first])

            held = new_pairs.holds(key)
            triple = (at[1:] == at[:-1] + 1) & held[1:] & held[:-1]
            if before is not None:
                held = old & before.value[1].holds(key)
                triple &= ~(held[1:] & held[:-1])
            low = np.flatnonzero(triple)
            a, b, c = a[low], b[low], b[low + 1]
            first, n = _tally(_pair(_pair(a, b), c), a, b, c)
            yield _rows(n, a=a[first], b=b[first], c=c[first])

    return run


def _spell(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, word`` of the words whose numbers are in the column ``h`` of ``wanted``."""
    known = texts.sparkSession.sparkContext.broadcast(Proposals.of(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, word, *_ in _words(batches):
            held = np.flatnonzero(known.value.holds(word))
            first = held[_tally(word[held], word[held])[0]]
            yield pa.RecordBatch.from_pydict({"id": pa.array(word[first].view(np.int64)),
                                              "word": _texts(own.data, own.start[first], own.end[first])})

    found = texts.mapInArrow(run, "id long, word string").distinct()
    return found.join(wanted.withColumnRenamed("h", "id"), "id", "left_semi")


def _frequent(texts: DataFrame, support: int, counter) -> DataFrame:
    """Exact counts of at least ``support``, and the languages' totals."""
    return (texts.mapInArrow(counter, _COUNTS).groupBy("lang", "a", "b", "c", "proposed").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= support) | F.col("a").isNull()))


def _proposals(spark: SparkSession, found: DataFrame):
    single, pairs = found.where(_WORD).select(F.col("a").alias("h")), found.where(_PAIR).select(_pair_column().alias("h"))
    return spark.sparkContext.broadcast((Proposals.of(single), Proposals.of(pairs)))


def _texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text IS NOT NULL")


def frequent_phrases(docs: DataFrame, support: int = 10, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``lang, a, b, c, n``: all words and phrases of two or three words that occur ``support`` times or more.

    A word has its ``lang`` and its number ``a``, a phrase the numbers of its words. Rows without ``a`` hold the
    number of all words of a language. Only A-Z are lower-cased. Words are divided by spaces and tabs, and no phrase
    crosses a punctuation mark, a line or a text. A null text has no words, and a null ``lang`` is ``und``.
    """
    spark, texts = docs.sparkSession, _texts_of(docs)
    share = min(1.0, sample_documents / max(1, texts.count()))
    sample = texts.sample(share, seed=1) if share < 1 else texts
    lowered = max(2, int(support * share / 2))
    proposed = _proposals(spark, keep(_frequent(sample, lowered, _count_all), "proposed-phrases"))

    found = keep(_frequent(texts, support, _counter(proposed)), "frequent-phrases")
    missed = found.where("NOT proposed AND c IS NULL")
    while not missed.isEmpty():
        before, proposed = proposed, _proposals(spark, found)
        more = keep(_frequent(texts, support, _counter(proposed, before)), "frequent-phrases")
        missed = more.where("NOT proposed AND c IS NULL")
        found = found.union(more)
    return found.drop("proposed")


def _score(whole: str, left: str, right: str) -> Column:
    """floor(1000000 * whole^2 / (left * right)), exact for counts of up to 15 digits."""
    a, l, r = (f"CAST({c} AS DECIMAL(15, 0))" for c in (whole, left, right))
    return F.expr(f"(1000000BD * {a} * {a}) div ({l} * {r})")


def collocations(docs: DataFrame, support: int = 10, best: int = 2000, inside: int = 50, **options) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, at the cut that explains it
    best, and ``n`` the number of words of the language. A phrase is left out if a longer one that holds it occurs at
    least ``inside`` percent as often. Ties go to the more frequent phrase, then to the first in byte order.
    """
    found = frequent_phrases(docs, support, **options)
    single = found.where(_WORD).select("lang", F.col("a").alias("id"), "n")
    pairs = found.where(_PAIR).select("a", "b", "n")
    triples = found.where("c IS NOT NULL").select("a", "b", "c", "n")

    def word(at: str, *more: str) -> DataFrame:
        return single.select(F.col("id").alias(at), F.col("n").alias(f"n_{at}"), *more)

    longer = (triples.select("a", "b", "n").union(triples.select("b", "c", "n"))
              .groupBy("a", "b").agg(F.max("n").alias("longer")))
    two = (pairs.join(longer, ["a", "b"], "left").where(f"longer IS NULL OR 100 * longer < {inside} * n")
           .join(word("a", "lang"), "a").join(word("b"), "b")
           .select("lang", F.array("a", "b").alias("words"), "n", F.col("n_a").alias("l"), F.col("n_b").alias("r"),
                   _score("n", "n_a", "n_b").alias("score")))
    cuts = (triples.join(pairs.withColumnRenamed("n", "n_ab"), ["a", "b"])
            .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
            .join(word("a", "lang"), "a").join(word("c"), "c")
            .withColumns({"early": _score("n", "n_a", "n_bc"), "late": _score("n", "n_ab", "n_c")}))
    early = F.col("early") <= F.col("late")
    three = cuts.select("lang", F.array("a", "b", "c").alias("words"), "n",
                        F.when(early, F.col("n_a")).otherwise(F.col("n_ab")).alias("l"),
                        F.when(early, F.col("n_bc")).otherwise(F.col("n_c")).alias("r"), F.least("early", "late").alias("score"))

    # Ties at the last rank stay until their words are known.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    chosen = keep(two.union(three).withColumn("rank", F.rank().over(order)).where(F.col("rank") <= best).drop("rank"),
                  "best-phrases")
    spelled = _spell(_texts_of(docs), chosen.select(F.explode("words").alias("h")).distinct())
    for i in range(3):
        chosen = (chosen.withColumn("id", F.get("words", F.lit(i)))
                  .join(spelled.withColumnRenamed("word", f"word{i}"), "id", "left").drop("id"))
    totals = found.where("a IS NULL").select("lang", F.col("n").alias("total"))
    return (chosen.withColumn("phrase", F.concat_ws(" ", "word0", "word1", "word2"))
            .withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("n"), "phrase")).cast("long"))
            .where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"))
