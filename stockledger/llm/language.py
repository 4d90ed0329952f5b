"""Language of a text by prediction by partial matching.

Each language has counts of the bytes that follow contexts of up to ``order`` bytes. A byte costs as
many bits as the longest known context charges for it; a byte that a context hasn't seen pays the
context's escape and is charged by the next shorter one, down to 8 bits for any byte. Counts are frozen
after training, so the cost of a text is a sum over its bytes, and the cheapest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.words import _LOWER, runs, text_bytes

#: The prediction for texts that are null or have no letter.
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Context trees of all languages, joined into one.

    ``steps[node, byte class]`` is the node whose context is one byte longer to the left, or 0;
    ``costs[node, byte class, language]`` the bits for the next byte.
    """

    languages: list[str]
    classes: np.ndarray
    steps: np.ndarray
    costs: np.ndarray
    order: int


def _places(offsets: np.ndarray) -> np.ndarray:
    """Each byte's position in its own text."""
    lengths = np.diff(offsets)
    return np.arange(offsets[-1] - offsets[0]) - np.repeat(offsets[:-1] - offsets[0], lengths)


def _count_contexts(order: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].to_pylist()
            for language in sorted(set(languages)):
                texts = batch["text"].filter(pa.array([x == language for x in languages]))
                data, offsets = text_bytes(texts)
                for first, last in runs(offsets):
                    own = _LOWER[data[offsets[first]:offsets[last]]].astype(np.int64)
                    place, gram = _places(offsets[first:last + 1]), own
                    for length in range(order + 1):
                        if length:
                            gram = gram[1:] | (own[:-length] << (8 * length))
                        found, n = np.unique(gram[place[length:] >= length], return_counts=True)
                        yield pa.RecordBatch.from_pydict({
                            "lang": pa.array([language] * len(found), pa.string()),
                            "length": pa.array(np.full(len(found), length, np.int32)),
                            "gram": pa.array(found), "n": pa.array(n.astype(np.int64))})
    return count


def train(labelled: DataFrame, order: int = 3, documents: int = 1000, least: int = 16,
          seed: int = 7) -> LanguageModel:
    """Fit the model on about ``documents`` different whole texts of each language in ``(text, lang)``.

    The texts are chosen by hash, and all texts of a language that has no more than that. Copies of a text
    count once, however frequent it is. Rows with a null text or language teach nothing. Contexts seen fewer
    than ``least`` times in all languages together are left to the shorter ones.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    key = F.xxhash64("text", F.lit(seed))
    sizes = {r["lang"]: r["n"] for r in labelled.select("lang", key.alias("key")).distinct()
             .groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros((1, 1), np.int32),
                             np.zeros((1, 1, 0), np.float32), order)
    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("lang") == language, documents / sizes[language]).otherwise(share)
    drawn = F.pmod(key, F.lit(1 << 20)) / float(1 << 20)
    grams = (labelled.where(drawn < share).distinct()
             .mapInArrow(_count_contexts(order), "lang string, length int, gram long, n long")
             .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")).toPandas())
    return _build(grams, languages, order, least)


def _build(grams: pd.DataFrame, languages: list[str], order: int, least: int) -> LanguageModel:
    grams["language"] = pd.Index(languages).get_indexer(grams["lang"])
    seen = np.unique(grams.loc[grams.length == 0, "gram"].to_numpy())
    classes = np.full(256, len(seen), np.int64)
    classes[seen] = np.arange(len(seen))
    width, costs, steps = len(seen) + 1, [], []
    nodes = np.zeros(1, np.int64)  # contexts of the current length, sorted
    offset, before = 0, np.full((1, width, len(languages)), 1 / 256)
    shorter_nodes, shorter_offset = nodes, 0
    for length in range(order + 1):
        level = grams[grams.length == length]
        context = level.gram.to_numpy() >> 8
        if length:
            totals = level.n.groupby(context).sum()
            nodes = totals.index[totals >= least].to_numpy()
            parent = np.searchsorted(shorter_nodes, nodes & ((1 << (8 * (length - 1))) - 1))
            oldest = classes[nodes >> (8 * (length - 1))]
            steps[-1][parent, oldest] = offset + np.arange(len(nodes))
            before = costs[-1][parent]
        at = np.searchsorted(nodes, context)
        known = (at < len(nodes)) & (nodes[np.minimum(at, len(nodes) - 1)] == context) if len(nodes) else at < 0
        at, level = at[known], level[known]
        n = np.zeros((len(nodes), width, len(languages)))
        n[at, classes[level.gram.to_numpy() & 255], level.language.to_numpy()] = level.n.to_numpy()
        total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
        chance = np.where(n > 0, n, np.where(total > 0, kinds, 1) * before) / np.maximum(total + kinds, 1)
        costs.append(chance)
        steps.append(np.zeros((len(nodes), width), np.int32))
        shorter_nodes, shorter_offset, offset = nodes, offset, offset + len(nodes)
    return LanguageModel(languages, classes, np.concatenate(steps),
                         -np.log2(np.concatenate(costs)).astype(np.float32), order)


def code_lengths(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each language needs for each text, and the texts' lengths in bytes."""
    data, offsets = text_bytes(texts)
    bits = np.zeros((len(texts), len(model.languages)))
    for first, last in runs(offsets):
        kind = model.classes[_LOWER[data[offsets[first]:offsets[last]]]]
        place = _places(offsets[first:last + 1])
        node, deep = np.zeros(len(kind), np.int32), np.ones(len(kind), bool)
        for back in range(1, min(model.order, len(kind) - 1) + 1):
            longer = model.steps[node[back:], kind[:-back]]
            deep[back:] &= (longer > 0) & (place[back:] >= back)
            deep[:back] = False
            np.copyto(node[back:], longer, where=deep[back:])
        full = np.diff(offsets[first:last + 1]) > 0
        if full.any():
            heads = (offsets[first:last] - offsets[first])[full]
            bits[first:last][full] = np.add.reduceat(model.costs[node, kind], heads, axis=0, dtype=np.float64)
    return bits, np.diff(offsets)


def predict(text: Column, spark, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``bits_per_byte`` for every text.

    ``score`` is the share that the best language has of the texts' probability under all languages.
    A text that is null or without a letter, or any text if the model knows no language, is
    ``und`` with score 0. Ties go to the language whose name comes first.
    """
    shared = spark.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        bits, size = code_lengths(shared.value, texts)
        best = bits.argmin(1)
        least = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(shared.value.languages, object)[best], pa.string()), pa.array(score),
             pa.array(least / np.maximum(size, 1))], ["lang", "score", "bits_per_byte"])

    kind = "struct<lang:string, score:double, bits_per_byte:double>"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                       F.lit(None).cast("double").alias("bits_per_byte"))
    if not model.languages:
        return nothing
    judged = F.arrow_udf(judge, kind)(text)
    return F.when(text.rlike(r"\p{L}"), judged).otherwise(nothing)
