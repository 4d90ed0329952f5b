"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are compared: one of the target texts (those
labelled good) and one of all texts. A document's log weight is the mean of its n-grams' log ratios times
``SHARPNESS``, so that long texts don't outweigh short ones. Documents are then drawn without
replacement in proportion to their weight: Gumbel noise is added to each log weight and the largest
values stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.storage import keep
from stockledger.llm.words import WITH_PUNCTUATION, Words, mix, sums_by, words

BUCKETS = 1 << 14
#: Hashed n-grams fill the first BUCKETS places; a word said twice in a row and the end of a text have their own.
_REPEAT, _END = BUCKETS, BUCKETS + 1
SHARPNESS = 50.0
#: The target model starts from so many n-grams that are spread like those of all texts.
_PRIOR_NGRAMS = 4096


def _ngrams(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of each word and of each word with its successor."""
    hashes = found.hashes()
    pairs = np.full(len(hashes), _END, np.int64)
    if len(hashes) > 1:
        pairs[:-1] = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) & np.uint64(BUCKETS - 1)
        pairs[:-1][hashes[:-1] == hashes[1:]] = _REPEAT
        tails = (found.heads + found.counts - 1)[found.counts > 0]
        pairs[tails] = _END
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), pairs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _END + 1), np.int64)
    for batch in batches:
        target = np.asarray(batch["target"].fill_null(False).to_numpy(zero_copy_only=False), bool)
        for found in words(batch["text"], WITH_PUNCTUATION):
            chosen = np.repeat(target[found.first:found.last], found.counts)
            for ngrams in _ngrams(found):
                counts[0] += np.bincount(ngrams, minlength=_END + 1)
                counts[1] += np.bincount(ngrams[chosen], minlength=_END + 1)
    at = np.flatnonzero(counts[0, :_END])
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(at), "everywhere": pa.array(counts[0, at]),
                                      "target": pa.array(counts[1, at])})


def fit_log_ratios(docs: DataFrame) -> np.ndarray:
    """Log ratio of each n-gram bucket from all rows of ``(text, target boolean)``.

    Every row counts for the model of all texts, and those marked as target for the target model. A
    null text has no words; a null mark means no target.
    """
    rows = (docs.select("text", "target").mapInArrow(_count, "bucket long, everywhere long, target long")
            .groupBy("bucket").agg(F.sum("everywhere"), F.sum("target")).collect())
    counts = np.zeros((2, _END))
    for bucket, everywhere, target in rows:
        counts[:, bucket] = everywhere, target
    general = (counts[0] + 1) / (counts[0].sum() + _END)
    target = (counts[1] + _PRIOR_NGRAMS * general) / (counts[1].sum() + _PRIOR_NGRAMS)
    return np.append(np.log(target / general), 0.0)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of each text; 0 for a null text or one without words."""
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for found in words(texts, WITH_PUNCTUATION):
            single, pairs = _ngrams(found)
            total = sums_by(ratios[single] + ratios[pairs], found.heads, found.counts)
            out[found.first:found.last] = SHARPNESS * total / np.maximum(2 * found.counts - 1, 1)
        return pa.array(out)

    return F.arrow_udf(weigh, "double")(text)


def gumbel(seed: int, *columns: str) -> Column:
    """Standard Gumbel noise that depends on the row's values alone, so a repeated task draws it again."""
    uniform = (F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, bins: int = 1000, small: int = 10_000) -> float | None:
    """The exact ``k``-th largest value of a one-column DataFrame of doubles; None if there are fewer.

    Counts the values in equal bins, goes on inside the bin that holds the answer, and sorts only what
    is left of it. No more than ``small`` values reach the driver.
    """
    name = values.columns[0]
    value = F.col(name)
    low, high, n = values.agg(F.min(name), F.max(name), F.count(name)).first()
    if k < 1 or k > n:
        return None
    while low < high and n > small:
        place = F.least(F.floor((value - low) / (high - low) * bins), F.lit(bins - 1))
        inside = (values.where(value.between(low, high)).groupBy(place.alias("bin"))
                  .agg(F.count(name), F.min(name), F.max(name)).collect())
        for _, n, low, high in sorted(inside, reverse=True):
            if k <= n:
                break
            k -= n
    if low == high:
        return low
    return values.where(value.between(low, high)).orderBy(F.desc(name)).limit(k).agg(F.min(name)).first()[0]


def _draw(docs: DataFrame, target_ids: DataFrame, count: int | None, floor: float,
          seed: int) -> tuple[DataFrame, Column, float]:
    """The drawn values of all rows, the column that computes them and the least selected one."""
    marks = F.broadcast(target_ids.toDF("target_id").where("target_id IS NOT NULL").distinct())
    rows = docs.select("doc_id", "text")
    marked = rows.join(marks, rows["doc_id"] == marks["target_id"], "left")
    ratios = fit_log_ratios(marked.select("text", F.col("target_id").isNotNull().alias("target")))
    weight = log_weight(F.col("text"), ratios)
    drawn = keep(rows.select("doc_id", weight.alias("log_weight"), gumbel(seed, "doc_id", "text").alias("noise"))
                 .select("doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("draw")), "importance")
    if count is None:
        count = drawn.where(F.col("log_weight") > floor).count()
    limit = kth_largest(drawn.select("draw"), count)
    if limit is None:
        limit = float("inf") if count < 1 else float("-inf")
    return drawn, weight + gumbel(seed, "doc_id", "text"), limit


def resample(docs: DataFrame, target_ids: DataFrame, count: int | None = None, floor: float = -12.0,
             seed: int = 11) -> DataFrame:
    """``doc_id, log_weight, draw, selected`` for every row of ``docs`` (``doc_id``, ``text``).

    ``target_ids`` is one column of ids of target documents. It is broadcast, so give a bounded sample.
    ``count`` documents are drawn: those with the largest ``draw`` (log weight and noise), with ties at
    the limit, and all if there are fewer. Without ``count``, as many are drawn as have a log weight above
    ``floor``, which keeps a corpus whole but for texts unlike the target. Rows equal in id and text draw
    the same noise and so share their fate. A null text has log weight 0. Without target ids the weights
    say nothing and almost every document is drawn.
    """
    drawn, _, limit = _draw(docs, target_ids, count, floor, seed)
    return drawn.withColumn("selected", F.col("draw") >= limit)


def keep_drawn(docs: DataFrame, target_ids: DataFrame, count: int | None = None, floor: float = -12.0,
               seed: int = 11) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` selects, with all their columns."""
    _, value, limit = _draw(docs, target_ids, count, floor, seed)
    return docs.where(value >= limit)
