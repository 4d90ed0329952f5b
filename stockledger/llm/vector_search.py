"""Exact nearest vectors by inner product, with segment statistics to leave most pairs out.

A vector is cut into equal segments of which only the mean and the deviation are kept. For any two
vectors, the products of these statistics, times the segment length, add up to at least the inner
product (equally: their differences are a lower bound of the distance). Each block of candidates is
compared with a coarse cut first, then with a finer one, and scores are computed for what is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)
QUERY_BLOCK = 16_384
_TILE = 512
_SEEDS = 2048


def quantised(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of each usable vector as a row of doubles, and the usable ones' places.

    A vector that is null, or holds null or a value that isn't finite, isn't usable. Shorter vectors
    are filled with zeros.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(values * scale)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(1)
    good = np.flatnonzero(usable)
    out = out[good]
    return out, good


def _widen(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) if rows.shape[1] < width else rows


def statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their products bound the inner product."""
    size = -(-rows.shape[1] // segments)
    cut = _widen(rows, size * segments).reshape(len(rows), segments, size)
    return np.concatenate([cut.mean(2), cut.std(2)], axis=1) * math.sqrt(size)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


class QueryBlock:
    """Some queries with their statistics and, for each, a score that its ``k`` best reach for certain."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int, scale: float):
        self.ids, self.rows, self.k, self.scale = ids, rows, k, scale
        self.least = np.full(len(ids), -np.inf)

    def search(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query places, vector ids and scores of the candidates that may be among the best.

        A query's own id is no candidate for it.
        """
        width = max(rows.shape[1], self.rows.shape[1])
        queries, rows = _widen(self.rows, width), _widen(rows, width)
        levels = [(statistics(queries, n), statistics(rows, n)) for n in SEGMENTS if n < width]
        out = []
        for low in range(0, len(queries), _TILE):
            own = slice(low, low + _TILE)
            least = self.least[own, None]
            slack = 1e-6 * (1 + np.abs(least))
            open_q, open_c = np.arange(len(queries[own])), np.arange(len(rows))
            maybe = np.ones((len(open_q), len(open_c)), bool)
            for of_queries, of_rows in levels:
                maybe &= of_queries[own][open_q] @ of_rows[open_c].T >= (least - slack)[open_q]
                keep_q, keep_c = maybe.any(1), maybe.any(0)
                open_q, open_c, maybe = open_q[keep_q], open_c[keep_c], maybe[keep_q][:, keep_c]
            scores = queries[own][open_q] @ rows[open_c].T
            scores[~maybe | (scores < least[open_q]) | (self.ids[own][open_q, None] == ids[open_c])] = -np.inf
            for q, line in zip(open_q, scores):
                real = np.flatnonzero(line > -np.inf)
                best = real[_best(line[real], ids[open_c[real]], self.k)]
                out.append((np.full(len(best), low + q), ids[open_c[best]], line[best]))
        if not out:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(x) for x in zip(*out))

    def seed(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Set each query's certain score from a few candidates."""
        query, _, score = self.search(ids, rows)
        n = np.bincount(query, minlength=len(self.ids))
        worst = np.full(len(self.ids), np.inf)
        np.minimum.at(worst, query, score)
        self.least = np.where(n >= self.k, worst, -np.inf)


def _arrays(rows: DataFrame, scale: float) -> tuple[np.ndarray, np.ndarray]:
    table = rows.toArrow()
    found, good = quantised(table["vector"].combine_chunks(), scale)
    return table["vec_id"].to_numpy()[good].astype(np.int64), found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``. Scores are integers, of ``floor(scale * x)``; ties go to
    the smaller id. Rows without an id or with an unusable vector take no part. Each candidate row
    counts, repeated ones too; of queries that share an id, one is answered. Queries go out in blocks of
    about ``QUERY_BLOCK``, and each block meets all candidates where they lie.
    """
    spark = vectors.sparkSession
    vectors, queries = (df.select(F.col("vec_id").cast("long"), "vector").where("vec_id IS NOT NULL")
                        for df in (vectors, queries))
    seeds = _arrays(vectors.orderBy(F.xxhash64("vec_id")).limit(_SEEDS), scale)
    parts = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    found = None
    for part in range(parts):
        ids, rows = _arrays(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part), scale)
        order = np.lexsort((*rows.T, ids)) if len(ids) else np.zeros(0, np.int64)
        ids, first = np.unique(ids[order], return_index=True)
        block = QueryBlock(ids, rows[order][first], k, scale)
        if len(ids) and len(seeds[0]):
            block.seed(*seeds)
        own = vectors.mapInArrow(_search(spark.sparkContext.broadcast(block)), "query_id long, vec_id long, score long")
        found = own if found is None else found.union(own)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            rows, good = quantised(batch["vector"], block.scale)
            if len(good) and len(block.ids):
                query, ids, score = block.search(batch["vec_id"].to_numpy()[good], rows)
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(block.ids[query]), "vec_id": pa.array(ids),
                                                  "score": pa.array(score.astype(np.int64))})
    return run
