"""Top matches against scores of all pairs."""

import numpy as np

from stockledger.llm import vector_search

SCHEMA = "vec_id long, vector array<float>, query_id int, score string"


def plain(rows, queries, k):
    usable = [(i, np.floor(64 * np.array(v, np.float32).astype(float))) for i, v in rows
              if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    out = []
    for q, x in {i: x for i, x in reversed(usable) if i in queries}.items():
        scores = sorted((-int(x @ y), i) for i, y in usable if i != q)[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_best_matches_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=24)
    vectors = [rng.normal(size=24) / 5 for _ in range(150)] + [centre / 5 + rng.normal(size=24) / 50 for _ in range(80)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[7][1]) for i in range(60)]  # one vector many times: ties
    rows += [(400, None), (401, [None] * 24), (402, [float("nan")] * 24), (403, [float("inf")] + [0.0] * 23), (None, rows[1][1])]
    df = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows], SCHEMA).repartition(5)
    got = vector_search.top_matches(df, df.where("vec_id % 10 = 0"), k=20)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, set(range(0, 400, 10)), 20)


def test_fewer_vectors_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (5, [1.0, -2.0], 1, "")], SCHEMA)
    assert list(map(tuple, vector_search.top_matches(df, df.where("vec_id = 0")).collect())) == [(0, 1, 5, 4096 - 4 * 4096)]
    assert vector_search.top_matches(df.limit(0), df.limit(0)).count() == 0
