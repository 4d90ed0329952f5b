"""Near-duplicate groups against a comparison of all pairs."""

from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from text_rows import ODD_TEXTS, documents, prose
from stockledger.llm import simhash
from stockledger.llm.components import components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=4):
    """Smallest reachable key of each key in {key: fingerprint}."""
    near = defaultdict(set)
    for a, x in values.items():
        for b, y in values.items():
            if (x ^ y).bit_count() <= distance:
                near[a].add(b)
    out = {}
    for start in sorted(values):
        todo = [] if start in out else [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo.extend(near[node])
    return out


def texts():
    base = prose(1, 120).split()
    near = [" ".join(base[:i] + ["zz"] + base[i + 1:]) for i in range(0, 120, 7)]
    return [*ODD_TEXTS, *[prose(i, 30) for i in range(20)], " ".join(base), " ".join(base), *near]


def test_groups_equal_all_pairs(spark):
    docs = documents(spark, texts()).withColumn("fingerprint", F.lit("clash")).withColumn("component_id", F.lit(1))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts())}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


@pytest.mark.parametrize("distance", [3, 4, 7])
def test_links_on_dense_fingerprints(spark, distance):
    prints = [0, -1, *[1 << i for i in range(63)], *[(1 << i) | (1 << (i * 7 % 61)) | 5 for i in range(61)],
              *[-1 ^ (1 << i) ^ (3 << (i // 2)) for i in range(60)]]
    df = spark.createDataFrame([(x,) for x in set(prints)], "fingerprint long")
    got = {tuple(r) for r in simhash.linked_fingerprints(df, distance).collect()}
    assert got == {(a, b) for a in set(prints) for b in set(prints)
                   if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["same words in this text here", "Same words in this text here", prose(5, 40), None, "x y"],
                     ids=[4, 2, 9, 7, None]).union(documents(spark, [prose(5, 40)], ids=[9]))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 7, 9, None]


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}
