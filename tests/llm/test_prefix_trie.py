"""The trie of conversations' beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

from stockledger.llm.prefix_trie import end_digests, number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, a string"


def turn_by_turn(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, found by walking over every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n and m for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None))
    return out


def nodes_of(spark, rows, ids=None) -> set[tuple]:
    turns = number_turns(spark.createDataFrame(rows, SCHEMA))
    nodes, ends = prefix_trie(turns, ids)
    found = nodes.join(end_digests(ends), ["kx", "ky"], "left").drop("kx", "ky").collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    return set(map(tuple, found))


def rows_of(conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return rows


def test_equals_a_walk_over_all_beginnings(spark):
    rng = random.Random(7)
    said = [("user", "é"), ("user", "hello there"), ("assistant", "hello there"), ("assistant", "")]
    # Made-up turns; few different ones, so that beginnings of all lengths are shared, also past one row of columns.
    conversations = {c: rng.choices(said, k=rng.randint(1, 4)) for c in range(-3, 40)}
    conversations |= {c: [said[0]] * 19 + rng.choices(said, k=c - 100) for c in range(100, 108)}
    conversations |= {c: [said[1]] * 16 for c in range(5000, 15000, 1111)}
    assert nodes_of(spark, rows_of(conversations)) == turn_by_turn(conversations)


def test_conversations_without_turns_end_in_the_root(spark):
    ids = spark.createDataFrame([(4,), (9,), (2,)], "conv_id long")
    conversations = {9: [("user", "x" * 100_000)], 4: [], 2: []}
    assert nodes_of(spark, rows_of(conversations), ids) == turn_by_turn(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "b", "x"), (1, 0, "user", None, "x"), (1, 0, "user", None, "x"), (None, 0, "user", "lost", None),
            (2, 5, "", "b", None), (2, 7, "user", "", None), (3, 1, "user", "p", "x"), (3, 1, "user", "q", "x")]
    nodes = nodes_of(spark, rows)
    assert {(n[0], n[1], n[3]) for n in nodes} == {(1, 0, 3), (1, 1, 2), (1, 2, 2), (1, 3, 1), (3, 1, 1), (3, 2, 1)}
    assert nodes == nodes_of(spark, rows[::-1])


def test_no_conversations(spark):
    assert nodes_of(spark, []) == set()
