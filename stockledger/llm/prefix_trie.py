"""Shared beginnings of conversations: a trie over their turns, built with SQL ``ROLLUP``.

Each conversation lies in rows of ``WIDTH`` positional turn columns. One ``ROLLUP`` over these columns
groups all beginnings of all lengths at once, and ``grouping_id`` tells their depth. A longer conversation
goes on in further rows. They are grouped under the key of the node that the row before ended in, so no
beginning is wider than ``WIDTH`` columns and no conversation is too long.

A node's key is the exclusive or of two 64-bit hashes of each of its turns and their places. It needs no
numbering of nodes, so all rows are grouped in one pass instead of level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.storage import keep

WIDTH = 8
#: Conversation ids are joined to lists of at most about this many before lists are hashed.
LIST_SPAN = 4096
ORDER_CHARS = 64

_TURNS = [f"t{i}" for i in range(WIDTH)]


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, a, b, bytes`` of each turn: its place from 1, two hashes and its text's length.

    Turns are ordered by ``turn``, null first, then by role and the text's beginning, then by hashes. A null role or
    text is empty. Turns without a ``conv_id`` belong to no conversation and are left out. Only a text's first
    ``ORDER_CHARS`` characters are shuffled, to order turns of the same number; the hashes cover all of it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = (conversations.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", role.alias("role"), F.left(text, F.lit(ORDER_CHARS)).alias("begin"),
                    F.xxhash64(F.lit(0), role, text).alias("a"),
                    F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "begin", "a", "b")
    return slim.select("conv_id", F.row_number().over(order).cast("long").alias("place"), "a", "b", "bytes")


def _rows_of_turns(turns: DataFrame) -> DataFrame:
    """WIDTH turns a row, with the key ``(k, l)`` of the node that they go on from."""
    order = Window.partitionBy("conv_id").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slot = F.pmod(F.col("place") - 1, F.lit(WIDTH))
    path = (turns.select("conv_id", "place", "bytes", F.xxhash64("place", "a", "b").alias("x"),
                         F.xxhash64("b", "place", "a").alias("y"))
            .select("*", F.bit_xor("x").over(so_far).alias("kx"), F.bit_xor("y").over(so_far).alias("ky"),
                    F.lead("place").over(order).isNull().alias("last")))
    columns = [F.max(F.when(slot == i, F.col(c))).alias(f"{c}{i}") for i in range(WIDTH) for c in ("x", "y", "bytes")]
    before = [F.max(F.when(slot == 0, F.col(f"k{c}").bitwiseXOR(F.col(c)))).alias(to) for c, to in (("x", "k"), ("y", "l"))]
    wide = (path.groupBy("conv_id", F.expr(f"(place - 1) div {WIDTH}").alias("block"))
            .agg(F.max("last").alias("last"), *before, *columns))
    ids = [F.when(F.col(f"x{i}").isNotNull(), F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y"),
                                                       F.col(f"bytes{i}").alias("bytes"))).alias(t)
           for i, t in enumerate(_TURNS)]
    return wide.select("conv_id", "block", "last", "k", "l", *ids)


def _key(part: str) -> Column:
    """One half of the key of the node that a row's turns lead to."""
    turns = (F.coalesce(F.col(f"{t}.{part}"), F.lit(0)) for t in _TURNS)
    return reduce(Column.bitwiseXOR, turns, F.col("k" if part == "x" else "l"))


def _beginnings(rows: DataFrame, measures: str) -> DataFrame:
    """One row for each node below the root, with its and its parent's key."""
    level = f"{WIDTH} - bit_count(grouping_id())"
    found = rows.sparkSession.sql(f"""
        SELECT block * {WIDTH} + {level} AS depth, {level} AS level, k, l, {", ".join(_TURNS)}, {measures}
        FROM {{rows}}
        GROUP BY block, k, l, ROLLUP({", ".join(_TURNS)})""", rows=rows)
    filled = reduce(Column.__add__, (F.col(t).isNotNull().cast("int") for t in _TURNS))
    return (found.where((F.col("level") > 0) & (filled == F.col("level")))
            .withColumns({"own": F.coalesce(*reversed(_TURNS)), "kx": _key("x"), "ky": _key("y")})
            .drop(*_TURNS, "level", "k", "l"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(nodes, ends)`` of the trie over ``turns`` as :func:`number_turns` gives them.

    ``conversations`` lists the ``conv_id`` of every conversation, also of those without turns; by default those
    that have turns. ``nodes`` has one row for each different beginning, the empty one included: its key
    ``(kx, ky)``, ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and ``saved_bytes``
    (bytes of text that needn't be stored or computed again in its subtree). ``ends`` has the key of the
    node in which each ``conv_id`` ends. Without conversations both are empty.

    Sums over subtrees need no walk over the trie. A node is counted for the smallest conversation through it,
    and those of one conversation are the deepest on its path. A subtree is thus the whole share of each of
    its conversations but the smallest, of which only what lies below the node counts.
    """
    rows = keep(_rows_of_turns(turns), "turn-rows")
    members = (turns if conversations is None else conversations).select("conv_id").distinct()
    nodes = keep(_beginnings(rows, "min(conv_id) AS conv_id, count(*) AS n_convs")
                 .select("kx", "ky", F.col("kx").bitwiseXOR(F.col("own.x")).alias("px"),
                         F.col("ky").bitwiseXOR(F.col("own.y")).alias("py"), "conv_id", "depth", "n_convs",
                         ((F.col("n_convs") - 1) * F.col("own.bytes")).alias("saved")), "trie-nodes")
    children = nodes.where("depth > 1").groupBy(F.col("px").alias("kx"), F.col("py").alias("ky")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = keep(nodes.join(children, ["kx", "ky"], "left")
                 .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                 .withColumn("leaf", (F.col("n_children") == 0).cast("long")), "trie-children")

    shares = nodes.groupBy("conv_id").agg(F.sum("saved").alias("all_saved"), F.sum("leaf").alias("all_leaves"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    shared = (_beginnings(rows.join(shares, "conv_id", "left"),
                          "count(*) AS n, sum(all_saved) AS sum_saved, sum(all_leaves) AS sum_leaves")
              .where("n > 1").select("kx", "ky", "sum_saved", "sum_leaves"))
    parents = nodes.select(F.col("kx").alias("px"), F.col("ky").alias("py"), F.col("conv_id").alias("parent_conv_id"))
    least, count = members.agg(F.min("conv_id"), F.count(F.lit(1))).first()

    def subtree(value: str) -> Column:
        others = F.col(f"sum_{value}") - F.col(f"all_{value}")
        return F.coalesce(others, F.lit(0)) + F.col(f"own_{value}")

    inner = (nodes.withColumns({"own_saved": F.sum("saved").over(below), "own_leaves": F.sum("leaf").over(below)})
             .join(shares, "conv_id").join(shared, ["kx", "ky"], "left").join(parents, ["px", "py"], "left")
             .select("kx", "ky", "conv_id", F.col("depth").cast("long").alias("depth"),
                     F.when(F.col("depth") == 1, F.lit(least)).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
                     "n_convs", "n_children", subtree("leaves").alias("n_leaves"), subtree("saved").alias("saved_bytes")))
    top = (nodes.agg(F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"), F.sum("leaf").alias("leaves"),
                     F.sum("saved").alias("saved")).where(F.lit(count > 0))
           .select(F.lit(0).cast("long").alias("kx"), F.lit(0).cast("long").alias("ky"),
                   F.lit(least).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
                   F.lit(None).cast("long").alias("parent_conv_id"), F.lit(count).cast("long").alias("n_convs"),
                   "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
                   F.coalesce("saved", F.lit(0)).alias("saved_bytes")))
    ends = members.join(rows.where("last").select("conv_id", _key("x").alias("kx"), _key("y").alias("ky")), "conv_id", "left")
    return inner.unionByName(top), ends.na.fill(0, ["kx", "ky"])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, joined by commas; a node's lists follow one another."""
    node, digest, done = None, None, []

    def finished() -> pa.RecordBatch:
        kx, ky, digests = zip(*done)
        done.clear()
        return pa.RecordBatch.from_pydict({"kx": pa.array(kx, pa.int64()), "ky": pa.array(ky, pa.int64()),
                                           "ends_sha256": pa.array(digests, pa.string())})

    for batch in batches:
        for kx, ky, text in zip(*(batch[c].to_pylist() for c in ("kx", "ky", "ids"))):
            if (kx, ky) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (kx, ky), hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield finished()
    if node:
        done.append((*node, digest.hexdigest()))
        yield finished()


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end in each node, joined by commas.

    Any number of conversations may end in one node. Their ids are first joined to short lists, which are
    hashed one after another, so no task holds them all.
    """
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    lists = ends.groupBy("kx", "ky", F.expr(f"conv_id div {LIST_SPAN}").alias("span")).agg(F.array_join(ids, ",").alias("ids"))
    return (lists.repartition("kx", "ky").sortWithinPartitions("kx", "ky", "span").select("kx", "ky", "ids")
            .mapInArrow(_hash_lists, "kx long, ky long, ends_sha256 string"))
