"""Near-duplicate groups by 64-bit SimHash fingerprints.

A text's fingerprint has a bit set if more than half of its word shingles' hashes have it. Two texts
are linked if their fingerprints differ in few bits; a group is whatever links reach.

Candidates come from a ring of ``max_distance + 1`` segments. If two fingerprints differ in at most
``t`` bits, then from some segment on, every chain of ``l`` consecutive segments holds at most
``l * t / (t + 1)`` differences (so ``l - 1``): the first segment is equal, the first two differ in one
bit at most, and so on. The first two segments are the join key, with one side spelling out the
single-bit changes; the longer chains are checked before a pair leaves the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.components import components
from stockledger.llm.storage import keep
from stockledger.llm.words import runs, text_bytes

_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]
_PIECE = 255  # so many one-bit counts fit into a byte


def _majority(digests: bytes, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits that over half of its 8-byte digests have; 0 without digests."""
    out = np.zeros(len(counts), np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        n = counts[full]
        pieces = -(-n // _PIECE)
        first = np.cumsum(pieces) - pieces
        within = np.arange(pieces.sum()) - np.repeat(first, pieces)
        starts = np.repeat(np.cumsum(n) - n, pieces) + within * _PIECE
        lanes = _SPREAD[np.frombuffer(digests, np.uint8).reshape(-1, 8)]
        per_piece = np.add.reduceat(lanes, starts, axis=0).view(np.uint8)
        ones = np.add.reduceat(per_piece, first, axis=0, dtype=np.int64)
        out[full] = np.packbits(ones * 2 > n[:, None], axis=1).view(">i8")[:, 0]
    return out


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """SimHash of a text column as a long.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer words than a
    shingle is one shingle; a null or empty text, or one of white space, gets 0.
    """
    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        digest, found = xxhash.xxh64_digest, []
        for first, last in runs(offsets):
            digests, counts = [], np.zeros(last - first, np.int64)
            for i in range(first, last):
                split = data[offsets[i]:offsets[i + 1]].tobytes().lower().split()
                if not split:
                    continue
                line = b" ".join(split)
                if len(split) <= shingle_words:
                    counts[i - first] = 1
                    digests.append(digest(line, seed))
                    continue
                lengths = np.fromiter(map(len, split), np.int64, len(split))
                ends = np.cumsum(lengths + 1) - 1
                spans = zip((ends - lengths)[:1 - shingle_words].tolist() if shingle_words > 1
                            else (ends - lengths).tolist(), ends[shingle_words - 1:].tolist(), strict=True)
                counts[i - first] = len(split) - shingle_words + 1
                digests.extend([digest(line[a:b], seed) for a, b in spans])
            found.append(_majority(b"".join(digests), counts))
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    return F.arrow_udf(compute, "long")(text)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one long column ``fingerprint`` without repeats.
    """
    n = max_distance + 1
    if n < 2:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b").where("false")
    cuts = [64 * i // n for i in range(n + 1)]
    widths = [high - low for low, high in zip(cuts, cuts[1:])]
    masks = [((1 << w) - 1) << low for w, low in zip(widths, cuts)]

    def part(i: int) -> Column:
        i %= n
        moved = F.shiftrightunsigned("fingerprint", cuts[i])
        return moved.bitwiseAND(F.lit((1 << widths[i]) - 1))

    def key(i: int, flip: int = 0) -> Column:
        tail = part(i + 1).bitwiseXOR(F.lit(flip).cast("long"))
        return (F.lit(i << 58).bitwiseOR(F.shiftleft(part(i), 64 - cuts[n - 1] + 1)).bitwiseOR(tail))

    if n * 2 > 63 or 2 * max(widths) + 1 > 58 or n > 32:
        raise ValueError("max_distance must be from 3 to 30: the join key holds two segments")
    stored = fingerprints.select(F.col("fingerprint").alias("b"),
                                 F.explode(F.array(*[key(i) for i in range(n)])).alias("key"))
    near = [key(i, flip) for i in range(n) for flip in (0, *(1 << bit for bit in range(widths[(i + 1) % n])))]
    probing = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*near)).alias("key"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    start = F.shiftrightunsigned(stored["key"], 58).cast("int")
    for length in range(3, n + 1):
        chain = [sum(masks[(i + j) % n] for j in range(length)) for i in range(n)]
        signed = [m - (1 << 64) if m >= 1 << 63 else m for m in chain]
        mask = F.element_at(F.array(*[F.lit(m).cast("long") for m in signed]), start + 1)
        within &= F.bit_count(differing.bitwiseAND(mask)) <= length - 1
    return (probing.join(stored, (probing["key"] == stored["key"]) & within)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_distance: int = 4, seed: int = 42) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that links reach, the document's own included. Documents with
    equal fingerprints are linked through the fingerprint, never pair by pair. Repeated rows stay
    repeated; a null id is never the smallest, so a group without any id has a null component.
    """
    marked = keep(docs.select(F.col(id_col).alias("doc_id"),
                              fingerprint(F.col(text_col), shingle_words, seed).alias("fingerprint")), "simhash")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    first = keep(first, "simhash-distinct")
    roots = components(linked_fingerprints(first.select("fingerprint"), max_distance))
    rooted = (first.join(roots, first["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **parameters) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, all columns kept.

    Rows that repeat a kept id collapse to one. Documents without an id stay, as nothing names them.
    """
    found = keep(near_duplicates(docs, **parameters).where("doc_id = component_id").groupBy("doc_id")
                 .agg(F.count(F.lit(1)).alias("copies")), "simhash-kept")
    # A sort-merge join at every size: the kept ids grow with the documents, so they are never broadcast.
    kept = docs.join(found.select("doc_id").hint("merge"), "doc_id", "left_semi")
    if not found.where("copies > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
