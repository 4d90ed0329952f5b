"""SentencePiece encoding and decoding of whole columns by suffix-array matching.

A batch's words that weren't seen before are joined into one text and indexed by a suffix array. Binary
search gives each vocabulary piece the range of its occurrences; these are the edges of the words'
lattices. Edges are sorted by where they end and relaxed in that order.

The vocabulary is a byte-pair one, whose result isn't the path with the best sum of scores. Instead an
edge is relaxed if its piece may follow the piece before it: merging by rank would keep the border
between them. Exactly one piece ends each prefix in this way, so the paths equal the merges' result.
Pieces never span the start of a word, so each distinct word is encoded once per Python worker.

A place within a word that no occurrence of a piece spans can't be merged over. Words are cut there, and all parts
are relaxed side by side. Text without spaces, such as Chinese or encoded data, thus takes no more steps than its
longest part has characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
_NEVER = np.iinfo(np.int64).max
_BORDER = 0x110000  # no character has this code
_INDEX_CHARS = 200_000
_SPLIT_CHARS = 2_000_000
_KEPT_WORDS = 500_000
#: Longer parts, such as rows of dashes, are relaxed one character after another.
_LONG_PART = 1_000
_SPACED = re.compile(r" *[^ ]+| +")


def _last_merge(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two pieces whose merge completes ``piece``; None if merging by rank doesn't yield it."""
    parts = list(piece)
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == _NEVER:
            return None
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return None


@dataclass
class PieceModel:
    """Pieces by rank, single characters first: their ids, the parts they are merged from and all merges."""

    texts: list[str]
    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    decoded: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a byte-pair model with byte fallback whose pieces start words with a space mark."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                                or model.is_unused(i))]
        text = {i: model.id_to_piece(i) for i in plain}
        if any("\n" in t or SPACE in t.lstrip(SPACE) for t in text.values()):
            raise ValueError("pieces that cross words or lines aren't supported")
        order = sorted(plain, key=lambda i: (len(text[i]) > 1, -model.get_score(i)))
        ranks = {text[i]: r for r, i in enumerate(order)}
        merges = {t: _last_merge(t, ranks) if len(t) > 1 else (t, t) for t in ranks}
        texts = [t for t in ranks if merges[t]]
        ranks = {t: r for r, t in enumerate(texts)}
        pairs = {ranks[t[:i]] * len(texts) + ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        keys = np.array(sorted(pairs), np.int64)
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        decoded = [text[i].replace(SPACE, " ").encode() if i in text else b"" for i in range(size)]
        for b, i in enumerate(byte_ids):
            decoded[i] = bytes([b])
        by_text = {text[i]: i for i in order}
        return cls(texts, np.array([by_text[t] for t in texts]), np.array([ranks[merges[t][0]] for t in texts]),
                   np.array([ranks[merges[t][1]] for t in texts]), keys, np.array([pairs[k] for k in keys.tolist()]),
                   byte_ids, decoded)

    def keeps_border(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves each pair of neighbouring pieces apart.

        Walks down the parts that touch the border, latest merge first. Two of them exist at the same
        time, and would merge if that comes before either is merged with its other side.
        """
        out = np.ones(len(before), bool)
        at, before, after = np.arange(len(before)), before.copy(), after.copy()
        next_before = np.full(len(before), _NEVER)
        next_after = next_before.copy()
        while len(at):
            key = before * len(self.texts) + after
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merge = np.where(self.pairs[place] == key, self.merged[place], _NEVER)
            crossed = (merge < next_before) & (merge <= next_after) & (merge < _NEVER)
            out[at[crossed]] = False
            down_before, down_after = self.right[before], self.left[after]
            first = (before > after) & (down_before != before) | (down_after == after)
            go = ~crossed & ((down_before != before) | (down_after != after))
            next_before = np.where(first, before, next_before)[go]
            next_after = np.where(first, next_after, after)[go]
            before, after = np.where(first, down_before, before)[go], np.where(first, after, down_after)[go]
            at = at[go]
        return out


class SuffixArray:
    """Suffixes of a text by their first ``depth`` characters, packed into a few integer columns."""

    def __init__(self, text: np.ndarray, depth: int):
        self.alphabet, codes = np.unique(text, return_inverse=True)
        self.bits = int(len(self.alphabet) + 2).bit_length()
        self.per_key = 62 // self.bits
        padded = np.concatenate([codes + 1, np.zeros(depth + 2 * self.per_key, np.int64)])
        keys = [self._pack([padded[i + j:i + j + len(text)] for j in range(self.per_key)])
                for i in range(0, depth + 1, self.per_key)]  # one more, so that every piece has a longer bound
        self.order = np.lexsort(keys[::-1])
        self.keys = [k[self.order] for k in keys]

    def _pack(self, columns: list[np.ndarray]) -> np.ndarray:
        out = np.zeros(len(columns[0]), np.int64)
        for column in columns:
            out = (out << self.bits) | column
        return out

    def ranges(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 place of each piece in ``order``; pieces are rows padded with 0."""
        code = np.searchsorted(self.alphabet, pieces)
        known = self.alphabet[np.minimum(code, len(self.alphabet) - 1)] == pieces
        missing = ((pieces > 0) & ~known).any(1)
        code = np.where(pieces > 0, code + 1, 0)
        width = len(self.keys) * self.per_key
        low = np.zeros((len(pieces), width), np.int64)
        low[:, :code.shape[1]] = code[:, :width]
        high = np.where(low > 0, low, (1 << self.bits) - 1)
        first, last = self._search(low), self._search(high)
        return first, np.where(missing, first, last)

    def _search(self, rows: np.ndarray) -> np.ndarray:
        """How many suffixes come before each row of character codes."""
        wanted = [self._pack(list(rows[:, i:i + self.per_key].T)) for i in range(0, rows.shape[1], self.per_key)]
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.order))
        while (low < high).any():
            middle = (low + high) // 2
            less, equal = np.zeros(len(rows), bool), low < high
            for key, want in zip(self.keys, wanted):
                have = key[np.minimum(middle, len(self.order) - 1)]
                less |= equal & (have < want)
                equal &= have == want
            open_ = low < high
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low


class PieceEncoder:
    """Encodes and decodes texts, remembering the words it has encoded."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.depth = max(map(len, model.texts))
        self.pieces = np.zeros((len(model.texts), self.depth), np.int64)
        for row, text in zip(self.pieces, model.texts):
            row[:len(text)] = [ord(c) for c in text]
        self.lengths = (self.pieces > 0).sum(1)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers; a null or empty text has none.

        Texts are split into words a group at a time, since split words take many times a text's memory.
        """
        encoded, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size > _SPLIT_CHARS:
                encoded += self._encode_group(group)
                group, size = [], 0
        return encoded + self._encode_group(group)

    def _encode_group(self, texts: list[str | None]) -> list[bytes]:
        lines = [[self._split(line) for line in f" {text}".split("\n")] if text else [] for text in texts]
        new = {word for text in lines for line in text for word in line}.difference(self.words)
        if len(self.words) + len(new) > _KEPT_WORDS:
            self.words = {}
            new = {word for text in lines for line in text for word in line}
        self._learn(sorted(new))
        find, newline = self.words.__getitem__, np.int32(self.model.byte_ids[10]).tobytes()
        return [newline.join([b"".join(map(find, line)) for line in text]) for text in lines]

    @staticmethod
    def _split(line: str) -> list[str]:
        """Words of a line, each with the spaces before it."""
        if "  " in line or line[-1:] == " ":
            return _SPACED.findall(line)
        first, *others = line.split(" ")
        return [first, *[f" {x}" for x in others]] if first else [f" {x}" for x in others]

    def _learn(self, words: list[str]) -> None:
        group, size = [], 0
        for word in words:
            group.append(word)
            size += len(word) + 1
            if size > _INDEX_CHARS:
                self._index(group)
                group, size = [], 0
        if group:
            self._index(group)

    def _index(self, words: list[str]) -> None:
        text = np.frombuffer(("\0".join(words) + "\0").replace(" ", SPACE).encode("utf-32-le", "surrogatepass"),
                             np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        heads = np.cumsum(lengths + 1) - lengths - 1
        text[heads + lengths] = _BORDER
        index = SuffixArray(text, self.depth)
        first, last = index.ranges(self.pieces)
        n = last - first
        piece = np.repeat(np.arange(len(n)), n)
        start = index.order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
        single = np.zeros(len(text), bool)
        single[start[self.lengths[piece] == 1]] = True
        unknown = np.flatnonzero(~single & (text != _BORDER))
        start, end = np.append(start, unknown), np.append(start + self.lengths[piece], unknown + 1)
        piece = np.append(piece, np.full(len(unknown), -1))
        part, ends = self._parts(text, start, end, heads)
        last_piece, back = self._relax(start, end, piece, part)
        tokens: list[tuple[np.ndarray, np.ndarray]] = []
        at = ends
        first_of = part[ends - 1]
        while len(at):
            tokens.append((last_piece[at], at))
            at = back[at]
            go = at > first_of
            at, first_of = at[go], first_of[go]
        piece, at = (np.concatenate(x) for x in zip(*tokens))
        order = np.argsort(at)
        piece, at = piece[order], at[order]
        word = np.searchsorted(heads, at - 1, "right") - 1
        ids = np.where(piece >= 0, self.model.ids[piece], -1).astype(np.int32)
        edges = np.searchsorted(word, np.arange(len(words) + 1))
        strange = set(word[piece < 0].tolist())
        for i, key in enumerate(words):
            own = slice(edges[i], edges[i + 1])
            if i in strange:
                self.words[key] = b"".join(
                    ids[j].tobytes() if piece[j] >= 0 else
                    self.model.byte_ids[list(chr(text[at[j] - 1]).encode("utf-8", "replace"))].astype(np.int32).tobytes()
                    for j in range(edges[i], edges[i + 1]))
            else:
                self.words[key] = ids[own].tobytes()

    @staticmethod
    def _parts(text, start, end, heads) -> tuple[np.ndarray, np.ndarray]:
        """For each position where its part of a word starts, and where each part ends."""
        size = len(text) + 1
        spanned = np.cumsum(np.bincount(start + 1, minlength=size) - np.bincount(end, minlength=size))[:len(text)]
        opens = spanned == 0
        opens[heads] = True
        border = text == _BORDER
        opens &= ~border
        marks = np.flatnonzero(opens | border)
        return np.maximum.accumulate(np.where(opens, np.arange(len(text)), 0)), marks[1:][opens[marks[:-1]]]

    def _relax(self, start, end, piece, part) -> tuple[np.ndarray, np.ndarray]:
        """For each position that a prefix of a part ends at, its last piece and where that starts."""
        size = len(part)
        head = part[start]
        order = np.argsort(end - head, kind="stable")
        start, end, piece, head = start[order], end[order], piece[order], head[order]
        last_piece, back = np.full(size + 1, -2), np.zeros(size + 1, np.int64)
        longest = int((end - head).max())
        edges = np.searchsorted(end - head, np.arange(1, min(longest, _LONG_PART) + 2))
        for low, high in zip(edges, edges[1:]):
            s, p = start[low:high], piece[low:high]
            before = last_piece[s]
            good = (s == head[low:high]) | (before == -1) | (p == -1)
            check = np.flatnonzero(~good & (before >= 0))
            good[check] = self.model.keeps_border(before[check], p[check])
            last_piece[end[low:high][good]] = p[good]
            back[end[low:high][good]] = s[good]
        if longest > _LONG_PART:
            self._relax_rest(*(x[edges[-1]:] for x in (start, end, piece)), last_piece, back)
        return last_piece, back

    def _relax_rest(self, start, end, piece, last_piece, back) -> None:
        """Go on in order of ``end``, remembering which pieces may follow one another."""
        may_follow: dict[tuple[int, int], bool] = {}
        order = np.argsort(end, kind="stable")
        for low in range(0, len(order), 1 << 16):
            own = order[low:low + (1 << 16)]
            for s, e, p in zip(start[own].tolist(), end[own].tolist(), piece[own].tolist()):
                before = int(last_piece[s])
                good = before == -1 or p == -1
                if not good and before >= 0:
                    good = may_follow.get((before, p))
                    if good is None:
                        good = may_follow[before, p] = bool(self.model.keeps_border(np.array([before]), np.array([p]))[0])
                if good:
                    last_piece[e], back[e] = p, s

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        text = b"".join(map(self.model.decoded.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


_encoders: dict[int, PieceEncoder] = {}


def _encoder(shared) -> PieceEncoder:
    """The Python worker's encoder of a broadcast model; it lives as long as the worker."""
    if id(shared.value) not in _encoders:
        _encoders.clear()
        _encoders[id(shared.value)] = PieceEncoder(shared.value)
    return _encoders[id(shared.value)]


def _lists(encoded: list[bytes]) -> pa.Array:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    values = pa.array(np.frombuffer(b"".join(encoded), np.int32))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)


def piece_codec(spark: SparkSession, model_path: str):
    """Two column functions for a model: ``encode(text)`` and ``decode(ids)``.

    Null and empty texts have an empty list of ids; null ids decode to an empty text.
    """
    shared = spark.sparkContext.broadcast(PieceModel.load(model_path))

    def encode(texts: pa.Array) -> pa.Array:
        return _lists(_encoder(shared).encode(texts.to_pylist()))

    def decode(ids: pa.Array) -> pa.Array:
        one = _encoder(shared).decode
        return pa.array([one(x or ()) for x in ids.to_pylist()], pa.string())

    def as_column(function, kind: str):
        udf = F.arrow_udf(function, kind)
        return lambda column: udf(column)

    return as_column(encode, "array<int>"), as_column(decode, "string")


def encoded_and_restored(text: Column, spark: SparkSession, model_path: str) -> Column:
    """A struct of each text's ``ids`` and ``restored``, whether decoding them gives the text back."""
    shared = spark.sparkContext.broadcast(PieceModel.load(model_path))

    def run(texts: pa.Array) -> pa.Array:
        plain, encoder = texts.to_pylist(), _encoder(shared)
        encoded = encoder.encode(plain)
        same = [encoder.decode(np.frombuffer(ids, np.int32).tolist()) == (text or "")
                for ids, text in zip(encoded, plain)]
        return pa.StructArray.from_arrays([_lists(encoded), pa.array(same, pa.bool_())], ["ids", "restored"])

    return F.arrow_udf(run, "struct<ids:array<int>, restored:boolean>")(text)
