"""Token ids of whole texts with a byte-level byte-pair tokenizer, encoding each distinct word once.

The tokenizer's split pattern never joins a word to what stands before its single leading space. Texts
are therefore cut at such spaces, and a Python worker remembers the ids of the words that it has met.
Before that, texts are split at the tokenizer's added tokens, which have ids of their own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import regex
from tokenizers import Tokenizer

#: The split pattern of the byte-level vocabulary.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose ids a Python worker remembers, of about 150 bytes each.
KEPT_WORDS = 1_500_000
_BORDER = re.compile(r"(?<=\S)(?= \S)")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairEncoder:
    """Encodes texts to bytes: little-endian ids of two bytes if the vocabulary allows it, else of four.

    Added tokens are found as they are written; their options for white space and whole words aren't used.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.letters = _byte_letters()
        self.tokens: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.added = {token.content: np.array([i], self.dtype).tobytes()
                      for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _merge(self, piece: str) -> bytes:
        """Ids of one match of the split pattern."""
        letters = (piece.encode("utf-8", "replace").decode("latin-1") if not piece.isascii() else piece)
        return array(self.code, [t.id for t in self.tokenizer.model.tokenize(letters.translate(self.letters))]).tobytes()

    def _plain(self, text: str) -> bytes:
        found = []
        for piece in PATTERN.findall(text):
            ids = self.tokens.get(piece)
            if ids is None:
                ids = self.tokens[piece] = self._merge(piece)
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """All ids of a text, none for null; nothing is put before or after them."""
        between, *others = self.added_pattern.split(text or "")
        found = [self._between(between)]
        for token, between in zip(others[::2], others[1::2]):
            found += self.added[token], self._between(between)
        return b"".join(found)

    def _between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if not text:
            return b""
        first, *others = text.split(" ")
        new = set(others).difference(self.tails)
        if first != first.strip() or not first or any(not w or w != w.strip() for w in new):
            first, *others = _BORDER.split(text)  # some spaces stand next to other white space
            return b"".join(map(self._plain, (first, *others)))
        if len(self.tokens) + len(self.tails) > self.kept_words:
            self.tokens, self.tails = {}, {}
            new = set(others)
        for word in new:
            self.tails[word] = self._merge(f" {word}") if word.isalpha() else self._plain(f" {word}")
        return self._plain(first) + b"".join(map(self.tails.__getitem__, others))

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        return [self.encode(text) for text in texts]


_encoders: dict[tuple[str, int], BytePairEncoder] = {}


def encoder(path: str, kept_words: int = KEPT_WORDS) -> BytePairEncoder:
    """This Python worker's encoder for a tokenizer file that every machine has."""
    if (path, kept_words) not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path, kept_words] = BytePairEncoder(path, kept_words)
    return _encoders[path, kept_words]
