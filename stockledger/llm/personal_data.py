"""Places of personal data in texts: anchors found in one scan, then widened and checked where they stand.

An Aho-Corasick automaton reads each text once and stops at at-signs, plus signs, digits, the ``://`` of addresses and
words that announce an identifier. A small parser at each anchor finds the borders of what stands there and
checks it. No parser reads a stretch of text twice, so the time grows with the text, whatever it holds.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds that are fully told by their form, then those that need a cue, in the order of the result.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "account", "login")
SPANS = "array<struct<kind: string, start: int, end: int>>"

#: Words that announce an identifier, with its value after a colon, an equals sign or a number sign.
CUES = ("account", "api_key", "api key", "apikey", "customer id", "iban", "passport", "passwd", "password", "secret",
        "ssn", "tax id", "token", "user id", "username")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_PARTS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VALUE = re.compile(r"""(?:[ _](?:number|no\.?|id))?["']?[ \t]{0,3}[:=#][ \t]{0,3}["']?([A-Za-z0-9][A-Za-z0-9_/+.@$!%*-]*+)""",
                    re.IGNORECASE)
_LOGIN = re.compile(r"""[^\s/?#@"'<>]++(?=@)""")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


class Finder:
    """Finds the spans of one text after another; positions count characters."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for word in (*"0123456789", "@", "+", "://"):
            self.anchors.add_word(word, (self.number if word.isdigit() else
                                         {"@": self.email, "+": self.phone, "://": self.login}[word], len(word)))
        for cue in CUES:
            for spelling in (cue, cue.capitalize(), cue.upper()):
                self.anchors.add_word(spelling, (self.account, len(spelling)))
        self.anchors.make_automaton()

    def find(self, text: str) -> list[dict]:
        """All spans, by kind in the order of KINDS, then by start."""
        self.text, self.spans = text, {kind: [] for kind in KINDS}
        self.free = dict.fromkeys((*KINDS, "number"), 0)
        for last, (parse, length) in self.anchors.iter(text):
            parse(last + 1 - length, last + 1)
        return [{"kind": kind, "start": start, "end": end} for kind in KINDS for start, end in self.spans[kind]]

    def add(self, kind: str, start: int, end: int) -> None:
        self.spans[kind].append((start, end))

    def email(self, at: int, after: int) -> None:
        domain = _DOMAIN.match(self.text, after)
        if not domain:
            return
        start, least = at, self.free["email"]
        while start > least and self.text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            self.free["email"] = domain.end()
            self.add("email", start, domain.end())

    def number(self, at: int, after: int) -> None:
        if at >= self.free["ip"]:
            end = self.free["ip"] = _PARTS.match(self.text, at).end()
            parts = self.text[at:end].split(".")
            if len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts):
                self.add("ip", at, end)
        if at >= self.free["card"]:
            end = self.free["card"] = _DIGITS.match(self.text, at).end()
            if 13 <= end - at <= 37:
                digits = self.text[at:end].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    self.add("card", at, end)

    def phone(self, at: int, after: int) -> None:
        found = _PHONE.match(self.text, at)
        if found and 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            self.add("phone", at, found.end())

    def account(self, at: int, after: int) -> None:
        if at < self.free["account"] or self.text[at - 1:at].isalnum():
            return
        found = _VALUE.match(self.text, after)
        if found and len(found[1]) >= 6 and any("0" <= c <= "9" for c in found[1]):
            self.free["account"] = found.end()
            self.add("account", found.start(1), found.end())

    def login(self, at: int, after: int) -> None:
        found = _LOGIN.match(self.text, after)
        if found:
            self.add("login", after, found.end())


@lru_cache(maxsize=1)
def _finder() -> Finder:
    """The Python worker's finder."""
    return Finder()


def personal_data(text: Column) -> Column:
    """An array of ``(kind, start, end)`` for each text, in characters from 0, ``end`` not included.

    - ``email``: a name, an at-sign and a domain of two or more parts;
    - ``ip``: four numbers up to 255 with dots between them;
    - ``card``: 13 to 19 digits, with single spaces or hyphens or without, whose check digit is right;
    - ``phone``: a plus sign and 9 to 15 digits;
    - ``account``: what follows a cue such as "account number:", of six characters or more, one a digit;
    - ``login``: the user, and the password if any, in an address such as ``ftp://user:password@host``.

    Spans of one kind never overlap; those of different kinds may. A null or empty text has none.
    """
    def scan(texts: pa.Array) -> pa.Array:
        find = _finder().find
        return pa.array([find(t.as_py() or "") for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(scan, SPANS)(text)
