"""Personal data spans against regular expressions over the whole text. All data here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from text_rows import ODD_TEXTS, documents

from stockledger.llm.personal_data import Finder, passes_luhn, personal_data
from stockledger.llm.queries import document_personal_data


def plain(text: str) -> list[tuple]:
    """Emails, addresses, cards and phone numbers, as one expression each tells them."""
    found = [("email", m.start(), m.end())
             for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def spans(text: str) -> list[tuple]:
    return [tuple(s.values()) for s in Finder().find(text)]


PIECES = ["a.b", "@", "x@y.org", ".", "..", "-", "_", "é", "😀", " ", "  ", "+", "+1 (234) 555-6789", "192.168.0.1", "0255", "256",
          "4111 1111 1111 1111", "4111-1111-1111-1111", "0000000000000", "7", "12", "(", ")", "\n", "%", "://", "www"]


def test_equals_the_expressions_on_random_texts():
    rng = random.Random(11)
    finder = Finder()
    for _ in range(30_000):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 14)))
        found = [tuple(s.values()) for s in finder.find(text) if s["kind"] not in ("account", "login")]
        assert found == plain(text), text


def test_check_digit():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_cues_and_logins():
    text = 'Account number: AB12-3456, token = "9f8e7d6c"; ssn: none. ftp://ann:pw1@host.example/x'
    assert [(k, text[a:b]) for k, a, b in spans(text)] == [
        ("email", "pw1@host.example"), ("account", "AB12-3456"), ("account", "9f8e7d6c"), ("login", "ann:pw1")]
    assert spans("He took into account: 3 things. The token economy, http://host.example/a?b") == []


def test_long_texts_take_time_in_proportion():
    for part in ("1", "1.", "1 ", "a@", "a.", "+1", "+1 ", "://a", "token=", "@", "x@y."):
        spans(part * 400_000)


def test_the_documents_query(spark, tmp_path):
    texts = [*ODD_TEXTS, "mail a@b.example or +49 30 1234567", "a@b.example " * 20_000, "secret: abc123"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row in document_personal_data(spark, str(tmp_path)).collect():
        want = plain(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in want) for k in ("email", "ip", "card", "phone")]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
    assert row.spans == "account:8:14" or row.doc_id != len(texts) - 1


def test_no_documents(spark):
    docs = documents(spark, [])
    assert docs.select(personal_data(docs.text)).count() == 0
