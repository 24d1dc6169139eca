"""Find personal data by anchors: characters that every identifier contains are found first, then expanded.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, URL
schemes and words that announce an identifier.  From each anchor a small
parser expands to the identifier's boundaries and validates it, so the text
between anchors is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import filled

# In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret")

SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:#=]{0,3}([A-Z]{2}[0-9]{2})")
_IBAN_NEXT = re.compile(r" ?[A-Z0-9]")
_WORD = re.compile(r"[A-Za-z0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9+/_.~-]{16,}=*)""")

# Characters of an account number, by its country code.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

# Words that announce a value; the value follows an equals sign or colon.
_SECRET_CUES = ("api_key", "apikey", "access_key", "password", "passwd", "secret", "token")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _iban_end(text: str, start: int) -> int | None:
    """End of the account number at ``start``, by its country's length; of an unlisted country, the longest that ends with a word."""
    ends = [start + 4]
    while len(ends) <= 30 and (m := _IBAN_NEXT.match(text, ends[-1])):
        ends.append(m.end())
    length = _IBAN_LENGTHS.get(text[start:start + 2])
    fits = ends[length - 4:length - 3] if length else ends[:10:-1]
    return next((end for end in fits if not _WORD.match(text, end)), None)


def _valid_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for mark in ("@", "+", "://", *"0123456789"):
        found.add_word(mark, ("digit" if mark.isdigit() else mark, len(mark)))
    for kind, words in (("secret", _SECRET_CUES), ("iban", ("iban",))):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, in characters, end exclusive; by kind, then start.

    Spans of one kind never overlap and are found from the left.
    """
    found: list[tuple[int, int, int]] = []
    # Where the search of each kind goes on: behind its last match, valid or not.
    resume = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        resume[kind] = end
        if valid:
            found.append((KINDS.index(kind), start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= resume["card"] and (m := _CARD.match(text, at)):
                digits = _digits(m[0])
                take("card", at, m.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))
            opens = at == resume["ip"] or at == 0 or text[at - 1] not in "0123456789"
            if at >= resume["ip"] and opens and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p) <= 3 and int(p or "0") <= 255 for p in (n.lstrip("0") for n in m[0].split("."))))
        elif anchor == "@":
            start = at
            while start > resume["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (m := _MAIL_DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if m := _PHONE.match(text, at):
                take("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif anchor == "://":
            if m := _LOGIN.match(text, last + 1):
                take("login", m.start(), m.end(), True)
        elif anchor == "iban":
            if last >= resume["iban"] and (m := _IBAN.match(text, last + 1)):
                start = m.start(1)
                end = _iban_end(text, start)
                take("iban", start, end or m.end(), end is not None and _valid_iban(text[start:end]))
        elif last >= resume["secret"] and (m := _SECRET.match(text, last + 1)):
            take("secret", m.start(1), m.end(1), any(c.isdigit() for c in m[1]))
    return [(KINDS[k], start, end) for k, start, end in sorted(found)]


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column, as array<struct<kind, start, end>>; null counts as empty.

    Kinds, in this order: ``email``, ``ip`` (four parts of at most 255),
    ``card`` (13 to 19 digits that pass the Luhn check), ``phone``
    (international, 9 to 15 digits), ``iban`` (announced by the word, check
    digits right), ``login`` (name and password in a URL) and ``secret``
    (a long value with a digit, assigned to a token, key or password).
    """
    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] for t in batch], dtype=object)

    return spans(filled(text))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``spans``; other columns are ignored, rows that repeat stay."""
    return docs.select(F.col(id_col), personal_data(F.col(text_col)).alias("spans"))
