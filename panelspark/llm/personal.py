"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

A span starts from the score of its kind.  A word close by that goes with the kind, such as "call"
before a number, adds to it, and one that goes with other numbers, such as "invoice", takes from it.
Kinds whose form or checksum is proof enough are reported whatever stands around them.  Forms that other
numbers share need the words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NEARBY = 48  # characters before a span whose words count; half as many after it
NEAR_WORD = re.compile(r"[^\W\d_]+")
OTHER_NUMBERS = frozenset("order invoice ticket version isbn issn doi page figure table serial tracking article".split())
SPAN = "kind string, start int, end int, score double, base boolean"


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses: each @ with the longest local part before it and domain after it."""
    begin = 0
    while (at := text.find("@", begin)) >= 0:
        start = begin + len(text[begin:at].rstrip(LOCAL_PART))
        begin = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            begin = domain.end()
            yield start, begin


def matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """A finder of the matches of ``pattern`` that are ``valid``."""
    find = re.compile(pattern).finditer
    return lambda text: (m.span() for m in find(text) if valid(m[0]))


@dataclass(frozen=True)
class Kind:
    """``base`` kinds are proof enough by themselves; others must reach the least score."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    words: frozenset[str] = field(default_factory=frozenset)
    base: bool = False


MAIL = frozenset("mail email contact write reply courriel correo kontakt".split())
CALL = frozenset("call phone tel telephone mobile cell fax whatsapp contact telefon téléphone teléfono anrufen".split())
PAY = frozenset("card visa mastercard amex credit debit pay payment karte carte tarjeta".split())
BANK = frozenset("iban bank account konto compte cuenta transfer".split())
PERSON = frozenset("ssn social security taxpayer".split())
HOST = frozenset("ip address host client login from".split())
KINDS = (
    Kind("email", emails, 0.9, MAIL, True),
    Kind("ip", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.split("."))), 0.6, HOST, True),
    Kind("card", matches(r"[0-9](?:[ -]?[0-9])++", lambda m: 12 <= len(_digits(m)) <= 19 and luhn(_digits(m))), 0.8, PAY, True),
    Kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15), 0.8, CALL, True),
    Kind("iban", matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", lambda m: mod_97(m.replace(" ", ""))), 0.8, BANK),
    Kind("phone", matches(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])", lambda m: 8 <= len(_digits(m)) <= 12), 0.3, CALL),
    Kind("social", matches(r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])", bool), 0.4, PERSON),
)


def spans(text: str, kinds: tuple[Kind, ...] = KINDS, least: float = 0.5) -> list[dict]:
    """The personal data of one text, by start and then in the order of ``kinds``."""
    found = []
    for order, kind in enumerate(kinds):
        for start, end in kind.find(text):
            if not kind.base and any(s["start"] < end and start < s["end"] for _, s in found):
                continue  # already reported as something surer
            around = {w.lower() for w in NEAR_WORD.findall(text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY // 2])}
            score = kind.score + 0.3 * (not around.isdisjoint(kind.words)) - 0.3 * (not around.isdisjoint(OTHER_NUMBERS))
            if kind.base or score >= least:
                found.append((order, {"kind": kind.name, "start": start, "end": end, "score": round(min(max(score, 0.0), 1.0), 2), "base": kind.base}))
    return [s for _, s in sorted(found, key=lambda f: (f[1]["start"], f[0]))]


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS, least: float = 0.5) -> Column:
    """Array of ``kind``, ``start``, ``end`` (code points, end exclusive), ``score`` and ``base`` of each span.

    Null and empty texts have none.  Spans of different kinds can overlap if they are ``base``.
    """
    @F.pandas_udf(f"array<struct<{', '.join(c.replace(' ', ':') for c in SPAN.split(', '))}>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([spans(text or "", kinds, least) for text in texts], dtype=object)

    return found(text)


def without_personal_data(text: Column, found: Column) -> Column:
    """``text`` with ``[kind]`` in the place of each span of ``found``; of overlapping spans, the first counts."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        longer = F.concat(done["text"], between, F.lit("["), span["kind"], F.lit("]"))
        return F.when(span["start"] < done["end"], done).otherwise(F.struct(longer.alias("text"), span["end"].alias("end")))

    return F.aggregate(found, start, add, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))


def personal_findings(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``; rows without personal data have an empty array."""
    return docs.select("doc_id", personal_data(F.col("text")).alias("spans"))
