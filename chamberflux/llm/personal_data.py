"""Personal data found from anchors.

One Aho-Corasick pass over a text finds at-signs, digits, plus signs, URL schemes
and words that announce an identifier. From each anchor a small parser of its
kind expands to the borders of the address or number and validates it, so most
of a text is only looked at once.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from chamberflux.llm.spans import Span, find_spans, mask_spans, span_digests

#: Kinds with a fixed form, then those found by a cue.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "iban", "account", "login")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# No part holds a slash, so a scan from one "://" ends before the next, however long user and password are.
_LOGIN = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@[A-Za-z0-9])")
_IBAN = re.compile(r"[\s:#.]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|num|number|nummer|id))?[\s:#.]{1,4}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.I | re.A)

_CUES = {"iban": ("iban",), "account": ("account", "acct", "customer", "konto", "compte", "cuenta"), "login": ("://",)}


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "email")
    automaton.add_word("+", "phone")
    for kind, cues in _CUES.items():
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, kind)
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _iban_fits(code: str) -> bool:
    plain = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def personal_spans(text: str) -> list[Span]:
    """All spans of ``KINDS``. Spans of one kind never overlap; an invalid match is passed over as a whole."""
    found: list[Span] = []
    ends = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        ends[kind] = end
        if valid:
            found.append((kind, start, end))

    run_end = 0
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last < run_end:
                continue
            run_end = _DIGITS.match(text, last).end()
            if last >= ends["ip"] and (m := _IP.match(text, last)):
                parts = (part.lstrip("0") for part in m[0].split("."))
                take("ip", *m.span(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts))
            if last >= ends["card"] and (m := _CARD.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", *m.span(), 12 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "email":
            start = last
            while start > ends["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                take("email", start, m.end(), True)
        elif anchor == "phone":
            if last >= ends["phone"] and (m := _PHONE.match(text, last)):
                take("phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif last >= ends[anchor]:
            pattern = {"iban": _IBAN, "account": _ACCOUNT, "login": _LOGIN}[anchor]
            if m := pattern.match(text, last + 1):
                take(anchor, *m.span(m.lastindex or 0), anchor != "iban" or _iban_fits(m[1]))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs(text)`` and ``spans`` with the personal data in each text."""
    return find_spans(docs, KINDS, personal_spans)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data replaced by its kind."""
    return mask_spans(docs, KINDS, personal_spans)


def personal_data_report(spark, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return span_digests(find_personal_data(docs), PLAIN_KINDS)
