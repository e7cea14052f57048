"""Secrets in texts: known forms, and values in a credential's place that are hard to guess.

How hard a value is to guess is the least number of bits that spell it as a row of
common words, dates, repeats, keyboard walks and single characters. Words such as
``changeme`` or ``password123`` cost little, random strings much. The words of the corpus
itself count too, each by how many documents use it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache, partial
from itertools import accumulate
from math import log2

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflux.llm.spans import Span, find_spans, mask_spans, span_digests
from chamberflux.session import Workspace

#: Kinds with a fixed form, then values found by their guess cost.
PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "guess")

#: A credential's value is a secret if guessing it takes this many bits.
LEAST_BITS = 40.0

#: The words of a corpus that count as words in a value: the most common ones, each in at least this many documents.
VOCABULARY = 50_000
LEAST_DOCUMENTS = 3

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[ _-]?key)["']?(?:\s*[:=]\s*|(\s+is\s+))["']?([^\s"'<>,;]{8,})""",
    re.I | re.A,
)
# "The password is incorrect.": a value that only a sentence names, and that is spelled like any of its words.
_SENTENCE_WORD = re.compile(r"[(]?[^\W\d_](?:[^\W\d_A-Z]|-(?=[^\W\d_]))+[.:!?)]*")

# Beginnings of everything that the two patterns for credentials start with.
CUES = ("pass", "pwd", "secret", "token", "credential", "api", "access", "private")

# Common words in passwords and placeholders, the most common first.
COMMON_WORDS = """
password admin login welcome user test guest root master hello secret love monkey dragon letmein sunshine princess
football baseball shadow superman batman trustno michael jordan daniel thomas charlie jessica ashley andrew joshua
summer winter spring autumn monday friday january december change changeme default example sample dummy placeholder
your insert here none null true false token key value access private public system server database oracle mysql
postgres redis local host demo temp temporary company office home house flower freedom whatever cheese computer
internet google facebook starwars pokemon killer soccer hockey ranger buster tigger pepper ginger cookie banana
orange purple yellow silver golden diamond maria anna peter martin robert the and for with not pass word
""".split()
_WORD_BITS = {word: 1 + log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
_LONGEST_WORD = 20

# Rows that fingers or counting follow.
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in WALKS for a, b in zip(row, row[1:], strict=False)}
_NEXT |= {pair[::-1] for pair in _NEXT}
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?[01][0-9][-/.]?[0-3][0-9])?|[0-3][0-9][-/.]?[01][0-9][-/.]?(?:19|20)[0-9]{2}")
_PLAIN = str.maketrans("01345$@", "oleassa")


def _character_bits(character: str) -> float:
    if character.isdigit():
        return log2(10)
    return log2(26) if character.islower() else log2(36) if character.isalpha() else log2(33)


def vocabulary_bits(docs: DataFrame, size: int = VOCABULARY) -> dict[str, float]:
    """What the most common words of ``docs(text)`` cost to guess: the fewer documents hold a word, the more bits.

    All texts are counted. Values in a credential's place don't count, so a password
    in many copies of a text doesn't become a word. The least count for a word is set so
    that at most ``size`` words of 3 to 20 letters reach the driver and go to every task.
    """
    prose = F.regexp_replace(F.lower("text"), "(?:pass|pwd|secret|token|credential|key)[a-z]*[\"']?(?:\\s*[:=]\\s*|\\s+is\\s+)\\S+", " ")
    words = F.array_distinct(F.regexp_extract_all(prose, F.lit(rf"\b[a-z]{{3,{_LONGEST_WORD}}}\b"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    level = F.floor(F.log2("n") * 16).cast("int")
    with Workspace(docs.sparkSession) as work:
        common = work.stage(counts.filter(F.col("n") >= LEAST_DOCUMENTS).withColumn("level", level), "word-counts")
        levels = common.groupBy("level").count().orderBy(F.desc("level")).collect()
        totals = accumulate(row["count"] for row in levels)
        taken = [row.level for row, total in zip(levels, totals, strict=True) if total <= size]
        top = common.filter(F.col("level") >= taken[-1]).collect() if taken else []
    total = sum(row.n for row in top)
    return {row.word: 1 + log2(total / row.n) for row in top}


def guess_bits(value: str, words: Mapping[str, float] = _WORD_BITS) -> float:
    """Least bits over all ways to cut ``value`` into ``words``, dates, repeats, keyboard walks and single characters.

    Grows in proportion to the length: words are short, and each repeat or walk
    is only followed from where it starts.
    """
    size, lower = len(value), value.lower()
    if len(lower) != size:
        lower = value
    plain = lower.translate(_PLAIN)
    best = [0.0] + [float("inf")] * size
    walk_end = 0
    repeat_ends = [0] * 5
    for start in range(size):
        spent = best[start]

        def reach(end: int, bits: float, spent: float = spent) -> None:
            best[end] = min(best[end], spent + bits)

        reach(start + 1, _character_bits(value[start]))
        for end in range(start + 3, min(size, start + _LONGEST_WORD) + 1):
            for spelling, extra in ((lower, 0.0), (plain, 2.0)):
                if bits := words.get(spelling[start:end]):
                    reach(end, bits + extra + (value[start:end] != lower[start:end]))
        if m := _DATE.match(value, start):
            reach(m.end(), log2(200) if len(m[0]) == 4 else log2(200 * 366))
        if start >= walk_end - 1:
            walk_end = start + 1
            while walk_end < size and lower[walk_end - 1 : walk_end + 1] in _NEXT:
                walk_end += 1
            if walk_end - start >= 3:
                reach(walk_end, log2(50) + log2(walk_end - start))
        for unit in range(1, 5):
            if start >= repeat_ends[unit]:
                end = start + unit
                while end < size and value[end] == value[end - unit]:
                    end += 1
                if end - start >= max(3, 2 * unit):
                    repeat_ends[unit] = end
                    reach(end, sum(map(_character_bits, value[start : start + unit])) + log2((end - start) / unit))
    return best[size]


@cache
def _cues() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in CUES:
        automaton.add_word(cue, len(cue))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str, words: Mapping[str, float] = _WORD_BITS) -> list[Span]:
    """All spans of ``KINDS``; a value found by its guess cost is left out where one of a plain kind covers all of it.

    ``words`` gives the bits of each word (see ``guess_bits``). After "is", a value
    spelled like a plain word is taken for one.
    """
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only, so places stay the same
    starts = sorted(last + 1 - length for last, length in _cues().iter(lower))
    end = 0
    for start in starts:
        if start >= end and (m := _ASSIGN.match(text, start)):
            end = m.end()
            if len(m[2]) >= 12:
                found.append(("assign", *m.span()))
    # Both kinds of spans are walked in order of place: ``covered`` is the furthest end of those that began before the value.
    plain = sorted((a, b) for _, a, b in found)
    passed = covered = end = 0
    for start in starts:
        if start >= end and (m := _CREDENTIAL.match(text, start)):
            end = m.end()
            while passed < len(plain) and plain[passed][0] <= m.start(2):
                covered = max(covered, plain[passed][1])
                passed += 1
            named = m[1] and _SENTENCE_WORD.fullmatch(m[2])
            if covered < end and not named and guess_bits(m[2], words) >= LEAST_BITS:
                found.append(("guess", *m.span(2)))
    return found


def _searcher(docs: DataFrame) -> partial[list[Span]]:
    return partial(secret_spans, words=vocabulary_bits(docs) | _WORD_BITS)


def find_secrets(docs: DataFrame) -> DataFrame:
    """All columns of ``docs(text)`` and ``spans`` with the secrets in each text."""
    return find_spans(docs, KINDS, _searcher(docs))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all secrets replaced by their kind."""
    return mask_spans(docs, KINDS, _searcher(docs))


def secret_report(spark, folder: str) -> DataFrame:
    """Secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return span_digests(find_secrets(docs), PLAIN_KINDS)
