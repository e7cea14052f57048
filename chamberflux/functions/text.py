"""Column expressions for raw log text: trimming, counting and splitting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
COMMA = ","

# Separators the logs may use, as (character, Java regex that matches it once).
SEPARATOR_PATTERNS = {TAB: "\\t", COMMA: ","}


# White space stripped from cells and lines: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def char_count(col: Column, char: str) -> Column:
    """Number of occurrences of one character in a string column."""
    return (F.length(col) - F.length(F.replace(col, F.lit(char), F.lit("")))).cast("long")


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line at every separator (tab or comma, chosen per row).

    Trailing empty fields are kept. A field wholly enclosed in double quotes
    loses them; anything else is kept as written, untrimmed.
    """
    parts = (
        F.when(separator == F.lit(TAB), F.split(line, SEPARATOR_PATTERNS[TAB], -1))
        .when(separator == F.lit(COMMA), F.split(line, SEPARATOR_PATTERNS[COMMA], -1))
    )
    return F.transform(
        parts,
        lambda x: F.when(
            (F.length(x) >= 2) & x.startswith('"') & x.endswith('"'),
            x.substr(F.lit(2), F.length(x) - 2),
        ).otherwise(x),
    )


def first_field(line: Column, char: str) -> Column:
    """Text before the first occurrence of ``char`` (the whole line if absent)."""
    return F.substring_index(line, char, 1)


def nth_char_position(line: Column, char: str, n: Column) -> Column:
    """1-based character position of the n-th occurrence of ``char`` in ``line``.

    Summing the lengths of the first n pieces of a split (plus one per
    separator) gives the position without a Python loop.
    """
    pieces = F.slice(F.split(line, SEPARATOR_PATTERNS[char], -1), F.lit(1), n)
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda acc, x: acc + F.length(x) + 1)
