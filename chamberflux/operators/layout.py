"""Log layout detection and scanning: separator, header line and data fields.

Raw logs arrive as one row per physical line: ``(file_id, line_no, line)``.
Copies of a line (same file and line number) may be ingested more than once;
every rule here counts each (file_id, line_no) once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chamberflux.functions.text import COMMA, TAB, char_count, first_field, nth_char_position, split_fields, trim_ws
from chamberflux.functions.timeformats import with_timestamp_flag
from chamberflux.operators.ordered import DEFAULT_CHUNK_ROWS, chunk_of, running_totals_before

# The separator is the character whose 51st occurrence comes first in the file.
SEPARATOR_THRESHOLD = 51


def distinct_lines(log_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per (file_id, line_no); copies of a line are identical.

    Lines are dealt out by file and chunk, so neighbours stay together: they compress
    well, and later sums per file or visit are nearly complete before any shuffle.
    """
    dealt = log_lines.select("file_id", "line_no", "line", chunk_of("line_no", chunk_rows).alias("chunk"))
    return dealt.repartition("file_id", "chunk").distinct().drop("chunk")


def repeated_line_rows(log_lines: DataFrame) -> DataFrame:
    """(file_id, line_no) keys ingested more than once, with their copy counts."""
    return (
        log_lines.groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def separator_counts(log_lines: DataFrame) -> DataFrame:
    """``file_id, line_no, tabs, commas``: how often each line, counted once, holds either separator."""
    counted = log_lines.select(
        "file_id", "line_no", char_count(F.col("line"), TAB).alias("tabs"), char_count(F.col("line"), COMMA).alias("commas")
    )
    return counted.groupBy("file_id", "line_no").agg(F.min("tabs").alias("tabs"), F.min("commas").alias("commas"))


def line_facts(lines: DataFrame, separators: DataFrame) -> DataFrame:
    """``file_id, line_no, line, separator, is_data`` of the lines of files that have a separator.

    ``lines`` has one row per (file_id, line_no) (see ``distinct_lines``). is_data
    tells whether the text before the first separator (the whole line if there is
    none), trimmed, reads as a timestamp.
    """
    known = separators.filter(F.col("separator").isNotNull()).select("file_id", "separator")
    by_tab, by_comma = (first_field(F.col("line"), separator) for separator in (TAB, COMMA))
    head = trim_ws(F.when(F.col("separator") == TAB, by_tab).otherwise(by_comma))
    heads = lines.join(known, "file_id").select("file_id", "line_no", "line", "separator", head.alias("head"))
    return with_timestamp_flag(heads, "head", "is_data").drop("head")


def detect_separators(counts: DataFrame, log_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Choose tab or comma per file from character counts in file order.

    Counts run over the whole text, preamble and quoted text included. The
    winner is the character whose 51st occurrence comes first; with neither
    reaching 51 the separator is null.

    Running totals are taken over ``counts`` (see ``separator_counts``), which hold no
    text, and only lines of the chunks where a count reaches its threshold are
    ordered. Where both characters reach it in the same line, that line's text
    decides; no other text is looked at again. These lines, one per file at most, are
    broadcast, so the text is not shuffled for them.
    """
    totals = counts.groupBy("file_id").agg(
        F.sum("tabs").cast("long").alias("tabs"), F.sum("commas").cast("long").alias("commas")
    )
    prefixed = running_totals_before(
        counts,
        ["file_id"],
        "line_no",
        ["tabs", "commas"],
        reaching=SEPARATOR_THRESHOLD,
        chunk_rows=chunk_rows,
    )
    def crossing(name: str) -> Column:
        before = F.col(f"before_{name}")
        crosses = (before < SEPARATOR_THRESHOLD) & (before + F.col(name) >= SEPARATOR_THRESHOLD)
        return F.min(F.when(crosses, F.struct("line_no", (SEPARATOR_THRESHOLD - before).cast("int").alias("nth"))))

    hits = prefixed.groupBy("file_id").agg(crossing("tabs").alias("tab"), crossing("commas").alias("comma"))
    found = totals.join(hits, "file_id", "left")
    shared = found.filter("tab.line_no = comma.line_no").select("file_id", F.col("tab.line_no").alias("line_no"), "tab.nth", F.col("comma.nth").alias("comma_nth"))
    tab_first = nth_char_position(F.col("line"), TAB, F.col("nth")) < nth_char_position(F.col("line"), COMMA, F.col("comma_nth"))
    texts = log_lines.join(F.broadcast(shared), ["file_id", "line_no"]).groupBy("file_id").agg(F.first(tab_first).alias("tab_first"))
    separator = (
        F.when(F.col("tab").isNull() & F.col("comma").isNull(), F.lit(None).cast("string"))
        .when(F.col("comma").isNull() | (F.col("tab.line_no") < F.col("comma.line_no")) | F.col("tab_first"), F.lit(TAB))
        .otherwise(F.lit(COMMA))
    )
    return found.join(texts, "file_id", "left").select("file_id", separator.alias("separator"), "tabs", "commas")


def detect_header_rows(facts: DataFrame) -> DataFrame:
    """Header line and first data line of every file that has a separator, from ``line_facts``.

    The first data line is the first line (in line_no order) whose text before
    the first separator, trimmed, is a timestamp in one of the five formats.
    The header is the line just before it, even if empty. Both are null when
    no line qualifies or the first qualifying line opens the file.
    """
    firsts = facts.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no"), F.min(F.when(F.col("is_data"), F.col("line_no"))).alias("first_ts")
    )
    before = (
        facts.select("file_id", "line_no")
        .join(firsts.select("file_id", "first_ts"), "file_id", "inner")
        .filter(F.col("line_no") < F.col("first_ts"))
        .groupBy("file_id")
        .agg(F.max("line_no").alias("header_line_no"))
    )
    found = F.col("first_ts").isNotNull() & (F.col("first_ts") != F.col("first_line_no"))
    return firsts.join(before, "file_id", "left").select(
        "file_id",
        F.when(found, F.col("header_line_no")).alias("header_line_no"),
        F.when(found, F.col("first_ts")).alias("first_data_line_no"),
    )


def file_layouts(separators: DataFrame, headers: DataFrame) -> DataFrame:
    """Per-file (separator, header_line_no) for files that have a header line."""
    return (
        separators.select("file_id", "separator")
        .join(headers.filter(F.col("header_line_no").isNotNull()), "file_id", "inner")
        .select("file_id", "separator", "header_line_no")
    )


def scan_logs(log_lines: DataFrame, layouts: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Data lines of every file with a header line, split into raw fields.

    Data lines follow the header line; lines that are empty after trimming are
    skipped. Fields are kept untrimmed; a field wholly in double quotes loses
    them. Copies of a line give one row; pass ``deduplicate=False`` when the
    lines are already distinct.
    """
    joined = log_lines.join(layouts, "file_id", "inner").filter(F.col("line_no") > F.col("header_line_no"))
    data = joined.filter(trim_ws(F.col("line")) != F.lit("")).select("file_id", "line_no", "line", "separator")
    if deduplicate:
        data = data.distinct()
    return data.select("file_id", "line_no", split_fields(F.col("line"), F.col("separator")).alias("fields"))


def header_names(log_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Column names of each file's header line: (file_id, position, name).

    ``name`` is the raw field (quotes removed, untrimmed); position 0 is the
    time column.
    """
    wanted = layouts.select("file_id", F.col("header_line_no").alias("line_no"), "separator")
    header = log_lines.join(wanted, ["file_id", "line_no"], "inner").select("file_id", "separator", "line").dropDuplicates(
        ["file_id"]
    )
    return header.select(
        "file_id", F.posexplode(split_fields(F.col("line"), F.col("separator"))).alias("position", "name")
    ).withColumn("position", F.col("position").cast("long"))


def header_inventory(names: DataFrame, gas_headers: DataFrame) -> DataFrame:
    """Every distinct trimmed header name after the time column, with its file count and catalogue gas."""
    trimmed = names.filter(F.col("position") > 0).select("file_id", trim_ws(F.col("name")).alias("header"))
    counted = trimmed.filter(F.col("header") != "").groupBy("header").agg(F.count_distinct("file_id").alias("files"))
    return counted.join(F.broadcast(gas_headers), "header", "left").select("header", "files", "gas")
