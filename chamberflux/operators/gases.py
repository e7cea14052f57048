"""Gas columns: selection by header catalogue, units, names and readings.

The header catalogue ``gas_headers(header, gas)`` is a fixed-size lookup
table, so it is broadcast. Per-file column lists are small (a handful of rows
per file) and are joined to the data lines on ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chamberflux.functions.readings import detect_unit, molar_concentration, parse_reading
from chamberflux.functions.text import trim_ws


def select_gas_columns(names: DataFrame, gas_headers: DataFrame) -> DataFrame:
    """Positions (after the time column) whose trimmed name is a catalogue header.

    Matching is exact and case-sensitive. Columns: file_id, position, header, gas.
    """
    trimmed = names.filter(F.col("position") > 0).select("file_id", "position", trim_ws(F.col("name")).alias("header"))
    return trimmed.join(F.broadcast(gas_headers.select("header", "gas")), "header", "inner").select(
        "file_id", "position", "header", "gas"
    )


def detect_units(selected: DataFrame) -> DataFrame:
    """Unit of each selected column: (file_id, position, header, unit)."""
    return selected.select("file_id", "position", "header", detect_unit(F.col("header")).alias("unit"))


def unit_failures(units: DataFrame) -> DataFrame:
    """Files with a selected column whose unit is unknown."""
    return units.filter(F.col("unit").isNull()).select("file_id").distinct()


def canonical_gas_names(selected: DataFrame, units: DataFrame) -> DataFrame:
    """Selected columns of files whose units are all known, named ``gas_unit``.

    ``clash`` flags a column whose gas another column of the same file also
    maps to. The window spans one file's few columns.
    """
    known = selected.join(unit_failures(units), "file_id", "left_anti").join(
        units.select("file_id", "position", "unit"), ["file_id", "position"], "inner"
    )
    per_gas = Window.partitionBy("file_id", "gas")
    return known.select(
        "file_id",
        "position",
        "gas",
        "unit",
        F.concat_ws("_", F.col("gas"), F.col("unit")).alias("name"),
        (F.count(F.lit(1)).over(per_gas) > 1).alias("clash"),
    )


def clash_failures(canonical: DataFrame) -> DataFrame:
    """Files where two selected columns map to one gas."""
    return canonical.filter("clash").select("file_id").distinct()


def gas_column_lists(canonical: DataFrame) -> DataFrame:
    """One row per file: its gas columns as array<struct<position, gas, unit>> in header order."""
    return canonical.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "gas", "unit"))).alias("columns")
    )


def line_cells(lines: DataFrame) -> DataFrame:
    """One row per line and gas column: ``lines`` with gas, unit and raw in place of the arrays fields and columns."""
    kept = [name for name in lines.columns if name not in ("fields", "columns")]
    cells = lines.select(*kept, "fields", F.inline("columns"))
    return cells.select(*kept, "gas", "unit", F.get(F.col("fields"), F.col("position").cast("int")).alias("raw"))


def line_readings(lines: DataFrame) -> DataFrame:
    """One row per line and gas column: ``lines`` with gas and concentration (mol/L) in place of the arrays fields and columns."""
    valued = line_cells(lines).withColumn("value", parse_reading(F.col("raw")))
    return valued.withColumn("concentration", molar_concentration(F.col("value"), F.col("unit"))).drop("raw", "value", "unit")


def with_readings(lines: DataFrame) -> DataFrame:
    """``lines`` with readings, an array of gas and concentration (mol/L), in place of the arrays fields and columns.

    A line stays one narrow row, which suits joins with visits; ``gas_rows`` makes
    the same rows of it as ``line_readings``.
    """

    def reading(column: Column) -> Column:
        value = parse_reading(F.get(F.col("fields"), column["position"].cast("int")))
        return F.struct(column["gas"].alias("gas"), molar_concentration(value, column["unit"]).alias("concentration"))

    kept = [name for name in lines.columns if name not in ("fields", "columns")]
    return lines.select(*kept, F.transform("columns", reading).alias("readings"))


def gas_rows(lines: DataFrame, values: str = "readings") -> DataFrame:
    """One row per line and gas: ``lines`` with the fields of the array ``values`` in its place.

    ``inline`` would have Spark look for lines without values first, which parses every cell
    again for that; so such lines get a row without a gas, which is dropped.
    """
    return lines.select(*(name for name in lines.columns if name != values), F.inline_outer(values)).filter("gas is not null")


def to_molar_concentration(cleaned: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Readings in ppm or ppb to mol/L: (file_id, line_no, gas, concentration).

    ``cleaned`` must carry a ``unit`` column, or ``units`` must give
    (file_id, gas, unit).
    """
    if "unit" not in cleaned.columns:
        cleaned = cleaned.join(units, ["file_id", "gas"], "left")
    return cleaned.select(
        "file_id", "line_no", "gas", molar_concentration(F.col("value"), F.col("unit")).alias("concentration")
    )


def numeric_parse_failures(cleaned: DataFrame) -> DataFrame:
    """Per file and gas: cells, empty, unparsed, NaN and infinite counts."""
    cell = trim_ws(F.col("raw"))
    empty = F.col("raw").isNull() | (cell == "")
    value = F.col("value")
    return cleaned.groupBy("file_id", "gas").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(empty, 1)).alias("empty"),
        F.count(F.when(~empty & value.isNull(), 1)).alias("unparsed"),
        F.count(F.when(F.isnan(value), 1)).alias("nan"),
        F.count(F.when(F.abs(value) == F.lit(float("inf")), 1)).alias("infinite"),
    )


def reading_summary(standardized: DataFrame) -> DataFrame:
    """Per file and gas: rows, null readings, time range and concentration range."""
    c = F.col("concentration")
    finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return standardized.groupBy("file_id", "gas").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(c.isNull(), 1)).alias("nulls"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.min(finite).alias("min_concentration"),
        F.max(finite).alias("max_concentration"),
        F.avg(finite).alias("mean_concentration"),
    )
