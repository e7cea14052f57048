"""Reading the archive tables and small fixed-size catalogues."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_TABLES = ("log_lines", "log_files", "run_params", "analysers", "gas_headers", "gas_masses")


@dataclass(frozen=True)
class LogArchive:
    """The input tables of one archive.

    log_lines(file_id, line_no, line), log_files(file_id, analyser_id, path,
    received_at), run_params(file_id, ...), analysers(analyser_id, family,
    serial, site), gas_headers(header, gas), gas_masses(gas, molar_mass).
    """

    log_lines: DataFrame
    log_files: DataFrame
    run_params: DataFrame
    analysers: DataFrame
    gas_headers: DataFrame
    gas_masses: DataFrame


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_archive(spark: SparkSession, folder: str) -> LogArchive:
    """All archive tables from a folder of Parquet files."""
    return LogArchive(**{name: read_table(spark, folder, name) for name in ARCHIVE_TABLES})


def gas_mass_pairs(gas_masses: DataFrame) -> list[tuple[str, float]]:
    """(gas, molar_mass) pairs of the mass catalogue, ordered by gas name."""
    rows = gas_masses.select("gas", "molar_mass").collect()
    return sorted((r["gas"], float(r["molar_mass"])) for r in rows)
