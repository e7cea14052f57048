"""Standardised readings as a table by gas and month, so that later jobs need not parse logs again.

Every write makes a new version, ``{root}/version=3/gas=NO/month=2025-01/part-....parquet``,
and readers take the newest complete one. So a reader never sees half a table, and no
partition is left over from before. Superseded versions stay until the owner of the root
removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflux.sources.results import VERSION_DIR, latest_version

COLUMNS = ("file_id", "line_no", "datetime", "gas", "concentration")
_STORED = "file_id bigint, line_no bigint, datetime timestamp_ntz, concentration double, gas string, month string"


def write_readings(readings: DataFrame, root: str) -> DataFrame:
    """Write ``readings`` as the new content of the table under ``root`` and return it as read back, with its month.

    Readings without a time form one partition per gas, with null month. Rows are dealt
    out by gas, month, run and line, so a task writes few partitions and a large partition
    is written by several tasks, however many runs it holds.
    """
    spark, root = readings.sparkSession, root.rstrip("/")
    latest = latest_version(spark, root, "")
    version = 0 if latest is None else latest + 1
    order = ["gas", "month", "file_id", "line_no"]
    dated = readings.select(*COLUMNS, F.date_format("datetime", "yyyy-MM").alias("month"))
    sorted_rows = dated.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.write.partitionBy("gas", "month").parquet(f"{root}/{VERSION_DIR}={version}")
    return read_readings(spark, root, version)


def read_readings(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table under ``root``: file_id, line_no, datetime, gas, concentration and month; by default its newest version.

    Filters on gas and month read only those partitions.
    """
    version = latest_version(spark, root, "") if version is None else version
    if version is None:
        return spark.createDataFrame([], _STORED).select(*COLUMNS, "month")
    return spark.read.schema(_STORED).parquet(f"{root.rstrip('/')}/{VERSION_DIR}={version}").select(*COLUMNS, "month")


def partition_report(published: DataFrame) -> DataFrame:
    """Rows, runs, readings and time range of every gas and month of a published table."""
    return published.groupBy("gas", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_id").alias("runs"),
        F.count("concentration").alias("readings"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )
