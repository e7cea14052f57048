"""Reading a folder of raw text logs into the numbered line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chamberflux.session import Workspace


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, line_no, line`` for every line of every text file in ``folder``.

    file_id is the number that a file is named by, with or without an extension,
    and line_no the line's position in it from 0. Line feeds, carriage returns and
    both together end a line. Large files are read in blocks by several tasks: the
    lines of each block are counted, and a line's number is that of the lines in
    earlier blocks plus its place in its own.
    """
    block = [F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("block")]
    read = spark.read.text(folder).select(*block, F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    lines = Workspace(spark).stage(read, "raw-lines")
    blocks = lines.groupBy("name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    return lines.join(blocks, ["name", "block"]).select(
        F.regexp_extract("name", r"^(\d+)", 1).cast("bigint").alias("file_id"),
        (F.col("before") + F.col("place") - F.col("first")).alias("line_no"),
        "line",
    )
