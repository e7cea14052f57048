"""Streaming ingest of raw log lines into a deduplicated lines table.

Lines may arrive in any order, in batches of any size, and the same line may
be delivered more than once. The job keeps one row per (file_id, line_no).

Exactly-once comes from Structured Streaming itself: the ranges of lines that have
arrived (see ``streaming.arrivals``) and the source offsets live in the checkpoint folder, and the file sink
records each committed batch in its own log, so a restarted job resumes at
the last committed batch and never writes a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chamberflux.session import fresh_folder
from chamberflux.streaming.arrivals import first_arrivals

LINE_SCHEMA = "file_id bigint, line_no bigint, line string"


def start_line_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from the Parquet files that the path pattern ``source`` names into ``table``.

    ``source`` may be a folder of part files or a pattern for single files. With
    ``available_now`` the query processes what is there and stops; otherwise
    it keeps running until stopped.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        first_arrivals(reader.parquet(source))
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_lines_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed contents of the lines table."""
    return spark.read.schema(LINE_SCHEMA).parquet(table)


def stream_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the archive's ``log_lines`` until caught up; return the table."""
    work = fresh_folder(spark, "line-ingest")
    # As a pattern the path stands for the table whether it is one file or a folder of part files.
    query = start_line_ingest(spark, f"{folder}/log_lines.parque[t]", f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return read_lines_table(spark, f"{work}/table")
