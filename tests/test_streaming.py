"""Streaming jobs: exactly-once line ingest across restarts, and the streaming chamber table."""

import math
from chamberflux.streaming.ingest import read_lines_table, start_line_ingest


def write_part(spark, rows, folder):
    spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string").coalesce(1).write.mode("append").parquet(folder)


def test_line_ingest_survives_restarts_without_duplicates(spark, tmp_path):
    source, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = [(1, i, f"line {i}") for i in range(10)] + [(1, 3, "line 3")]
    second = [(1, i, f"line {i}") for i in range(5, 15)] + [(2, 0, "other file")]
    write_part(spark, first[:6], source)
    write_part(spark, first[6:], source)
    start_line_ingest(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    after_first = read_lines_table(spark, table).count()
    # Stopped; more files arrive, some repeating lines already ingested; restart on the same checkpoint.
    write_part(spark, second, source)
    start_line_ingest(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_line_ingest(spark, source, table, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in read_lines_table(spark, table).collect())
    expected = sorted(set(first + second))
    assert after_first == 10
    assert got == expected


def test_single_file_and_folder_of_parts_ingest_alike(spark, tmp_path):
    from chamberflux.streaming.ingest import stream_log_ingest

    lines = spark.createDataFrame([(1, i, f"line {i}") for i in range(20)], "file_id bigint, line_no bigint, line string")
    lines.repartition(3).write.parquet(str(tmp_path / "parts" / "log_lines.parquet"))
    lines.coalesce(1).write.parquet(str(tmp_path / "one"))
    (tmp_path / "single").mkdir()
    next((tmp_path / "one").glob("part-*.parquet")).rename(tmp_path / "single" / "log_lines.parquet")
    for folder in ("parts", "single"):
        assert stream_log_ingest(spark, str(tmp_path / folder)).count() == 20
