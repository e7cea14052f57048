"""Jobs over large archives move narrow rows, and each of them once."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chamberflux.operators.layout import distinct_lines
from chamberflux.operators.reshape import pivot_results, tidy_series
from chamberflux.plans import reports as rp
from helpers import make_archive, params_row
from test_worked_example import log_text


@pytest.fixture
def archive(spark):
    return make_archive(spark, {1: log_text()}, [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)])


@contextmanager
def setting(spark, name, value):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def plan_of(df):
    return df._jdf.queryExecution().toString()


def recorded_plans(archive):
    """The plans of the tables that the archive writes from now on, by name."""
    written, stage = {}, archive.work.stage

    def recorded(df, name):
        written[name] = plan_of(df)
        return stage(df, name)

    archive.work.stage = recorded
    return written


def test_neighbouring_lines_stay_together(spark):
    lines = spark.range(400).select((F.col("id") % 4).alias("file_id"), F.expr("id div 4").alias("line_no"), F.col("id").cast("string").alias("line"))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        placed = distinct_lines(lines.union(lines).repartition(3), 50).withColumn("task", F.spark_partition_id())
        chunks = placed.groupBy("file_id", F.expr("line_no div 50")).agg(F.count("*").alias("lines"), F.count_distinct("task").alias("tasks"))
        assert [(r.lines, r.tasks) for r in chunks.collect()] == [(50, 1)] * 8


def test_whole_lines_and_rows_per_gas_give_the_same_wide_results(archive):
    by_line, by_gas = (pivot_results(stats, archive.gases).collect() for stats in (archive.corrected_lines, archive.statistics))
    assert by_line and sorted(map(str, by_line)) == sorted(map(str, by_gas))


def test_repeated_timestamps_are_settled_before_statistics_are_joined(archive):
    plan = archive.results._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Window")  # a plan is listed from its last step


def test_intermediate_tables_are_packed(archive):
    files = archive.work.stage(archive.tables.log_lines, "lines").inputFiles()
    assert files and all(path.endswith(".zstd.parquet") for path in files)


def test_settling_times_are_swept_without_lists_of_readings(archive):
    written = recorded_plans(archive)
    assert rp.discard_sensitivity(archive).count() > 0
    assert "collect_list" not in written["swept"]


def test_cells_are_parsed_before_versions_of_a_run_are_compared(spark):
    versions = [params_row(1, 2, 2, 4, discard, 1.0, 1.0, "multiplexed", 1, datetime(2025, discard, 1)) for discard in (1, 2)]
    archive = make_archive(spark, {1: log_text()}, versions)
    written = recorded_plans(archive)
    assert rp.correction_impact(archive).count() > 0
    assert "Generate inline(readings" in written["version_visits"]


def test_cells_are_not_parsed_to_find_lines_without_readings(archive):
    plan = archive.flux_rows._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" in plan and "size(transform(" not in plan


def test_row_counts_multiply_no_rows(archive):
    assert "Expand" not in plan_of(rp.run_row_counts(archive))


def test_series_are_stacked_where_the_results_are(spark, archive):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "SortMergeJoin" not in plan_of(tidy_series(archive.written_results, archive.gases))
