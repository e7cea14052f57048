"""Tables derived from the log lines are shared by jobs over the same files, and by no others."""

import os
from dataclasses import fields

from chamberflux.plans.archive import open_archive
from helpers import make_archive, params_row
from test_worked_example import log_text


def write_tables(archive, folder):
    for field in fields(archive.tables):
        getattr(archive.tables, field.name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{field.name}.parquet")


def chamber_rows(archive):
    return sorted(map(repr, archive.visits.drop("first_datetime").collect()))


def test_second_job_reads_the_layers_of_the_first_until_the_logs_change(spark, tmp_path):
    parameters = [params_row(n, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1) for n in (1, 2)]
    write_tables(make_archive(spark, {1: log_text()}, parameters), tmp_path)
    first = open_archive(spark, str(tmp_path))
    expected = chamber_rows(first)
    written = {os.path.dirname(f) for f in first.scanned.inputFiles()}
    first.close()

    second = open_archive(spark, str(tmp_path))
    assert chamber_rows(second) == expected
    assert {os.path.dirname(f) for f in second.scanned.inputFiles()} == written
    staged = [os.path.basename(folder).split("-")[0] for folder in second.work.folders]
    assert not {"line_facts", "scanned", "separators", "separator_counts"} & set(staged)

    more = make_archive(spark, {2: log_text()}, parameters).tables.log_lines
    more.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log_lines.parquet")
    third = open_archive(spark, str(tmp_path))
    assert {r.file_id for r in third.visits.collect()} == {1, 2}
    assert not {os.path.dirname(f) for f in third.scanned.inputFiles()} & written


def test_a_job_whose_input_changes_meanwhile_keeps_its_layers_to_itself(spark, tmp_path):
    parameters = [params_row(1, 2, 2, 4, 1, 1.0, 1.0, "multiplexed", 1)]
    archive = make_archive(spark, {1: log_text()}, parameters)
    write_tables(archive, tmp_path)
    job = open_archive(spark, str(tmp_path))
    archive.tables.log_lines.coalesce(1).write.mode("append").parquet(f"{tmp_path}/log_lines.parquet")
    job.separators.collect()
    assert job.layers.find("separators") is None
    assert any("separators-" in folder for folder in job.work.folders)
