"""Reading text logs, also where a file is split between tasks."""

from chamberflux.sources.logs import read_log_folder


def test_lines_are_numbered_in_file_order(spark, tmp_path):
    long = [f' line "{i}", é ' if i % 7 else "" for i in range(500)]
    (tmp_path / "12.log").write_bytes(("\n".join(long) + "\n").encode())
    (tmp_path / "3").write_bytes(b"a\r\nb\rc\n\nlast")
    (tmp_path / "4.txt").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
        found = sorted(map(tuple, read_log_folder(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [*((3, i, x) for i, x in enumerate(["a", "b", "c", "", "last"])), *((12, i, x) for i, x in enumerate(long))]
