"""Separator, header and scan rules on small hand-made logs."""

from helpers import make_archive, params_row


def rows_of(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_separator_needs_51_occurrences(spark):
    fifty = ["x" + "," * 50]
    fifty_one = ["x" + "," * 25, "y" + "," * 26]
    tabby = ["note" + "," * 60 + "\t" * 10, "Timestamp" + "\t" * 41]
    archive = make_archive(spark, {1: fifty, 2: fifty_one, 3: tabby, 4: ["x" * 50]}, [])
    got = rows_of(archive.separators, "file_id", "separator", "tabs", "commas")
    assert got == {(1, None, 0, 50), (2, ",", 0, 51), (3, ",", 51, 60), (4, None, 0, 0)}


def test_tab_wins_when_its_51st_comes_first(spark):
    text = ["a" + "\t" * 51 + "," * 51]
    archive = make_archive(spark, {1: text}, [])
    assert rows_of(archive.separators, "file_id", "separator") == {(1, "\t")}


def test_header_rows_and_scan(spark):
    log = [
        "Instrument log,abc",
        "",
        "Date Time,NO Conc,Flow",
        "01/02/2025 10:00,  1.0 ,x",
        "   ",
        '01/02/2025 10:01,"2.0",y',
        "01/02/2025 10:02,3.0",
    ] + ["01/02/2025 10:03," + ",".join(str(i) for i in range(60))]
    starts_with_data = ["01/02/2025 10:00," + "," * 60]
    archive = make_archive(spark, {1: log, 2: starts_with_data}, [params_row(1, 1, 1, 60, 0, 1.0, 1.0, "single", 1)])
    assert rows_of(archive.header_rows, "file_id", "header_line_no", "first_data_line_no") == {(1, 2, 3), (2, None, None)}
    scanned = {r.line_no: r.fields for r in archive.scanned.collect()}
    assert sorted(scanned) == [3, 5, 6, 7]
    assert scanned[5] == ["01/02/2025 10:01", "2.0", "y"]
    assert scanned[6] == ["01/02/2025 10:02", "3.0"]
    status = rows_of(archive.layouts, "file_id", "status")
    assert status == {(1, "accepted"), (2, "header")}
