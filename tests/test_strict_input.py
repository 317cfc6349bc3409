"""Malformed text is rejected, and jobs neither lose nor shift what they read."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from quarry.cli import main
from quarry.functions import calendar, clock
from quarry.sources.files import stored_line_counts
from quarry.sources.topics import as_messages, publish


def test_nothing_may_follow_a_time_or_a_day(spark):
    row = spark.range(1).select(
        clock.minute_of_day(F.lit("12:30\n")).alias("time"),
        calendar.day_month(F.lit("4-Aug\n"))[0].alias("day"),
        calendar.parse_dmy(F.lit("01-02-2020\n")).alias("date"),
        clock.minute_of_day(F.lit("12:30")).alias("good"),
    ).first()
    assert tuple(row) == (None, None, None, 750)


def test_every_stored_file_is_counted(spark, tmp_path):
    # File contents made up for the test.
    files = {"_a.txt": b"1\r\n2\r3", ".b": b"x\n", "sub/c.txt": b"", "sub/d.txt": b"\r\n" * 3}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    text, segments = (dict(stored_line_counts(spark, str(tmp_path), rule).collect()) for rule in ("text", "segments"))
    assert text == {"/_a.txt": 3, "/.b": 1, "/sub/c.txt": 0, "/sub/d.txt": 3}
    assert segments == {"/_a.txt": 2, "/.b": 2, "/sub/c.txt": 1, "/sub/d.txt": 4}


def test_output_may_not_hold_the_input(spark, tmp_path):
    (tmp_path / "all" / "in").mkdir(parents=True)
    with pytest.raises(SystemExit):
        main(["line-counts", "--input", str(tmp_path / "all" / "in"), "--output", str(tmp_path / "all")])


def test_csv_keeps_spaces(spark, tmp_path):
    from quarry.sources.files import write_csv

    write_csv(spark.createDataFrame([(" Ann ",)], "name string").coalesce(1), str(tmp_path / "out"))
    with open(glob.glob(str(tmp_path / "out" / "part-*.csv"))[0], newline="") as handle:
        assert list(csv.reader(handle)) == [["name"], [" Ann "]]


def test_offsets_rise_from_one_publish_to_the_next(spark, tmp_path):
    for text in ("a", "b"):
        publish(as_messages(spark.createDataFrame([(text,)], "value string"), "value", "t"), location=str(tmp_path / "topic"))
    rows = spark.read.parquet(str(tmp_path / "topic")).orderBy("offset").collect()
    assert [bytes(r["value"]) for r in rows] == [b"a", b"b"] and rows[0]["offset"] < rows[1]["offset"]
