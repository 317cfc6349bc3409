import datetime as dt

from pyspark.sql import functions as F
from quarry.functions.scores import class_label, top_class
from quarry.sources.files import read_csv_typed, text_scan, write_csv
from quarry.sources.sql import sql_over_tables


def test_top_class_and_label(spark):
    df = spark.createDataFrame([([0.1, 0.7, 0.7, 0.2],), ([3.0],)], "scores array<double>")
    got = [tuple(r.t) + (r.name,) for r in df.select(top_class("scores").alias("t")).select(
        "t", class_label(F.col("t.index"), ["a", "b", "c", "d"]).alias("name")).collect()]
    assert got == [(1, 0.7, "b"), (0, 3.0, "a")]


def test_sql_over_named_frames(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    right = spark.createDataFrame([(1, 10)], "k int, w int")
    got = sql_over_tables(spark, "SELECT l.v, r.w FROM l LEFT JOIN r USING (k) ORDER BY l.v", l=left, r=right).collect()
    assert [tuple(r) for r in got] == [("x", 10), ("y", None)]


def test_csv_round_trip_keeps_dates_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2024, 2, 29), None), (2, None, "b")], "id int, d date, s string")
    write_csv(df, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*.csv")))
    assert "2024-02-29" in text and "1,2024-02-29,\n" in text
    back = read_csv_typed(spark, str(tmp_path / "out"), "id int, d date, s string").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, dt.date(2024, 2, 29), None), (2, None, "b")]


def test_text_scan_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x\r\ny\rz")
    got = sorted(r.line for r in text_scan(spark, str(tmp_path)).collect())
    assert got == ["x", "y", "z"]
