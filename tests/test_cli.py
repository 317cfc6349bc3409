import csv
import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest

from quarry.cli import main
from quarry.sources.topics import read_topic


def _csv_rows(folder):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, newline="") as handle:
            rows.extend(csv.DictReader(handle))
    return rows


def test_click_histogram_job(spark, tmp_path):
    # Click lines made up for the test, with the header names of a spreadsheet export.
    (tmp_path / "clicks.csv").write_text("Date,Time,UserID\n4-Aug,9:45,1\n4-Aug,12:00,2\n5-Aug,0:05,3\n5-Aug,bad,4\n")
    main(["click-histogram", "--input", str(tmp_path / "clicks.csv"), "--output", str(tmp_path / "out"), "--time-column", "Time"])
    got = sorted((r["time_interval"], int(r["count"])) for r in _csv_rows(tmp_path / "out"))
    assert got == [("0-6", 1), ("18-24", 1), ("6-12", 2)]


def test_job_refuses_to_overwrite_its_input(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(SystemExit):
        main(["line-counts", "--input", str(tmp_path / "in"), "--output", str(tmp_path / "in" / "out")])


def test_scd2_merge_job_writes_iso_dates_and_empty_nulls(spark, tmp_path):
    # A dimension export made up for the test, open versions marked as spreadsheets write them.
    (tmp_path / "dim.csv").write_text(
        "Sno,PID,Name,Description,Start,End\n1,10,Ann,degree,01-02-2020,null \n2,20,Bob,diploma,05-06-2021,null \n"
    )
    spark.createDataFrame(
        [(3, 10, "Ann", "masters", dt.date(2023, 1, 1), None)],
        "sno bigint, pid bigint, name string, description string, start_date date, end_date date",
    ).write.parquet(str(tmp_path / "incoming"))
    main(["scd2-merge", "--current", str(tmp_path / "dim.csv"), "--incoming", str(tmp_path / "incoming"),
          "--output", str(tmp_path / "out")])
    rows = sorted((r["sno"], r["start_date"], r["end_date"]) for r in _csv_rows(tmp_path / "out"))
    assert rows == [("1", "2020-02-01", "2023-01-01"), ("2", "2021-06-05", ""), ("3", "2023-01-01", "")]


def test_record_batches_job_publishes_messages(spark, tmp_path):
    # User rows made up for the test.
    lines = ["id,name,age,city"] + [f"{i},User_{i},{20 + i},Town" for i in range(25)]
    (tmp_path / "users.csv").write_text("\n".join(lines) + "\n")
    main(["record-batches", "--input", str(tmp_path / "users.csv"), "--topic-location", str(tmp_path / "topic")])
    messages = read_topic(spark, "user-batches", location=str(tmp_path / "topic")).collect()
    sizes = sorted(len(json.loads(bytes(m.value))) for m in messages)
    assert sizes == [5, 10, 10] and all(m.key is None for m in messages)


def test_quarantine_job_splits_all_rows(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "odd", "click_log.parquet")
    main(["quarantine", "clicks", "--input", source, "--output", str(tmp_path / "out")])
    clean = sum(pq.read_table(f).num_rows for f in glob.glob(str(tmp_path / "out" / "status=clean" / "*.parquet")))
    rejected = sum(pq.read_table(f).num_rows for f in glob.glob(str(tmp_path / "out" / "status=quarantine" / "*.parquet")))
    assert clean + rejected == pq.read_table(source).num_rows and rejected > 0


def test_classify_photos_job_uses_the_given_network(spark, tmp_path):
    from tests.onnx_graph import channel_mean_model

    # Image files made up for the test.
    (tmp_path / "photos" / "x").mkdir(parents=True)
    (tmp_path / "photos" / "x" / "g.ppm").write_bytes(b"P6 2 2 255\n" + bytes((5, 240, 5)) * 4)
    (tmp_path / "photos" / "x" / "none.ppm").write_bytes(b"")
    (tmp_path / "net.onnx").write_bytes(channel_mean_model())
    (tmp_path / "labels.txt").write_text("red\ngreen\nblue\n")
    main(["classify-photos", "--input", str(tmp_path / "photos"), "--output", str(tmp_path / "out"),
          "--onnx-model", str(tmp_path / "net.onnx"), "--labels", str(tmp_path / "labels.txt")])
    found = {r.path: r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found["/data/photos/x/g.ppm"].desc == "green" and found["/data/photos/x/none.ppm"].error


def test_photo_catalog_job(spark, tmp_path):
    # Image files made up for the test.
    (tmp_path / "photos" / "crocus").mkdir(parents=True)
    (tmp_path / "photos" / "crocus" / "a.ppm").write_bytes(b"P6 2 1 255\n" + bytes(6))
    (tmp_path / "photos" / "crocus" / "_notes_1.txt").write_bytes(b"notes")
    main(["photo-catalog", "--input", str(tmp_path / "photos"), "--output", str(tmp_path / "out")])
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert [(r.path, r.label, r.width, r.height, len(r.content)) for r in rows] == [
        ("/data/photos/crocus/a.ppm", "crocus", 2, 1, 17)
    ]
