"""Alert outcomes and thresholds, repaired timelines, feed silences and label errors."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.cli import main
from quarry.operators.dimensions import repaired_timeline
from quarry.operators.ordering import exceeded_threshold


def test_threshold_of_large_and_small_groups(spark):
    rows = spark.range(300_000).select(F.lit("large").alias("key"), (F.xxhash64("id") % 90_000).cast("double").alias("value"))
    rows = rows.union(spark.createDataFrame([("small", float(i % 7)) for i in range(60)] + [("none", None)], rows.schema))
    found = {r.key: (r.n, r.threshold) for r in exceeded_threshold(rows, ["key"], "value", 100).collect()}
    values = sorted(r.value for r in rows.where("key = 'large'").collect())
    assert found == {"large": (300_000, values[300_000 - 3_000 - 1]), "small": (60, 6.0), "none": (0, None)}


def _held_by_day(versions, day):
    valid = [v for v in versions if v[4] and v[4] <= day and (v[5] is None or v[5] > day)]
    return max(valid, key=lambda v: (v[4], v[0]))[2:4] if valid else None


def test_timeline_against_every_single_day(spark):
    pick, first = random.Random(5), dt.date(2020, 1, 1)
    day = [first + dt.timedelta(n) for n in range(80)].__getitem__
    versions = []
    for sno in range(600):
        start = None if pick.random() < 0.03 else day(pick.randrange(60))
        end = None if pick.random() < 0.1 else day(pick.randrange(70))
        versions.append((sno, sno % 50 if sno % 3 else 0, pick.choice("AB"), pick.choice(["x", "y", None]), start, end))
    schema = "sno long, pid long, name string, description string, start_date date, end_date date"
    told = repaired_timeline(spark.createDataFrame(versions + versions[:40], schema)).collect()
    for pid in range(50):
        own = [v for v in versions if v[1] == pid]
        rows = sorted((r.start_date, r.end_date or dt.date.max, r.name, r.description) for r in told if r.pid == pid)
        assert all(a[1] < b[0] or (a[1] == b[0] and a[2:] != b[2:]) for a, b in zip(rows, rows[1:]))
        for n in range(75):
            assert [r[2:] for r in rows if r[0] <= day(n) < r[1]] == [h for h in [_held_by_day(own, day(n))] if h]
    assert repaired_timeline(spark.createDataFrame([], schema)).count() == 0


def test_timeline_job_writes_csv(spark, tmp_path):
    # A dimension export made up for the test: two open versions, the later one with a needless split.
    (tmp_path / "dim.csv").write_text(
        "Sno,PID,Name,Description,Start,End\n1,10,Ann,degree,01-02-2020,null \n2,10,Ann,masters,05-06-2021,07-08-2022\n"
        "3,10,Ann,masters,07-08-2022,null\n"
    )
    main(["repair-timeline", "--input", str(tmp_path / "dim.csv"), "--output", str(tmp_path / "out")])
    rows = spark.read.option("header", True).csv(str(tmp_path / "out")).orderBy("start_date").collect()
    assert [tuple(r) for r in rows] == [
        ("10", "Ann", "degree", "2020-02-01", "2021-06-05"), ("10", "Ann", "masters", "2021-06-05", None),
    ]
