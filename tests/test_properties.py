"""Expressions checked against plain-Python statements of the same rules on random inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.calendar import parse_dmy
from quarry.functions.clock import minute_of_day
from quarry.functions.lines import lf_segment_count, split_lines, text_line_count

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _lines(content: bytes) -> list[str]:
    parts = re.split(rb"\r\n|\r|\n", content)
    if parts and parts[-1] == b"":
        parts = parts[:-1]
    return [p.decode("utf-8", "replace") for p in parts]


@SETTINGS
@given(st.lists(st.binary(max_size=40).map(lambda b: b.replace(b"Z", b"\r").replace(b"Y", b"\n")), min_size=20, max_size=60))
def test_line_rules(spark, contents):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "i int, c binary")
    rows = df.select("i", text_line_count("c").alias("n"), lf_segment_count("c").alias("s"), split_lines("c").alias("l")).collect()
    for r in rows:
        c = contents[r.i]
        assert r.n == len(_lines(c))
        assert r.s == c.count(b"\n") + 1
        assert r.l == _lines(c)


def _minute(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", text.strip(" "))
    if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59:
        return None
    return int(m.group(1)) * 60 + int(m.group(2))


clock_text = st.one_of(
    st.none(),
    st.builds(lambda h, m, pad: f"{' ' * pad}{h}:{m:02d}{' ' * pad}", st.integers(0, 30), st.integers(0, 70), st.integers(0, 2)),
    st.text(alphabet="0123456789: .١", max_size=7),
)


@SETTINGS
@given(st.lists(clock_text, min_size=20, max_size=60))
def test_clock_parsing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("i", minute_of_day("t").alias("m")).collect():
        assert r.m == _minute(texts[r.i]), texts[r.i]


def _dmy(text):
    if text is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return None
    try:
        return dt.date(int(text[6:]), int(text[3:5]), int(text[:2]))
    except ValueError:
        return None


dmy_text = st.one_of(
    st.none(),
    st.builds(lambda d, m, y: f"{d:02d}-{m:02d}-{y:04d}", st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100)),
    st.text(alphabet="0123456789- ", max_size=11),
)


@SETTINGS
@given(st.lists(dmy_text, min_size=20, max_size=60))
def test_strict_dates(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("i", parse_dmy("t").alias("d")).collect():
        assert r.d == _dmy(texts[r.i]), texts[r.i]


bar = st.tuples(
    st.one_of(st.none(), st.just(float("nan")), st.floats(0, 200).map(lambda x: round(x, 2))),
    st.one_of(st.none(), st.integers(0, 3_000_000_000)),
)
