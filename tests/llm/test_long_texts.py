"""Scans of very long texts.  All strings that look like credentials are made up for the tests."""

import random
import re
import string
import time

from pyspark.sql import functions as F

from quarry.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_base_spans_equal_plain_patterns(spark):
    pick = random.Random(4)
    parts = ["token", "Secret", " = ", ":", '"', "'", "AKIA", "A" * 17, "0f" * 13, "api_key", "apikey=", "é", "😀", "x1Y.2", "\n", " ", "=", "g", "password: hunter22"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(docs).collect():
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind != "entropy"] == base_spans(row.text or "")


def test_scan_time_grows_with_length(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices(string.ascii_letters + string.digits, k=300_000)), "token=abcdef1, " * 50_000, "word-" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    started = time.monotonic()
    found = dict(secret_scan.find_secrets(docs).select("doc_id", F.size("secrets")).collect())
    assert found == {0: 1, 1: 50_000, 2: 0}
    assert time.monotonic() - started < 150
