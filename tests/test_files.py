import os

import pytest

from quarry.functions.lines import lf_segment_count, split_lines, text_line_count
from quarry.sources.files import list_files
from quarry.sources.tables import read_table


# File contents made up for the test: line-end mixtures and a deliberately invalid UTF-8 byte.
EDGE = [
    (b"", 0, 1, []),
    (b"a\nb", 2, 2, ["a", "b"]),
    (b"a\nb\n", 2, 3, ["a", "b"]),
    (b"\n\n", 2, 3, ["", ""]),
    (b"a\rb\r\nc", 3, 2, ["a", "b", "c"]),
    (b"caf\xe9\r", 1, 1, ["caf�"]),
    (b"x\r\r\ny", 3, 2, ["x", "", "y"]),
]


def test_line_rules(spark):
    df = spark.createDataFrame([(i, c) for i, (c, *_rest) in enumerate(EDGE)], "i int, content binary")
    got = {
        r.i: (r.n, r.seg, r.lines)
        for r in df.select(
            "i",
            text_line_count("content").alias("n"),
            lf_segment_count("content").alias("seg"),
            split_lines("content").alias("lines"),
        ).collect()
    }
    for i, (_c, n, seg, lines) in enumerate(EDGE):
        assert got[i] == (n, seg, lines), (i, got[i])


def _python_lines(content: bytes) -> list[str]:
    lines, cur, i = [], bytearray(), 0
    while i < len(content):
        b = content[i]
        if b == 0x0A or b == 0x0D:
            lines.append(bytes(cur).decode("utf-8", "replace"))
            cur = bytearray()
            if b == 0x0D and i + 1 < len(content) and content[i + 1] == 0x0A:
                i += 1
        else:
            cur.append(b)
        i += 1
    if cur:
        lines.append(bytes(cur).decode("utf-8", "replace"))
    return lines


def test_list_files_includes_empty_and_hides_underscore(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "one.log").write_bytes(b"x\n")
    (tmp_path / "a" / "b" / "empty.log").write_bytes(b"")
    (tmp_path / "a" / "_hidden.log").write_bytes(b"y")
    (tmp_path / "a" / "b" / "upper.LOG").write_bytes(b"z")
    (tmp_path / "top.log").write_bytes(b"abc")
    got = sorted(tuple(r) for r in list_files(spark, str(tmp_path), "*.log").select("path", "length").collect())
    assert got == [("/a/b/empty.log", 0), ("/a/b/one.log", 2), ("/top.log", 3)]


def test_file_listing_keeps_every_object(spark, tmp_path):
    from quarry.sources.files import file_listing, qualified

    (tmp_path / "p" / "x").mkdir(parents=True)
    (tmp_path / "p" / "x" / "a.jpg").write_bytes(b"1")
    (tmp_path / "p" / "_notes_1.txt").write_bytes(b"")
    got = sorted(r.path for r in file_listing(spark, str(tmp_path / "p")).collect())
    base = qualified(spark, str(tmp_path / "p"))
    assert got == [base + "/_notes_1.txt", base + "/x/a.jpg"]


def test_listing_spreads_one_deep_tree(spark, tmp_path):
    for i in range(12):
        folder = tmp_path / "top" / f"a{i % 3}" / f"b{i}"
        folder.mkdir(parents=True)
        (folder / f"f{i}.txt").write_bytes(b"x" * i)
    (tmp_path / "top" / "_hidden").mkdir()
    (tmp_path / "top" / "_hidden" / "f.txt").write_bytes(b"")
    listed = list_files(spark, str(tmp_path))
    assert {(r.path, r.length) for r in listed.collect()} == {(f"/top/a{i % 3}/b{i}/f{i}.txt", i) for i in range(12)}
    assert max(len(part) for part in listed.rdd.glom().collect()) < 12 / 2
    assert list_files(spark, str(tmp_path), include_hidden=True).count() == 13
    (tmp_path / "empty").mkdir()
    assert list_files(spark, str(tmp_path / "empty")).count() == 0
