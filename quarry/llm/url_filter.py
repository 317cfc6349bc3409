"""URL rules applied through Bloom filter cascades.

A rule list is encoded against every key that the corpus can ask for.  The first
filter holds the listed keys, the second the keys that the first one wrongly
admits, the third the listed keys that the second one wrongly admits, and so on
until no key is mistaken.  Every key of the corpus then gets an exact answer from
a few small bit arrays, without joining the pages with the list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored

#: (host, path, verdict): a rule fits its host and all subdomains, if the path starts with the rule's.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
BITS_PER_KEY = 12
HASHES = 6
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """All rules that could fit a URL, as host and path written together, longest first.

    These are the ends of the host with as many labels as some rule's host has, each
    with the starts of the path whose lengths occur in the rule list.  So a host of
    very many labels makes no more keys than others.
    """
    hosts = F.array(*[F.substring_index(host, ".", -n) for n in label_counts])
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    ranked = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key")))
    return F.transform(F.array_sort(F.array_distinct(ranked)), lambda x: x["key"])


def _positions(key: Column, bits: int, level: int) -> list[Column]:
    one, two = (F.pmod(F.xxhash64(key, F.lit(2 * level + n)), F.lit(bits)) for n in (0, 1))
    return [F.pmod(one + two * F.lit(i), F.lit(bits)) for i in range(HASHES)]


def _bit_array(keys: DataFrame, bits: int, level: int) -> DataFrame:
    """One row holding the filter of ``keys`` as an array of 64-bit words."""
    spark = keys.sparkSession
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, level))).alias("at"))
    words = at.select(F.expr("at div 64").alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("value"))
    empty = spark.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("value"))
    filled = words.union(empty).groupBy("word").agg(F.bit_or("value").alias("value"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "value"))), lambda x: x["value"]).alias("words"))


class Cascade:
    """Exact membership of keys from a known universe in a list.

    ``listed`` and ``universe`` have one column ``key``.  Keys outside both may be
    answered wrongly.  An empty list contains nothing.  ``attach`` brings the
    filters to the rows as columns named after ``name``; ``contains`` reads them.
    """

    def __init__(self, name: str, listed: DataFrame, universe: DataFrame):
        self.name = name
        self.levels: list[tuple[DataFrame, int]] = []
        inside = listed.where("key is not null").distinct()
        outside = universe.where("key is not null").distinct().join(inside, "key", "left_anti")
        n = inside.count()
        while n:
            bits = 64 * math.ceil(n * BITS_PER_KEY / 64)
            self.levels.append((stored(_bit_array(inside, bits, len(self.levels)), "url-filter"), bits))
            hits = self.attach(outside).where(self._hit(F.col("key"), len(self.levels) - 1)).select("key")
            mistaken = stored(hits, "url-filter-keys")
            inside, outside, n = mistaken, inside, mistaken.count()

    def _column(self, level: int) -> str:
        return f"_{self.name}_{level}"

    def attach(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({self._column(i): table.scalar() for i, (table, _) in enumerate(self.levels)})

    def detach(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*map(self._column, range(len(self.levels))))

    def _hit(self, key: Column, level: int) -> Column:
        words, bits = F.col(self._column(level)), self.levels[level][1]
        tests = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1 for p in _positions(key, bits, level)]
        return reduce(lambda a, b: a & b, tests)

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first filter that misses it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._hit(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def rules_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages`` by the longest rule that fits ``url``.

    ``rules`` has ``host, path, verdict`` (``block`` or ``allow``).  Where no rule
    fits, ``rule`` is null and the URL is in neither list, so ``default`` holds.
    Columns of ``pages`` with these names are replaced.
    """
    labels = F.size(F.split("host", r"\."))
    counts, lengths = rules.agg(F.sort_array(F.collect_set(labels)), F.sort_array(F.collect_set(F.length("path")))).first()
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    pages = pages.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), counts, lengths))
    universe = stored(pages.select(F.explode("_keys").alias("key")).distinct(), "url-keys")
    keyed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    blocked, allowed = (Cascade(v, keyed.where(F.col("verdict") == v).select("key"), universe) for v in ("block", "allow"))
    rule = F.get(F.filter("_keys", lambda key: blocked.contains(key) | allowed.contains(key)), F.lit(0))
    verdict = F.when(F.col("rule").isNull(), default).when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    judged = allowed.attach(blocked.attach(pages)).withColumn("rule", rule).withColumn("verdict", verdict)
    return allowed.detach(blocked.detach(judged)).drop("_keys")
