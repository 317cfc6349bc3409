"""Slowly changing dimension (type 2) history: load, close, merge and checks.

A version is (sno, pid, name, description, start_date, end_date): ``sno`` is
the surrogate key of the version, ``pid`` the business key of the person and a
NULL ``end_date`` marks the open version.

The merge is the minimal type-2 rule: each current version is paired with
every incoming row of its person, each pair giving a copy closed at the
incoming start, and the incoming rows are appended; attributes are never
compared.  The pairing is an equi-join on the business key, so Spark chooses
broadcast (when the incoming load is small, checked at run time by adaptive
execution) or a sort-merge join, and splits a person holding very many
versions across tasks with its skew-join handling.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import parse_dmy

VERSION_COLUMNS = ["sno", "pid", "name", "description", "start_date", "end_date"]


def load_history(raw: DataFrame, start_col: str = "start_text", end_col: str = "end_text") -> DataFrame:
    """Text dates (``dd-MM-yyyy``) to dates; anything else, open markers included, to NULL."""
    return raw.select(
        "sno",
        "pid",
        "name",
        "description",
        parse_dmy(start_col).alias("start_date"),
        parse_dmy(end_col).alias("end_date"),
    )


def close_versions(current: DataFrame, incoming: DataFrame, key: str = "pid", only_open: bool = False) -> DataFrame:
    """Current versions with ends set by incoming rows of the same key.

    Every (current, incoming) pair of one key gives a copy of the current row
    ending at the incoming start; a current row with no incoming row stays as
    it is.  With ``only_open`` closed rows are left alone.  Nothing is merged,
    so repeated inputs give repeated outputs.
    """
    starts = incoming.select(F.col(key).alias("_key"), F.col("start_date").alias("_new_start"))
    if only_open:
        open_rows = current.where(F.col("end_date").isNull())
        closed_rows = current.where(F.col("end_date").isNotNull())
    else:
        open_rows, closed_rows = current, None
    paired = open_rows.join(starts, open_rows[key] == starts["_key"], "left").select(
        *[c for c in VERSION_COLUMNS if c != "end_date"],
        F.when(F.col("_key").isNotNull(), F.col("_new_start")).otherwise(F.col("end_date")).alias("end_date"),
    )
    paired = paired.select(*VERSION_COLUMNS)
    return paired if closed_rows is None else paired.unionByName(closed_rows.select(*VERSION_COLUMNS))


def scd2_merge(current: DataFrame, incoming: DataFrame, key: str = "pid", only_open: bool = False) -> DataFrame:
    """Closed current versions plus the incoming ones, rows equal in all columns kept once."""
    closed = close_versions(current, incoming.select(*VERSION_COLUMNS), key=key, only_open=only_open)
    return closed.unionByName(incoming.select(*VERSION_COLUMNS)).distinct()


def merge_into_distinct(history: DataFrame, incoming: DataFrame, key: str = "pid", only_open: bool = True) -> DataFrame:
    """:func:`scd2_merge` for a ``history`` that has no repeated rows, touching only the incoming keys.

    Rows of keys the load does not mention pass through unchanged (an
    anti-join against the load's keys, which adaptive execution broadcasts
    when the load is small); only the touched keys are merged and
    de-duplicated, so a small load does not re-shuffle the whole history.
    """
    loaded = incoming.select(*VERSION_COLUMNS)
    keys = loaded.select(key).distinct()
    untouched = history.join(keys, key, "left_anti")
    touched = history.join(keys, key, "left_semi")
    return untouched.select(*VERSION_COLUMNS).unionByName(scd2_merge(touched, loaded, key=key, only_open=only_open))


def current_versions(history: DataFrame, key: str = "pid") -> DataFrame:
    """The open version of each key: latest start (NULL lowest), ties to the larger sno.

    A hash aggregate with ``max_by``, so each task keeps one candidate per key
    and a key with many versions is reduced map-side before the shuffle.
    """
    open_rows = history.where(F.col("end_date").isNull())
    best = open_rows.groupBy(key).agg(
        F.max_by(F.struct(*VERSION_COLUMNS), F.struct("start_date", "sno")).alias("v")
    )
    return best.select(key, *[F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS if c != key])


def is_open_marker(text) -> F.Column:
    """NULL, or blank / ``null`` in any case once trimmed: the export's mark of an open version."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | F.lower(F.trim(t)).isin("", "null")


def version_problems(raw: DataFrame, start_col: str = "start_text", end_col: str = "end_text") -> DataFrame:
    """(sno, pid, reasons) for each distinct version of an export that fails a check.

    Reasons, in order: ``bad_start``, ``bad_end`` (an end that is neither a
    date nor an open marker), ``end_before_start``, ``several_open`` (the
    version is open, having no end date once loaded, and so are others of the person).
    """
    versions = raw.dropDuplicates(["sno"]).select(
        "sno",
        "pid",
        parse_dmy(start_col).alias("start_date"),
        parse_dmy(end_col).alias("end_date"),
        is_open_marker(end_col).alias("_open_marker"),
    )
    # Open as loaded: any version whose end does not parse is open to the merge.
    versions = versions.withColumn("_open", F.col("end_date").isNull())
    open_counts = (
        # Versions are distinct by sno here, so counting rows counts versions.
        versions.where("_open").groupBy(F.col("pid").alias("_pid")).agg(F.count(F.lit(1)).alias("_n_open"))
    )
    checked = versions.join(open_counts, versions["pid"] == open_counts["_pid"], "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("start_date").isNull(), F.lit("bad_start")),
            F.when(~F.col("_open_marker") & F.col("end_date").isNull(), F.lit("bad_end")),
            F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
            F.when(F.col("_open") & (F.coalesce(F.col("_n_open"), F.lit(0)) >= 2), F.lit("several_open")),
        ),
        lambda x: x.isNotNull(),
    )
    return checked.select("sno", "pid", reasons.alias("reasons")).where(F.size("reasons") > 0)


def _month_number(day: Column) -> Column:
    """The first month that begins on or after ``day``, counted from January 1970."""
    return 12 * (F.year(day) - 1970) + F.month(day) - 1 + (F.dayofmonth(day) > 1).cast("int")


def monthly_headcount(history: DataFrame) -> DataFrame:
    """``month, description, people``: who holds each description on the first day of every month.

    A version holds from its start up to, not including, its end.  The months reach from
    the earliest to the latest start.  Overlapping versions of one person and description
    are merged, so that adding a person at the start of each merged span and taking them
    away at its end counts everyone once.
    """
    started = history.where("start_date is not null")
    first, last = started.agg(F.min(_month_number(F.col("start_date"))), F.max(_month_number(F.date_add("start_date", 1)) - 1)).first()
    if first is None:
        first, last = 0, -1
    spans = started.select(
        "pid", "description", _month_number(F.col("start_date")).alias("begin"),
        F.least(F.coalesce(_month_number(F.col("end_date")), F.lit(last + 1)), F.lit(last + 1)).alias("end"),
    )
    # A person and description keep at most a row per month, however many versions they have.
    spans = spans.where("begin < end").groupBy("pid", "description", "begin").agg(F.max("end").alias("end"))
    before = Window.partitionBy("pid", "description").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.col("begin"))
    spans = spans.select("description", F.greatest("begin", covered).alias("begin"), "end").where("begin < end")
    changes = spans.select("description", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("people")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("people")),
    ))).groupBy("description", "at").agg(F.sum("people").alias("people"))
    by_description = Window.partitionBy("description").orderBy("at")
    held = changes.select(
        "description", "at", F.sum("people").over(by_description).alias("people"),
        (F.lead("at").over(by_description) - 1).alias("until"),
    ).where("people > 0")
    months = held.select("description", "people", F.explode(F.sequence("at", "until")).alias("month"))
    return months.select(F.add_months(F.lit("1970-01-01").cast("date"), F.col("month")).alias("month"), "description", "people")


def history_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """``sno, pid, change, changed_columns`` of every version that differs between two loaded exports.

    ``added`` and ``removed`` versions are in one export only; ``closed`` ones have lost
    their open end; any other difference is ``changed``.  Repeated rows count once.
    """
    old, new = (side.dropDuplicates(["sno"]).select(F.struct(*VERSION_COLUMNS).alias(name)) for side, name in ((old, "old"), (new, "new")))
    both = old.join(new, F.col("old.sno") == F.col("new.sno"), "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in VERSION_COLUMNS[1:]]
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    both = both.withColumn("changed_columns", F.when(in_both, F.array_compact(F.array(*differs))))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.end_date").isNull() & F.col("new.end_date").isNotNull(), "closed")
        .otherwise("changed")
    )
    return both.where(~in_both | (F.size("changed_columns") > 0)).select(
        F.coalesce("new.sno", "old.sno").alias("sno"),
        F.when(F.col("new").isNotNull(), F.col("new.pid")).otherwise(F.col("old.pid")).alias("pid"),
        change.alias("change"), "changed_columns",
    )


#: A day after all dates, as a number: the end of open versions.
_FOREVER = 1 << 31


class _Timeline:
    """What one person holds from day to day, told from versions that come in order of start and ``sno``.

    Of the versions begun so far only those that can still be held later are kept: a
    version that ends before a newer one never shows again, so ends fall from the
    first kept version to the last.
    """

    def __init__(self) -> None:
        self.pid = None
        self.kept: list[tuple[int, tuple]] = []
        self.day = 0
        self.run: list | None = None

    def _until(self, day: int):
        """Runs that end before ``day``."""
        while self.kept and self.day < day:
            end, held = self.kept[-1]
            end = min(end, day)
            if self.run and self.run[0] == held and self.run[2] == self.day:
                self.run[2] = end
            else:
                yield from self._told()
                self.run = [held, self.day, end]
            self.day = end
            while self.kept and self.kept[-1][0] <= self.day:
                self.kept.pop()
        self.day = day

    def _told(self):
        if self.run:
            held, start, end = self.run
            yield self.pid, *held, start, None if end == _FOREVER else end
        self.run = None

    def close(self):
        yield from self._until(_FOREVER)
        yield from self._told()
        self.kept = []

    def add(self, pid, held: tuple, start: int, end: int | None):
        if pid != self.pid:
            yield from self.close()
            self.pid, self.day = pid, start
        yield from self._until(start)
        end = _FOREVER if end is None else end
        if end > start:
            while self.kept and self.kept[-1][0] <= end:
                self.kept.pop()
            self.kept.append((end, held))


def _timelines(batches):
    texts, days = dict.fromkeys(("name", "description"), pa.string()), dict.fromkeys(("start_date", "end_date"), pa.int32())
    schema = pa.schema({"pid": pa.int64(), **texts, **days})

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    timeline = _Timeline()
    for versions in batches:
        rows = []
        for pid, name, description, start, end in zip(*(column.to_pylist() for column in versions.columns)):
            rows.extend(timeline.add(pid, (name, description), start, end))
        if rows:
            yield batch(rows)
    rows = list(timeline.close())
    if rows:
        yield batch(rows)


def repaired_timeline(history: DataFrame) -> DataFrame:
    """Each person's history told again so that every day has one version at most.

    Of the versions valid on a day the one that started last holds, on ties the one with
    the larger ``sno``.  Days in a row with the same name and description become one row
    ``pid, name, description, start_date, end_date``, the end being the day after the last
    one, or NULL.  Versions without a start, or that end before they begin, are left out.

    One shuffle and sort; a task walks its people in order and remembers only the versions
    that may be held again, so a person may have any number of versions.
    """
    days = history.where("start_date is not null").select(
        "pid", "sno", "name", "description", F.unix_date("start_date").alias("start"), F.unix_date("end_date").alias("end")
    )
    ordered = days.repartition("pid").sortWithinPartitions("pid", "start", "sno").drop("sno")
    told = ordered.mapInArrow(_timelines, "pid bigint, name string, description string, start_date int, end_date int")
    return told.withColumns({c: F.date_from_unix_date(c) for c in ("start_date", "end_date")})
