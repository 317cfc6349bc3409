import datetime as dt
import os

import pytest

from quarry.operators import dimensions as dims
from quarry.plans import profiles as q
from tests.compare import assert_same

CASES = [
    (q.profile_history_load, q.PROFILE_HISTORY_LOAD_SQL),
    (q.profile_close_versions, q.PROFILE_CLOSE_VERSIONS_SQL),
    (q.profile_scd2_merge, q.PROFILE_SCD2_MERGE_SQL),
    (q.profile_scd2_merge_open_only, q.PROFILE_SCD2_MERGE_OPEN_ONLY_SQL),
    (q.profile_current_versions, q.PROFILE_CURRENT_VERSIONS_SQL),
    (q.profile_dimension_validation, q.PROFILE_DIMENSION_VALIDATION_SQL),
    (q.profile_monthly_headcount, q.PROFILE_MONTHLY_HEADCOUNT_SQL),
    (q.profile_history_diff, q.PROFILE_HISTORY_DIFF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    assert_same(query(spark, root), sql, root)


D = dt.date
SCHEMA = "sno long, pid long, name string, description string, start_date date, end_date date"


def test_merge_cases(spark):
    current = spark.createDataFrame(
        [
            (1, 10, "A", "degree", D(2020, 1, 1), D(2021, 1, 1)),  # closed earlier
            (2, 10, "A", "diploma", D(2021, 1, 1), None),  # open
            (3, 20, "B", "degree", D(2019, 5, 5), None),  # no incoming row
            (3, 20, "B", "degree", D(2019, 5, 5), None),  # identical copy
            (4, 30, "C", "x", D(2018, 1, 1), None),  # two incoming rows
        ],
        SCHEMA,
    )
    incoming = spark.createDataFrame(
        [
            (11, 10, "A", "masters", D(2022, 2, 2), None),
            (12, 30, "C", "y", D(2023, 1, 1), None),
            (13, 30, "C", "z", D(2023, 6, 1), None),
            (14, 40, "D", "new", D(2024, 1, 1), None),
        ],
        SCHEMA,
    )
    merged = sorted(tuple(r) for r in dims.scd2_merge(current, incoming).collect())
    assert (1, 10, "A", "degree", D(2020, 1, 1), D(2022, 2, 2)) in merged  # closed end overwritten
    assert (2, 10, "A", "diploma", D(2021, 1, 1), D(2022, 2, 2)) in merged
    assert [r for r in merged if r[0] == 3] == [(3, 20, "B", "degree", D(2019, 5, 5), None)]
    assert sorted(r[5] for r in merged if r[0] == 4) == [D(2023, 1, 1), D(2023, 6, 1)]
    assert (14, 40, "D", "new", D(2024, 1, 1), None) in merged
    assert len(merged) == 1 + 1 + 1 + 2 + 4
    open_only = sorted(tuple(r) for r in dims.scd2_merge(current, incoming, only_open=True).collect())
    assert (1, 10, "A", "degree", D(2020, 1, 1), D(2021, 1, 1)) in open_only
    current_rows = {r.pid: r.sno for r in dims.current_versions(dims.scd2_merge(current, incoming)).collect()}
    assert current_rows == {10: 11, 20: 3, 30: 13, 40: 14}


def _brute_force_loads(history, updates):
    cur = list(history)
    for b in sorted({u[-1] for u in updates}):
        rows = [u[:-1] for u in updates if u[-1] == b]
        out = []
        for c in cur:
            matches = [r for r in rows if r[1] == c[1]] if c[5] is None else []
            out.extend([c[:5] + (r[4],) for r in matches] or [c])
        cur = list(dict.fromkeys(out + rows))
    return sorted(cur, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_batches_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    history = [tuple(r) for r in q.profile_history_load(spark, root).collect()]
    from quarry.sources.tables import read_table

    updates = [tuple(r) for r in read_table(spark, root, "profile_updates").collect()]
    want = _brute_force_loads(history, updates)
    got = sorted((tuple(r) for r in q.profile_merge_batches(spark, root).collect()), key=repr)
    assert got == want


def test_merge_loads_resumes_without_reapplying(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    from quarry.sources.tables import read_table

    current = q.profile_history_load(spark, root)
    updates = read_table(spark, root, "profile_updates")
    state = str(tmp_path / "state")
    first = sorted(map(tuple, q.merge_in_loads(spark, current, updates, state).collect()), key=repr)
    again = sorted(map(tuple, q.merge_in_loads(spark, current, updates, state).collect()), key=repr)
    assert first == again


@pytest.mark.parametrize("only_open", [True, False])
def test_merge_into_distinct_equals_full_merge(spark, data_dir, only_open):
    from quarry.sources.tables import read_table

    root = os.path.join(data_dir, "odd")
    history = q.profile_history_load(spark, root).distinct()
    load = read_table(spark, root, "profile_updates").where("batch_no = 2")
    want = sorted((tuple(r) for r in dims.scd2_merge(history, load, only_open=only_open).collect()), key=repr)
    got = sorted((tuple(r) for r in dims.merge_into_distinct(history, load, only_open=only_open).collect()), key=repr)
    assert got == want


def test_headcount_counts_overlapping_versions_once(spark):
    rows = [
        (1, 1, "A", "degree", D(2020, 1, 1), D(2020, 4, 1)),
        (2, 1, "A", "degree", D(2020, 2, 15), D(2020, 3, 1)),  # inside the first
        (3, 1, "A", "degree", D(2020, 4, 1), D(2020, 4, 20)),  # goes on from the first
        (4, 2, "B", "degree", D(2020, 2, 2), None),
        (5, 3, "C", "degree", D(2020, 2, 2), D(2020, 2, 28)),  # holds on no first day
        (6, 4, "D", "Degree", D(2020, 5, 7), D(2020, 5, 1)),  # ends before it starts
        (7, 5, "E", "degree", None, None),
    ]
    found = dims.monthly_headcount(spark.createDataFrame(rows + rows[:1], SCHEMA))
    assert sorted(map(tuple, found.collect())) == [(D(2020, m, 1), "degree", n) for m, n in ((1, 1), (2, 1), (3, 2), (4, 2), (5, 1))]
    assert dims.monthly_headcount(spark.createDataFrame([], SCHEMA)).count() == 0


def test_swapping_exports_swaps_added_and_removed(spark, sf001):
    from quarry.sources.tables import read_table

    old, new = (dims.load_history(read_table(spark, sf001, name)) for name in ("profile_history", "profile_history_later"))
    there, back = (dims.history_diff(*sides) for sides in ((old, new), (new, old)))
    assert there.where("change = 'added'").count() == back.where("change = 'removed'").count() > 0
    assert dims.history_diff(old, old).count() == 0
