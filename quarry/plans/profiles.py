"""Versioned person dimension: load the export, merge incoming loads, check it.

``profile_history`` is the exported dimension with text dates, and
``profile_updates`` the incoming rows, typed, numbered by load (``batch_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import dimensions as dims
from quarry.session import fresh_work_dir
from quarry.sources.tables import read_table

# The export with dates parsed: exact dd-MM-yyyy naming a real date, else NULL.
_LOADED_SQL = """
cur AS (
  SELECT sno, pid, name, description,
         CASE WHEN regexp_full_match(start_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(start_text, '%d-%m-%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(end_text, '%d-%m-%Y') AS DATE) END AS end_date
  FROM profile_history),
inc AS (SELECT sno, pid, name, description, start_date, end_date FROM profile_updates)
"""

PROFILE_HISTORY_LOAD_SQL = f"WITH {_LOADED_SQL} SELECT * FROM cur"

PROFILE_CLOSE_VERSIONS_SQL = f"""
WITH {_LOADED_SQL}
SELECT c.sno, c.pid, c.name, c.description, c.start_date,
       CASE WHEN i.pid IS NOT NULL THEN i.start_date ELSE c.end_date END AS end_date
FROM cur c LEFT JOIN inc i ON c.pid = i.pid
"""

PROFILE_SCD2_MERGE_SQL = f"""
WITH {_LOADED_SQL},
closed AS (
  SELECT c.sno, c.pid, c.name, c.description, c.start_date,
         CASE WHEN i.pid IS NOT NULL THEN i.start_date ELSE c.end_date END AS end_date
  FROM cur c LEFT JOIN inc i ON c.pid = i.pid)
SELECT * FROM closed UNION SELECT * FROM inc
"""

PROFILE_SCD2_MERGE_OPEN_ONLY_SQL = f"""
WITH {_LOADED_SQL},
closed AS (
  SELECT c.sno, c.pid, c.name, c.description, c.start_date,
         CASE WHEN i.pid IS NOT NULL THEN i.start_date ELSE c.end_date END AS end_date
  FROM cur c LEFT JOIN inc i ON c.pid = i.pid AND c.end_date IS NULL)
SELECT * FROM closed UNION SELECT * FROM inc
"""

PROFILE_CURRENT_VERSIONS_SQL = f"""
WITH merged AS ({PROFILE_SCD2_MERGE_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY start_date DESC NULLS LAST, sno DESC) AS rn
  FROM merged WHERE end_date IS NULL)
SELECT pid, sno, name, description, start_date, end_date FROM ranked WHERE rn = 1
"""

PROFILE_DIMENSION_VALIDATION_SQL = """
WITH v AS (
  SELECT DISTINCT ON (sno) sno, pid, end_text,
         CASE WHEN regexp_full_match(start_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(start_text, '%d-%m-%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(end_text, '%d-%m-%Y') AS DATE) END AS end_date
  FROM profile_history),
o AS (SELECT pid, count(DISTINCT sno) AS n_open FROM v WHERE end_date IS NULL GROUP BY pid),
r AS (
  SELECT v.sno, v.pid,
         list_filter([
           CASE WHEN start_date IS NULL THEN 'bad_start' END,
           CASE WHEN NOT (end_text IS NULL OR lower(trim(end_text)) IN ('', 'null')) AND end_date IS NULL
                THEN 'bad_end' END,
           CASE WHEN end_date < start_date THEN 'end_before_start' END,
           CASE WHEN end_date IS NULL AND coalesce(o.n_open, 0) >= 2 THEN 'several_open' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM v LEFT JOIN o ON v.pid = o.pid)
SELECT * FROM r WHERE len(reasons) > 0
"""


def _current(spark: SparkSession, root: str) -> DataFrame:
    return dims.load_history(read_table(spark, root, "profile_history"))


def _incoming(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_updates").select(*dims.VERSION_COLUMNS)


def profile_history_load(spark: SparkSession, root: str) -> DataFrame:
    """The exported dimension with its text dates turned into dates."""
    return _current(spark, root)


def profile_close_versions(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after incoming rows close matched versions, before appending them."""
    return dims.close_versions(_current(spark, root), _incoming(spark, root))


def profile_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Full history after merging all incoming rows (matched versions closed, new ones appended)."""
    return dims.scd2_merge(_current(spark, root), _incoming(spark, root))


def profile_scd2_merge_open_only(spark: SparkSession, root: str) -> DataFrame:
    """As the merge, but only versions still open are closed."""
    return dims.scd2_merge(_current(spark, root), _incoming(spark, root), only_open=True)


def profile_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The open version of each person after the merge."""
    return dims.current_versions(profile_scd2_merge(spark, root))


def profile_dimension_validation(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the export with unreadable dates, inverted ranges or a second open version."""
    return dims.version_problems(read_table(spark, root, "profile_history"))


def _finished(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def merge_in_loads(
    spark: SparkSession, current: DataFrame, updates: DataFrame, state_dir: str, key: str = "pid"
) -> DataFrame:
    """Apply incoming loads in rising ``batch_no``, each closing only open versions.

    The history after each load is written to ``state_dir``; a run that stops
    resumes after the last finished load, and a finished load is never applied
    twice.  Writing each step also cuts the lineage, so the plan of the last
    load does not carry all earlier ones.  After the first load the history
    has no repeated rows, so later loads merge only the people they touch.
    Only the load numbers come to the driver.
    """
    numbers = sorted(r[0] for r in updates.select("batch_no").distinct().collect())
    for i, number in enumerate(numbers):
        folder = f"{state_dir.rstrip('/')}/after-load-{number:09d}"
        if not _finished(spark, folder):
            load = updates.where(F.col("batch_no") == number).select(*dims.VERSION_COLUMNS)
            merge = dims.scd2_merge if i == 0 else dims.merge_into_distinct
            merge(current, load, key=key, only_open=True).write.mode("overwrite").parquet(folder)
        current = spark.read.parquet(folder)
    return current


def profile_merge_batches(spark: SparkSession, root: str) -> DataFrame:
    """History after applying every incoming load in order."""
    state = fresh_work_dir(spark, "profile-loads")
    return merge_in_loads(spark, _current(spark, root), read_table(spark, root, "profile_updates"), state)


PROFILE_MONTHLY_HEADCOUNT_SQL = f"""
WITH {_LOADED_SQL},
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)) AS DATE) AS month,
         min(start_date) AS earliest
  FROM cur)
SELECT month, description, count(DISTINCT pid) AS people
FROM months JOIN cur ON start_date <= month AND (end_date IS NULL OR end_date > month)
WHERE month >= earliest GROUP BY 1, 2
"""

PROFILE_HISTORY_DIFF_SQL = """
WITH loaded AS (
  SELECT DISTINCT later, sno, pid, name, description,
         CASE WHEN regexp_full_match(start_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(start_text, '%d-%m-%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_text, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(end_text, '%d-%m-%Y') AS DATE) END AS end_date
  FROM (SELECT false AS later, * FROM profile_history UNION ALL SELECT true AS later, * FROM profile_history_later)),
o AS (SELECT * FROM loaded WHERE NOT later), n AS (SELECT * FROM loaded WHERE later),
d AS (
  SELECT coalesce(n.sno, o.sno) AS sno, CASE WHEN n.sno IS NULL THEN o.pid ELSE n.pid END AS pid,
         CASE WHEN o.sno IS NULL THEN 'added' WHEN n.sno IS NULL THEN 'removed'
              WHEN o.end_date IS NULL AND n.end_date IS NOT NULL THEN 'closed' ELSE 'changed' END AS change,
         CASE WHEN o.sno IS NOT NULL AND n.sno IS NOT NULL THEN list_filter([
           CASE WHEN o.pid IS DISTINCT FROM n.pid THEN 'pid' END,
           CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
           CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
           CASE WHEN o.start_date IS DISTINCT FROM n.start_date THEN 'start_date' END,
           CASE WHEN o.end_date IS DISTINCT FROM n.end_date THEN 'end_date' END], lambda x: x IS NOT NULL) END AS changed_columns
  FROM o FULL JOIN n ON o.sno = n.sno)
SELECT * FROM d WHERE changed_columns IS NULL OR len(changed_columns) > 0
"""


def profile_monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """People per description on the first day of every month."""
    return dims.monthly_headcount(dims.load_history(read_table(spark, root, "profile_history")))


def profile_history_diff(spark: SparkSession, root: str) -> DataFrame:
    """Versions added, removed, closed or changed between two exports of the dimension."""
    old, new = (dims.load_history(read_table(spark, root, name)) for name in ("profile_history", "profile_history_later"))
    return dims.history_diff(old, new)


PROFILE_TIMELINE_REPAIR_SQL = f"""
WITH {_LOADED_SQL},
v AS (SELECT DISTINCT * FROM cur WHERE start_date IS NOT NULL),
days AS (SELECT pid, start_date AS day FROM v UNION SELECT pid, end_date FROM v WHERE end_date IS NOT NULL),
held AS (
  SELECT d.pid, d.day, arg_max({{'name': v.name, 'description': v.description}}, (v.start_date, v.sno)) FILTER (WHERE v.sno IS NOT NULL) AS held
  FROM days d LEFT JOIN v ON v.pid = d.pid AND v.start_date <= d.day AND (v.end_date IS NULL OR v.end_date > d.day)
  GROUP BY 1, 2),
marked AS (
  SELECT *, held IS DISTINCT FROM lag(held) OVER w OR row_number() OVER w = 1 AS begins FROM held WINDOW w AS (PARTITION BY pid ORDER BY day)),
runs AS (SELECT pid, held, day, lead(day) OVER (PARTITION BY pid ORDER BY day) AS until FROM marked WHERE begins)
SELECT pid, held.name AS name, held.description AS description, day AS start_date, until AS end_date
FROM runs WHERE held IS NOT NULL
"""


def profile_timeline_repair(spark: SparkSession, root: str) -> DataFrame:
    """Each person's history without overlaps, second open versions or needless splits."""
    return dims.repaired_timeline(_current(spark, root))
