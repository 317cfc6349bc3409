"""Click-log queries over a table folder: band histograms, rankings and checks.

Each function takes a session and the folder holding ``click_log.parquet`` and
returns a DataFrame.  The SQL constants state the same results in plain SQL
over a view named ``click_log``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clicks as ops
from quarry.session import fresh_work_dir
from quarry.sources.tables import read_table, stream_table
from quarry.streaming.clicks import running_band_counts
from quarry.streaming.runner import StreamPaths, drain, read_snapshot, start_snapshots

# Minute of day and band of every click, in SQL; shared by the statements below.
_BANDED_CLICKS_SQL = """
banded AS (
  SELECT day_text, time_text, user_id, m AS minute_of_day,
         CASE WHEN m < 360 THEN '0-6' WHEN m <= 720 THEN '6-12'
              WHEN m < 1080 THEN '12-18' ELSE '18-24' END AS time_interval
  FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(time_text), '[0-9]{1,2}:[0-9]{2}')
                    AND TRY_CAST(split_part(trim(time_text), ':', 1) AS INTEGER) <= 23
                    AND TRY_CAST(split_part(trim(time_text), ':', 2) AS INTEGER) <= 59
               THEN TRY_CAST(split_part(trim(time_text), ':', 1) AS INTEGER) * 60
                    + TRY_CAST(split_part(trim(time_text), ':', 2) AS INTEGER) END AS m
    FROM click_log))
"""

# Day of month and month of a valid day_text, in SQL.
_DAYS_SQL = """
days AS (
  SELECT *, CASE WHEN regexp_full_match(trim(day_text), '[0-9]{1,2}-[A-Za-z]{3}')
                  AND mon > 0 AND d >= 1
                  AND d <= [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][mon] THEN d END AS day_of_month,
            CASE WHEN regexp_full_match(trim(day_text), '[0-9]{1,2}-[A-Za-z]{3}')
                  AND mon > 0 AND d >= 1
                  AND d <= [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][mon] THEN mon END AS month
  FROM (SELECT *, TRY_CAST(split_part(trim(day_text), '-', 1) AS INTEGER) AS d,
               list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                             lower(split_part(trim(day_text), '-', 2))) AS mon
        FROM banded))
"""

CLICKS_BY_TIME_BAND_SQL = f"""
WITH {_BANDED_CLICKS_SQL}
SELECT time_interval, count(*) AS "count" FROM banded GROUP BY 1 ORDER BY 1
"""

CLICK_TIME_BANDS_SQL = f"""
WITH {_BANDED_CLICKS_SQL}
SELECT day_text, time_text, user_id, minute_of_day, time_interval FROM banded
"""

CLICK_BANDS_BY_DAY_SQL = f"""
WITH {_BANDED_CLICKS_SQL}, {_DAYS_SQL}
SELECT day_of_month, month, time_interval, count(*) AS "count" FROM days GROUP BY 1, 2, 3
"""

CLICK_BAND_DISTINCT_USERS_SQL = f"""
WITH {_BANDED_CLICKS_SQL}
SELECT time_interval, count(*) AS clicks, count(DISTINCT user_id) AS users FROM banded GROUP BY 1
"""

CLICK_BAND_TOP_USERS_SQL = f"""
WITH {_BANDED_CLICKS_SQL},
per_user AS (SELECT time_interval, user_id, count(*) AS clicks FROM banded
             WHERE user_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY time_interval ORDER BY clicks DESC, user_id) AS rank
           FROM per_user)
SELECT time_interval, CAST(rank AS INTEGER) AS rank, user_id, clicks FROM ranked WHERE rank <= 10
"""

CLICK_LOG_VALIDATION_SQL = f"""
WITH {_BANDED_CLICKS_SQL}, {_DAYS_SQL},
checked AS (
  SELECT day_text, time_text, user_id,
         list_filter([CASE WHEN minute_of_day IS NULL THEN 'bad_time' END,
                      CASE WHEN day_of_month IS NULL THEN 'bad_day' END,
                      CASE WHEN user_id IS NULL THEN 'no_user' END], lambda x: x IS NOT NULL) AS reasons
  FROM days)
SELECT * FROM checked WHERE len(reasons) > 0
"""


CLICK_SESSIONS_BY_BAND_SQL = f"""
WITH {_BANDED_CLICKS_SQL}, {_DAYS_SQL},
m AS (SELECT DISTINCT user_id, day_of_month, month, minute_of_day AS minute FROM days
      WHERE user_id IS NOT NULL AND day_of_month IS NOT NULL AND minute_of_day IS NOT NULL),
s AS (SELECT *, lag(minute) OVER (PARTITION BY user_id, day_of_month, month ORDER BY minute) AS prev FROM m)
SELECT CASE WHEN minute < 360 THEN '0-6' WHEN minute <= 720 THEN '6-12'
            WHEN minute < 1080 THEN '12-18' ELSE '18-24' END AS time_interval,
       count(*) AS sessions, count(DISTINCT user_id) AS users
FROM s WHERE prev IS NULL OR minute - prev > 30 GROUP BY 1
"""


def clicks_by_time_band(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per six-hour band of the day, sorted by band label."""
    return ops.count_by_band(read_table(spark, root, "click_log"))


def click_time_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every click with its parsed minute of day and band."""
    clicks = read_table(spark, root, "click_log")
    return ops.label_bands(clicks).select("day_text", "time_text", "user_id", "minute_of_day", "time_interval")


def click_bands_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per calendar day (day and month, no year) and band."""
    return ops.count_by_day_and_band(read_table(spark, root, "click_log"))


def click_band_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and exact distinct users per band."""
    return ops.distinct_users_by_band(read_table(spark, root, "click_log"))


def click_band_approx_users(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and estimated distinct users per band, with a fixed-size sketch per band."""
    return ops.approx_users_by_band(read_table(spark, root, "click_log"))


def click_band_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Top ten users by clicks in each band."""
    return ops.top_users_by_band(read_table(spark, root, "click_log"), k=10)


def click_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """The click rows that fail a check, with the reasons."""
    _, quarantined = ops.split_clicks(read_table(spark, root, "click_log"))
    return quarantined.select("day_text", "time_text", "user_id", "reasons")


def stream_click_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The click log read as a stream into a running band histogram; the final table."""
    paths = StreamPaths.under(fresh_work_dir(spark, "click-histogram"))
    query = start_snapshots(running_band_counts(stream_table(spark, root, "click_log")), paths)
    drain(query)
    return read_snapshot(spark, paths.output).select("time_interval", F.col("count").cast("long").alias("count"))


def click_sessions_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Sessions (clicks of a user's day split at 30 idle minutes) per band of their first click."""
    return ops.sessions_by_band(read_table(spark, root, "click_log"))
