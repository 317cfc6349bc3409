"""Click-log operators: six-hour band histograms, per-user rankings and row checks.

All operators take the raw click rows (``day_text``, ``time_text``, ``user_id``)
or their labelled form and return DataFrames; they work unchanged on streams
where Spark supports the operation (the band histogram does).

Scale notes: the band has only four values, so every aggregate here is a
map-side partial aggregate followed by a tiny shuffle.  A bot user that holds a
large share of clicks is pre-aggregated per partition before any shuffle, and
the per-band ranking keeps only the top rows of each partition before the
exchange (Spark's window group limit), so no task ever holds a whole band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import day_month
from quarry.functions.clock import minute_of_day, time_band


def label_bands(clicks: DataFrame, time_col: str = "time_text") -> DataFrame:
    """Add ``minute_of_day`` (NULL when the time is invalid) and ``time_interval``."""
    minute = minute_of_day(time_col)
    return clicks.withColumn("minute_of_day", minute).withColumn("time_interval", time_band(F.col("minute_of_day")))


def count_by_band(clicks: DataFrame, time_col: str = "time_text", sort: bool = True) -> DataFrame:
    """Rows per band that has any, ordered by the band label as text.

    The grouped result has at most four rows, so it is sorted inside a single
    partition, which orders it totally without a range-partitioning pass.
    """
    counted = clicks.groupBy(time_band(minute_of_day(time_col)).alias("time_interval")).count()
    return counted.coalesce(1).sortWithinPartitions("time_interval") if sort else counted


def count_by_day_and_band(clicks: DataFrame, day_col: str = "day_text", time_col: str = "time_text") -> DataFrame:
    """Rows per (day_of_month, month, band); invalid days form one NULL group."""
    day, month = day_month(day_col)
    return clicks.groupBy(
        day.alias("day_of_month"),
        month.alias("month"),
        time_band(minute_of_day(time_col)).alias("time_interval"),
    ).count()


def distinct_users_by_band(clicks: DataFrame, user_col: str = "user_id", time_col: str = "time_text") -> DataFrame:
    """Exact clicks and distinct non-null users per band."""
    return clicks.groupBy(time_band(minute_of_day(time_col)).alias("time_interval")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct(F.col(user_col)).alias("users"),
    )


def approx_users_by_band(
    clicks: DataFrame, user_col: str = "user_id", time_col: str = "time_text", rsd: float = 0.01
) -> DataFrame:
    """Exact clicks and a HyperLogLog++ estimate of distinct users per band.

    The sketch has fixed size per band whatever the number of users, so this
    is the form to use when exact distinct counting would shuffle every
    (band, user) pair.  ``rsd`` is the relative standard deviation of the estimate.
    """
    return clicks.groupBy(time_band(minute_of_day(time_col)).alias("time_interval")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct(F.col(user_col), rsd=rsd).alias("approx_users"),
    )


def top_users_by_band(
    clicks: DataFrame, k: int = 10, user_col: str = "user_id", time_col: str = "time_text"
) -> DataFrame:
    """The ``k`` users with most clicks in each band, ties to the smaller id.

    Rows with a NULL user are ignored.  The (band, user) counts are combined
    map-side first; the rank filter lets Spark cut every partition to its local
    top ``k`` per band before the shuffle by band.
    """
    per_user = (
        clicks.where(F.col(user_col).isNotNull())
        .groupBy(time_band(minute_of_day(time_col)).alias("time_interval"), F.col(user_col).alias("user_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    ranking = Window.partitionBy("time_interval").orderBy(F.col("clicks").desc(), F.col("user_id").asc())
    return (
        per_user.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("time_interval", F.col("rank").cast("int").alias("rank"), "user_id", "clicks")
    )


def click_problems(clicks: DataFrame, day_col: str = "day_text", time_col: str = "time_text", user_col: str = "user_id"):
    """Array of problem codes for a click row, in a fixed order; empty when clean.

    ``bad_time``: no valid ``H:mm`` time; ``bad_day``: no valid ``d-Mon`` day;
    ``no_user``: NULL user.
    """
    day, _ = day_month(day_col)
    checks = F.array(
        F.when(minute_of_day(time_col).isNull(), F.lit("bad_time")),
        F.when(day.isNull(), F.lit("bad_day")),
        F.when(F.col(user_col).isNull(), F.lit("no_user")),
    )
    return F.filter(checks, lambda x: x.isNotNull())


def split_clicks(clicks: DataFrame, **cols) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reasons``); together they give back the input."""
    checked = clicks.withColumn("reasons", click_problems(clicks, **cols))
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return clean, quarantined


def sessions_by_band(
    clicks: DataFrame,
    idle_minutes: int = 30,
    user_col: str = "user_id",
    day_col: str = "day_text",
    time_col: str = "time_text",
) -> DataFrame:
    """Sessions per six-hour band of their first click, and the users holding them.

    A user's clicks of one day form sessions: a click more than
    ``idle_minutes`` after the previous one starts a new session.  Rows
    without a user, a valid day or a valid time are left out.  Each user-day
    is first reduced to its distinct click minutes (combined map-side, so a
    user with a huge share of clicks costs at most 1,440 rows per day), and
    sessions are cut on that bounded set.
    """
    day, month = day_month(day_col)
    minutes = (
        clicks.select(
            F.col(user_col).alias("user_id"), day.alias("day_of_month"), month.alias("month"),
            minute_of_day(time_col).alias("minute"),
        )
        .where(F.col("user_id").isNotNull() & F.col("day_of_month").isNotNull() & F.col("minute").isNotNull())
        .distinct()
    )
    previous = F.lag("minute").over(Window.partitionBy("user_id", "day_of_month", "month").orderBy("minute"))
    starts = minutes.withColumn("_prev", previous).where(
        F.col("_prev").isNull() | (F.col("minute") - F.col("_prev") > idle_minutes)
    )
    return starts.groupBy(time_band(F.col("minute")).alias("time_interval")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")
    )
