"""Time-of-day parsing and the six-hour day bands.

Everything here is a built-in Column expression, so it stays inside
whole-stage code generation and works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock time as typed: one or two ASCII digits for the hour, a colon and two
# ASCII digits for the minute, nothing else once surrounding spaces are removed.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2})\z"

# Band labels, in the order the day runs.
BAND_LABELS = ("0-6", "6-12", "12-18", "18-24")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of_day(text) -> Column:
    """Minutes since midnight of an ``H:mm`` / ``HH:mm`` text, or NULL when invalid.

    Hours run 0-23 and minutes 00-59; seconds, other separators and non-ASCII
    digits are rejected rather than guessed.
    """
    trimmed = F.trim(_col(text))
    # Once the pattern matches, the text is exactly "<digits>:<digits>".
    parts = F.split(trimmed, ":")
    hour = F.get(parts, 0).try_cast("int")
    minute = F.get(parts, 1).try_cast("int")
    return F.when(trimmed.rlike(CLOCK_PATTERN), F.when((hour <= 23) & (minute <= 59), hour * 60 + minute)).cast("int")


def time_band(minute: Column) -> Column:
    """Six-hour band of a minute of day.

    06:00 and 18:00 open the later band, but the whole minute 12:00 stays in
    ``6-12``; a NULL minute (no or invalid time) falls through to ``18-24``.
    """
    m = _col(minute)
    return (
        F.when(m < 360, F.lit("0-6"))
        .when(m <= 720, F.lit("6-12"))
        .when(m < 1080, F.lit("12-18"))
        .otherwise(F.lit("18-24"))
    )


def band_of_timestamp(ts) -> Column:
    """Band of a timestamp's clock time (hour and minute; seconds ignored)."""
    t = _col(ts)
    return time_band(F.hour(t) * 60 + F.minute(t))


def parse_time_of_day(text) -> Column:
    """Parse ``H:mm`` text to a timestamp on 1970-01-01, NULL when unparseable."""
    m = minute_of_day(text)
    return F.when(
        m.isNotNull(),
        F.timestamp_seconds(m.cast("long") * 60).cast("timestamp_ntz"),
    )
