"""Strict date parsing for text dates as exported by spreadsheets and CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Days per month in a leap year, January first.
LEAP_YEAR_MONTH_DAYS = (31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

DAY_MONTH_PATTERN = r"^([0-9]{1,2})-([A-Za-z]{3})\z"
DMY_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_month(text) -> tuple[Column, Column]:
    """(day_of_month, month) of a ``4-Aug`` style text with no year.

    The text is trimmed of surrounding spaces; the day has one or two digits and
    the month is an English abbreviation in any case.  The pair must be a real
    day of a leap year, so ``29-Feb`` is valid.  Both are NULL otherwise.
    """
    trimmed = F.trim(_col(text))
    day = F.regexp_extract(trimmed, DAY_MONTH_PATTERN, 1).try_cast("int")
    month_name = F.lower(F.regexp_extract(trimmed, DAY_MONTH_PATTERN, 2))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_name).cast("int")
    month_days = F.array(*[F.lit(d) for d in LEAP_YEAR_MONTH_DAYS])
    valid = (
        trimmed.rlike(DAY_MONTH_PATTERN)
        & (month > 0)
        & (day >= 1)
        & (day <= F.try_element_at(month_days, F.when(month > 0, month)))
    )
    return F.when(valid, day), F.when(valid, month)


def parse_dmy(text) -> Column:
    """Date of an untrimmed ``dd-MM-yyyy`` text naming a real calendar date, else NULL.

    Open markers such as ``null `` or an empty string, ISO dates, one-digit days
    and leading spaces all give NULL instead of an error.
    """
    t = _col(text)
    return F.when(t.rlike(DMY_PATTERN), F.try_to_date(t, "dd-MM-yyyy"))
