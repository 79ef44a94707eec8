"""Parsing helpers for the raw text feeds, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number such as 121.491004, -3.00, 7.5, 3 or .5.
DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# yyyyMMdd day text.
DAY_TEXT_RE = r"^[0-9]{8}$"

# Year-month-day with one- or two-digit month and day, e.g. 2016-3-5.
YMD_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# H:mm:ss or HH:mm:ss with hour 0-23.
HMS_RE = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def is_decimal(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_RE), F.lit(False))


def decimal_or_null(c: Column) -> Column:
    """The value as a double when it is a finite decimal number, else NULL."""
    return F.when(is_decimal(c), c.try_cast("double"))


def parse_day_text(c: Column) -> Column:
    """A strict yyyyMMdd date, NULL when the text is not a real date."""
    return F.when(
        F.coalesce(c.rlike(DAY_TEXT_RE), F.lit(False)),
        F.try_to_date(c, "yyyyMMdd"),
    )


def parse_ymd(c: Column) -> Column:
    """A year-month-day date with optional zero padding; NULL if not real."""
    return F.when(
        F.coalesce(c.rlike(YMD_RE), F.lit(False)), F.try_to_date(c, "y-M-d")
    )


def is_hms(c: Column) -> Column:
    return F.coalesce(c.rlike(HMS_RE), F.lit(False))


def hms_hour(c: Column) -> Column:
    """Hour of an H:mm:ss time, NULL when the time is not readable."""
    return F.when(is_hms(c), F.substring_index(c, ":", 1).cast("int"))


def hms_seconds(c: Column) -> Column:
    """Seconds since midnight of an H:mm:ss time, NULL when unreadable."""
    parts = F.split(c, ":")
    secs = (
        F.get(parts, 0).cast("int") * 3600
        + F.get(parts, 1).cast("int") * 60
        + F.get(parts, 2).cast("int")
    )
    return F.when(is_hms(c), secs)


def day_text(day: Column) -> Column:
    """A date as yyyyMMdd text."""
    return F.date_format(day, "yyyyMMdd")


def number_text(c: Column) -> Column:
    """A double as round-trip text; NULL stays NULL."""
    return c.cast("string")
