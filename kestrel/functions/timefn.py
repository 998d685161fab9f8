"""Days and weeks. All times are UTC wall-clock ``timestamp_ntz`` values, so no result depends on the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_ZONE = "America/New_York"


def local_date(ts: Column, zone: str = REPORTING_ZONE) -> Column:
    """Calendar date in ``zone`` (daylight saving applied) of a UTC wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts).cast("date")


def stored_date(ts: Column) -> Column:
    """Calendar date of the time as stored, without a zone shift."""
    return ts.cast("date")


def week_start(day: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.trunc(day, "week")


def midnight(day: dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal for 00:00:00 of a day."""
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def archive_day(file: Column) -> Column:
    """The archive day named by the ``YYYY/MM/DD/`` folders holding an object; NULL when there are none."""
    folders = F.regexp_extract(file, r"(\d{4}/\d{2}/\d{2})/[^/]*$", 1)
    return F.try_to_date(F.nullif(folders, F.lit("")), "yyyy/MM/dd")
