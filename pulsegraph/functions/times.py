"""Time expressions: hours from dump file names, parsing and formatting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Timestamp text form used by the hourly view files and every text export.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATED_NAME = r"^pagecounts-(\d{8}-\d{2})(?:\d{4})?(?!\d)"
_EPOCH_NAME = r"^(\d+)\.gz$"


def hour_from_file_name(file_name: Column) -> Column:
    """The hour a dump file covers, taken from its name only.

    ``pagecounts-YYYYMMDD-HHMMSS.gz`` gives the date and hour (the minutes and
    seconds of the name are noise); ``<epoch seconds>.gz`` gives the epoch
    floored to the hour. Any folder part of the name is ignored. A name without an
    hour, or with an impossible date, gives NULL. Names are in UTC, whatever zone
    the session uses.
    """
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    dated = F.regexp_extract(base, _DATED_NAME, 1)
    epoch = F.regexp_extract(base, _EPOCH_NAME, 1).try_cast("bigint")
    return (
        F.when(dated != "", F.try_to_timestamp(F.concat(dated, F.lit("+0000")), F.lit("yyyyMMdd-HHxx")))
        .when(epoch.isNotNull(), F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(3600))))
    )


def parse_text_time(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse as UTC; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(TEXT_TIME_FORMAT + "xx"))


def format_text_time(ts: Column) -> Column:
    return F.date_format(ts, TEXT_TIME_FORMAT)


def floor_utc(ts: Column, seconds: int = 3600) -> Column:
    """``ts`` floored to whole UTC hours (or days, with 86400), also in sessions whose zone is off by half an hour."""
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def to_hour(value) -> Column:
    """A literal or column floored to the UTC hour, as a timestamp."""
    return floor_utc(value if isinstance(value, Column) else F.lit(value).cast("timestamp"))


def ts_lit(value) -> Column:
    """A UTC timestamp literal from a naive ``datetime`` (read as UTC) or ``yyyy-MM-dd HH:mm:ss`` text.

    Neither the session's zone nor the driver's shifts the value.
    """
    if isinstance(value, Column):
        return value
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value))
    return F.timestamp_seconds(F.lit(utc_epoch(value)))


def utc_epoch(value) -> int:
    """Epoch seconds of a naive UTC ``datetime``."""
    import calendar

    return calendar.timegm(value.timetuple())
