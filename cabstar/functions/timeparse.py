"""Strict parsing of trip time texts.

A time text is accepted only in the exact form ``yyyy-MM-dd HH:mm:ss`` and only
if it names a real calendar time; everything else (other layouts, ``24:00``,
30 February, second 60, ``NaT``, padded text) becomes NULL. The result is a timestamp
without time zone, built from its parts so the session zone plays no role.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_trip_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL otherwise."""
    text = F.col(c) if isinstance(c, str) else c
    well_formed = (F.length(text) == 19) & text.rlike(TIME_PATTERN)
    stamp = F.try_make_timestamp_ntz(
        _part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
        _part(text, 12, 2), _part(text, 15, 2), _part(text, 18, 2))
    return F.when(well_formed, stamp)


def is_invalid_time_text(c: str | Column) -> Column:
    """True for non-NULL text that does not parse; NULL text is not invalid."""
    text = F.col(c) if isinstance(c, str) else c
    return text.isNotNull() & parse_trip_time(text).isNull()
