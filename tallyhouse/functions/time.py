"""Time expressions for a source whose wall clock runs at a fixed UTC offset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The operational source records wall-clock time at UTC-03:00, without daylight saving.
SOURCE_OFFSET_HOURS = -3


def wall_clock_to_utc(column: Column | str, offset_hours: int = SOURCE_OFFSET_HOURS) -> Column:
    """Read a zone-less wall-clock time at a fixed offset as a UTC instant (TimestampType).

    Requires the session time zone to be UTC (see ``tallyhouse.session``).
    """
    col = F.col(column) if isinstance(column, str) else column
    shifted = col - F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return shifted.cast("timestamp")


def utc_to_wall_clock(column: Column | str, offset_hours: int = SOURCE_OFFSET_HOURS) -> Column:
    """The wall-clock time (TimestampNTZType) at a fixed offset of a UTC instant."""
    col = F.col(column) if isinstance(column, str) else column
    return (col.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(offset_hours)))


def year_start(column: Column | str) -> Column:
    """1 January of the value's year, as a date."""
    col = F.col(column) if isinstance(column, str) else column
    return F.make_date(F.year(col), F.lit(1), F.lit(1))


def month_start(column: Column | str) -> Column:
    """First day of the value's calendar month, as a date."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trunc(col.cast("date"), "month")


def month_key(column: Column | str) -> Column:
    """'yyyy-MM' of the value, or 'undated' for NULL: the storage partition of a purchase."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit(UNDATED))


UNDATED = "undated"


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both instants or both wall clock)."""
    return (F.unix_seconds(later.cast("timestamp"))
            - F.unix_seconds(earlier.cast("timestamp"))).cast("long")


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock (zone-less) timestamp literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def instant_literal(value: dt.datetime) -> Column:
    """A UTC instant literal; a naive datetime is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
