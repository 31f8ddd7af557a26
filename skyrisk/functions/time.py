"""UTC instants, UTC dates and local calendar dates that ignore the session time zone.

Raw tables store ``timestamp`` columns (UTC instants). Spark renders and casts those
through ``spark.sql.session.timeZone``, so every date here is computed from epoch
microseconds, and local dates go through ``timestamp_ntz`` and the three-argument
``convert_timezone``, which is independent of the session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

DEFAULT_AS_OF = "2026-10-24 06:00:00"



def instant(value: str | datetime) -> datetime:
    """An aware UTC datetime from ``'YYYY-MM-DD HH:MM:SS'`` (read as UTC) or a datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def epoch_micros(value: str | datetime) -> int:
    moment = instant(value)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(value: str | datetime | Column) -> Column:
    """A ``timestamp`` literal for a UTC instant, folded to a constant by the optimizer.

    A Column is passed through, so per-row cut-offs work wherever an as-of is taken.
    """
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def _floor_multiple(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a ``timestamp`` column."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date((_floor_multiple(micros, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """``timestamp`` truncated to the start of its UTC hour."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(_floor_multiple(micros, MICROS_PER_HOUR))


def utc_wall_clock(ts: Column | str) -> Column:
    """``timestamp_ntz`` holding the UTC wall-clock time of a ``timestamp`` column."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of a UTC instant on the wall clock of each row's IANA zone.

    The zone must already be a valid name or NULL (see ``valid_zone_or_null``); a NULL
    instant or zone gives NULL.
    """
    zone = F.col(tz) if isinstance(tz, str) else tz
    return F.to_date(F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(ts)))


def whole_units_between(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """Whole units from ``start`` to ``end``, rounded down, as ``bigint``."""
    s = F.unix_micros(F.col(start) if isinstance(start, str) else start)
    e = F.unix_micros(F.col(end) if isinstance(end, str) else end)
    diff = e - s
    return (_floor_multiple(diff, unit_micros) / F.lit(unit_micros)).cast("bigint")
