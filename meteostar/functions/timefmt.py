"""Epoch and zone-less time arithmetic that ignores the session time zone.

Observations are stored as local zone-less time at a fixed UTC-3 offset (no
daylight saving). Request times are UTC instants. Every expression here is
plain integer or interval arithmetic, so a session in any zone gives the same
values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed local offset of observation times, in seconds (UTC-3).
LOCAL_OFFSET_SECONDS = -10800

# Epoch seconds of the years 0001 to 9999, less a day at each end so that any offset fits.
_FIRST_SECOND, _LAST_SECOND = -62_135_510_400, 253_402_214_400

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_local(epoch_seconds: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch seconds (UTC) to zone-less local time at a fixed offset; NULL outside years 0001-9999."""
    epoch = _col(epoch_seconds)
    secs = F.when(epoch.between(_FIRST_SECOND, _LAST_SECOND), epoch) + F.lit(offset_seconds)
    return _ntz_epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def local_date(ts: str | Column) -> Column:
    """Date part of a zone-less timestamp."""
    return F.to_date(_col(ts))


def local_time(ts: str | Column) -> Column:
    """'HH:mm:ss' of a zone-less timestamp, cut from its canonical text form."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def local_hour_start(ts: str | Column) -> Column:
    """A zone-less timestamp truncated to the start of its clock hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def instant_of(obs_date: str | Column, obs_time: str | Column) -> Column:
    """Zone-less timestamp of a local date plus an 'HH:mm:ss' time string."""
    t = _col(obs_time)
    days = F.unix_date(_col(obs_date))
    return _ntz_epoch() + F.make_dt_interval(
        days,
        F.substring(t, 1, 2).try_cast("int"),
        F.substring(t, 4, 2).try_cast("int"),
        F.substring(t, 7, 2).try_cast("int"),
    )


def seconds_of_day(obs_time: str | Column) -> Column:
    """Seconds since midnight of an 'HH:mm:ss' text, as BIGINT."""
    t = _col(obs_time)
    hours, minutes, seconds = (F.substring(t, at, 2).try_cast("bigint") for at in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def seconds_of_instant(obs_date: str | Column, obs_time: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a local (date, time) pair, as BIGINT."""
    return F.unix_date(_col(obs_date)).cast("bigint") * 86400 + seconds_of_day(obs_time)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant (TIMESTAMP), independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column) -> Column:
    """The instant at the start of the UTC hour holding `ts`."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def utc_hour_number(ts: str | Column) -> Column:
    """Hours since the epoch of an instant; a cheap chunk key for ordered scans."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Duration between two instants in seconds, as DOUBLE."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / 1e6
