"""Calendar attributes of a local date and 'HH:mm:ss' time.

All expressions work on DATE values and time strings, never on zoned
timestamps, so the results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Full English weekday names, Sunday first (day_of_week 1 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Day-shift labels of the warehouse: morning, afternoon, night.
SHIFT_MORNING = "MANHÃ"
SHIFT_AFTERNOON = "TARDE"
SHIFT_NIGHT = "NOITE"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_year(d: str | Column) -> Column:
    """Week number with weeks starting on Sunday and week 1 holding 1 January.

    Runs from 1 to 54: the partial week before the first Sunday is week 1.
    """
    d = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def clock_hour(obs_time: str | Column) -> Column:
    """Integer hour 0-23 from the first two characters of an 'HH:mm:ss' string."""
    return F.substring(_col(obs_time), 1, 2).try_cast("int")


def day_shift(obs_time: str | Column) -> Column:
    """MANHÃ for hours 06-11, TARDE for 12-17, NOITE otherwise (NULL included)."""
    h = clock_hour(obs_time)
    return (
        F.when(h.between(6, 11), F.lit(SHIFT_MORNING))
        .when(h.between(12, 17), F.lit(SHIFT_AFTERNOON))
        .otherwise(F.lit(SHIFT_NIGHT))
    )


def month_name(d: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(d)))


def day_name(d: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(_col(d)))


def year_month(d: str | Column) -> Column:
    """'yyyy-MM' of a date, built from integers so no formatter or zone is involved."""
    d = _col(d)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def calendar_columns(obs_date: str = "obs_date", obs_time: str = "obs_time") -> list[Column]:
    """The calendar dimension attributes of a (date, time) pair, in table order."""
    d = F.col(obs_date)
    return [
        d.alias("obs_date"),
        F.col(obs_time).alias("obs_time"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        week_of_year(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        month_name(d).alias("month_name"),
        day_name(d).alias("day_name"),
        year_month(d).alias("year_month"),
        day_shift(obs_time).alias("shift"),
    ]


def calendar_attributes(instants, obs_date: str = "obs_date", obs_time: str = "obs_time"):
    """Append-free projection: one calendar row per input row of (date, time)."""
    return instants.select(*calendar_columns(obs_date, obs_time))
