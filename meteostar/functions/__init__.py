"""Column expressions shared by the operators: calendar, time, text, numbers."""

from meteostar.functions.calendar import (
    calendar_attributes,
    calendar_columns,
    clock_hour,
    day_shift,
    week_of_year,
    year_month,
)
from meteostar.functions.numeric import mb_rounded, mean_of, null_last_key
from meteostar.functions.text import (
    canonical_place,
    exposes_key,
    form_encode,
    location_slug,
    mask_key,
    strip_accents,
    trim_whitespace,
)
from meteostar.functions.timefmt import (
    epoch_to_local,
    instant_of,
    local_date,
    local_hour_start,
    local_time,
    seconds_between,
    seconds_of_instant,
    utc_date,
    utc_hour_number,
    utc_hour_start,
)

__all__ = [
    "calendar_attributes",
    "calendar_columns",
    "canonical_place",
    "clock_hour",
    "day_shift",
    "epoch_to_local",
    "exposes_key",
    "form_encode",
    "instant_of",
    "local_date",
    "local_hour_start",
    "local_time",
    "location_slug",
    "mask_key",
    "mb_rounded",
    "mean_of",
    "null_last_key",
    "seconds_between",
    "seconds_of_instant",
    "strip_accents",
    "trim_whitespace",
    "utc_date",
    "utc_hour_number",
    "utc_hour_start",
    "week_of_year",
    "year_month",
]
