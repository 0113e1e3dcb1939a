"""Weather metrics over the fact: temperature, thermal amplitude, rain and wind.

Every metric groups by city and a period, ignores NULL measures and reports
the number of observations it used. Means are over observations, never over
daily means. All of them are single aggregations with map-side partial
aggregation, so a city holding a large share of the rows costs no more than
its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteostar.functions.calendar import clock_hour, week_of_year, year_month
from meteostar.functions.numeric import mean_of
from meteostar.functions.timefmt import seconds_of_day

# Period columns derived from obs_date / obs_time, by period name.
PERIODS = {
    "day": lambda: [F.col("obs_date")],
    "hour": lambda: [F.col("obs_date"), clock_hour("obs_time").alias("hour")],
    "week": lambda: [F.year("obs_date").alias("year"), week_of_year("obs_date").alias("week_of_year")],
    "month": lambda: [year_month("obs_date").alias("year_month")],
}


def period_frame(fact: DataFrame, period: str, measures: list[str]) -> tuple[DataFrame, list[str]]:
    """The measures with the city and period columns, and the names of those columns."""
    cols = PERIODS[period]()
    keyed = fact.select("city_id", *cols, *measures)
    keys = ["city_id"] + [c for c in keyed.columns if c not in measures and c != "city_id"]
    return keyed, keys


def mean_measure(fact: DataFrame, measure: str, period: str, out: str) -> DataFrame:
    """Per city and period: n_obs (non-NULL values) and their mean as DOUBLE."""
    keyed, keys = period_frame(fact, period, [measure])
    return keyed.groupBy(*keys).agg(
        F.count(measure).alias("n_obs"),
        mean_of(measure).alias(out),
    )


def temperature_daily(fact: DataFrame) -> DataFrame:
    return mean_measure(fact, "temperature", "day", "mean_temperature")


def temperature_weekly(fact: DataFrame) -> DataFrame:
    return mean_measure(fact, "temperature", "week", "mean_temperature")


def temperature_monthly(fact: DataFrame) -> DataFrame:
    return mean_measure(fact, "temperature", "month", "mean_temperature")


def wind_hourly(fact: DataFrame) -> DataFrame:
    return mean_measure(fact, "wind_speed", "hour", "mean_wind_speed")


def wind_daily(fact: DataFrame) -> DataFrame:
    return mean_measure(fact, "wind_speed", "day", "mean_wind_speed")


def wind_monthly(fact: DataFrame) -> DataFrame:
    return mean_measure(fact, "wind_speed", "month", "mean_wind_speed")


def thermal_amplitude_daily(fact: DataFrame) -> DataFrame:
    """Daily highest and lowest temperature per city and their difference."""
    t = F.col("temperature")
    return (
        fact.groupBy("city_id", "obs_date")
        .agg(F.count(t).alias("n_obs"), F.max(t).alias("max_temperature"), F.min(t).alias("min_temperature"))
        .select(
            "city_id", "obs_date", "n_obs", "max_temperature", "min_temperature",
            (F.col("max_temperature") - F.col("min_temperature")).cast("decimal(6,2)").alias("amplitude"),
        )
    )


def hourly_rain(fact: DataFrame) -> DataFrame:
    """Rain per city, date and clock hour: the largest rain_1h (NULL as 0).

    rain_1h is the rain of the past hour, so repeated polls within one clock
    hour report overlapping amounts; taking the maximum stops double counting.
    """
    return (
        fact.select("city_id", "obs_date", clock_hour("obs_time").alias("hour"),
                    F.coalesce(F.col("rain_1h"), F.lit(0).cast("decimal(6,2)")).alias("rain"))
        .groupBy("city_id", "obs_date", "hour")
        .agg(F.max("rain").alias("rain"))
    )


def precipitation(fact: DataFrame, period: str) -> DataFrame:
    """Accumulated rain per city and day, week or month, with the hours observed."""
    hours = hourly_rain(fact)
    keyed, keys = period_frame(hours, period, ["rain"])
    return keyed.groupBy(*keys).agg(
        F.sum("rain").cast("decimal(18,2)").alias("rain_mm"),
        F.count(F.lit(1)).alias("hours_observed"),
    )


def precipitation_daily(fact: DataFrame) -> DataFrame:
    return precipitation(fact, "day")


def precipitation_weekly(fact: DataFrame) -> DataFrame:
    return precipitation(fact, "week")


def precipitation_monthly(fact: DataFrame) -> DataFrame:
    return precipitation(fact, "month")


def rain_between_polls(fact: DataFrame) -> DataFrame:
    """Rain per city and day from polls at least an hour apart, and the seconds of the day that no poll covers.

    rain_1h is the rain of the hour that ends at the observation. Of all choices
    of observations whose hours don't overlap, rain_mm is the largest total. The
    fold over a day's observations in order keeps the best total up to each of the
    past hour, and the best of all before. A day has one entry a second at most,
    whatever the polls, because equal instants are merged first.
    """
    cents = (F.coalesce("rain_1h", F.lit(0).cast("decimal(6,2)")) * 100).cast("bigint")
    instants = fact.groupBy("city_id", "obs_date", seconds_of_day("obs_time").alias("at")).agg(F.max(cents).alias("cents"))
    days = instants.groupBy("city_id", "obs_date").agg(F.sort_array(F.collect_list(F.struct("at", "cents"))).alias("polls"))

    none = F.lit(0).cast("bigint")
    start = F.struct(none.alias("settled"), F.expr("cast(array() as array<struct<at: bigint, best: bigint>>)").alias("recent"), none.alias("best"))

    def settle(state, poll):
        """The state with the totals of at least an hour ago settled."""
        over = F.filter(state["recent"], lambda p: p["at"] <= poll["at"] - 3600)
        return F.greatest(state["settled"], F.coalesce(F.array_max(F.transform(over, lambda p: p["best"])), none))

    def add(state, poll):
        settled = settle(state, poll)
        best = F.greatest(state["best"], settled + poll["cents"])
        recent = F.filter(state["recent"], lambda p: p["at"] > poll["at"] - 3600)
        own = F.array(F.struct(poll["at"].alias("at"), best.alias("best")))
        return F.struct(settled.alias("settled"), F.concat(recent, own).alias("recent"), best.alias("best"))

    rain = F.aggregate("polls", start, add, lambda state: (state["best"] / 100).cast("decimal(18,2)"))

    times = F.transform("polls", lambda p: p["at"])
    gaps = F.zip_with(times, F.concat(F.array(none), times), lambda at, before: F.when(at.isNotNull(), F.least(at - before, F.lit(3600))))
    covered = F.aggregate(gaps, none, lambda total, gap: total + F.coalesce(gap, none))
    # The first poll of the next day covers the end of this one if it is early enough.
    following = Window.partitionBy("city_id").orderBy("obs_date")
    is_next = F.lead("obs_date").over(following) == F.date_add("obs_date", 1)
    reach = F.when(is_next, F.greatest(3600 - F.lead(times[0]).over(following), none))
    covered += F.least(F.coalesce(reach, none), 86400 - F.array_max(times))
    return days.select("city_id", "obs_date", rain.alias("rain_mm"), (86400 - covered).cast("bigint").alias("uncovered_seconds"))


def region_weather_report(fact: DataFrame) -> DataFrame:
    """Weather of all cities together per clock hour, day, week and month.

    Means are over observations, so a city counts as often as it was observed;
    rain is the mean over cities of their accumulated rain. Weeks start on
    Sunday and are split at New Year. Rows without a date count nowhere, and
    those without a time in no hour. Rows are first combined per city and clock
    hour, so what each period gathers doesn't grow with the polls per hour.
    """
    t, wind, day = F.col("temperature"), F.col("wind_speed"), F.col("obs_date")
    hours = fact.where(day.isNotNull()).groupBy("city_id", "obs_date", clock_hour("obs_time").alias("hour")).agg(
        F.sum(t).alias("t_sum"), F.count(t).alias("t_n"), F.max(t).alias("t_max"), F.min(t).alias("t_min"),
        F.sum(wind).alias("w_sum"), F.count(wind).alias("w_n"),
        F.max(F.coalesce("rain_1h", F.lit(0).cast("decimal(6,2)"))).alias("rain"),
    )
    midnight = day.cast("timestamp_ntz")
    starts = {
        "hour": midnight + F.make_dt_interval(hours=F.col("hour")),
        "day": midnight,
        "week": F.greatest(F.date_sub(day, F.dayofweek(day) - 1), F.trunc(day, "year")).cast("timestamp_ntz"),
        "month": F.trunc(day, "month").cast("timestamp_ntz"),
    }
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), s.alias("period_start")) for g, s in starts.items()])
    rows = hours.withColumn("p", F.explode(periods)).where("p.period_start is not null")
    return rows.groupBy("p.grain", "p.period_start").agg(
        F.count_distinct("city_id").alias("cities"),
        (F.sum("t_sum").cast("double") / F.sum("t_n")).alias("mean_temperature"),
        (F.max("t_max") - F.min("t_min")).cast("decimal(6,2)").alias("amplitude"),
        (F.sum("w_sum").cast("double") / F.sum("w_n")).alias("mean_wind_speed"),
        (F.sum("rain").cast("double") / F.count_distinct("city_id")).alias("rain_mm"),
    )


# Constants of the Magnus formula over water: factor, and temperature offset in °C.
MAGNUS_FACTOR, MAGNUS_OFFSET = 17.62, 243.12


def dew_point_daily(fact: DataFrame) -> DataFrame:
    """Mean dew point in °C per city and day, with the observations used.

    Only observations from -45 to 60 °C and from 1 to 100 % humidity are used,
    the range of the Magnus formula and of real humidity.
    """
    t, h = F.col("temperature").cast("double"), F.col("humidity").cast("double")
    gamma = F.log(h / 100) + F.lit(MAGNUS_FACTOR) * t / (F.lit(MAGNUS_OFFSET) + t)
    usable = t.between(-45, 60) & h.between(1, 100)
    dew = F.when(usable, F.lit(MAGNUS_OFFSET) * gamma / (F.lit(MAGNUS_FACTOR) - gamma))
    return fact.groupBy("city_id", "obs_date").agg(F.count(dew).alias("n_obs"), F.avg(dew).alias("mean_dew_point"))


# The 16 compass points, clockwise from north, each covering 22.5 degrees.
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                  "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]

# Label of observations without wind.
CALM = "CALM"


def compass_point(deg) -> F.Column:
    """16-point compass sector of a direction in degrees; sectors are centred on each point."""
    index = F.floor(F.pmod(deg.cast("double") + F.lit(11.25), F.lit(360.0)) / F.lit(22.5)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(p) for p in COMPASS_POINTS]), index)


def wind_direction_rose(fact: DataFrame) -> DataFrame:
    """Share of observations per compass sector, per city and month; calm (speed 0) apart.

    Rows without a direction or speed are left out. Shares are of the city-month's
    counted observations, from one aggregation plus a per-group total.
    """
    rows = fact.filter(F.col("wind_deg").isNotNull() & F.col("wind_speed").isNotNull())
    sector = F.when(F.col("wind_speed") == 0, F.lit(CALM)).otherwise(compass_point(F.col("wind_deg")))
    counts = rows.groupBy("city_id", year_month("obs_date").alias("year_month"), sector.alias("sector")).agg(
        F.count(F.lit(1)).alias("n_obs")
    )
    totals = counts.groupBy("city_id", "year_month").agg(F.sum("n_obs").alias("_total"))
    return counts.join(totals, ["city_id", "year_month"]).select(
        "city_id", "year_month", "sector", "n_obs", (F.col("n_obs") / F.col("_total")).alias("share")
    )
