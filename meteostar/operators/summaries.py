"""Daily summaries of the fact, and the weather metrics that need nothing more.

One row per city and day holds counts, sums and extremes. They add up over any
longer period, so means, amplitudes and rain per day, week or month come from
the summary and never scan the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteostar.functions.calendar import clock_hour
from meteostar.operators.metrics import period_frame

# Columns of a summary, in order.
SUMMARY_COLUMNS = [
    "city_id", "obs_date", "n_obs", "n_temperature", "sum_temperature", "min_temperature", "max_temperature",
    "n_wind_speed", "sum_wind_speed", "rain_mm", "hours_observed",
]

# Sums that are kept as decimals.
DECIMAL_TOTALS = {"sum_temperature", "sum_wind_speed", "rain_mm"}


def _hours(fact: DataFrame, *keys: str) -> DataFrame:
    """Counts, sums and extremes per city, day, clock hour and further keys."""
    t, wind, no_rain = F.col("temperature"), F.col("wind_speed"), F.lit(0).cast("decimal(6,2)")
    return fact.groupBy("city_id", "obs_date", clock_hour("obs_time").alias("hour"), *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count(t).alias("t_n"), F.sum(t).alias("t_sum"), F.min(t).alias("t_min"),
        F.max(t).alias("t_max"), F.count(wind).alias("w_n"), F.sum(wind).alias("w_sum"),
        F.max(F.coalesce("rain_1h", no_rain)).alias("rain"),
    )


def summarize_days(fact: DataFrame) -> DataFrame:
    """One row per city and day with at least one fact; every row counts, repeated keys included.

    Sums and extremes are NULL without a value. Rain is the largest rain_1h of
    each clock hour (NULL as 0), summed over the day.
    """
    return _hours(fact).groupBy("city_id", "obs_date").agg(
        F.sum("n").alias("n_obs"),
        F.sum("t_n").alias("n_temperature"),
        F.sum("t_sum").cast("decimal(18,2)").alias("sum_temperature"),
        F.min("t_min").alias("min_temperature"),
        F.max("t_max").alias("max_temperature"),
        F.sum("w_n").alias("n_wind_speed"),
        F.sum("w_sum").cast("decimal(18,2)").alias("sum_wind_speed"),
        F.sum("rain").cast("decimal(18,2)").alias("rain_mm"),
        F.count(F.lit(1)).alias("hours_observed"),
    ).select(*SUMMARY_COLUMNS)


def summarize_runs(fact: DataFrame) -> DataFrame:
    """The summary of each city and day as it stood after every run that added to it.

    `run` names the run that added a fact, NULL for what was there before; runs
    follow each other in the order of their names. Adds `run` and `newest`,
    which marks the row that `summarize_days` gives for the same facts.
    """
    in_hour = Window.partitionBy("city_id", "obs_date", "hour").orderBy("run")
    before = F.max("rain").over(in_hour.rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0).cast("decimal(6,2)")
    hours = _hours(fact, "run").withColumn("before", before).withColumns({
        "more_rain": F.when(F.col("before").isNull(), F.col("rain")).otherwise(F.greatest(F.col("rain") - F.col("before"), zero)),
        "new_hour": F.col("before").isNull().cast("bigint"),
    })
    totals = {
        "n_obs": (F.sum, "n"), "n_temperature": (F.sum, "t_n"), "sum_temperature": (F.sum, "t_sum"),
        "min_temperature": (F.min, "t_min"), "max_temperature": (F.max, "t_max"), "n_wind_speed": (F.sum, "w_n"),
        "sum_wind_speed": (F.sum, "w_sum"), "rain_mm": (F.sum, "more_rain"), "hours_observed": (F.sum, "new_hour"),
    }
    runs = hours.groupBy("city_id", "obs_date", "run").agg(*(
        total(c).cast("decimal(18,2)").alias(name) if name in DECIMAL_TOTALS else total(c).alias(name)
        for name, (total, c) in totals.items()
    ))
    in_day = Window.partitionBy("city_id", "obs_date").orderBy("run")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select(
        "city_id", "obs_date",
        *(total(name).over(so_far).cast(runs.schema[name].dataType).alias(name) for name, (total, _) in totals.items()),
        "run", F.lead(F.lit(True)).over(in_day).isNull().alias("newest"),
    )


def summary_mean(summary: DataFrame, measure: str, period: str) -> DataFrame:
    """As `metrics.mean_measure` of temperature or wind_speed per day, week or month, from the summary."""
    keyed, keys = period_frame(summary, period, [f"n_{measure}", f"sum_{measure}"])
    n = F.sum(f"n_{measure}")
    mean = F.when(n > 0, F.sum(f"sum_{measure}").cast("double") / n)
    return keyed.groupBy(*keys).agg(n.alias("n_obs"), mean.alias(f"mean_{measure}"))


def summary_amplitude(summary: DataFrame) -> DataFrame:
    """As `metrics.thermal_amplitude_daily`, from the summary."""
    amplitude = (F.col("max_temperature") - F.col("min_temperature")).cast("decimal(6,2)").alias("amplitude")
    return summary.select(
        "city_id", "obs_date", F.col("n_temperature").alias("n_obs"), "max_temperature", "min_temperature", amplitude
    )


def summary_precipitation(summary: DataFrame, period: str) -> DataFrame:
    """As `metrics.precipitation` per day, week or month, from the summary."""
    keyed, keys = period_frame(summary, period, ["rain_mm", "hours_observed"])
    return keyed.groupBy(*keys).agg(
        F.sum("rain_mm").cast("decimal(18,2)").alias("rain_mm"), F.sum("hours_observed").alias("hours_observed")
    )
