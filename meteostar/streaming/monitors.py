"""Live monitors over the response stream: hourly temperature, failure alerts, latest conditions.

Each is a stateful streaming aggregation, checkpointed, in update mode; the
changelog sink keeps its current result. There is no watermark, so files and
observations of any age count, in whatever order they arrive. To count a
repeated request once, the state keeps the id of every request seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.functions.timefmt import local_date, local_hour_start
from meteostar.operators.archive import parse_bodies
from meteostar.operators.sequences import value_runs
from meteostar.streaming.sinks import ChangelogSink

# A location and hour with at least this many failed requests raises an alert.
ALERT_FAILURES = 3

# Air is dangerously dry below this relative humidity, in percent.
DRY_AIR_PERCENT = 30


def hourly_temperature_updates(responses: DataFrame) -> DataFrame:
    """Running sum and count of temperature per city and local clock hour.

    Bodies are parsed first, so removing copies shuffles narrow rows only.
    """
    parsed = parse_bodies(responses).select("request_id", "fits", "city_id", "temperature", "observed_at")
    staged = parsed.dropDuplicates(["request_id"]).filter(F.col("fits"))
    return staged.groupBy("city_id", local_hour_start("observed_at").alias("hour_start")).agg(
        F.count("temperature").alias("n_obs"),
        F.sum("temperature").alias("sum_temperature"),
    )


def hourly_temperature_view(sink: ChangelogSink, spark: SparkSession) -> DataFrame:
    cur = sink.view(spark, ["city_id", "hour_start"])
    return cur.select(
        "city_id", "hour_start", "n_obs",
        (F.col("sum_temperature").cast("double") / F.col("n_obs")).alias("mean_temperature"),
    )


def failure_count_updates(responses: DataFrame) -> DataFrame:
    """Failed requests per location and tumbling UTC hour of fetched_at."""
    failed = responses.filter(F.col("status").isNull() | (F.col("status") != 200))
    failed = failed.select("request_id", "location", "fetched_at").dropDuplicates(["request_id"])
    return failed.groupBy("location", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("failures")
    ).select("location", F.col("w.start").alias("window_start"), "failures")


def failure_alerts_view(sink: ChangelogSink, spark: SparkSession, threshold: int = ALERT_FAILURES) -> DataFrame:
    return sink.view(spark, ["location", "window_start"]).filter(F.col("failures") >= threshold)


def latest_condition_updates(responses: DataFrame) -> DataFrame:
    """Per city, the staged row with the latest observation (then fetch time, then request id).

    A `max` over a struct led by the ordering columns is a streaming
    aggregation whose state is one row per city; a late observation never
    replaces a newer one.
    """
    row = F.struct("observed_at", "fetched_at", "request_id", "temperature", "humidity", "wind_speed", "rain_1h")
    # Choosing rows inside the maximum, not by a filter, keeps the body parsed once.
    newest = parse_bodies(responses).groupBy("city_id").agg(F.max(F.when(F.col("fits"), row)).alias("m"))
    return newest.filter(F.col("m").isNotNull()).select(
        "city_id", F.col("m.request_id").alias("request_id"), F.col("m.observed_at").alias("observed_at"),
        F.col("m.temperature").alias("temperature"), F.col("m.humidity").alias("humidity"),
        F.col("m.wind_speed").alias("wind_speed"), F.col("m.rain_1h").alias("rain_1h"),
    )


def humidity_updates(responses: DataFrame) -> DataFrame:
    """The lowest humidity per city and instant; copies of a request change nothing."""
    lowest = F.min(F.when(F.col("fits"), F.col("humidity")))
    return parse_bodies(responses).groupBy("city_id", "observed_at").agg(lowest.alias("humidity")).filter("humidity is not null")


def dry_air_warnings_view(sink: ChangelogSink, spark: SparkSession, threshold: int = DRY_AIR_PERCENT) -> DataFrame:
    """One row per run of a city's instants below `threshold`, open until the next instant at or above it.

    Worked out from the current humidity of every instant, so a late response
    can open, lengthen, split or join warnings, and none is left outdated.
    """
    instants = sink.view(spark, ["city_id", "observed_at"]).withColumns(
        {"dry": F.col("humidity") < threshold, "day": local_date("observed_at")}
    )
    return value_runs(instants, ["city_id"], "day", "observed_at", "dry", "humidity").filter("dry").select(
        "city_id", F.col("started").alias("opened_at"), F.col("next_started").alias("closed_at"),
        F.col("n_rows").alias("instants"), F.col("lowest").alias("lowest_humidity"),
    )
