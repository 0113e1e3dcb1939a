"""Operational reports over the response archive and the scheduler's task runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar.functions.calendar import clock_hour
from meteostar.functions.numeric import null_last_key
from meteostar.functions.timefmt import LOCAL_OFFSET_SECONDS, seconds_between, utc_date, utc_hour_number
from meteostar.operators.archive import dedupe_requests
from meteostar.operators.sequences import carry_last, ordered_struct
from meteostar.schemas import MEASURES


def _failed() -> F.Column:
    return F.col("status").isNull() | (F.col("status") != 200)


def request_log(responses: DataFrame) -> DataFrame:
    """Distinct requests in narrow form: id, batch, location, status, fetched_at, failed."""
    narrow = responses.select("request_id", "batch_id", "location", "status", "fetched_at")
    return dedupe_requests(narrow).withColumn("failed", _failed())


def api_failure_rate(responses: DataFrame) -> DataFrame:
    """Requests, failures and failure share per location text and UTC day."""
    return (
        request_log(responses)
        .groupBy("location", utc_date("fetched_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("failures"))
        .withColumn("failure_rate", F.col("failures").cast("double") / F.col("requests"))
    )


def poll_coverage_gaps(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Per poll-list entry: requests, successes and the first and last success time."""
    ok = F.col("status") == 200
    per_location = (
        request_log(responses)
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(ok).alias("successes"),
            F.min(F.when(ok, F.col("fetched_at"))).alias("first_success_at"),
            F.max(F.when(ok, F.col("fetched_at"))).alias("last_success_at"),
        )
    )
    return locations.select("location", "active").join(per_location, "location", "left").select(
        "location", "active",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        "first_success_at", "last_success_at",
    )


def outage_spans(responses: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Maximal runs of consecutive failed requests per location.

    Requests of a location are ordered by (fetched_at, request_id), and each
    is labelled with the last success before it. The failures of one span and
    the success that ends it share a label (the success's own last earlier
    success is the span's label), so one aggregation per (location, label)
    gives the span's size, first and last failure and its recovery, with no
    join. The ordered scan is chunked by UTC hour so a heavily polled
    location is spread over many tasks, and the aggregation combines map-side.
    With `deduplicated`, `responses` is already the output of `request_log`.
    """
    reqs = (
        (responses if deduplicated else request_log(responses))
        .withColumn("ord", ordered_struct("fetched_at", "request_id"))
        .withColumn("hour", utc_hour_number("fetched_at"))
        .withColumn("success_ord", F.when(~F.col("failed"), F.col("ord")))
    )
    labelled = carry_last(reqs, ["location"], "hour", "ord", "success_ord", "anchor")
    failed = F.col("failed")
    spans = labelled.groupBy("location", "anchor").agg(
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("ord"))).alias("first"),
        F.max(F.when(failed, F.col("ord"))).alias("last"),
        F.min(F.when(~failed, F.col("fetched_at"))).alias("recovered_at"),
    )
    return spans.filter(F.col("failures") > 0).select(
        "location",
        F.col("first.request_id").alias("first_request_id"),
        "failures",
        F.col("first.fetched_at").alias("start_at"),
        F.col("last.fetched_at").alias("end_at"),
        "recovered_at",
    )


def late_arrival_report(classified: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per poll run: staged rows, rows fetched over an hour after observation, the largest lag."""
    staged = classified.filter("fits")
    lag = F.unix_seconds(F.col("fetched_at")) - F.col("dt")
    return (
        staged.select("batch_id", lag.alias("lag"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def duplicate_poll_report(staged: DataFrame) -> DataFrame:
    """Observations staged by more than one request, and how many distinct versions they have.

    Versions are distinct tuples of the six measures, NULLs equal; a count
    above 1 marks a correction.
    """
    tup = F.struct(*[F.col(m) for m in MEASURES])
    return (
        staged.groupBy("city_id", "observed_at")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct(tup).alias("versions"))
        .filter(F.col("requests") > 1)
    )


def approx_top_locations(responses: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested locations with their request counts.

    Distinct requests are counted exactly: the distinct step shuffles on
    (location, request_id), which spreads a hot location, and the counts are
    combined map-side. Only the k largest counts reach the driver.
    """
    counts = (
        responses.select("location", "request_id")
        .groupBy("location")
        .agg(F.count_distinct("request_id").alias("est_requests"))
    )
    return counts.orderBy(F.desc("est_requests"), "location").limit(k)


def task_attempts(task_runs: DataFrame) -> DataFrame:
    """One row per (run_id, task_id, try_number); exported copies removed."""
    return task_runs.dropDuplicates(["run_id", "task_id", "try_number"])


def task_outcome_summary(task_runs: DataFrame) -> DataFrame:
    """Per task: runs, attempts, outcome counts and how often a run's last attempt succeeded."""
    att = task_attempts(task_runs)
    state = F.col("state")
    per_task = att.groupBy("task_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(state == "success").alias("successes"),
        F.count_if(state == "failed").alias("failures"),
        F.count_if(state == "up_for_retry").alias("retries"),
        F.count_if(state == "skipped").alias("skipped"),
        F.count_if(state.isNull()).alias("unknown"),
    )
    final = (
        att.groupBy("task_id", "run_id")
        .agg(F.max_by(F.coalesce(state == "success", F.lit(False)), F.col("try_number")).alias("final_ok"))
        .groupBy("task_id")
        .agg((F.count_if("final_ok").cast("double") / F.count(F.lit(1))).alias("final_success_rate"))
    )
    return per_task.join(final, "task_id", "left")


def task_duration_quantiles(task_runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of attempt duration per task, with exact n."""
    att = task_attempts(task_runs).filter(F.col("ended_at").isNotNull())
    dur = seconds_between("ended_at", "started_at")
    q = F.percentile_approx(dur, [0.5, 0.95], accuracy)
    return att.groupBy("task_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "task_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


# Task whose attempts make up the warehouse load step.
LOAD_TASK = "load_warehouse"


def load_duration_trend(task_runs: DataFrame, task_id: str = LOAD_TASK) -> DataFrame:
    """Per UTC day: runs, attempts, mean and longest attempt, share of runs retried.

    A run counts on the day its first attempt started, with all its attempts,
    also those after midnight. Copies of an attempt count once; attempts without an end are counted but
    have no duration. A run is retried when it has an attempt after the first.
    """
    att = task_attempts(task_runs).filter(F.col("task_id") == F.lit(task_id))
    dur = seconds_between("ended_at", "started_at")
    per_run = att.groupBy("run_id").agg(
        utc_date(F.min("started_at")).alias("day"),
        F.count(F.lit(1)).alias("_attempts"),
        F.sum(dur).alias("_seconds"),
        F.count(F.col("ended_at")).alias("_ended"),
        F.max(dur).alias("_longest"),
        (F.max("try_number") > 1).alias("_retried"),
    )
    return per_run.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("_attempts").cast("bigint").alias("attempts"),
        (F.sum("_seconds") / F.sum("_ended")).alias("mean_seconds"),
        F.max("_longest").alias("max_seconds"),
        (F.count_if("_retried").cast("double") / F.count(F.lit(1))).alias("retried_share"),
    )


# What a day of polling has to deliver: this many complete runs, each faster than this many seconds.
DAILY_RUNS, RUN_SECONDS = 3, 600


def service_level_report(task_runs: DataFrame, daily_runs: int = DAILY_RUNS, run_seconds: int = RUN_SECONDS) -> DataFrame:
    """Per local day, whether enough poll runs were complete in time; days without runs included.

    A run counts on the local day of its first attempt. It is complete when the
    last attempt of each of its tasks succeeded or was skipped, and takes from its
    first start to its last end, waits between retries included.
    """
    done = F.coalesce(F.col("state").isin("success", "skipped"), F.lit(False))
    tasks = task_attempts(task_runs).groupBy("run_id", "task_id").agg(
        F.max_by(done, "try_number").alias("done"), F.min("started_at").alias("started"), F.max("ended_at").alias("ended")
    )
    first = F.min("started")
    runs = tasks.groupBy("run_id").agg(
        utc_date(F.timestamp_micros(F.unix_micros(first) + LOCAL_OFFSET_SECONDS * 1_000_000)).alias("day"),
        F.bool_and("done").alias("complete"),
        seconds_between(F.max("ended"), first).alias("seconds"),
    )
    per_day = runs.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("complete").alias("complete_runs"),
        F.count_if(F.col("complete") & (F.col("seconds") < run_seconds)).alias("in_time_runs"),
        F.max(F.when(F.col("complete"), F.col("seconds"))).alias("slowest_seconds"),
    )
    every_day = per_day.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    report = every_day.join(per_day, "day", "left").fillna(0, ["runs", "complete_runs", "in_time_runs"])
    return report.withColumn("met", F.col("in_time_runs") >= daily_runs)


def stale_observation_report(classified: DataFrame, stale_after_seconds: int = 86400) -> DataFrame:
    """Per city and month of observation: staged rows fetched more than a day after they were observed."""
    staged = classified.filter("fits")
    lag = F.unix_seconds(F.col("fetched_at")) - F.col("dt")
    return (
        staged.select("city_id", F.format_string("%04d-%02d", F.year("observed_at"), F.month("observed_at"))
                      .alias("year_month"), lag.alias("lag"))
        .groupBy("city_id", "year_month")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(F.col("lag") > stale_after_seconds).alias("stale_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def hourly_coverage_gaps(fact: DataFrame) -> DataFrame:
    """Per city and day, the clock hours without any observation; full days are left out.

    Covers every date from a city's first to its last one. The hours of a day
    are bits of one number, so a day is one narrow row however often it was polled.
    """
    hour = clock_hour("obs_time")
    seen = F.when(hour.between(0, 23), F.call_function("shiftleft", F.lit(1), hour)).otherwise(0)
    days = fact.where("obs_date is not null").groupBy("city_id", "obs_date").agg(F.bit_or(seen).alias("hours"))
    span = F.explode(F.sequence(F.min("obs_date"), F.max("obs_date")))
    every = days.groupBy("city_id").agg(span.alias("obs_date")).withColumn("hours", F.lit(0))
    full = days.unionByName(every).groupBy("city_id", "obs_date").agg(F.bit_or("hours").alias("hours"))
    missing = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("hours", h) == 0)
    return full.select(
        "city_id", "obs_date", F.bit_count("hours").alias("hours_observed"), missing.alias("missing_hours")
    ).where("hours_observed < 24")


def curate_poll_list(locations: DataFrame, classified: DataFrame) -> DataFrame:
    """What to do with each active location text: keep, duplicate, unknown or untested.

    The city that the API last answered with decides, not the spelling. Of the
    texts that one city answers to, the one longest on the list is kept.
    `classified` holds every request with its typed values and `fits`.
    """
    answer = F.when(F.col("fits"), F.struct("fetched_at", "request_id", "city_id"))
    answers = classified.groupBy("location").agg(
        F.max(answer).getField("city_id").alias("city_id"), F.bool_or(F.col("status") == 404).alias("not_found")
    )
    active = locations.where("active").groupBy("location").agg(F.min("added_on").alias("added_on"))
    known = active.join(answers, "location", "left")
    first = F.min(null_last_key(["added_on", "location"])).getField("location")
    kept = known.where("city_id is not null").groupBy("city_id").agg(first.alias("kept_location"))
    action = (
        F.when(F.col("location") == F.col("kept_location"), "keep")
        .when(F.col("city_id").isNotNull(), "duplicate")
        .when(F.col("not_found"), "unknown")
        .otherwise("untested")
    )
    return known.join(kept, "city_id", "left").select("location", "city_id", action.alias("action"), "kept_location")
