"""Jobs over a folder of input tables: one function per question, `(spark, folder)`.

Each job reads the tables it needs from `folder` (one Parquet file per
table, named after the table), composes operators and returns a DataFrame;
nothing is collected. Jobs that write (loads, staging, the audit log) write
under a fresh folder inside the cluster's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.functions import calendar
from meteostar.functions.text import exposes_key, mask_key
from meteostar.operators import (
    analytics, archive, audit, capacity, locations, metrics, models, operations, quality, star,
)
from meteostar.plans import load, poll, summaries
from meteostar.schemas import CALENDAR, FACTS
from meteostar.sources.tables import materialize, new_work_dir, read_table
from meteostar.sources.warehouse import Warehouse

# Endpoint of the current-weather service; deployments pass their own.
WEATHER_API_URL = "https://api.weather-feed.test/data/2.5/weather"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "loaded_observations")


def _cities(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "loaded_cities")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "weather_responses")


def _staged(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return archive.stage_responses(_responses(spark, folder), extra)


# --------------------------------------------------------------- archive
def dedupe_archive_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The response archive with repeated copies of a request removed."""
    return archive.dedupe_requests(_responses(spark, folder))


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every successful body flattened to its observation fields, unparseable ones flagged."""
    return archive.parse_observations(_responses(spark, folder))


def localize_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Observation epochs as local zone-less time at UTC-3, with date and time."""
    return archive.localize_epoch(_responses(spark, folder))


def conform_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging values of every 200 response, with a fits flag."""
    return archive.conform_staging(_responses(spark, folder))


def reject_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every request that stages no row, with the reason class."""
    return archive.rejected_rows(archive.classify_requests(_responses(spark, folder)))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll run, staged rows fetched more than an hour after observation."""
    return operations.late_arrival_report(archive.classify_requests(_responses(spark, folder)))


def duplicate_poll_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observations staged by several requests, and how many versions they have."""
    return operations.duplicate_poll_report(_staged(spark, folder))


def weather_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reported weather conditions of staged observations, by count and cities."""
    classified = archive.classify_requests(_responses(spark, folder), with_conditions=True)
    return analytics.weather_condition_counts(classified)


def sample_responses_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent sample of staged observations from every city.

    The sampler reads the staged rows in several branches, so they are
    written once to the shared folder instead of parsed per branch.
    """
    staged = materialize(spark, _staged(spark, folder), "staged")
    return analytics.sample_per_city(staged)


def city_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """City ids known under more than one name."""
    return analytics.city_name_conflicts(_staged(spark, folder), _cities(spark, folder))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Archive observations that disagree with the loaded fact of the same key."""
    return analytics.ignored_corrections(_staged(spark, folder), _fact(spark, folder))


def city_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of a city with the time it was in use, which the insert-only dimension forgets."""
    return analytics.city_name_history(_staged(spark, folder, ["fetched_at"]))


def reconcile_fact_with_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and month, what of the loaded fact agrees with the archive, differs, is missing or has no source."""
    return analytics.reconcile_with_archive(_fact(spark, folder), _staged(spark, folder))


# ------------------------------------------------------------------ star
def new_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities the archive would add to the city dimension."""
    return star.new_cities(_staged(spark, folder), _cities(spark, folder))


def new_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Observed instants the loaded calendar lacks, with attributes."""
    return star.new_calendar_rows(_staged(spark, folder), star.fact_instants(_fact(spark, folder)))


def new_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged observations with unloaded fact keys, duplicates kept."""
    return star.new_facts(_staged(spark, folder), _fact(spark, folder))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every distinct local instant of the loaded fact."""
    return star.fact_instants(_fact(spark, folder)).select(*calendar.calendar_columns())


def day_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded observations and distinct instants per day shift."""
    fact = _fact(spark, folder)
    return fact.groupBy(calendar.day_shift("obs_time").alias("shift")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("obs_date", "obs_time").alias("n_instants"),
    )


def weather_star(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded measurement with its city name and calendar attributes."""
    return star.weather_star(_fact(spark, folder), _cities(spark, folder))


# --------------------------------------------------------------- metrics
def temperature_daily(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.temperature_daily(_fact(spark, folder))


def temperature_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.temperature_weekly(_fact(spark, folder))


def temperature_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.temperature_monthly(_fact(spark, folder))


def thermal_amplitude_daily(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.thermal_amplitude_daily(_fact(spark, folder))


def precipitation_daily(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.precipitation_daily(_fact(spark, folder))


def precipitation_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.precipitation_weekly(_fact(spark, folder))


def precipitation_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.precipitation_monthly(_fact(spark, folder))


def wind_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.wind_hourly(_fact(spark, folder))


def wind_daily(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.wind_daily(_fact(spark, folder))


def wind_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.wind_monthly(_fact(spark, folder))


def wind_direction_rose(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.wind_direction_rose(_fact(spark, folder))


def rain_between_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Rain per city and day without overlapping polls, and the time that no poll covers."""
    return metrics.rain_between_polls(_fact(spark, folder))


def region_weather_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weather of the whole region per hour, day, week and month."""
    return metrics.region_weather_report(_fact(spark, folder))


def dew_point_daily(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.dew_point_daily(_fact(spark, folder))


def archive_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature and amplitude per city, straight from the raw responses.

    The archive is parsed, localised and typed, reduced to one row per fact
    key, joined to the city dimension it would load, and aggregated per city
    and local day in one pass.
    """
    staged = materialize(spark, _staged(spark, folder), "staged")
    cities = star.load_city_dimension(staged, _cities(spark, folder))
    facts = star.one_row_per_key(archive.with_fact_key(staged))
    named = facts.join(cities, "city_id", "inner")
    t = F.col("temperature")
    return named.groupBy("city_id", "city_name", "obs_date").agg(
        F.count(t).alias("n_obs"),
        (F.sum(t).cast("double") / F.count(t)).alias("mean_temperature"),
        (F.max(t) - F.min(t)).cast("decimal(6,2)").alias("amplitude"),
    )


# ------------------------------------------------------------- analytics
def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.temperature_anomalies(_fact(spark, folder))


def fill_missing_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fill_missing_temperature(_fact(spark, folder))


def heat_spell_islands(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heat_spell_islands(_fact(spark, folder))


def precipitation_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive rainy (at least 1 mm) or dry observed days per city."""
    return analytics.precipitation_streaks(_fact(spark, folder))


def hottest_days_topk(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hottest_days_topk(_fact(spark, folder), _cities(spark, folder))


def monthly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_extremes(_fact(spark, folder))


def monthly_climate_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """How warm and wet every city's months were beside the same month of other years."""
    return analytics.monthly_climate_bulletin(_fact(spark, folder), _cities(spark, folder))


def humidity_extremes_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.humidity_extremes_monthly(_fact(spark, folder))


def stale_observation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and month, staged observations fetched more than a day after they were observed."""
    return operations.stale_observation_report(archive.classify_requests(_responses(spark, folder)))


def load_duration_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, load attempts, their mean and longest duration, and the share of runs retried."""
    return operations.load_duration_trend(_t(spark, folder, "task_runs"))


def service_level_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per local day, whether three poll runs were complete within ten minutes each."""
    return operations.service_level_report(_t(spark, folder, "task_runs"))


def approx_distinct_instants(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_instants(_fact(spark, folder))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_temperature_quantiles(_fact(spark, folder))


# --------------------------------------------------------------- quality
def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_cities(spark, folder), _fact(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_fact(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_key(_fact(spark, folder), _cities(spark, folder))


def check_log_levels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_log_levels(_t(spark, folder, "audit_entries"))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(
        _cities(spark, folder), _fact(spark, folder), _t(spark, folder, "audit_entries")
    )


# ----------------------------------------------------------------- audit
def success_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.success_log_rows(_responses(spark, folder))


def error_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.error_log_rows(_responses(spark, folder))


def step_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audit.step_log_rows(_t(spark, folder, "task_runs"))


def audit_secret_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows whose stored URL exposes an API key, with a masked copy."""
    log = _t(spark, folder, "audit_entries")
    return log.filter(exposes_key("url")).select("log_id", mask_key("url").alias("url_masked"))


# ------------------------------------------------------------ operations
def api_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return operations.api_failure_rate(_responses(spark, folder))


def poll_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return operations.poll_coverage_gaps(_t(spark, folder, "locations"), _responses(spark, folder))


def hourly_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Clock hours without any observation, per city and day."""
    return operations.hourly_coverage_gaps(_fact(spark, folder))


def curate_poll_list(spark: SparkSession, folder: str) -> DataFrame:
    """Which active locations to keep polling, by the city the API answers with."""
    classified = archive.classify_requests(_responses(spark, folder))
    return operations.curate_poll_list(_t(spark, folder, "locations"), classified)


def outage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive failed requests per location; requests are deduplicated once."""
    responses = materialize(spark, operations.request_log(_responses(spark, folder)), "requests")
    return operations.outage_spans(responses, deduplicated=True)


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    return operations.approx_top_locations(_responses(spark, folder))


def task_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    return operations.task_outcome_summary(_t(spark, folder, "task_runs"))


def task_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return operations.task_duration_quantiles(_t(spark, folder, "task_runs"))


# -------------------------------------------------------------- capacity
def table_footprint(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.table_footprint(_t(spark, folder, "table_files"))


def warehouse_footprint(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.warehouse_footprint(_t(spark, folder, "table_files"))


def table_growth(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.table_growth(_t(spark, folder, "table_files"))


def warehouse_growth(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.warehouse_growth(_t(spark, folder, "table_files"))


def storage_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.storage_growth_by_day(_t(spark, folder, "table_files"))


def logical_size(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.logical_size(_cities(spark, folder))


def ingest_growth(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.ingest_growth(_fact(spark, folder))


def plan_warehouse_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the star tables over ten years, from the poll list and the measured polls per day."""
    return capacity.plan_growth(_t(spark, folder, "locations"), _responses(spark, folder))


# ------------------------------------------------------------- locations
def location_slugs(spark: SparkSession, folder: str) -> DataFrame:
    return locations.location_slugs(_t(spark, folder, "locations"))


def location_variants(spark: SparkSession, folder: str) -> DataFrame:
    return locations.location_variants(_t(spark, folder, "locations"))


def build_request_urls(spark: SparkSession, folder: str) -> DataFrame:
    return locations.build_requests(_t(spark, folder, "locations"), WEATHER_API_URL)


def poll_weather_api(spark: SparkSession, folder: str) -> DataFrame:
    """The latest answer for every active location, from the archive of API calls."""
    return poll.poll_archive(_t(spark, folder, "locations"), _responses(spark, folder), "poll")


def run_poll_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One whole poll cycle onto the loaded tables, and what became of each active location."""
    wh = warehouse_with_history(spark, folder, "cycle")
    return poll.run_poll_cycle(wh, _t(spark, folder, "locations"), _responses(spark, folder), "cycle")


# ----------------------------------------------------------------- loads
def warehouse_with_history(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A fresh warehouse under the shared folder, with the loaded tables attached as history.

    The loaded city dimension, fact and audit entries are attached, not
    copied; the loaded calendar is the distinct instants of the loaded fact.
    """
    cities = _cities(spark, folder)
    fact = _fact(spark, folder)
    base = {
        "dim_city": cities,
        "fact_weather": fact,
        "dim_calendar": star.fact_instants(fact).select(*calendar.calendar_columns()),
        "audit_log": _t(spark, folder, "audit_entries"),
    }
    wh = Warehouse(spark, new_work_dir(spark, purpose), base)
    wh.create()
    return wh


def stage_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the archive into a staging table by batch, quarantining the rest; staging read back."""
    wh = Warehouse(spark, new_work_dir(spark, "stage"))
    wh.create()
    load.stage_only(wh, _responses(spark, folder))
    return wh.read("stg_weather").select(*archive.STAGED_COLUMNS)


def clear_staging_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the archive, load its earliest poll run, then remove that run from staging.

    Returns the staging table read back: every other batch, unchanged.
    """
    responses = _responses(spark, folder)
    wh = warehouse_with_history(spark, folder, "clear")
    load.stage_only(wh, responses)
    first_batch = responses.agg(F.min("batch_id")).first()[0]
    load.load_staged_batch(wh, first_batch)
    return wh.read("stg_weather").select("request_id", "batch_id")


def warehouse_of_loaded(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A warehouse of its own that holds the loaded cities and facts, written as its tables."""
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    wh.append("dim_city", _cities(spark, folder).withColumn("batch_id", F.lit(None)))
    wh.append("fact_weather", _fact(spark, folder).withColumn("batch_id", F.lit(None)))
    return wh


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create what is missing around the loaded city dimension and fact, and list the five tables.

    Existing tables keep their rows, so creating them again changes nothing.
    """
    return warehouse_of_loaded(spark, folder, "create").create()


def verify_loaded_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archive onto the loaded tables, then check every key and reference as stored."""
    wh = warehouse_of_loaded(spark, folder, "verify")
    wh.create()
    wh.append("dim_calendar", calendar_attributes(spark, folder).withColumn("batch_id", F.lit(None)))
    staged = materialize(spark, _staged(spark, folder), "staged")
    load.load_cities(wh, staged, "archive")
    load.load_calendar(wh, staged, "archive")
    load.load_facts(wh, staged, "archive")
    return quality.verify_star(wh.read("dim_city"), wh.read("dim_calendar"), wh.read("fact_weather"))


def maintain_daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive's poll runs in order, with the daily summary brought up to date after each."""
    wh = warehouse_of_loaded(spark, folder, "summaries")
    wh.create()
    summaries.refresh_summary(wh)
    load.replay_runs(wh, _staged(spark, folder), after_step=lambda rows: summaries.refresh_summary(wh, rows))
    return summaries.daily_summary(wh)


def load_city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The city dimension after loading the archive's new cities."""
    wh = warehouse_with_history(spark, folder, "cities")
    load.load_cities(wh, _staged(spark, folder), "archive")
    return wh.read("dim_city").select("city_id", "city_name")


def load_calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension after loading the archive's new instants."""
    wh = warehouse_with_history(spark, folder, "calendar")
    load.load_calendar(wh, _staged(spark, folder), "archive")
    return wh.read("dim_calendar").select(*[c.name for c in CALENDAR.fields])


def load_weather_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows a load of the whole archive adds: dimensions first, then unseen keys."""
    wh = warehouse_with_history(spark, folder, "facts")
    staged = _staged(spark, folder)
    load.load_cities(wh, staged, "archive")
    load.load_facts(wh, staged, "archive")
    added = wh.read("fact_weather", include_base=False).filter(F.col("batch_id") == "archive")
    return added.select(*[c.name for c in FACTS.fields])


def apply_archived_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rewritten with the archive's later corrections, one row per key."""
    corrected = star.apply_corrections(_fact(spark, folder), _staged(spark, folder, ["fetched_at"]))
    return materialize(spark, corrected, "corrected-fact")


def recover_facts_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load what the fact lacks from the bodies in the audit log; the rows added.

    Bodies are staged like fresh responses, with their log id as request id, so
    unusable ones land in the quarantine with a reason.
    """
    wh = warehouse_with_history(spark, folder, "recover")
    logged = _t(spark, folder, "audit_entries").where("response_json is not null").select(
        F.col("log_id").alias("request_id"), F.lit("audit-log").alias("batch_id"), F.lit(None).cast("string").alias("location"),
        "url", F.lit(200).alias("status"), F.col("response_json").alias("body"), F.lit(None).cast("string").alias("error"),
        F.col("inserted_at").cast("timestamp").alias("fetched_at"),
    )
    load.stage_only(wh, logged)
    staged = wh.read("stg_weather")
    load.load_cities(wh, staged, "audit-log")
    load.load_calendar(wh, staged, "audit-log")
    load.load_facts(wh, staged, "audit-log")
    return wh.read("fact_weather", include_base=False).select(*[c.name for c in FACTS.fields])


def load_warehouse_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One full load of the archive against the loaded tables, summarised in one row."""
    wh = warehouse_with_history(spark, folder, "load")
    summary = load.load_batch(
        spark, wh, _responses(spark, folder), load_id="archive", task_runs=_t(spark, folder, "task_runs")
    )
    return load.summary_frame(spark, summary)


def replay_archive_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load every poll run in order from the loaded tables; the facts each run added."""
    wh = warehouse_with_history(spark, folder, "replay")
    load.replay_runs(wh, _staged(spark, folder))
    added = wh.read("fact_weather", include_base=False)
    return added.select("batch_id", *[c.name for c in FACTS.fields])


def write_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append request and step audit rows to the log with new ids; the appended rows."""
    wh = warehouse_with_history(spark, folder, "audit")
    responses = _responses(spark, folder)
    entries = (
        audit.request_entries(audit.success_log_rows(responses))
        .unionByName(audit.request_entries(audit.error_log_rows(responses)))
        .unionByName(audit.step_entries(audit.step_log_rows(_t(spark, folder, "task_runs"))))
    )
    load.write_audit_log(wh, entries)
    appended = wh.read("audit_log", include_base=False)
    return appended.select("batch_id", "entry_key", "log_id", "code", "level",
                           F.col("url").alias("url_masked"), "inserted_at")


# ---------------------------------------------------------------- models
def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean temperature per city predicted for the held-out final half-year."""
    return models.temperature_forecast(_staged(spark, folder))


def rain_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of rain for each held-out staged observation, from its other measures.

    Learning reads the observations several times, so they are parsed and written once.
    """
    return models.rain_nowcast(materialize(spark, _staged(spark, folder), "nowcast-observations"))


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Climate type of every city from its monthly temperature, rain and humidity profile."""
    return models.climate_clusters(_fact(spark, folder))
