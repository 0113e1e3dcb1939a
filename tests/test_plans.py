"""Physical plans: no Python evaluation, no cartesian products, pruned scans and targets."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from meteostar.operators import archive, audit, capacity
from meteostar.plans import jobs, load
from meteostar.sources.warehouse import Warehouse

BAD = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|MapInPandas")

# Jobs that only read and return a lazy frame (the model jobs fit first, then score lazily).
READ_ONLY = [
    "dedupe_archive_requests", "parse_observations", "localize_epoch", "conform_staging", "reject_responses",
    "late_arrival_report", "duplicate_poll_report", "weather_condition_counts", "city_name_conflicts",
    "ignored_corrections", "new_cities", "new_calendar_rows", "new_facts", "calendar_attributes", "day_shift",
    "weather_star", "temperature_daily", "temperature_weekly", "temperature_monthly", "thermal_amplitude_daily",
    "precipitation_daily", "precipitation_weekly", "precipitation_monthly", "wind_hourly", "wind_daily",
    "wind_monthly", "archive_daily_summary", "temperature_anomalies", "fill_missing_temperature",
    "heat_spell_islands", "hottest_days_topk", "monthly_extremes", "approx_distinct_instants",
    "approx_temperature_quantiles", "check_not_null", "check_unique", "check_foreign_key", "check_log_levels",
    "data_quality_report", "success_log_rows", "error_log_rows", "step_log_rows", "audit_secret_exposure",
    "api_failure_rate", "poll_coverage_gaps", "outage_spans", "approx_top_locations", "task_outcome_summary",
    "task_duration_quantiles", "table_footprint", "warehouse_footprint", "table_growth", "warehouse_growth",
    "storage_growth_by_day", "logical_size", "ingest_growth", "location_slugs", "location_variants",
    "build_request_urls", "sample_responses_per_city", "wind_direction_rose", "humidity_extremes_monthly",
    "stale_observation_report", "load_duration_trend", "precipitation_streaks",
    "temperature_forecast", "rain_nowcast", "climate_clusters", "rain_between_polls", "poll_weather_api",
    "city_name_history", "reconcile_fact_with_archive", "monthly_climate_bulletin", "service_level_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not BAD.search(plan), plan


def test_staging_scan_reads_only_the_columns_it_needs(spark, sf0001):
    text = jobs.new_facts(spark, sf0001)._jdf.queryExecution().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", jobs.new_facts(spark, sf0001)._jdf.queryExecution()
                         .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    archive_scan = [s for s in schemas if "body" in s]
    assert archive_scan and all("url" not in s and "error" not in s for s in archive_scan), text


def test_load_reads_only_the_batch_months_of_the_fact(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create()
    staged = archive.stage_responses(jobs._responses(spark, sf0001))
    load.load_cities(wh, staged, "L0")
    load.load_facts(wh, staged, "L0")
    one_day = archive.with_fact_key(staged).select("obs_date").first()[0]
    target = load.fact_for_dates(wh, [one_day])
    formatted = target._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert re.search(r"PartitionFilters: \[.*obs_month", formatted), formatted
    assert re.search(r"PushedFilters: \[.*obs_date", formatted), formatted
    months = {r.obs_month for r in target.select("obs_month").distinct().collect()}
    assert months == {f"{one_day.year:04d}-{one_day.month:02d}"}


def test_file_listing_of_live_tables_matches_the_file_system(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create()
    load.stage_only(wh, jobs._responses(spark, sf0001))
    scans = {k: v for k, v in wh.raw_scans().items() if k == ("stg", "stg_weather")}
    listing = capacity.files_of_tables(scans).collect()
    assert listing
    total_rows = 0
    for r in listing:
        path = r.file_path.removeprefix("file:")
        assert os.stat(path).st_size == r.n_bytes
        total_rows += r.n_rows
    assert total_rows == wh.read("stg_weather").count()
    footprint = capacity.table_footprint(spark.createDataFrame(listing)).first()
    assert footprint.files == len(listing)


def test_warehouse_tables_are_queryable_with_sql(spark, sf0001):
    wh = jobs.warehouse_with_history(spark, sf0001, "test-views")
    views = wh.register_views(prefix="t_")
    assert "t_fact_weather" in views
    n = spark.sql("SELECT count(*) FROM t_fact_weather f JOIN t_dim_city c USING (city_id)").first()[0]
    assert n == jobs._fact(spark, sf0001).join(jobs._cities(spark, sf0001), "city_id").count()
    assert spark.sql("SELECT count(*) FROM t_stg_weather").first()[0] == 0


def test_nowcast_learns_and_scores_without_parsing_again(spark, sf0001):
    plan = jobs.rain_nowcast(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "rain_1h" in plan


def test_nowcast_scores_in_a_session_that_has_observed_a_query(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert jobs.rain_nowcast(spark, sf0001).collect()


def test_a_long_scope_is_a_range_that_keeps_every_value(spark):
    runs = [f"run{i:05d}" for i in range(audit.MOST_LISTED + 1)]
    df = spark.createDataFrame([(r,) for r in ["a", *runs, "z"]], "batch_id string")
    assert df.where(audit.in_scope("batch_id", runs)).count() == len(runs)
    assert df.where(audit.in_scope("batch_id", runs[::2])).count() == len(runs[::2])
    assert str(audit.in_scope("batch_id", runs)).count("run") == 2


def test_steps_of_a_replay_follow_the_rows():
    sizes = [(f"run{i}", 10) for i in range(6)]
    assert load.steps_of_runs(sizes, 1000) == load.steps_of_runs(sizes, None) == [("run0", "run5")]
    assert load.steps_of_runs(sizes, 25) == [("run0", "run2"), ("run3", "run5")]
    assert load.steps_of_runs(sizes, 1000, 4) == [("run0", "run3"), ("run4", "run5")]
    assert load.steps_of_runs([], 25) == []
