"""Reports and repairs on a few hand-written rows, with the answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from meteostar.operators import analytics, capacity, metrics, operations, sequences
from meteostar.plans import jobs
from tests.conftest import scale_dir

FACT = "city_id long, obs_date date, obs_time string, temperature decimal(5,2), humidity smallint, wind_speed decimal(5,2), rain_1h decimal(6,2)"


def fact(spark, *rows):
    return spark.sql(f"select inline(from_json('{json.dumps([dict(zip(FIELDS, r, strict=True)) for r in rows])}', 'array<struct<{TYPES}>>'))")


FIELDS = [f.split()[0] for f in FACT.split(", ")]
TYPES = ", ".join(f.replace(" ", ": ", 1) for f in FACT.split(", "))


def test_region_means_count_observations_and_rain_counts_cities(spark):
    rows = fact(
        spark,
        (1, "2023-12-31", "23:05:00", 20, 50, 1, 2), (1, "2023-12-31", "23:50:00", 22, 50, 3, 5),
        (2, "2024-01-01", "00:10:00", 30, 50, None, None),
    )
    got = {(r.grain, str(r.period_start)[:13]): r for r in metrics.region_weather_report(rows).collect()}
    # The week of Sunday, 31 December is split at New Year.
    assert {k for k in got if k[0] == "week"} == {("week", "2023-12-31 00"), ("week", "2024-01-01 00")}
    hour = got["hour", "2023-12-31 23"]
    assert (hour.cities, hour.mean_temperature, float(hour.amplitude), hour.mean_wind_speed, hour.rain_mm) == (1, 21.0, 2.0, 2.0, 5.0)
    assert got["month", "2024-01-01 00"].mean_wind_speed is None and len(got) == 8


def test_dew_point(spark):
    rows = fact(spark, (1, "2024-01-01", "00:00:00", 20, 50, 1, 0), (2, "2024-01-01", "00:00:00", 12, 100, 1, 0), (3, "2024-01-01", "00:00:00", 12, 101, 1, 0))
    got = {r.city_id: (r.n_obs, r.mean_dew_point) for r in metrics.dew_point_daily(rows).collect()}
    assert got[1] == (1, pytest.approx(9.2552, abs=1e-4)) and got[2] == (1, pytest.approx(12)) and got[3] == (0, None)


def test_coverage_gaps_include_days_without_rows(spark):
    full = [(1, "2024-01-01", f"{h:02}:00:00", 1, 1, 1, 1) for h in range(24)]
    rows = fact(spark, *full, (1, "2024-01-03", "05:00:00", None, None, None, None), (1, "2024-01-03", "05:30:00", 1, 1, 1, 1))
    got = {str(r.obs_date): (r.hours_observed, r.missing_hours) for r in operations.hourly_coverage_gaps(rows).collect()}
    assert got == {"2024-01-02": (0, list(range(24))), "2024-01-03": (1, [h for h in range(24) if h != 5])}


def test_planned_growth(spark):
    listed = spark.range(20).selectExpr("cast(id as string) location", "id < 18 active")
    polls = spark.range(6).selectExpr("cast(id as string) batch_id", "timestamp_seconds(1700000000 + 86400 * (id div 3)) fetched_at")
    got = {r.table_name: r for r in capacity.plan_growth(listed, polls).collect()}
    assert tuple(got["fact_weather"])[1:5] == (54, 1944, 58320, 709560)
    assert got["dim_city"].planned_bytes == 18 * 514 and got["dim_calendar"].rows_per_day == 3
    assert all(r.rows_per_day == 0 for r in capacity.plan_growth(listed, polls.limit(0)).collect())


def test_poll_list_keeps_one_text_for_each_answering_city(spark):
    listed = spark.sql("select * from values ('b', true, date'2023-01-01'), ('a', true, date'2023-01-01'), ('c', true, date'2022-01-01'), "
                       "('lost', true, null), ('new', true, null), ('off', false, null) as t(location, active, added_on)")
    requests = spark.sql("select *, timestamp_seconds(request_id) fetched_at from values (1, 'a', 200, true, 7L), (2, 'b', 200, true, 7L), (3, 'c', 200, true, 7L), "
                         "(4, 'c', 200, true, 8L), (5, 'lost', 404, false, null) as t(request_id, location, status, fits, city_id)")
    got = {r.location: (r.city_id, r.action, r.kept_location) for r in operations.curate_poll_list(listed, requests).collect()}
    assert got == {"a": (7, "keep", "a"), "b": (7, "duplicate", "a"), "c": (8, "keep", "c"), "lost": (None, "unknown", None), "new": (None, "untested", None)}


def test_a_run_past_midnight_counts_once(spark):
    start = dt.datetime(2024, 1, 1, 23, 50, tzinfo=dt.timezone.utc)
    rows = [("r", "load_warehouse", n, start + dt.timedelta(minutes=m), start + dt.timedelta(minutes=m + 1)) for n, m in [(1, 0), (2, 20)]]
    runs = spark.createDataFrame(rows, "run_id string, task_id string, try_number int, started_at timestamp, ended_at timestamp")
    day = operations.load_duration_trend(runs).collect()
    assert [(str(r.day), r.runs, r.attempts, r.retried_share) for r in day] == [("2024-01-01", 1, 2, 1.0)]


def test_applying_corrections_again_changes_nothing(spark):
    source, folder = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="corrected-")
    first = jobs.apply_archived_corrections(spark, source)
    os.symlink(os.path.join(source, "weather_responses.parquet"), os.path.join(folder, "weather_responses.parquet"))
    first.drop("corrected").write.parquet(os.path.join(folder, "loaded_observations.parquet"))
    again = jobs.apply_archived_corrections(spark, folder)
    assert first.where("corrected").count() > 0 and again.where("corrected").count() == 0
    assert first.drop("corrected").exceptAll(again.drop("corrected")).isEmpty()


def test_recovered_facts_are_unseen_and_unique(spark):
    folder = scale_dir("sf0.001")
    key = ["city_id", "obs_date", "obs_time"]
    added = jobs.recover_facts_from_log(spark, folder)
    assert added.count() == added.select(key).distinct().count() > 0
    assert added.join(spark.read.parquet(f"{folder}/loaded_observations.parquet"), key, "left_semi").isEmpty()


def test_runs_go_on_across_chunks(spark):
    rows = [(1, 0, "a"), (2, 0, "a"), (10, 1, "a"), (11, 1, "b"), (12, 1, "b"), (30, 3, "b"), (31, 3, None), (40, 4, None), (41, 4, "a")]
    df = spark.createDataFrame([("k", at, chunk, v) for at, chunk, v in rows], "k string, at int, chunk int, v string")
    got = sorted(tuple(r)[1:5] for r in sequences.value_runs(df, ["k"], "chunk", "at", "v", "at").collect() if r.v)
    assert got == [("a", 1, 11, 3), ("a", 41, None, 1), ("b", 11, 31, 3)]


def test_a_city_gets_an_old_name_back(spark):
    answers = spark.sql("select 7L city_id, timestamp_ntz'2024-01-01' + make_dt_interval(day) observed_at, name city_name, id request_id, timestamp_seconds(fetched) fetched_at "
                        "from values (0, 'Old', 1, 10), (1, 'New', 2, 20), (2, 'Old', 3, 30), (2, 'New', 4, 25), (3, 'Old', 5, 40) as t(day, name, id, fetched)")
    got = sorted((str(r.valid_from)[:10], r.city_name, str(r.valid_to)[:10], r.instants) for r in analytics.city_name_history(answers).collect())
    assert got == [("2024-01-01", "Old", "2024-01-02", 1), ("2024-01-02", "New", "2024-01-03", 1), ("2024-01-03", "Old", "None", 2)]


def test_a_month_is_no_part_of_its_own_normal(spark):
    rows = fact(spark, (1, "2022-01-05", "00:00:00", 10, 1, 1, 1), (1, "2023-01-05", "00:00:00", 20, 1, 1, 3), (1, "2023-01-05", "00:30:00", 22, 1, 1, 2),
                (1, "2024-01-05", "00:00:00", None, 1, 1, None), (1, "2024-02-05", "00:00:00", 5, 1, 1, None))
    cities = spark.createDataFrame([(1, "Here")], "city_id long, city_name string")
    got = {r.year_month: tuple(r)[3:] for r in analytics.monthly_climate_bulletin(rows, cities).collect()}
    assert got["2022-01"] == (10, 21, 1, 1.5, 2) and got["2024-01"] == (None, 15.5, 0, 2, 2) and got["2024-02"] == (5, None, 0, None, 0)


def test_service_level_lists_days_without_runs(spark):
    runs = spark.sql("select run run_id, task task_id, n try_number, state, timestamp_seconds(10800 + s) started_at, timestamp_seconds(10800 + e) ended_at "
                     "from values ('a', 'x', 1, 'failed', 0, 10), ('a', 'x', 2, 'success', 500, 599), ('a', 'y', 1, 'skipped', 1, 2), ('b', 'x', 1, 'success', 5, 605), "
                     "('c', 'x', 1, 'success', 172800, 172801), ('c', 'y', 1, null, 172800, null) as t(run, task, n, state, s, e)")
    got = [tuple(r)[1:] for r in operations.service_level_report(runs, daily_runs=1).sort("day").collect()]
    assert got == [(2, 2, 1, 600, True), (0, 0, 0, None, False), (1, 0, 0, None, False)]


def test_hot_days_in_a_row_make_one_spell(spark):
    days = [("01", 30), ("02", 34), ("03", 29), ("04", 31), ("06", 32)]
    rows = fact(spark, *[(1, f"2024-01-{d}", "12:00:00", t, 1, 1, 0) for d, t in days], (1, "2024-01-02", "13:00:00", 10, 1, 1, 0))
    got = sorted((str(r.start_date), str(r.end_date), r.days, r.peak_temperature) for r in analytics.heat_spell_islands(rows).collect())
    assert got == [("2024-01-01", "2024-01-02", 2, 34), ("2024-01-04", "2024-01-04", 1, 31), ("2024-01-06", "2024-01-06", 1, 32)]


def test_gaps_are_filled_in_proportion_to_time(spark):
    rows = fact(spark, (1, "2024-01-01", "23:00:00", 10, 1, 1, 0), (1, "2024-01-01", "23:00:00", 12, 1, 1, 0), (1, "2024-01-02", "00:00:00", None, 1, 1, 0),
                (1, "2024-01-02", "03:00:00", 19, 1, 1, 0), (1, "2024-01-02", "04:00:00", None, 1, 1, 0))
    got = {r.obs_time: r.filled for r in analytics.fill_missing_temperature(rows).collect()}
    assert got == {"00:00:00": pytest.approx(13), "04:00:00": None}


def test_extremes_name_their_first_instant(spark):
    rows = fact(spark, (1, "2024-01-02", "05:00:00", 9, 1, 1, 0), (1, "2024-01-01", "06:00:00", 9, 1, 1, 0), (1, "2024-01-03", "00:00:00", -1, 1, 1, 0), (1, "2024-01-03", "01:00:00", None, 1, 1, 0))
    assert [tuple(map(str, r)) for r in analytics.monthly_extremes(rows).collect()] == [
        ("1", "2024-01", "9.00", "2024-01-01 06:00:00", "-1.00", "2024-01-03 00:00:00")]


def test_only_values_far_from_the_months_mean_are_anomalies(spark):
    usual = [(1, "2024-01-01", f"{h:02}:00:00", 20 + h % 2, 1, 1, 0) for h in range(20)]
    rows = fact(spark, *usual, (1, "2023-01-01", "00:00:00", 40, 1, 1, 0), (1, "2024-02-01", "00:00:00", 40, 1, 1, 0))
    assert [(str(r.obs_date), r.z > 4) for r in analytics.temperature_anomalies(rows).collect()] == [("2023-01-01", True)]


def test_outages_end_with_the_next_success(spark):
    requests = spark.sql("select id request_id, 'b' batch_id, 'here' location, status, timestamp_seconds(s) fetched_at from values "
                         "(1L, 500, 0), (1L, 500, 0), (2L, null, 4000), (3L, 200, 9000), (4L, 404, 9001), (5L, 200, 9001), (6L, 429, 99999) as t(id, status, s)")
    got = sorted((r.first_request_id, r.failures, (r.end_at - r.start_at).seconds, r.recovered_at is None) for r in operations.outage_spans(requests).collect())
    assert got == [(1, 2, 4000, False), (4, 1, 0, False), (6, 1, 0, True)]


def test_the_last_attempt_decides_a_task(spark):
    runs = spark.sql("select run run_id, 'load' task_id, n try_number, state from values ('a', 1, 'up_for_retry'), ('a', 1, 'up_for_retry'), ('a', 2, 'success'), "
                     "('b', 1, 'success'), ('b', 2, null) as t(run, n, state)")
    (task,) = operations.task_outcome_summary(runs).collect()
    assert (task.runs, task.attempts, task.successes, task.retries, task.unknown, task.final_success_rate) == (2, 4, 2, 1, 1, 0.5)
