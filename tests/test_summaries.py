"""Checks of the stored star schema, and the daily summary that loads keep up to date."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meteostar.operators import archive, metrics, summaries
from meteostar.plans import jobs, load
from meteostar.plans.summaries import daily_summary, refresh_summary, summary_updates
from tests.compare import same_rows, spark_rows

DAY = dt.date(2025, 3, 1)


def test_creating_tables_keeps_existing_rows(spark, sf0001):
    wh = jobs.warehouse_of_loaded(spark, sf0001, "test-create")
    cities, facts = wh.read("dim_city").count(), wh.read("fact_weather").count()
    assert cities and facts
    first, again = (sorted(map(tuple, wh.create().collect())) for _ in range(2))
    assert first == again and len(first) == 5 and all(exists for _, _, exists in first)
    assert (wh.read("dim_city").count(), wh.read("fact_weather").count()) == (cities, facts)
    wh.create(reset=True)
    assert wh.read("dim_city").isEmpty() and wh.read("fact_weather").isEmpty()


def assert_up_to_date(wh):
    (_, got), (_, want) = (spark_rows(f) for f in (daily_summary(wh), summaries.summarize_days(wh.read("fact_weather"))))
    ok, why = same_rows(got, want)
    assert ok, why


def test_summary_follows_loads_late_rows_and_repeats(spark, sf0001):
    wh = jobs.warehouse_of_loaded(spark, sf0001, "test-summary")
    wh.create()
    assert refresh_summary(wh) and refresh_summary(wh) == []
    staged = archive.stage_responses(jobs._responses(spark, sf0001)).cache()
    runs = sorted(r[0] for r in staged.select("batch_id").distinct().collect())
    for runs_of_step in (runs[6:], runs[:6]):  # the earlier half comes late
        part = staged.where(F.col("batch_id").isin(runs_of_step))
        load.load_cities(wh, part, "L")
        load.load_facts(wh, part, "L")
        months = refresh_summary(wh, part)
        assert months and refresh_summary(wh, part) == [] == refresh_summary(wh)
        assert_up_to_date(wh)
        load.load_facts(wh, part, "L")
        assert refresh_summary(wh, part) == []


def test_summary_is_brought_up_to_date_after_each_run(spark):
    cols = "city_id long, obs_date date, obs_time string, temperature decimal(5,2), wind_speed decimal(5,2), rain_1h decimal(6,2), run string"
    rows = [  # made up for the test
        (1, DAY, "10:00:00", D("20"), None, D("2"), None), (1, DAY, "10:10:00", D("22"), D("3"), D("5"), "a"),
        (1, DAY, "10:20:00", None, D("1"), D("4"), "b"), (1, DAY, "11:00:00", D("9"), None, None, "b"),
        (1, DAY, "11:30:00", D("10"), None, D("1"), "c"), (2, DAY, "11:30:00", None, None, None, "b"),
    ]
    fact = spark.createDataFrame(rows, cols)
    got = summaries.summarize_runs(fact)
    for run in (None, "a", "b", "c"):
        added = F.col("run").isNull() if run is None else F.col("run").isNull() | (F.col("run") <= run)
        (_, want), changed = spark_rows(summaries.summarize_days(fact.where(added))), got.where(F.col("run").eqNullSafe(F.lit(run)))
        assert {tuple(r) for r in changed.select(*summaries.SUMMARY_COLUMNS).collect()} <= set(map(tuple, want)) and changed.count()
    (_, newest), (_, want) = (spark_rows(f) for f in (got.where("newest").drop("run", "newest"), summaries.summarize_days(fact)))
    ok, why = same_rows(newest, want)
    assert ok, why


def test_replay_keeps_the_summary_after_every_run(spark, sf0001):
    wh = jobs.warehouse_of_loaded(spark, sf0001, "test-runs")
    wh.create()
    refresh_summary(wh)
    load.replay_runs(wh, archive.stage_responses(jobs._responses(spark, sf0001)), after_step=lambda rows: refresh_summary(wh, rows))
    assert_up_to_date(wh)
    added = wh.read("fact_weather").where("batch_id is not null").select("batch_id", "city_id", "obs_date").distinct()
    updates = summary_updates(wh).select("run", "city_id", "obs_date")
    assert sorted(map(tuple, updates.collect())) == sorted(map(tuple, added.collect()))


def test_a_half_written_month_is_ignored_and_made_up_for(spark, sf0001):
    wh = jobs.warehouse_of_loaded(spark, sf0001, "test-half")
    wh.create()
    refresh_summary(wh)
    month = wh.read("daily_summary").first().obs_month
    half = wh.read("daily_summary").where(F.col("obs_month") == month).limit(1)
    wh.append("daily_summary", half.withColumns({"refreshed": F.col("refreshed") + 1, "month_facts": F.col("month_facts") + 5}))
    assert_up_to_date(wh)


@pytest.mark.parametrize("period", ["day", "week", "month"])
def test_metrics_from_the_summary_equal_those_from_the_fact(spark, sf001, period):
    fact = jobs._fact(spark, sf001)
    summary = summaries.summarize_days(fact)
    pairs = [
        (summaries.summary_mean(summary, "temperature", period), metrics.mean_measure(fact, "temperature", period, "mean_temperature")),
        (summaries.summary_mean(summary, "wind_speed", period), metrics.mean_measure(fact, "wind_speed", period, "mean_wind_speed")),
        (summaries.summary_precipitation(summary, period), metrics.precipitation(fact, period)),
        (summaries.summary_amplitude(summary), metrics.thermal_amplitude_daily(fact)),
    ]
    for own, whole in pairs:
        (names, got), (expected, want) = spark_rows(own), spark_rows(whole)
        ok, why = same_rows(got, want)
        assert names == expected and ok, why
