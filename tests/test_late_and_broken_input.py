"""Input that arrives late, in several files, or with broken bodies."""

from __future__ import annotations

import json
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteostar.operators import archive, star
from meteostar.plans import jobs, load
from meteostar.sources.warehouse import Warehouse
from meteostar.streaming import jobs as stream_jobs

STREAMS = [
    stream_jobs.stream_hourly_temperature,
    stream_jobs.stream_failure_alerts,
    stream_jobs.latest_conditions,
    stream_jobs.stream_load_responses,
    stream_jobs.resume_interrupted_stream,
]


@pytest.fixture(scope="module")
def in_parts(spark, sf001):
    """The folder of tables with its archive as a folder of three part files, the newest written first."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in os.listdir(sf001):
        if name != "weather_responses.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    rows = spark.read.parquet(os.path.join(sf001, "weather_responses.parquet"))
    cuts = [t.timestamp() for t in rows.select("fetched_at").toPandas()["fetched_at"].quantile([0.33, 0.66])]
    seconds = F.unix_micros("fetched_at") / 1e6
    parts = [rows.where(seconds >= cuts[1]), rows.where((seconds >= cuts[0]) & (seconds < cuts[1])), rows.where(seconds < cuts[0])]
    target = os.path.join(folder, "weather_responses.parquet")
    os.mkdir(target)
    for i, part in enumerate(parts):
        written = os.path.join(tempfile.mkdtemp(prefix="part-"), "rows")
        part.coalesce(1).write.parquet(written)
        file = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        shutil.copy(os.path.join(written, file), os.path.join(target, f"{i}.parquet"))
        os.utime(os.path.join(target, f"{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_do_not_depend_on_how_the_archive_is_cut(spark, sf001, in_parts, job):
    # Of two values for one fact key the first to arrive is loaded, so loads are compared by key.
    width = 3 if job in STREAMS[3:] else None
    whole, parts = (Counter(tuple(r)[:width] for r in job(spark, folder).collect()) for folder in (sf001, in_parts))
    assert whole
    assert parts == whole


def test_a_run_that_arrives_late_is_loaded_by_the_next_replay(spark, sf0001):
    staged = archive.stage_responses(jobs._responses(spark, sf0001)).cache()
    runs = sorted(r[0] for r in staged.select("batch_id").distinct().collect())
    late = runs[len(runs) // 2]
    wh = jobs.warehouse_with_history(spark, sf0001, "test-late-run")
    load.replay_runs(wh, staged.where(F.col("batch_id") != late))
    load.replay_runs(wh, staged)
    keys = archive.with_fact_key(staged).select("city_id", "obs_date", "obs_time").distinct()
    assert keys.join(wh.read("fact_weather"), ["city_id", "obs_date", "obs_time"], "left_anti").isEmpty()


GOOD = {"id": 7, "name": "Vila", "dt": 1761515701, "main": {"temp": 20, "pressure": 1000, "humidity": 50}, "wind": {"speed": 1, "deg": 2}}


def responses(spark, bodies):
    rows = [(i, "run", "Vila", "u", 200, body, None) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "request_id long, batch_id string, location string, url string, status int, body string, error string")
    return frame.withColumn("fetched_at", F.timestamp_seconds(F.lit(1761515800)))


def reasons(spark, bodies):
    rows = archive.classify_requests(responses(spark, bodies)).orderBy("request_id").collect()
    return [row.reason for row in rows]


def test_an_epoch_outside_the_calendar_rejects_its_request_only(spark):
    bodies = [json.dumps(GOOD | {"dt": dt}) for dt in (1761515701, 1761515701000, 2**63 - 1, -(2**63), "soon")]
    assert reasons(spark, bodies) == [None, "coercion", "coercion", "coercion", "coercion"]
    frame = responses(spark, bodies)
    assert [r.fits for r in archive.conform_staging(frame).orderBy("request_id").collect()] == [True, False, False, False, False]
    assert archive.localize_epoch(frame).where("obs_date is not null").count() == 1


def test_only_one_whole_json_object_is_a_body(spark):
    good = json.dumps(GOOD)
    broken = [good + "}", good + good, good + " junk }", good.replace('"', "'"), good.replace("20", "NaN"), good[:-1],
              f"[{good}]", good + "]", good + "],[" + good, good + "," + good, "", None]
    assert reasons(spark, [good, f" \n{good}\t"]) == [None, None]
    assert reasons(spark, broken) == ["malformed"] * len(broken)


def test_a_broken_delta_stops_the_load_before_the_fact(spark, sf0001, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create()
    whole = star.facts_to_add
    for broken in (
        lambda rows: rows.unionByName(rows),
        lambda rows: rows.withColumn("city_id", F.lit(-5).cast("long")),
        lambda rows: rows.withColumn("obs_time", F.lit("00:00:61")),
        lambda rows: rows.withColumn("obs_date", F.lit(None).cast("date")),
    ):
        monkeypatch.setattr(star, "facts_to_add", lambda *a, broken=broken: broken(whole(*a)))
        with pytest.raises(load.LoadCheckFailed):
            load.load_batch(spark, wh, jobs._responses(spark, sf0001), "broken")
        assert wh.read("fact_weather").isEmpty()
