"""Properties of queries whose exact result SQL cannot state: sketches, samples,
text rules checked by brute force, idempotent loads, recovery and streaming."""

from __future__ import annotations

import json
import math
import os
import tempfile
import unicodedata
import urllib.parse
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meteostar.operators import archive
from meteostar.plans import jobs, load
from meteostar.schemas import FACT_KEY
from meteostar.sources.warehouse import Warehouse
from meteostar.streaming import jobs as stream_jobs
from meteostar.streaming.load import start_stream_load
from meteostar.streaming.sinks import archive_stream
from tests.compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rank_ok(values: list, reported, q: float, tol: float) -> bool:
    """Whether `reported` is a value whose rank is within tol*n of q*n."""
    n = len(values)
    s = sorted(values)
    slack = max(1.0, tol * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == reported]
    return bool(ranks) and any(abs(r - q * n) <= slack + 1 for r in ranks)


def test_approx_distinct_instants_within_five_percent(spark, folder):
    got = {r.year_month: r.distinct_keys for r in jobs.approx_distinct_instants(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT strftime(obs_date, '%Y-%m'), count(DISTINCT (city_id, obs_date, obs_time)) "
                                   "FROM loaded_observations GROUP BY 1")
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= max(1, round(0.05 * n))


def test_approx_temperature_quantiles_rank_bounds(spark, folder):
    got = jobs.approx_temperature_quantiles(spark, folder).collect()
    fact = spark.read.parquet(os.path.join(folder, "loaded_observations.parquet"))
    temps = defaultdict(list)
    for r in fact.filter("temperature IS NOT NULL").select("city_id", "temperature").collect():
        temps[r.city_id].append(r.temperature)
    assert {r.city_id for r in got} == set(temps)
    for r in got:
        assert r.n == len(temps[r.city_id])
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(temps[r.city_id], v, q, 0.01)


def test_approx_top_locations_bounds(spark, folder):
    got = jobs.approx_top_locations(spark, folder).collect()
    _, exact = duckdb_rows(folder, "SELECT location, count(DISTINCT request_id) FROM weather_responses GROUP BY 1")
    counts = dict(exact)
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.est_requests - counts[r.location]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    listed = {r.location for r in got}
    for loc, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert loc in listed
    assert got[0].location == max(counts, key=counts.get)


def test_task_duration_quantiles_rank_bounds(spark, folder):
    got = jobs.task_duration_quantiles(spark, folder).collect()
    runs = spark.read.parquet(os.path.join(folder, "task_runs.parquet")).dropDuplicates(
        ["run_id", "task_id", "try_number"]).filter("ended_at IS NOT NULL")
    durations = defaultdict(list)
    for r in runs.select("task_id", "started_at", "ended_at").collect():
        durations[r.task_id].append((r.ended_at - r.started_at).total_seconds())
    for r in got:
        assert r.n == len(durations[r.task_id])
        assert _rank_ok(durations[r.task_id], r.p50, 0.5, 0.01)
        assert _rank_ok(durations[r.task_id], r.p95, 0.95, 0.01)


def test_sample_per_city_counts_are_exact(spark, folder):
    staged = archive.stage_responses(jobs._responses(spark, folder))
    sizes = Counter(r.city_id for r in staged.select("city_id").collect())
    sample = jobs.sample_responses_per_city(spark, folder).collect()
    got = Counter(r.city_id for r in sample)
    assert got == {c: max(1, round(0.01 * n)) for c, n in sizes.items()}
    ids = [r.request_id for r in sample]
    assert len(ids) == len(set(ids))
    staged_rows = {r.request_id: r for r in staged.select("request_id", "city_id", "observed_at", "temperature").collect()}
    for r in sample:
        assert staged_rows[r.request_id] == r


def test_sample_per_city_on_a_skewed_input_takes_the_smallest_keys(spark):
    from meteostar.operators import analytics

    # Made-up staged rows: city 1 holds most of them, the rest are tiny.
    rows = [(i, 1 if i < 30000 else 2 + i % 7, None, None) for i in range(32000)]
    staged = spark.createDataFrame(rows, "request_id bigint, city_id bigint, observed_at timestamp_ntz, "
                                         "temperature decimal(5,2)")
    keys = staged.select("request_id", "city_id", analytics.sample_key().alias("u")).collect()
    by_city = defaultdict(list)
    for r in keys:
        by_city[r.city_id].append((r.u, r.request_id))
    want = set()
    for city, items in by_city.items():
        k = max(1, round(0.01 * len(items)))
        want |= {rid for _, rid in sorted(items)[:k]}
    got = [r.request_id for r in analytics.sample_per_city(staged).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_parse_observations_matches_a_json_parser(spark, folder):
    got = {r.request_id: r for r in jobs.parse_observations(spark, folder).collect()}
    raw = spark.read.parquet(os.path.join(folder, "weather_responses.parquet")).filter("status = 200")
    for r in raw.dropDuplicates(["request_id"]).collect():
        row = got[r.request_id]
        try:
            doc = json.loads(r.body)
            ok = isinstance(doc, dict)
        except (TypeError, ValueError):
            ok = False
        assert row.parsed == ok, r.body
        if not ok:
            assert row.city_id is None and row.temp is None
            continue
        main, wind = doc.get("main") or {}, doc.get("wind") or {}
        assert row.city_id == doc.get("id")
        assert row.dt == doc.get("dt")
        assert row.city_name == doc.get("name")
        for field, want in (("temp", main.get("temp")), ("humidity", main.get("humidity")),
                            ("wind_speed", wind.get("speed")), ("wind_deg", wind.get("deg")),
                            ("rain_1h", (doc.get("rain") or {}).get("1h"))):
            have = getattr(row, field)
            assert (have is None and want is None) or math.isclose(have, float(want)), (field, have, want)
        assert row.has_deg == ("deg" in wind)


def _slug(s: str) -> str:
    lowered = s.lower().replace(",", "_").replace(" ", "_")
    return "".join(c for c in unicodedata.normalize("NFD", lowered) if not unicodedata.combining(c))


def _canonical(s: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower()
    words = folded.replace(",", " ").split()
    while len(words) > 1 and words[-1] in ("br", "ar", "py", "uy"):
        words.pop()
    return " ".join(words)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_slugs_and_variants_match_unicode_rules(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = [r.location for r in spark.read.parquet(os.path.join(folder, "locations.parquet")).collect()]
    slugs = {r.location: r for r in jobs.location_slugs(spark, folder).collect()}
    counts = Counter(_slug(t) for t in texts)
    for t in texts:
        assert slugs[t].slug == _slug(t)
        assert slugs[t].collides == (counts[_slug(t)] > 1)
    groups = defaultdict(list)
    for t in texts:
        groups[_canonical(t)].append(t)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r.canonical: list(r.texts) for r in jobs.location_variants(spark, folder).collect()}
    assert got == want


def test_request_urls_match_form_encoding(spark, folder):
    rows = jobs.build_request_urls(spark, folder).collect()
    texts = spark.read.parquet(os.path.join(folder, "locations.parquet")).filter("active").collect()
    assert len(rows) == len(texts)
    for r in rows:
        q = r.location.strip()
        q = q if q.endswith(", BR") else q + ", BR"
        encoded = urllib.parse.quote_plus(q, safe="*").replace("~", "%7E")
        assert r.q == q
        assert r.query_string == "units=metric&lang=pt_br&q=" + encoded


def test_audit_log_append_is_idempotent_with_increasing_ids(spark, folder):
    appended = jobs.write_audit_log(spark, folder).collect()
    existing_max = spark.read.parquet(os.path.join(folder, "audit_entries.parquet")).agg(F.max("log_id")).first()[0]
    ids = [r.log_id for r in appended]
    assert len(ids) == len(set(ids)) and min(ids) > existing_max
    assert max(ids) == existing_max + len(ids)
    assert {r.level for r in appended} <= {"INFO", "ERROR"}
    keys = [(r.batch_id, r.entry_key) for r in appended]
    assert len(keys) == len(set(keys))
    assert all(r.url_masked is None or "appid=***" in r.url_masked or "appid" not in r.url_masked for r in appended)


def _tables(wh: Warehouse) -> dict:
    out = {}
    for name, cols in (("dim_city", ["city_id", "city_name"]),
                       ("dim_calendar", ["obs_date", "obs_time", "week_of_year", "shift"]),
                       ("fact_weather", FACT_KEY + ["temperature", "pressure", "humidity", "rain_1h"]),
                       ("audit_log", ["log_id", "batch_id", "entry_key", "level", "code"])):
        out[name] = Counter(tuple(r) for r in wh.read(name, include_base=False).select(*cols).collect())
    out["staging_visible"] = wh.read("stg_weather").count()
    return out


def test_load_rerun_adds_nothing(spark, sf0001):
    wh = jobs.warehouse_with_history(spark, sf0001, "test-rerun")
    responses = jobs._responses(spark, sf0001)
    first = load.load_batch(spark, wh, responses, "L1")
    assert first["new_facts"] > 0 and first["log_rows"] > 0
    before = _tables(wh)
    second = load.load_batch(spark, wh, responses, "L1")
    assert {k: second[k] for k in ("new_cities", "new_calendar_rows", "new_facts", "log_rows")} == {
        "new_cities": 0, "new_calendar_rows": 0, "new_facts": 0, "log_rows": 0}
    assert _tables(wh) == before
    assert before["staging_visible"] == 0


class _Crash(RuntimeError):
    pass


def _without_ids(log_rows: Counter) -> Counter:
    return Counter(k[1:] for k in log_rows.elements())


@pytest.mark.parametrize("crash_after", ["stage", "dim_city", "dim_calendar", "fact_weather", "audit_log"])
def test_rerun_after_a_failure_gives_the_clean_result(spark, sf0001, crash_after):
    responses = jobs._responses(spark, sf0001)
    clean = jobs.warehouse_with_history(spark, sf0001, "test-clean")
    load.load_batch(spark, clean, responses, "L1")

    crashed = jobs.warehouse_with_history(spark, sf0001, "test-crash")

    def boom(step):
        if step == crash_after:
            raise _Crash(step)

    with pytest.raises(_Crash):
        load.load_batch(spark, crashed, responses, "L1", on_step=boom)
    load.load_batch(spark, crashed, responses, "L1")
    want, got = _tables(clean), _tables(crashed)
    for name in ("dim_city", "dim_calendar", "fact_weather"):
        assert got[name] == want[name], name
    # Log ids depend on how many rows the log held when each row was appended; the entries must match.
    assert _without_ids(got["audit_log"]) == _without_ids(want["audit_log"])
    assert got["staging_visible"] == 0


def test_replay_in_steps_equals_replay_at_once(spark, sf001):
    staged = archive.stage_responses(jobs._responses(spark, sf001))
    at_once = jobs.warehouse_with_history(spark, sf001, "test-replay-once")
    load.replay_runs(at_once, staged)
    stepped = jobs.warehouse_with_history(spark, sf001, "test-replay-steps")
    load.replay_runs(stepped, staged, runs_per_step=7)
    load.replay_runs(stepped, staged, runs_per_step=7)
    cols = ["batch_id", *FACT_KEY, "temperature", "humidity"]
    a = Counter(tuple(r) for r in at_once.read("fact_weather", include_base=False).select(*cols).collect())
    b = Counter(tuple(r) for r in stepped.read("fact_weather", include_base=False).select(*cols).collect())
    assert a == b


def _landing_folder(spark, folder: str, files: int) -> str:
    """The archive split into several files, as a landing folder would receive it."""
    target = tempfile.mkdtemp(prefix="landing-")
    archive_df = spark.read.parquet(os.path.join(folder, "weather_responses.parquet"))
    archive_df.withColumn("_f", F.pmod(F.xxhash64("batch_id"), F.lit(files))).repartition(files, "_f") \
        .drop("_f").write.mode("append").parquet(os.path.join(target, "weather_responses.parquet"))
    return target


def _fact_keys(df):
    return Counter(tuple(r) for r in df.select(*FACT_KEY).collect())


def test_stream_restart_in_the_middle_keeps_every_key_once(spark, sf0001):
    landing = _landing_folder(spark, sf0001, 4)
    expected = _fact_keys(jobs.load_weather_facts(spark, sf0001))

    wh = jobs.warehouse_with_history(spark, sf0001, "test-stream")
    checkpoint = os.path.join(wh.root, "_checkpoint")
    state = {"n": 0}

    def stop_in_second_batch(epoch_id, step):
        if epoch_id == 1 and step == "dim_calendar" and state["n"] == 0:
            state["n"] += 1
            raise _Crash("stop")

    stream = archive_stream(spark, landing, max_files_per_trigger=1)
    first = start_stream_load(spark, wh, stream, checkpoint, on_step=stop_in_second_batch)
    with pytest.raises(Exception):
        first.awaitTermination()
    again = start_stream_load(spark, wh, archive_stream(spark, landing, 1), checkpoint)
    again.awaitTermination()
    got = _fact_keys(wh.read("fact_weather", include_base=False))
    assert got == expected
    assert max(got.values()) == 1


def test_stream_load_measures_come_from_staged_rows(spark, sf0001):
    streamed = stream_jobs.stream_load_responses(spark, sf0001).collect()
    staged = archive.with_fact_key(archive.stage_responses(jobs._responses(spark, sf0001)))
    cols = FACT_KEY + ["temperature", "pressure", "humidity", "wind_speed", "wind_deg", "rain_1h"]
    allowed = {tuple(r) for r in staged.select(*cols).collect()}
    assert streamed and all(tuple(r[c] for c in cols) in allowed for r in streamed)


def test_rain_nowcast_auc(spark, folder):
    scored = jobs.rain_nowcast(spark, folder)
    staged = archive.stage_responses(jobs._responses(spark, folder))
    labels = staged.select("request_id", (F.col("rain_1h").isNotNull() & (F.col("rain_1h") > 0)).alias("y"))
    rows = scored.join(labels, "request_id").select("p_rain", "y").collect()
    assert all(0.0 <= r.p_rain <= 1.0 for r in rows)
    pos = sorted(r.p_rain for r in rows if r.y)
    neg = sorted(r.p_rain for r in rows if not r.y)
    wins = sum(sum(1 for n in neg if n < p) + 0.5 * sum(1 for n in neg if n == p) for p in pos)
    assert wins / (len(pos) * len(neg)) >= 0.72


def test_warehouse_reset_starts_new_generations(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create()
    load.stage_only(wh, jobs._responses(spark, sf0001))
    assert wh.read("stg_weather").count() > 0
    out = wh.create(reset=True).collect()
    assert {(r.schema_name, r.table_name) for r in out} == {
        ("stg", "stg_weather"), ("dw", "dim_city"), ("dw", "dim_calendar"), ("dw", "fact_weather"), ("log", "audit_log")}
    assert all(r.exists for r in out)
    assert wh.read("stg_weather").count() == 0
    assert wh.generation("stg_weather") == 1 and wh.generation("fact_weather") == 1


def test_clearing_the_only_batch_keeps_the_schema(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.create()
    responses = jobs._responses(spark, sf0001)
    first = responses.agg(F.min("batch_id")).first()[0]
    load.stage_only(wh, responses.filter(F.col("batch_id") == first))
    wh.clear_staging_batch("no-such-batch")
    assert wh.read("stg_weather").count() > 0
    wh.clear_staging_batch(first)
    after = wh.read("stg_weather")
    assert after.count() == 0
    assert after.columns == [f for f in archive.STAGED_COLUMNS]
    late = responses.agg(F.max("batch_id")).first()[0]
    wh.clear_staging_batch(late)
    load.stage_only(wh, responses.filter(F.col("batch_id").isin(first, late)))
    assert {r.batch_id for r in wh.read("stg_weather").select("batch_id").distinct().collect()} == {first, late}


def test_changelog_view_ignores_a_replayed_epoch(spark):
    from meteostar.streaming.sinks import ChangelogSink

    sink = ChangelogSink(os.path.join(tempfile.mkdtemp(prefix="changelog-"), "log"))
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    second = spark.createDataFrame([(1, 11)], "k int, v int")
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    assert {r.k: r.v for r in sink.view(spark, ["k"]).collect()} == {1: 11, 2: 20}
    sink(spark.createDataFrame([(2, 21), (3, 30)], "k int, v int"), 2)
    assert {r.k: r.v for r in sink.view(spark, ["k"]).collect()} == {1: 11, 2: 21, 3: 30}


def test_replay_resumes_after_a_crash_between_steps(spark, sf001, monkeypatch):
    staged = archive.stage_responses(jobs._responses(spark, sf001))
    at_once = jobs.warehouse_with_history(spark, sf001, "test-replay-ref")
    load.replay_runs(at_once, staged)

    crashed = jobs.warehouse_with_history(spark, sf001, "test-replay-crash")
    real_step = load._replay_step
    calls = {"n": 0}

    def failing_step(wh, part):
        calls["n"] += 1
        if calls["n"] == 3:
            raise _Crash("third step")
        real_step(wh, part)

    monkeypatch.setattr(load, "_replay_step", failing_step)
    with pytest.raises(_Crash):
        load.replay_runs(crashed, staged, runs_per_step=7)
    monkeypatch.setattr(load, "_replay_step", real_step)
    load.replay_runs(crashed, staged, runs_per_step=7)

    cols = ["batch_id", *FACT_KEY, "temperature", "humidity"]
    a = Counter(tuple(r) for r in at_once.read("fact_weather", include_base=False).select(*cols).collect())
    b = Counter(tuple(r) for r in crashed.read("fact_weather", include_base=False).select(*cols).collect())
    assert a == b
