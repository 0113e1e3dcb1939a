"""Poll cycles answered from the archive, rain between polls, and Hangul in place names."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from itertools import combinations

from pyspark.sql import functions as F

from meteostar.functions.text import location_slug, strip_accents
from meteostar.operators.locations import build_requests
from meteostar.operators.metrics import rain_between_polls
from meteostar.plans import jobs, poll
from meteostar.schemas import WEATHER_RESPONSES
from meteostar.sources.api import poll_weather_api
from meteostar.sources.tables import new_work_dir
from meteostar.sources.warehouse import Warehouse


def body(city_id, when=1761515701, **fields):
    """A made-up answer of the API."""
    main = {"temp": 20, "pressure": 1000, "humidity": 50}
    return json.dumps({"id": city_id, "name": f"City {city_id}", "dt": when, "main": main, "wind": {"speed": 1, "deg": 2}} | fields)


def archive_of(spark, rows):
    """Responses of (request_id, location, status, body, minute of fetching)."""
    full = [(i, "old", place, f"u?appid=k{i}", status, text, None, minute) for i, place, status, text, minute in rows]
    names = "request_id long, batch_id string, location string, url string, status int, body string, error string, minute int"
    return spark.createDataFrame(full, names).withColumn("fetched_at", F.timestamp_seconds(1761515800 + 60 * F.col("minute"))).drop("minute")


def test_a_cycle_reports_every_location_and_repeats_add_nothing(spark):
    locations = [("A", True), ("B", True), ("C", True), ("D", True), ("a", True), ("gone", False), ("E", True), ("F", True)]
    locations = spark.createDataFrame(locations, "location string, active boolean")
    responses = archive_of(spark, [
        (1, "A", 200, body(1, 1761000000), 0), (2, "A", 200, body(1), 5), (3, "A", 500, None, 4),  # the last one counts
        (4, "B", 200, body(1), 1), (5, "B", 200, body(1), 1), (5, "B", 200, body(1), 1),  # larger id of equal times; a copy
        (6, "C", 200, body(2), 1), (7, "C", 404, "not found", 2),
        (8, "D", 200, body(3)[:-1], 1), (9, "gone", 200, body(9), 1), (10, "E", 200, body(4, humidity=1, id=None), 1), (11, "F", 200, body(7), 1),
    ])
    instant = (7, dt.date(2025, 10, 26), "18:55:01")
    history = {"fact_weather": spark.createDataFrame([instant], "city_id long, obs_date date, obs_time string").selectExpr(
        "*", "1bd temperature", "1bd pressure", "1s humidity", "1bd wind_speed", "1bd wind_deg", "1bd rain_1h")}
    wh = Warehouse(spark, new_work_dir(spark, "test-cycle"), history)
    wh.create()

    def cycle(run):
        return {r.location: (r.request_id, r.status, r.outcome, r.city_id) for r in poll.run_poll_cycle(wh, locations, responses, run).collect()}

    expected = {
        "A": (2, 200, "new", 1), "B": (5, 200, "new", 1), "C": (7, 404, "http", None), "D": (8, 200, "malformed", None),
        "E": (10, 200, "missing", None), "F": (11, 200, "known", 7), "a": (None, None, "unanswered", None),
    }
    assert cycle("one") == expected
    assert wh.read("fact_weather", include_base=False).count() == 1
    assert wh.read("audit_log").count() == 6 and wh.read("stg_weather").isEmpty()
    assert cycle("one") == expected
    assert cycle("two") == expected | {k: (*expected[k][:2], "known", 1) for k in "AB"}
    assert wh.read("fact_weather", include_base=False).count() == 1


def test_poll_answers_every_active_location_once(spark, sf0001):
    rows = jobs.poll_weather_api(spark, sf0001).collect()
    active = {r.location for r in jobs._t(spark, sf0001, "locations").where("active").collect()}
    assert sorted(r.location for r in rows) == sorted(active)
    assert all((r.request_id is None) == (r.error == "never asked for") for r in rows)


class MadeUpTransport:
    """Answers the test's requests without a network."""

    def fetch(self, url):
        return (200, body(len(url)), None) if "Vila" in url else (None, None, "timed out")


def test_polling_the_api_gives_archive_rows(spark):
    locations = spark.createDataFrame([("Vila, BR", True), ("Serra, BR", True), ("gone", False)], "location string, active boolean")
    polled = poll_weather_api(build_requests(locations, "https://weather.test/current"), MadeUpTransport(), "run")
    assert polled.schema == WEATHER_RESPONSES
    assert {r.location: (r.status, r.error) for r in polled.collect()} == {"Vila, BR": (200, None), "Serra, BR": (None, "timed out")}


def test_an_earlier_cycle_can_be_asked_for_again(spark):
    locations = spark.createDataFrame([("A", True)], "location string, active boolean")
    responses = archive_of(spark, [(1, "A", 200, body(1), 0), (2, "A", 500, None, 10)])
    asked = {until: poll.latest_answers(locations, responses, "b", until).first().request_id for until in (None, "2025-10-26 22:00:00Z")}
    assert asked == {None: 2, "2025-10-26 22:00:00Z": 1}


def rain(spark, rows):
    fact = spark.createDataFrame([(1, dt.date(2025, 3, day), t, mm) for day, t, mm in rows], "city_id long, obs_date date, obs_time string, mm double")
    found = rain_between_polls(fact.withColumn("rain_1h", F.col("mm").cast("decimal(6,2)"))).collect()
    return {r.obs_date.day: (float(r.rain_mm), r.uncovered_seconds) for r in found}


def test_rain_of_overlapping_polls_counts_once(spark):
    polls = [(1, "10:00:00", 1.0), (1, "10:10:00", 1.5), (1, "11:00:00", 2.0)]
    assert rain(spark, polls) == rain(spark, polls * 2) == {1: (3.0, 79200)}
    assert rain(spark, [(1, "10:00:00", 1.0), (1, "10:30:00", 3.0), (1, "11:00:00", 1.5)]) == {1: (3.0, 86400 - 7200)}
    assert rain(spark, [(1, "00:10:00", None)]) == {1: (0.0, 86400 - 600)}


def test_polls_after_midnight_cover_the_day_before(spark):
    assert rain(spark, [(1, "12:00:00", 0.0), (2, "00:10:00", 1.0), (4, "00:00:00", 0.0)]) == {
        1: (0.0, 86400 - 3600 - 3000), 2: (1.0, 86400 - 600), 4: (0.0, 86400)}
    assert rain(spark, [(1, "23:50:00", 0.0), (2, "00:10:00", 1.0)])[1] == (0.0, 86400 - 3600 - 600)


def test_rain_equals_the_best_of_all_choices(spark, sf0001):
    fact = jobs._fact(spark, sf0001)
    days, covers = {}, {}
    for r in fact.collect():
        at = sum(int(x) * f for x, f in zip(r.obs_time.split(":"), (3600, 60, 1), strict=True))
        days.setdefault((r.city_id, r.obs_date), set()).add((at, r.rain_1h or 0))
        covers.setdefault(r.city_id, set()).add(r.obs_date.toordinal() * 86400 + at)
    for row in rain_between_polls(fact).collect():
        polls = days.pop((row.city_id, row.obs_date))
        choices = [c for n in range(len(polls) + 1) for c in combinations(sorted(polls), n) if all(b[0] - a[0] >= 3600 for a, b in zip(c, c[1:], strict=False))]
        assert row.rain_mm == max(sum(mm for _, mm in c) for c in choices)
        midnight = row.obs_date.toordinal() * 86400
        seen = {s for end in covers[row.city_id] if midnight < end < midnight + 90000 for s in range(max(end - 3600, midnight), min(end, midnight + 86400))}
        assert row.uncovered_seconds == 86400 - len(seen)
    assert not days


def test_hangul_has_one_slug_in_both_spellings(spark):
    names = ["서울, KR", "각 힣 가", "São 부산", "plain", None, "😀 한"]
    rows = [(unicodedata.normalize(form, n) if n else n,) for n in names for form in ("NFC", "NFD")]
    found = [tuple(r) for r in spark.createDataFrame(rows, "t string").select(strip_accents("t"), location_slug("t")).collect()]
    assert found[::2] == found[1::2]
    assert [a for a, _ in found[::2]] == ["".join(c for c in unicodedata.normalize("NFD", n) if not unicodedata.combining(c)) if n else None for n in names]
