"""Hand-written edge cases of the column functions and small operators."""

from __future__ import annotations

import datetime as dt
import decimal
import unicodedata

import pytest
from pyspark.sql import functions as F

from meteostar.functions import calendar, numeric, text, timefmt
from meteostar.operators import archive, capacity, locations, metrics


def _one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


@pytest.mark.parametrize("day,week", [
    ("2022-01-01", 1), ("2022-01-02", 2), ("2023-12-31", 53),
    ("2024-02-29", 9), ("2024-12-31", 53), ("2000-12-31", 54),
])
def test_week_of_year_starts_on_sunday(spark, day, week):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    assert df.select(calendar.week_of_year("d")).first()[0] == week


def test_week_rule_matches_a_day_by_day_count(spark):
    days = [dt.date(1999, 12, 25) + dt.timedelta(days=i) for i in range(800)]
    got = dict(spark.createDataFrame([(d,) for d in days], "d date")
               .select("d", calendar.week_of_year("d").alias("w")).collect())
    for d in days:
        jan1 = dt.date(d.year, 1, 1)
        # Sunday-first weekday index of 1 January (0 = Sunday).
        offset = (jan1.weekday() + 1) % 7
        assert got[d] == (d.timetuple().tm_yday - 1 + offset) // 7 + 1


@pytest.mark.parametrize("t,shift", [
    ("05:59:59", "NOITE"), ("06:00:00", "MANHÃ"), ("11:59:59", "MANHÃ"),
    ("12:00:00", "TARDE"), ("17:59:59", "TARDE"), ("18:00:00", "NOITE"), (None, "NOITE"),
])
def test_day_shift_boundaries(spark, t, shift):
    assert _one(spark, calendar.day_shift("x"), value=t) == shift


def test_calendar_attributes_of_a_sample_instant(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, 26), "18:55:01")], "obs_date date, obs_time string")
    row = calendar.calendar_attributes(df).first()
    assert tuple(row)[2:] == (2025, 10, 26, 4, 44, 1, "October", "Sunday", "2025-10", "NOITE")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo", "America/Sao_Paulo"])
def test_epoch_localisation_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1710048600,)], "dt bigint").select(timefmt.epoch_to_local("dt").alias("o"))
        row = df.select(timefmt.local_date("o"), timefmt.local_time("o"), timefmt.local_hour_start("o").cast("string")).first()
        assert row[0] == dt.date(2024, 3, 10)
        assert row[1] == "02:30:00"
        assert row[2] == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_utc_date_of_an_instant_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 2, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(timefmt.utc_date("t")).first()[0] == dt.date(2024, 1, 1)


def _body(temp="1.005", humidity="25", name='"A"', extra=""):
    # Made-up API body for the test.
    return ('{"id": 7, "name": %s, "dt": 1761515701, "main": {"temp": %s, "pressure": 1009, "humidity": %s},'
            ' "wind": {"speed": 2.1, "deg": 147}%s}' % (name, temp, humidity, extra))


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, "b1", "Place, BR", None, status, body, None, dt.datetime(2025, 10, 26, 22, tzinfo=dt.timezone.utc))
         for i, (status, body) in enumerate(rows)],
        "request_id bigint, batch_id string, location string, url string, status int, body string, "
        "error string, fetched_at timestamp",
    )


def test_staging_rounds_half_up_and_rejects_what_does_not_fit(spark):
    rows = [
        (200, _body("1.005")),
        (200, _body("-2.675")),
        (200, _body("999.995")),
        (200, _body(humidity="25.9")),
        (200, _body(humidity="40000")),
        (200, _body(name='"' + "x" * 61 + '"')),
        (200, _body(temp="null")),
        (200, _body(extra=', "unknown": {"a": [1, 2]}, "rain": {"1h": 0.25}')),
        (404, '{"cod": "404"}'),
        (None, None),
        (200, _body()[:-20]),
        (200, _body().replace(', "deg": 147', "")),
        (200, _body().replace('"id": 7', '"id": null')),
        (200, _body().replace('"dt": 1761515701', '"dt": null')),
        (200, _body(name="5")),
    ]
    classified = {r.request_id: r for r in archive.classify_requests(_responses(spark, rows)).collect()}
    assert classified[0].temperature == decimal.Decimal("1.01")
    assert classified[1].temperature == decimal.Decimal("-2.68")
    assert classified[2].reason == "coercion"
    assert classified[3].humidity == 25 and classified[3].fits
    assert classified[4].reason == "coercion"
    assert classified[5].reason == "coercion"
    assert classified[6].fits and classified[6].temperature is None
    assert classified[7].fits and classified[7].rain_1h == decimal.Decimal("0.25")
    assert classified[8].reason == "http"
    assert classified[9].reason == "http"
    assert classified[10].reason == "malformed"
    assert classified[11].reason == "missing"
    assert classified[12].reason == "missing"
    assert classified[13].reason == "missing"
    assert classified[14].reason == "missing"
    assert classified[0].observed_at == dt.datetime(2025, 10, 26, 18, 55, 1)


def test_only_broken_syntax_makes_a_body_malformed(spark):
    rows = [
        (200, "\n " + _body()),
        (200, _body() + " trailing text"),
        (200, _body().replace('"id": 7', '"id": 7.5')),
        (200, _body().replace('"main": {"temp": 1.005, "pressure": 1009, "humidity": 25}', '"main": 7')),
        (200, "[" + _body() + "]"),
    ]
    got = {r.request_id: r.reason for r in archive.classify_requests(_responses(spark, rows)).collect()}
    assert got == {0: None, 1: "malformed", 2: "coercion", 3: "missing", 4: "malformed"}


def test_daily_mean_and_amplitude_ignore_nulls(spark):
    fact = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "10:00:00", decimal.Decimal("10.00")),
         (1, dt.date(2024, 1, 1), "11:00:00", decimal.Decimal("20.00")),
         (1, dt.date(2024, 1, 1), "12:00:00", None)],
        "city_id bigint, obs_date date, obs_time string, temperature decimal(5,2)",
    )
    mean = metrics.temperature_daily(fact).first()
    amp = metrics.thermal_amplitude_daily(fact).first()
    assert (mean.n_obs, mean.mean_temperature) == (2, 15.0)
    assert (amp.n_obs, amp.amplitude) == (2, decimal.Decimal("10.00"))


def test_rain_counts_each_clock_hour_once(spark):
    fact = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "10:00:00", decimal.Decimal("1.00")),
         (1, dt.date(2024, 1, 1), "10:10:00", decimal.Decimal("1.50")),
         (1, dt.date(2024, 1, 1), "11:00:00", decimal.Decimal("2.00"))],
        "city_id bigint, obs_date date, obs_time string, rain_1h decimal(6,2)",
    )
    row = metrics.precipitation_daily(fact).first()
    assert (row.rain_mm, row.hours_observed) == (decimal.Decimal("3.50"), 2)


@pytest.mark.parametrize("b,factor,want", [
    (1_048_576, 1, "1.0000"), (1_048_576, 3, "3.0000"), (1_048_576, 90, "90.0000"),
    (1_048_576, 1095, "1095.0000"), (32_768, 1, "0.0313"), (52, 1, "0.0000"), (53, 1, "0.0001"),
    (10**15 + 12345, 1095, None),
])
def test_mb_rounding_is_exact_half_up(spark, b, factor, want):
    got = _one(spark, numeric.mb_rounded(F.col("x"), factor), "x bigint", b)
    exact = (decimal.Decimal(b) * factor / decimal.Decimal(1_048_576)).quantize(
        decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    assert got == exact
    if want is not None:
        assert got == decimal.Decimal(want)


def test_logical_size_of_a_regional_city_list(spark):
    # Eighteen city names of a regional list, with 4-byte ids.
    names = ["Sertãozinho", "São Simão", "Santa Rita do Passa Quatro", "Sales Oliveira", "Ribeirão Preto",
             "Pradópolis", "Pitangueiras", "Morro Agudo", "Monte Alto", "Jardinópolis", "Jaboticabal",
             "Guatapará", "Cravinhos", "Cajuru", "Batatais", "Barrinha", "Altinópolis", "Dumont"]
    cities = spark.createDataFrame([(i, n) for i, n in enumerate(names)] + [(99, None)], "city_id bigint, city_name string")
    row = capacity.logical_size(cities).first()
    assert (row.n_rows, row.logical_bytes) == (19, 466 + 4)


def test_ingest_growth_of_54_rows_a_day(spark):
    fact = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in (1, 2) for _ in range(54)], "city_id bigint, obs_date date")
    row = capacity.ingest_growth(fact).first()
    assert (row.daily_bytes, row.monthly_bytes, row.yearly_bytes) == (1944.0, 58320.0, 709560.0)


def _nfd_slug(s: str) -> str:
    lowered = s.lower().replace(",", "_").replace(" ", "_")
    return "".join(c for c in unicodedata.normalize("NFD", lowered) if not unicodedata.combining(c))


@pytest.mark.parametrize("place", [
    "Luís Antônio, BR", "Pãtó Mirím, BR", "Pãtó Mirím, BR", " Açuí  Velho ,BR ",
    "Ÿverdon-les-Bains, CH", "Ærø, DK", "Straße, DE", "İstanbul, TR", "Ǖber, XX",
])
def test_slug_equals_nfd_without_marks(spark, place):
    assert _one(spark, text.location_slug("x"), value=place) == _nfd_slug(place)


def test_slug_of_a_sample_place(spark):
    assert _one(spark, text.location_slug("x"), value="Luís Antônio, BR") == "luis_antonio__br"


def test_canonical_place_groups_hand_typed_variants(spark):
    variants = ["São Simão, BR", "sao simao", "São  Simão,BR", "São Simão, BR, BR", " SÃO SIMÃO "]
    got = {_one(spark, text.canonical_place("x"), value=v) for v in variants}
    assert got == {"sao simao"}


def test_request_query_appends_country_once_and_form_encodes(spark):
    locs = spark.createDataFrame(
        [("São Simão", True), ("São Simão, BR", True), ("Gone, BR", False)], "location string, active boolean"
    )
    rows = {r.location: r for r in locations.build_requests(locs, "https://api.test/weather").collect()}
    assert set(rows) == {"São Simão", "São Simão, BR"}
    for r in rows.values():
        assert r.query_string == "units=metric&lang=pt_br&q=S%C3%A3o+Sim%C3%A3o%2C+BR"
        assert r.url == "https://api.test/weather?" + r.query_string
        assert "appid" not in r.url


# Made-up URLs and keys for the test.
@pytest.mark.parametrize("url,masked,exposed", [
    ("https://h/w?appid=abc&q=x", "https://h/w?appid=***&q=x", True),
    ("https://h/w?q=x&appid=abc", "https://h/w?q=x&appid=***", True),
    ("https://h/w?q=x&appid=***", "https://h/w?q=x&appid=***", False),
    ("https://h/w?q=x&appid=", "https://h/w?q=x&appid=***", False),
    ("https://h/w?q=x", "https://h/w?q=x", False),
    ("", None, False),
    (None, None, False),
])
def test_key_masking(spark, url, masked, exposed):
    assert _one(spark, text.mask_key("x"), value=url) == masked
    assert _one(spark, text.exposes_key("x"), value=url) == exposed


def _random_places(n: int, seed: int = 5) -> list[str]:
    import random

    rnd = random.Random(seed)
    letters = "abcdeghilmnoprstuvzÁÉÍÓÚÂÊÔÃÕÇáéíóúâêôãõçàèìòùäëïöüñÑßæøİ"
    pieces = []
    for _ in range(n):
        words = ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 8))) for _ in range(rnd.randint(1, 3))]
        text = (" " * rnd.randint(1, 2)).join(words)
        text += rnd.choice(["", ", BR", ",BR", " , br", ", BR, BR", " uy", ",  AR ", " ,PY"])
        if rnd.random() < 0.3:
            text = unicodedata.normalize("NFD", text)
        if rnd.random() < 0.2:
            text = " " + text + " "
        pieces.append(text)
    return pieces


def _canonical(s: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower()
    words = folded.replace(",", " ").split()
    while len(words) > 1 and words[-1] in ("br", "ar", "py", "uy"):
        words.pop()
    return " ".join(words)


def test_slug_and_canonical_form_on_random_places(spark):
    places = _random_places(400)
    df = spark.createDataFrame([(p,) for p in places], "x string")
    rows = df.select("x", text.location_slug("x").alias("slug"), text.canonical_place("x").alias("canon")).collect()
    for r in rows:
        assert r.slug == _nfd_slug(r.x), r.x
        assert r.canon == _canonical(r.x), r.x


def test_mb_rounding_on_random_sizes(spark):
    import random

    rnd = random.Random(11)
    cases = [(rnd.randint(0, 10**rnd.randint(1, 15)), rnd.choice([1, 3, 90, 1095])) for _ in range(300)]
    df = spark.createDataFrame(cases, "b bigint, f int")
    got = [tuple(r) for r in df.select(
        "b", "f", *[numeric.mb_rounded(F.col("b"), f).alias(f"m{f}") for f in (1, 3, 90, 1095)]).collect()]
    for row in got:
        b, f = row[0], row[1]
        value = dict(zip((1, 3, 90, 1095), row[2:]))[f]
        exact = (decimal.Decimal(b) * f / decimal.Decimal(1_048_576)).quantize(
            decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
        assert value == exact, (b, f)
