"""From archived API responses to typed staging rows and quarantined rejects.

One pass reads each body with an explicit, pruned JSON schema. Everything
after that carries narrow columns only; repeated copies of a request are
removed *after* parsing, so the shuffle that deduplicates never moves the
response bodies.

A request is staged when its status is 200, its body is a complete JSON
object with non-null `id` and `dt`, `name` is a string of at most 60
characters, the keys main.temp, main.pressure, main.humidity, wind.speed and
wind.deg are present (a JSON null stays NULL) and every present measure fits
its staging type. Otherwise it is rejected with the first reason that
applies: 'http', 'malformed', 'missing' or 'coercion'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteostar.functions.timefmt import epoch_to_local, local_date, local_time
from meteostar.schemas import (
    CONDITIONS_FIELD,
    CORRUPT_FIELD,
    MEASURE_MAP,
    MEASURE_TYPES,
    OBSERVATION_BODY,
)

# JSON white space: a body is one object when, trimmed of it, it opens with '{' and closes with '}'.
_JSON_WHITESPACE = " \t\n\r"

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Longest accepted city name, in characters.
MAX_NAME_LENGTH = 60

# (output column, JSON object, key) of the six measures.
MEASURE_SOURCES = [
    ("temperature", "main", "temp"),
    ("pressure", "main", "pressure"),
    ("humidity", "main", "humidity"),
    ("wind_speed", "wind", "speed"),
    ("wind_deg", "wind", "deg"),
    ("rain_1h", "rain", "1h"),
]

# Measures whose key must be present for a request to be staged.
REQUIRED_MEASURES = ["temperature", "pressure", "humidity", "wind_speed", "wind_deg"]

STAGED_COLUMNS = [
    "request_id", "batch_id", "city_id", "city_name",
    "temperature", "pressure", "humidity", "wind_speed", "wind_deg", "rain_1h",
    "observed_at",
]


def dedupe_requests(responses: DataFrame) -> DataFrame:
    """One row per request_id. Copies of a request are whole-row identical."""
    return responses.dropDuplicates(["request_id"])


def _body_schema(with_conditions: bool) -> T.StructType:
    """Schema of a body read as the only element of an array in an object.

    A reader stops at the end of the first value it finds. Wrapped like this,
    anything written after the body's own object breaks the syntax.
    """
    body = T.StructType(OBSERVATION_BODY.fields + [CONDITIONS_FIELD] * with_conditions)
    return T.StructType([T.StructField("body", T.ArrayType(body)), T.StructField(CORRUPT_FIELD, T.StringType())])


def _object_shaped(body: Column) -> Column:
    trimmed = F.btrim(body, F.lit(_JSON_WHITESPACE))
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))


def _typed(raw: Column, name: str) -> Column:
    """A measure's JSON text to its staging type; NULL when it does not fit."""
    target = MEASURE_TYPES[name]
    if isinstance(target, T.ShortType):
        # Humidity keeps the integer part: 25.9 gives 25.
        return raw.try_cast("double").try_cast("smallint")
    # Decimal text rounds half up: 1.005 gives 1.01; 999.995 does not fit (5,2).
    return raw.try_cast(target)


def parse_bodies(responses: DataFrame, with_conditions: bool = False) -> DataFrame:
    """Parse every response body once and classify it, keeping narrow columns.

    Output columns: request_id, batch_id, location, status, fetched_at,
    parsed, city_id, city_name, name_is_text, dt, the raw measure texts
    (`raw_<measure>`), presence flags (`has_<measure>`), typed measures,
    observed_at, `fits`, `reason` (NULL when staged) and, optionally, the
    `weather` condition array.
    """
    j = F.from_json(F.concat(F.lit('{"body":['), F.col("body"), F.lit("]}")), _body_schema(with_conditions), _STRICT_JSON)
    base = responses.select(
        "request_id", "batch_id", "location", "status", "fetched_at",
        _object_shaped(F.col("body")).alias("_is_object"),
        j.alias("_read"),
    ).select(
        "*",
        (F.col(f"_read.{CORRUPT_FIELD}").isNull() & (F.size("_read.body") == 1)).alias("_is_one"),
        F.get("_read.body", F.lit(0)).alias("j"),
    )
    parsed = F.coalesce(F.col("_is_object") & F.col("_is_one"), F.lit(False))
    name_type = F.schema_of_variant(F.col("j.name"))
    objects = {obj: F.from_json(F.col(f"j.{obj}"), MEASURE_MAP) for obj in ("main", "wind", "rain")}
    cols: list[Column] = [
        "request_id", "batch_id", "location", "status", "fetched_at",
        parsed.alias("parsed"),
        F.col("j.id").alias("raw_id"),
        F.col("j.id").try_cast("bigint").alias("city_id"),
        F.col("j.dt").alias("raw_dt"),
        F.col("j.dt").try_cast("bigint").alias("dt"),
        F.coalesce(name_type == F.lit("STRING"), F.lit(False)).alias("name_is_text"),
        F.try_variant_get(F.col("j.name"), "$", "string").alias("city_name"),
    ]
    for out, obj, key in MEASURE_SOURCES:
        raw = objects[obj][key]
        cols.append(raw.alias(f"raw_{out}"))
        cols.append(F.coalesce(F.map_contains_key(objects[obj], F.lit(key)), F.lit(False)).alias(f"has_{out}"))
    if with_conditions:
        cols.append(F.col("j.weather").alias("weather"))
    flat = base.select(*cols)

    typed = [_typed(F.col(f"raw_{m}"), m).alias(m) for m, _, _ in MEASURE_SOURCES]
    flat = flat.select("*", *typed)

    is_200 = F.coalesce(F.col("status") == 200, F.lit(False))
    missing = (
        F.col("raw_id").isNull()
        | F.col("raw_dt").isNull()
        | ~F.col("name_is_text")
    )
    for m in REQUIRED_MEASURES:
        missing = missing | ~F.col(f"has_{m}")
    # An id or epoch that is present but not an integer does not fit BIGINT; an epoch may also lie outside the calendar.
    observed_at = epoch_to_local(F.col("dt"))
    coercion = (F.length(F.col("city_name")) > MAX_NAME_LENGTH) | F.col("city_id").isNull() | observed_at.isNull()
    for m, _, _ in MEASURE_SOURCES:
        coercion = coercion | (F.col(f"raw_{m}").isNotNull() & F.col(m).isNull())
    reason = (
        F.when(~is_200, F.lit("http"))
        .when(~F.col("parsed"), F.lit("malformed"))
        .when(missing, F.lit("missing"))
        .when(coercion, F.lit("coercion"))
    )
    return flat.select(
        "*",
        reason.alias("reason"),
        reason.isNull().alias("fits"),
        observed_at.alias("observed_at"),
    )


def classify_requests(responses: DataFrame, with_conditions: bool = False) -> DataFrame:
    """Parsed and classified requests, one row per distinct request_id."""
    return dedupe_requests(parse_bodies(responses, with_conditions))


def staged_rows(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows that stage, in staging columns (plus any `extra` columns asked for)."""
    return classified.filter(F.col("fits")).select(*STAGED_COLUMNS, *(extra or []))


def stage_responses(responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Staging rows of an archive: parsed, localised and typed, one per request."""
    return staged_rows(classify_requests(responses), extra)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Requests that stage no row, with the first reason that applies."""
    return classified.filter(~F.col("fits")).select("request_id", "batch_id", "location", "status", "reason")


def parse_observations(responses: DataFrame) -> DataFrame:
    """Every status-200 body flattened to the eight observation fields, as written.

    Numbers come out as DOUBLE and integers as BIGINT; fields are NULL when
    absent, JSON null, or when the body is not a complete JSON object.
    """
    p = dedupe_requests(parse_bodies(responses.filter(F.col("status") == 200)))
    ok = F.col("parsed")

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    return p.select(
        "request_id", "batch_id", "parsed",
        keep(F.col("city_id")).alias("city_id"),
        keep(F.col("city_name")).alias("city_name"),
        keep(F.col("dt")).alias("dt"),
        keep(F.col("raw_temperature").try_cast("double")).alias("temp"),
        keep(F.col("raw_pressure").try_cast("double")).alias("pressure"),
        keep(F.col("raw_humidity").try_cast("double")).alias("humidity"),
        keep(F.col("raw_wind_speed").try_cast("double")).alias("wind_speed"),
        keep(F.col("raw_wind_deg").try_cast("double")).alias("wind_deg"),
        keep(F.col("raw_rain_1h").try_cast("double")).alias("rain_1h"),
        (ok & F.col("has_wind_deg")).alias("has_deg"),
    )


def localize_epoch(responses: DataFrame) -> DataFrame:
    """Observation epoch of each parsed 200 response as local date and time at UTC-3."""
    p = dedupe_requests(parse_bodies(responses.filter(F.col("status") == 200)))
    return p.filter(F.col("parsed") & F.col("dt").isNotNull()).select(
        "request_id",
        "dt",
        "observed_at",
        local_date("observed_at").alias("obs_date"),
        local_time("observed_at").alias("obs_time"),
    )


def conform_staging(responses: DataFrame) -> DataFrame:
    """Every status-200 request with its typed staging values and a `fits` flag.

    The typed columns are NULL when the request would not be staged.
    """
    p = classify_requests(responses.filter(F.col("status") == 200))
    ok = F.col("fits")
    typed = ["city_id", "city_name", "temperature", "pressure", "humidity",
             "wind_speed", "wind_deg", "rain_1h", "observed_at"]
    return p.select("request_id", "fits", *[F.when(ok, F.col(c)).alias(c) for c in typed])


def with_fact_key(staged: DataFrame) -> DataFrame:
    """Add the fact key columns obs_date and obs_time derived from observed_at."""
    return staged.withColumn("obs_date", local_date("observed_at")).withColumn(
        "obs_time", local_time("observed_at")
    )
