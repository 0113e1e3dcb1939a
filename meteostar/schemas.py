"""Schemas of the input tables, the warehouse tables and the API payload.

Every reader in the package passes an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fact key: one observation of one city at one local instant.
FACT_KEY = ["city_id", "obs_date", "obs_time"]

# The six measures carried from staging into the fact, in comparison order.
MEASURES = ["temperature", "pressure", "humidity", "wind_speed", "wind_deg", "rain_1h"]

TEMPERATURE_TYPE = T.DecimalType(5, 2)
PRESSURE_TYPE = T.DecimalType(7, 2)
WIND_TYPE = T.DecimalType(5, 2)
RAIN_TYPE = T.DecimalType(6, 2)

MEASURE_TYPES = {
    "temperature": TEMPERATURE_TYPE,
    "pressure": PRESSURE_TYPE,
    "humidity": T.ShortType(),
    "wind_speed": WIND_TYPE,
    "wind_deg": WIND_TYPE,
    "rain_1h": RAIN_TYPE,
}


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEATHER_RESPONSES = _struct(
    ("request_id", T.LongType()),
    ("batch_id", T.StringType()),
    ("location", T.StringType()),
    ("url", T.StringType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
    ("error", T.StringType()),
    ("fetched_at", T.TimestampType()),
)

LOCATIONS = _struct(
    ("location", T.StringType()),
    ("country", T.StringType()),
    ("active", T.BooleanType()),
    ("added_on", T.DateType()),
)

CITIES = _struct(
    ("city_id", T.LongType()),
    ("city_name", T.StringType()),
)

FACTS = _struct(
    ("city_id", T.LongType()),
    ("obs_date", T.DateType()),
    ("obs_time", T.StringType()),
    *[(m, MEASURE_TYPES[m]) for m in MEASURES],
)

AUDIT_ENTRIES = _struct(
    ("log_id", T.LongType()),
    ("statement", T.StringType()),
    ("name", T.StringType()),
    ("origin", T.StringType()),
    ("function", T.StringType()),
    ("line_number", T.ShortType()),
    ("url", T.StringType()),
    ("code", T.IntegerType()),
    ("response_json", T.StringType()),
    ("message", T.StringType()),
    ("level", T.StringType()),
    ("inserted_at", T.TimestampNTZType()),
)

# The log as this package writes it: the entries plus the idempotency key.
AUDIT_LOG = T.StructType(
    AUDIT_ENTRIES.fields
    + [T.StructField("batch_id", T.StringType(), True), T.StructField("entry_key", T.StringType(), True)]
)

TASK_RUNS = _struct(
    ("run_id", T.StringType()),
    ("dag_id", T.StringType()),
    ("task_id", T.StringType()),
    ("try_number", T.IntegerType()),
    ("state", T.StringType()),
    ("started_at", T.TimestampType()),
    ("ended_at", T.TimestampType()),
)

TABLE_FILES = _struct(
    ("file_path", T.StringType()),
    ("schema_name", T.StringType()),
    ("table_name", T.StringType()),
    ("n_rows", T.LongType()),
    ("n_bytes", T.LongType()),
    ("modified_at", T.TimestampType()),
)

STAGING = _struct(
    ("request_id", T.LongType()),
    ("batch_id", T.StringType()),
    ("city_id", T.LongType()),
    ("city_name", T.StringType()),
    *[(m, MEASURE_TYPES[m]) for m in MEASURES],
    ("observed_at", T.TimestampNTZType()),
)

CALENDAR = _struct(
    ("obs_date", T.DateType()),
    ("obs_time", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("quarter", T.IntegerType()),
    ("week_of_year", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("month_name", T.StringType()),
    ("day_name", T.StringType()),
    ("year_month", T.StringType()),
    ("shift", T.StringType()),
)

# One row per city and day; what a summary of the fact keeps.
DAILY_SUMMARY = _struct(
    ("city_id", T.LongType()),
    ("obs_date", T.DateType()),
    ("n_obs", T.LongType()),
    ("n_temperature", T.LongType()),
    ("sum_temperature", T.DecimalType(18, 2)),
    ("min_temperature", TEMPERATURE_TYPE),
    ("max_temperature", TEMPERATURE_TYPE),
    ("n_wind_speed", T.LongType()),
    ("sum_wind_speed", T.DecimalType(18, 2)),
    ("rain_mm", T.DecimalType(18, 2)),
    ("hours_observed", T.LongType()),
)

REJECTS = _struct(
    ("request_id", T.LongType()),
    ("batch_id", T.StringType()),
    ("location", T.StringType()),
    ("status", T.IntegerType()),
    ("reason", T.StringType()),
)

# Input tables by name, for readers that take a folder of Parquet files.
INPUT_TABLES = {
    "weather_responses": WEATHER_RESPONSES,
    "locations": LOCATIONS,
    "loaded_cities": CITIES,
    "loaded_observations": FACTS,
    "audit_entries": AUDIT_ENTRIES,
    "task_runs": TASK_RUNS,
    "table_files": TABLE_FILES,
}

# The payload fields the loader reads. Every field is read as JSON text (a
# text field accepts any JSON value), so a value of an unexpected type never
# makes the whole body unreadable; only broken syntax does. `name` is read as
# a variant so that a non-string name can be told from a string. The texts of
# `main`, `wind` and `rain` are read again as MEASURE_MAP, whose keys tell an
# absent measure from a JSON null.
MEASURE_MAP = T.MapType(T.StringType(), T.StringType(), True)
CORRUPT_FIELD = "_corrupt_body"

OBSERVATION_BODY = _struct(
    ("id", T.StringType()),
    ("name", T.VariantType()),
    ("dt", T.StringType()),
    ("main", T.StringType()),
    ("wind", T.StringType()),
    ("rain", T.StringType()),
)

CONDITIONS_FIELD = T.StructField(
    "weather",
    T.ArrayType(_struct(("main", T.StringType()), ("description", T.StringType())), True),
    True,
)
