"""Dimension and fact builds of the star schema, and their insert-only deltas.

Loads never update: a key already loaded keeps its row, and a batch only adds
keys the target lacks (anti joins). Within one batch a key keeps one row, the
one with the smallest measures compared column by column, NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar.functions.calendar import calendar_columns
from meteostar.functions.numeric import null_last_key
from meteostar.operators.archive import with_fact_key
from meteostar.schemas import FACT_KEY, MEASURES


def new_cities(staged: DataFrame, loaded_cities: DataFrame) -> DataFrame:
    """Staged cities absent from the city dimension, named by their smallest name.

    Names compare by code point (binary string order). `names_seen` counts the
    distinct staged names of the id.
    """
    known = loaded_cities.select("city_id").filter(F.col("city_id").isNotNull())
    return (
        staged.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.min("city_name").alias("city_name"), F.count_distinct("city_name").alias("names_seen"))
        .join(known, "city_id", "left_anti")
    )


def load_city_dimension(staged: DataFrame, loaded_cities: DataFrame) -> DataFrame:
    """The city dimension after a load: loaded rows unchanged plus the new ids."""
    added = new_cities(staged, loaded_cities).select("city_id", "city_name")
    return loaded_cities.select("city_id", "city_name").unionByName(added)


def staged_instants(staged: DataFrame) -> DataFrame:
    """Distinct local (obs_date, obs_time) instants of staged observations."""
    return with_fact_key(staged).select("obs_date", "obs_time").distinct()


def fact_instants(fact: DataFrame) -> DataFrame:
    return fact.select("obs_date", "obs_time").distinct()


def new_calendar_rows(staged: DataFrame, calendar_instants: DataFrame) -> DataFrame:
    """Staged instants the calendar lacks, with their calendar attributes.

    Timestamps are deduplicated first and widened to twelve columns after
    the shuffle, so the exchange carries two narrow columns.
    """
    return (
        staged_instants(staged)
        .join(calendar_instants.select("obs_date", "obs_time"), ["obs_date", "obs_time"], "left_anti")
        .select(*calendar_columns())
    )


def load_calendar_dimension(staged: DataFrame, calendar_instants: DataFrame) -> DataFrame:
    """Every instant of the existing calendar or of the staged batch, with attributes."""
    both = calendar_instants.select("obs_date", "obs_time").unionByName(staged_instants(staged))
    return both.distinct().select(*calendar_columns())


def new_facts(staged: DataFrame, loaded_fact: DataFrame) -> DataFrame:
    """Staged observations whose fact key is not loaded; repeated keys all kept."""
    keyed = with_fact_key(staged)
    loaded_keys = loaded_fact.select(*FACT_KEY)
    return keyed.join(loaded_keys, FACT_KEY, "left_anti").select(
        "request_id", *FACT_KEY, *MEASURES
    )


def one_row_per_key(rows: DataFrame, keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest measure tuple, column by column, NULLs last.

    A single aggregation with a `min` over an ordering struct, so it combines
    map-side and never collects a key's rows in one place.
    """
    keys = keys or FACT_KEY
    extra = extra or []
    picked = (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(null_last_key(MEASURES).alias("k"), *[F.col(c) for c in extra])).alias("m"))
    )
    return picked.select(
        *keys,
        *[F.col(f"m.k.{c}").alias(c) for c in MEASURES],
        *[F.col(f"m.{c}").alias(c) for c in extra],
    )


def facts_to_add(staged: DataFrame, loaded_fact: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Fact rows a batch adds: unseen keys only, one row per key.

    When `cities` is given, staged rows of cities absent from it are dropped
    (the fact references the city dimension). The anti join and the
    aggregation share the key's hash partitioning, so Spark shuffles once.
    """
    keyed = with_fact_key(staged)
    if cities is not None:
        keyed = keyed.join(cities.select("city_id"), "city_id", "left_semi")
    unseen = keyed.join(loaded_fact.select(*FACT_KEY), FACT_KEY, "left_anti")
    return one_row_per_key(unseen)


def weather_star(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Each measurement with its city name and the calendar attributes of its instant.

    The calendar attributes are a pure function of (obs_date, obs_time), so
    they are computed in place rather than joined: a calendar dimension is
    nearly as long as the fact, and joining it would shuffle the fact. Only
    the city dimension is joined; Spark broadcasts it when its size allows.
    """
    cal = calendar_columns()
    joined = fact.join(cities.select("city_id", "city_name"), "city_id", "inner")
    return joined.select(
        "city_id", "city_name", "obs_date", "obs_time", *MEASURES,
        *[c for c in cal[2:]],
    )


def apply_corrections(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """The fact with one row per key, measures taken from the latest complete staged row if there is one.

    Keys without such a row keep their smallest loaded measures. `corrected`
    tells whether the measures differ from those of every loaded row of the key.
    """
    complete = F.lit(True)
    for m in MEASURES[:-1]:  # rain is reported only when it rained
        complete &= F.col(m).isNotNull()
    latest = with_fact_key(staged).where(complete).groupBy(*FACT_KEY).agg(
        F.max(F.struct("fetched_at", "request_id", F.struct(*MEASURES).alias("m"))).getField("m").alias("latest")
    )
    rows = fact.select(*FACT_KEY, *MEASURES).join(latest, FACT_KEY, "left")
    picked = rows.groupBy(*FACT_KEY).agg(
        F.min(null_last_key(MEASURES)).alias("loaded"),
        F.max("latest").alias("latest"),
        F.bool_or(F.struct(*MEASURES).eqNullSafe(F.col("latest"))).alias("same"),
    )
    taken = F.col("latest").isNotNull()
    return picked.select(
        *FACT_KEY,
        *[F.when(taken, F.col(f"latest.{m}")).otherwise(F.col(f"loaded.{m}")).alias(m) for m in MEASURES],
        (taken & ~F.col("same")).alias("corrected"),
    )
