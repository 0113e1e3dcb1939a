"""The poll list: task-safe slugs, hand-typed variants, and API request URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar.functions.text import canonical_place, form_encode, location_slug, trim_whitespace

# Request parameters of the current-weather API.
DEFAULT_UNITS = "metric"
DEFAULT_LANG = "pt_br"
DEFAULT_COUNTRY = "BR"


def location_slugs(locations: DataFrame) -> DataFrame:
    """Slug of every poll-list entry, and whether another entry shares it.

    The poll list is small and does not grow with the data; the collision
    flag is a count per slug joined back.
    """
    slugged = locations.select("location", location_slug("location").alias("slug"))
    counts = slugged.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    return slugged.join(counts, "slug").select("location", "slug", (F.col("_n") > 1).alias("collides"))


def location_variants(locations: DataFrame) -> DataFrame:
    """Canonical place forms shared by more than one poll-list text, with those texts."""
    return (
        locations.select(canonical_place("location").alias("canonical"), "location")
        .groupBy("canonical")
        .agg(F.count(F.lit(1)).cast("int").alias("n_texts"), F.array_sort(F.collect_list("location")).alias("texts"))
        .filter(F.col("n_texts") > 1)
    )


def place_query(location, country: str = DEFAULT_COUNTRY):
    """The `q` parameter: the trimmed text with ', <country>' appended once."""
    q = trim_whitespace(location)
    suffix = f", {country}"
    return F.when(q.endswith(suffix), q).otherwise(F.concat(q, F.lit(suffix)))


def build_requests(locations: DataFrame, base_url: str, units: str = DEFAULT_UNITS,
                   lang: str = DEFAULT_LANG, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One API request per active poll-list entry; the key is added by the transport."""
    active = locations.filter(F.coalesce(F.col("active"), F.lit(False)))
    with_q = active.select("location", place_query(F.col("location"), country).alias("q"))
    query = F.concat(F.lit(f"units={units}&lang={lang}&q="), form_encode("q"))
    return with_q.select(
        "location", "q", query.alias("query_string"),
        F.concat(F.lit(base_url), F.lit("?"), query).alias("url"),
    )

