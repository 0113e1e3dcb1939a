"""Storage size and growth of the warehouse, from a listing of its files.

A listing has one row per file: schema, table, path, rows and bytes. Only
data files count (rows known); markers, temporary and checksum files are
left out. MB is 1024^2 bytes, rounded half up to four places only after
summing, in exact integer arithmetic.

`files_of_tables` builds such a listing from live tables through Spark's
hidden file metadata, so the reports also run on tables this package wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteostar.functions.numeric import mb_rounded
from meteostar.functions.timefmt import utc_date

# Growth projection parameters: loads per day, days per month and per year.
LOADS_PER_DAY = 3
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365

# Bytes of an integer id.
ID_BYTES = 4

# Bytes of one fact row without the city name.
FACT_ROW_BYTES = 36

# Bytes of one calendar row, and of one city row with a name of full length.
CALENDAR_ROW_BYTES, CITY_ROW_BYTES = 65, 514


def data_files(listing: DataFrame) -> DataFrame:
    """Data files only: rows whose n_rows is known."""
    return listing.filter(F.col("n_rows").isNotNull())


def table_footprint(listing: DataFrame) -> DataFrame:
    """Per table: data files, rows and size in MB, largest first."""
    return (
        data_files(listing)
        .groupBy("schema_name", "table_name")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("bytes"))
        .select("schema_name", "table_name", "files", "n_rows", mb_rounded("bytes").alias("size_mb"), "bytes")
        .orderBy(F.desc("bytes"), "schema_name", "table_name")
        .drop("bytes")
    )


def warehouse_footprint(listing: DataFrame) -> DataFrame:
    """Files, rows and MB over every data file of the warehouse."""
    return data_files(listing).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        mb_rounded(F.coalesce(F.sum("n_bytes"), F.lit(0))).alias("size_mb"),
    )


def _growth_columns(bytes_col: str, loads: int, month: int, year: int) -> list:
    return [
        mb_rounded(bytes_col).alias("size_mb"),
        mb_rounded(bytes_col, loads).alias("daily_mb"),
        mb_rounded(bytes_col, loads * month).alias("monthly_mb"),
        mb_rounded(bytes_col, loads * year).alias("yearly_mb"),
    ]


def table_growth(listing: DataFrame, loads: int = LOADS_PER_DAY, month: int = DAYS_PER_MONTH,
                 year: int = DAYS_PER_YEAR) -> DataFrame:
    """Per table, taking its current size as one load's growth: daily, monthly, yearly MB."""
    return (
        data_files(listing)
        .groupBy("schema_name", "table_name")
        .agg(F.sum("n_bytes").alias("bytes"))
        .select("schema_name", "table_name", *_growth_columns("bytes", loads, month, year), "bytes")
        .orderBy(F.desc("bytes"), "schema_name", "table_name")
        .drop("bytes")
    )


def warehouse_growth(listing: DataFrame, loads: int = LOADS_PER_DAY, month: int = DAYS_PER_MONTH,
                     year: int = DAYS_PER_YEAR) -> DataFrame:
    """The same projection for the whole warehouse, as one row."""
    total = data_files(listing).agg(F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("bytes"))
    return total.select(*_growth_columns("bytes", loads, month, year))


def storage_growth_by_day(listing: DataFrame) -> DataFrame:
    """Bytes of data files written per table and UTC day, with the running total.

    The running total is a window over one row per table-day, so its size is
    bounded by the calendar, not by the number of files.
    """
    daily = (
        data_files(listing)
        .groupBy("schema_name", "table_name", utc_date("modified_at").alias("day"))
        .agg(F.sum("n_bytes").alias("bytes_added"))
    )
    w = Window.partitionBy("schema_name", "table_name").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("schema_name", "table_name", "day", "bytes_added",
                        F.sum("bytes_added").over(w).alias("cumulative_bytes"))


def logical_size(cities: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Bytes implied by the values: a fixed id width plus two bytes per UTF-16 unit of name."""
    name_bytes = F.coalesce(F.octet_length(F.encode(F.col("city_name"), "UTF-16LE")), F.lit(0))
    return cities.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) * id_bytes + F.coalesce(F.sum(name_bytes), F.lit(0))).cast("bigint").alias("logical_bytes"),
    )


def ingest_growth(fact: DataFrame, row_bytes: int = FACT_ROW_BYTES, month: int = DAYS_PER_MONTH,
                  year: int = DAYS_PER_YEAR) -> DataFrame:
    """Fact growth from the measured rows per day times a fixed row width."""
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("obs_date").alias("days"))
    rate = F.col("n").cast("double") / F.col("days")
    daily = rate * F.lit(float(row_bytes))
    return stats.select(
        rate.alias("rows_per_day"),
        daily.alias("daily_bytes"),
        (daily * F.lit(float(month))).alias("monthly_bytes"),
        (daily * F.lit(float(year))).alias("yearly_bytes"),
    )


def plan_growth(locations: DataFrame, responses: DataFrame, years: int = 10) -> DataFrame:
    """Planned size of each star table from the cities polled and the measured polls per day.

    Every poll run adds one fact per active location and one calendar instant.
    Cities are added once, so their table has its planned size from the start.
    """
    day = utc_date("fetched_at")
    polls = F.count_distinct("batch_id") / (F.datediff(F.max(day), F.min(day)) + 1)
    measured = responses.agg(F.lit(0).cast("bigint").alias("cities"), F.coalesce(polls, F.lit(0.0)).alias("polls"))
    listed = locations.agg(F.count_if("active").alias("cities"), F.lit(0.0).alias("polls"))
    rates = measured.unionByName(listed).agg(F.sum("cities").cast("double").alias("cities"), F.sum("polls").alias("polls"))
    tables = F.array(*[
        F.struct(F.lit(name).alias("table_name"), rows.alias("rows_per_day"), F.lit(size).alias("row_bytes"))
        for name, rows, size in [
            ("fact_weather", F.col("cities") * F.col("polls"), FACT_ROW_BYTES),
            ("dim_calendar", F.col("polls"), CALENDAR_ROW_BYTES),
            ("dim_city", F.lit(0.0), CITY_ROW_BYTES),
        ]
    ])
    daily = F.col("rows_per_day") * F.col("row_bytes")
    once = F.col("cities") * F.col("row_bytes")
    return rates.select("cities", F.inline(tables)).select(
        "table_name", "rows_per_day", daily.alias("daily_bytes"),
        (daily * DAYS_PER_MONTH).alias("monthly_bytes"), (daily * DAYS_PER_YEAR).alias("yearly_bytes"),
        F.when(F.col("table_name") == "dim_city", once).otherwise(daily * DAYS_PER_YEAR * years).alias("planned_bytes"),
    )


def files_of_tables(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """A file listing of live tables: rows per file from a scan of `_metadata`.

    Each table contributes (schema_name, table_name, file_path, n_rows, n_bytes,
    modified_at); the scan reads no data columns.
    """
    parts = []
    for (schema_name, table_name), df in tables.items():
        meta = df.select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_size").alias("n_bytes"),
                         F.col("_metadata.file_modification_time").alias("modified_at"))
        parts.append(
            meta.groupBy("file_path", "n_bytes", "modified_at").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(schema_name).alias("schema_name"), F.lit(table_name).alias("table_name"),
                    "file_path", "n_rows", "n_bytes", "modified_at")
        )
    return reduce(DataFrame.unionByName, parts)
