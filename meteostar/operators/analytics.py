"""Analyses of the fact and the staged archive beyond the standard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteostar.functions.calendar import clock_hour, year_month
from meteostar.functions.numeric import mean_of
from meteostar.functions.timefmt import instant_of, local_date, seconds_of_instant
from meteostar.operators.archive import with_fact_key
from meteostar.operators.metrics import precipitation_daily, temperature_daily
from meteostar.operators.sequences import nearest_values, value_runs
from meteostar.schemas import FACT_KEY, MEASURES

# A temperature this far from its city's monthly mean, in deviations, is an anomaly.
ANOMALY_Z = 3.0

# A day is hot when its highest temperature reaches this value, in °C.
HOT_DAY_CELSIUS = 30.0


def temperature_anomalies(fact: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Rows more than `z_limit` population deviations from their city's calendar-month mean.

    Statistics are one small row per city and month (all years together);
    they join back to the rows instead of a window, so a hot city-month is
    never one task.
    """
    t = F.col("temperature")
    rows = fact.filter(t.isNotNull()).withColumn("_m", F.month("obs_date"))
    stats = rows.groupBy("city_id", "_m").agg(
        mean_of("temperature").alias("_mean"), F.stddev_pop(t.cast("double")).alias("_sd")
    ).filter(F.col("_sd") > 0)
    z = (t.cast("double") - F.col("_mean")) / F.col("_sd")
    return (
        rows.join(stats, ["city_id", "_m"], "inner")
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > z_limit)
        .select("city_id", "obs_date", "obs_time", "temperature", "z")
    )


def fill_missing_temperature(fact: DataFrame) -> DataFrame:
    """Interpolate every NULL temperature linearly in time between its city's neighbours.

    The value at an instant is the mean of the city's non-NULL temperatures
    there. `prev` is the latest earlier instant with a value and `next` the
    earliest later one; the result is NULL when either is missing. The
    neighbour search is chunked by local hour (see `sequences`).
    """
    secs = seconds_of_instant("obs_date", "obs_time")
    values = (
        fact.filter(F.col("temperature").isNotNull())
        .groupBy("city_id", "obs_date", "obs_time")
        .agg(mean_of("temperature").alias("v"))
        .select("city_id", secs.alias("s"), F.struct(secs.alias("s"), F.col("v")).alias("point"),
                F.lit(False).alias("is_gap"), "obs_date", "obs_time")
    )
    gaps = (
        fact.filter(F.col("temperature").isNull())
        .select("city_id", "obs_date", "obs_time")
        .select("city_id", secs.alias("s"), F.lit(None).cast("struct<s:bigint,v:double>").alias("point"),
                F.lit(True).alias("is_gap"), "obs_date", "obs_time")
    )
    both = values.unionByName(gaps).withColumn("hour", F.floor(F.col("s") / 3600))
    around = nearest_values(both, ["city_id"], "hour", "s", "point", "prev", "next")
    g = around.filter(F.col("is_gap"))
    p, n = F.col("prev"), F.col("next")
    filled = p.v + (n.v - p.v) * (F.col("s") - p.s).cast("double") / (n.s - p.s).cast("double")
    return g.select("city_id", "obs_date", "obs_time", F.when(p.isNotNull() & n.isNotNull(), filled).alias("filled"))


def heat_spell_islands(fact: DataFrame, threshold: float = HOT_DAY_CELSIUS) -> DataFrame:
    """Maximal runs of consecutive hot days per city, with their length and peak."""
    daily = fact.groupBy("city_id", "obs_date").agg(F.max("temperature").alias("tmax"))
    hot = daily.filter(F.col("tmax") >= F.lit(threshold))
    w = Window.partitionBy("city_id").orderBy("obs_date")
    runs = hot.withColumn("_run", F.date_sub(F.col("obs_date"), F.row_number().over(w)))
    return runs.groupBy("city_id", "_run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("tmax").alias("peak_temperature"),
    ).drop("_run")


# A day is rainy when its accumulated rain reaches this many millimetres.
RAINY_DAY_MM = 1.0


def precipitation_streaks(fact: DataFrame, rainy_mm: float = RAINY_DAY_MM) -> DataFrame:
    """Maximal runs of consecutive rainy or dry observed days per city.

    A day's rain is the sum of its clock hours' largest rain_1h (NULL as 0),
    as in the daily precipitation metric; a day is rainy at `rainy_mm` or
    more, otherwise dry. A date without observations breaks a run. The window
    holds one row per city-day, bounded by the calendar.
    """
    days = precipitation_daily(fact).select(
        "city_id", "obs_date", "rain_mm",
        F.when(F.col("rain_mm") >= F.lit(rainy_mm), F.lit("rainy")).otherwise(F.lit("dry")).alias("kind"),
    )
    w = Window.partitionBy("city_id", "kind").orderBy("obs_date")
    runs = days.withColumn("_run", F.date_sub(F.col("obs_date"), F.row_number().over(w)))
    return runs.groupBy("city_id", "kind", "_run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("rain_mm").cast("decimal(18,2)").alias("rain_mm"),
    ).drop("_run")


def hottest_days_topk(fact: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The k city-days with the highest mean temperature, ranked 1..k.

    Ties break by smaller city_id, then earlier date. Only the top k rows
    leave the aggregation (a bounded top-k), and only they meet the city names.
    """
    days = temperature_daily(fact).filter(F.col("mean_temperature").isNotNull())
    top = days.orderBy(F.desc("mean_temperature"), "city_id", "obs_date").limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("mean_temperature"), "city_id", "obs_date")).cast("int"),
    )
    return ranked.join(cities.select("city_id", "city_name"), "city_id", "left").select(
        "rank", "city_id", "city_name", "obs_date", "mean_temperature"
    )


def monthly_extremes(fact: DataFrame) -> DataFrame:
    """Hottest and coldest temperature per city and month, each with its earliest instant."""
    t = F.col("temperature")
    rows = fact.filter(t.isNotNull()).select(
        "city_id", year_month("obs_date").alias("year_month"), "temperature", "obs_date", "obs_time"
    )
    hi = F.struct((-t).alias("k"), F.col("obs_date"), F.col("obs_time"), t.alias("t"))
    lo = F.struct(t.alias("k"), F.col("obs_date"), F.col("obs_time"), t.alias("t"))
    agg = rows.groupBy("city_id", "year_month").agg(F.min(hi).alias("hi"), F.min(lo).alias("lo"))
    return agg.select(
        "city_id", "year_month",
        F.col("hi.t").alias("max_temperature"),
        instant_of(F.col("hi.obs_date"), F.col("hi.obs_time")).alias("max_at"),
        F.col("lo.t").alias("min_temperature"),
        instant_of(F.col("lo.obs_date"), F.col("lo.obs_time")).alias("min_at"),
    )


def humidity_extremes_monthly(fact: DataFrame) -> DataFrame:
    """Highest and lowest humidity per city and month, each with its earliest instant.

    Values outside 0-100 % are sensor or transport errors and are ignored.
    """
    h = F.col("humidity")
    rows = fact.filter(h.between(0, 100)).select(
        "city_id", year_month("obs_date").alias("year_month"), "humidity", "obs_date", "obs_time"
    )
    hi = F.struct((-h).alias("k"), F.col("obs_date"), F.col("obs_time"), h.alias("h"))
    lo = F.struct(h.alias("k"), F.col("obs_date"), F.col("obs_time"), h.alias("h"))
    agg = rows.groupBy("city_id", "year_month").agg(F.min(hi).alias("hi"), F.min(lo).alias("lo"))
    return agg.select(
        "city_id", "year_month",
        F.col("hi.h").alias("max_humidity"),
        instant_of(F.col("hi.obs_date"), F.col("hi.obs_time")).alias("max_at"),
        F.col("lo.h").alias("min_humidity"),
        instant_of(F.col("lo.obs_date"), F.col("lo.obs_time")).alias("min_at"),
    )


def approx_distinct_instants(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct fact keys per month, from a HyperLogLog++ sketch per month."""
    key_hash = F.xxhash64(*FACT_KEY)
    return fact.groupBy(year_month("obs_date").alias("year_month")).agg(
        F.approx_count_distinct(key_hash, rsd).alias("distinct_keys")
    )


def approx_temperature_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of temperature per city, with exact n.

    `percentile_approx` keeps a mergeable sketch per city, so it combines
    map-side; an accuracy of 10000 bounds the rank error by n / 10000.
    """
    t = F.col("temperature")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    return (
        fact.filter(t.isNotNull())
        .groupBy("city_id")
        .agg(F.count(t).alias("n"), q.alias("q"))
        .select("city_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def sample_key(seed: int = 17) -> F.Column:
    """A pseudo-random key in [0, 1) from a hash of request_id: the same on every retry."""
    return (F.xxhash64(F.col("request_id"), F.lit(seed)).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)


def sample_per_city(staged: DataFrame, fraction: float = 0.01, seed: int = 17, buckets: int = 4096) -> DataFrame:
    """Exactly max(1, round(fraction x n)) staged rows per city, uniformly without replacement.

    Each row gets a pseudo-random key u in [0, 1) from a hash of its request
    id (stable when a task is retried); a city's sample is its k smallest
    keys. No task ever sorts a whole city:

    1. Candidates are rows below a per-city cut that leaves a safety margin
       above k expected rows; a city with fewer than k candidates (rare)
       takes all of its rows as candidates, so nothing is missed.
    2. Candidate keys are split into `buckets` equal ranges of [0, cut].
       Counts per (city, bucket) and a running sum over at most `buckets`
       rows per city give the bucket holding the k-th key.
    3. Buckets below it are taken whole; only the rows of that one bucket
       are ranked, and as many as still needed are taken.
    """
    keyed = staged.withColumn("_u", sample_key(seed))
    sizes = keyed.groupBy("city_id").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.greatest(F.lit(1), F.round(F.col("_n") * fraction).cast("long"))
    ).withColumn(
        "_cut", F.least(F.lit(1.0), (F.col("_k") + F.sqrt(F.col("_k")) * 6 + 10) / F.col("_n"))
    )
    with_k = keyed.join(sizes, "city_id")
    first_try = with_k.filter(F.col("_u") <= F.col("_cut"))
    short = (
        first_try.groupBy("city_id", "_k").agg(F.count(F.lit(1)).alias("_c"))
        .filter(F.col("_c") < F.col("_k")).select("city_id")
    )
    retry = with_k.join(short, "city_id", "left_semi").withColumn("_cut", F.lit(1.0))
    candidates = first_try.join(short, "city_id", "left_anti").unionByName(retry).withColumn(
        "_b", F.least(F.floor(F.col("_u") / F.col("_cut") * buckets), F.lit(buckets - 1)).cast("int")
    )

    per_bucket = candidates.groupBy("city_id", "_k", "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("city_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = (
        per_bucket.withColumn("_upto", F.sum("_c").over(running))
        .filter((F.col("_upto") - F.col("_c") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
        .select("city_id", F.col("_b").alias("_edge"), (F.col("_k") - (F.col("_upto") - F.col("_c"))).alias("_need"))
    )
    marked = candidates.join(bounds, "city_id")
    whole = marked.filter(F.col("_b") < F.col("_edge"))
    edge = marked.filter(F.col("_b") == F.col("_edge"))
    in_edge = Window.partitionBy("city_id").orderBy("_u", "request_id")
    edge_taken = edge.withColumn("_rank", F.row_number().over(in_edge)).filter(F.col("_rank") <= F.col("_need"))
    cols = ["request_id", "city_id", "observed_at", "temperature"]
    return whole.select(*cols).unionByName(edge_taken.select(*cols))


def city_name_conflicts(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """City ids known under more than one name in staging and the city dimension."""
    names = (
        staged.select("city_id", "city_name")
        .unionByName(cities.select("city_id", "city_name"))
        .filter(F.col("city_id").isNotNull() & F.col("city_name").isNotNull())
        .distinct()
    )
    grouped = (
        names.groupBy("city_id")
        .agg(F.array_sort(F.collect_list("city_name")).alias("names"))
        .withColumn("n_names", F.size("names"))
        .filter(F.col("n_names") > 1)
    )
    return grouped.join(cities.select("city_id", F.col("city_name").alias("loaded_name")), "city_id", "left").select(
        "city_id", "loaded_name", "names", "n_names"
    )


def ignored_corrections(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows of an already loaded key whose measures match no loaded row of that key.

    One join on the key pairs each staged row with the loaded rows of its
    key; the aggregation that asks whether any pair matches (NULL equal to
    NULL) groups by the key plus the request, so it reuses the join's
    partitioning and the fact is shuffled once.
    """
    keyed = with_fact_key(staged).select("request_id", *FACT_KEY, *MEASURES)
    loaded = fact.select(*FACT_KEY, *[F.col(m).alias(f"_l_{m}") for m in MEASURES])
    pairs = keyed.join(loaded, FACT_KEY, "inner")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"_l_{m}"))
    per_request = pairs.groupBy(*FACT_KEY, "request_id").agg(
        F.max(same.cast("int")).alias("_any_match"),
        *[F.first(m).alias(m) for m in MEASURES],
    )
    return per_request.filter(F.col("_any_match") == 0).select("request_id", *FACT_KEY, *MEASURES)


def city_name_history(staged: DataFrame) -> DataFrame:
    """Every name the API has given a city, with the time of observation from and to which it was in use.

    Of several answers for one instant the one fetched last counts. A name that
    returns after another starts a new row. `staged` needs `fetched_at`.
    """
    latest = F.max(F.struct("fetched_at", "request_id", "city_name")).getField("city_name")
    named = staged.groupBy("city_id", "observed_at").agg(latest.alias("city_name"))
    runs = value_runs(named.withColumn("day", local_date("observed_at")), ["city_id"], "day", "observed_at", "city_name", "city_name")
    return runs.select(
        "city_id", "city_name", F.col("started").alias("valid_from"), F.col("next_started").alias("valid_to"),
        F.col("n_rows").alias("instants"),
    )


def reconcile_with_archive(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Per city and month, fact keys by how the loaded fact and the archive compare.

    agreeing: a loaded and a staged row have the same measures, NULL equal to
    NULL; differing: both exist, none the same; missing: staged only; unsourced:
    loaded only. Equal rows are merged before keys are compared, so nothing is
    joined and a key that was polled often costs one row.
    """
    cols = [*FACT_KEY, *MEASURES]
    loaded = fact.select(*cols, F.lit(True).alias("is_loaded"))
    both = loaded.unionByName(with_fact_key(staged).select(*cols, F.lit(False).alias("is_loaded")))
    versions = both.groupBy(*cols).agg(
        F.bool_or("is_loaded").alias("loaded"), F.bool_or(~F.col("is_loaded")).alias("staged")
    )
    keys = versions.groupBy(*FACT_KEY).agg(
        F.bool_or("loaded").alias("loaded"), F.bool_or("staged").alias("staged"),
        F.bool_or(F.col("loaded") & F.col("staged")).alias("same"),
    )
    return keys.groupBy("city_id", year_month("obs_date").alias("year_month")).agg(
        F.count_if("same").alias("agreeing"),
        F.count_if(F.col("loaded") & F.col("staged") & ~F.col("same")).alias("differing"),
        F.count_if(~F.col("loaded")).alias("missing"),
        F.count_if(~F.col("staged")).alias("unsourced"),
    )


def monthly_climate_bulletin(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Temperature and rain of every city and month beside the normal of that calendar month.

    A normal is the mean over all other years, each with the same weight. Rain is
    given per hour observed, so that months polled more often don't look wetter.
    The fact is read once, by clock hour; the window has one row per year.
    """
    t = F.col("temperature")
    hours = fact.groupBy("city_id", "obs_date", clock_hour("obs_time").alias("hour")).agg(
        F.sum(t).alias("warmth"), F.count(t).alias("n_obs"), F.max("rain_1h").alias("rain")
    )
    months = hours.groupBy("city_id", year_month("obs_date").alias("year_month")).agg(
        (F.sum("warmth").cast("double") / F.nullif(F.sum("n_obs"), F.lit(0))).alias("mean_temperature"),
        (F.coalesce(F.sum("rain").cast("double"), F.lit(0.0)) / F.count(F.lit(1))).alias("rain_per_hour"),
    )
    same_month = Window.partitionBy("city_id", F.substring("year_month", -2, 2)).orderBy("year_month")
    earlier = same_month.rowsBetween(Window.unboundedPreceding, -1)
    later = same_month.rowsBetween(1, Window.unboundedFollowing)

    def others(aggregate, value):
        return F.coalesce(aggregate(value).over(earlier), F.lit(0)) + F.coalesce(aggregate(value).over(later), F.lit(0))

    def normal(value):
        return others(F.sum, value) / F.nullif(others(F.count, value), F.lit(0))

    compared = months.select(
        "city_id", "year_month", "mean_temperature", normal("mean_temperature").alias("normal_temperature"),
        "rain_per_hour", normal("rain_per_hour").alias("normal_rain_per_hour"),
        others(F.count, "year_month").alias("other_years"),
    )
    return compared.join(cities.select("city_id", "city_name"), "city_id", "left").select(
        "city_id", "city_name", *compared.columns[1:]
    )


def weather_condition_counts(classified: DataFrame) -> DataFrame:
    """How often each (main, description) condition appears among staged requests."""
    items = classified.filter("fits").select("city_id", F.explode("weather").alias("w"))
    return items.groupBy(F.col("w.main").alias("main"), F.col("w.description").alias("description")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("city_id").alias("cities")
    )
