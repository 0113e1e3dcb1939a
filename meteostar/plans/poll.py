"""One poll cycle: ask for every active location, load the answers, report what became of each.

The answers come from the archive: a location's answer is the last request that
was made with exactly its text. So a cycle can be run, repeated and tested without
the API; `sources.api` polls the API itself and returns rows of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar.functions.timefmt import local_date, local_time
from meteostar.operators import archive
from meteostar.plans.load import load_batch
from meteostar.schemas import FACT_KEY, WEATHER_RESPONSES
from meteostar.sources.tables import materialize
from meteostar.sources.warehouse import Warehouse


def active_locations(locations: DataFrame) -> DataFrame:
    return locations.where("active").select("location").distinct()


def latest_answers(locations: DataFrame, responses: DataFrame, batch_id: str, until: str | None = None) -> DataFrame:
    """The last archived request of each active location, failed ones included, as rows of the run `batch_id`.

    With `until` (a UTC timestamp text) only requests fetched by then count, so an
    earlier cycle can be run again. The last request is picked by its time and id
    alone; bodies are only read for the picked ones.
    """
    asked = responses if until is None else responses.where(F.col("fetched_at") <= F.lit(until).cast("timestamp"))
    last = asked.join(active_locations(locations), "location", "left_semi").groupBy("location").agg(
        F.max(F.struct("fetched_at", "request_id")).getField("request_id").alias("request_id")
    )
    answers = archive.dedupe_requests(responses.join(last, ["location", "request_id"], "left_semi"))
    return answers.withColumn("batch_id", F.lit(batch_id)).select(*WEATHER_RESPONSES.fieldNames())


def poll_archive(locations: DataFrame, responses: DataFrame, batch_id: str, until: str | None = None) -> DataFrame:
    """A response row for every active location, in the shape of `weather_responses`.

    A location that was never asked for has a row without request id and status,
    and says so in `error`.
    """
    answers = latest_answers(locations, responses, batch_id, until).drop("batch_id")
    rows = active_locations(locations).join(answers, "location", "left")
    never = F.when(F.col("request_id").isNull(), "never asked for").otherwise(F.col("error"))
    return rows.withColumns({"batch_id": F.lit(batch_id), "error": never}).select(*WEATHER_RESPONSES.fieldNames())


def run_poll_cycle(wh: Warehouse, locations: DataFrame, responses: DataFrame, run_id: str) -> DataFrame:
    """Load the answers of all active locations as the run `run_id`; what became of each location.

    `load_batch` stages the answers and quarantines the rest, loads both dimensions
    and then the fact, logs each answer, and clears staging last. `outcome` is
    unanswered, the reason of a reject, known if the observation was in the fact
    before this run, or new. A run that is repeated under its own id reports the same.
    """
    spark = wh.spark
    answers = materialize(spark, latest_answers(locations, responses, run_id), "answers")
    load_batch(spark, wh, answers, load_id=run_id)
    judged = archive.classify_requests(answers)
    fits = F.col("fits")
    judged = judged.select(
        "location", "request_id", "status", "reason",
        *(F.when(fits, F.col(c)).alias(c) for c in ("city_id", "observed_at")),
    ).withColumns({"obs_date": local_date("observed_at"), "obs_time": local_time("observed_at")})
    earlier = wh.read("fact_weather").where(~F.col("batch_id").eqNullSafe(F.lit(run_id)))
    earlier = earlier.join(F.broadcast(judged.select(*FACT_KEY)), FACT_KEY, "left_semi")  # a row for each location at most
    known = earlier.select(*FACT_KEY, F.lit(True).alias("known")).distinct()
    outcome = F.coalesce(
        F.when(F.col("request_id").isNull(), "unanswered"), "reason", F.when(F.col("known"), "known"), F.lit("new")
    )
    return active_locations(locations).join(judged.join(known, FACT_KEY, "left"), "location", "left").select(
        "location", "request_id", "status", outcome.alias("outcome"), "city_id", "observed_at"
    )
