"""Streaming jobs over a folder of tables: the archive is replayed as a stream.

Each job reads `weather_responses` as a file stream, runs until everything
available is processed (trigger availableNow), and returns its result read
back from the sink. Checkpoints and outputs go to a fresh folder under the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.plans.jobs import warehouse_with_history
from meteostar.schemas import FACTS
from meteostar.sources.tables import new_work_dir
from meteostar.streaming import monitors
from meteostar.streaming.load import STREAM_LOAD_PREFIX, start_stream_load
from meteostar.streaming.sinks import ChangelogSink, archive_stream


class _Interrupt(RuntimeError):
    """Raised inside a micro-batch to stop the stream part-way."""


def _aggregate_to_changelog(spark: SparkSession, updates: DataFrame, root: str) -> ChangelogSink:
    sink = ChangelogSink(f"{root}/changelog")
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def stream_hourly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per city and local clock hour, maintained over the response stream."""
    root = new_work_dir(spark, "stream-hourly")
    sink = _aggregate_to_changelog(spark, monitors.hourly_temperature_updates(archive_stream(spark, folder)), root)
    return monitors.hourly_temperature_view(sink, spark)


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Locations and UTC hours with at least three failed requests, over the response stream."""
    root = new_work_dir(spark, "stream-alerts")
    sink = _aggregate_to_changelog(spark, monitors.failure_count_updates(archive_stream(spark, folder)), root)
    return monitors.failure_alerts_view(sink, spark)


def stream_dry_air_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of dangerously dry air per city, maintained over the response stream."""
    root = new_work_dir(spark, "stream-dry-air")
    sink = _aggregate_to_changelog(spark, monitors.humidity_updates(archive_stream(spark, folder)), root)
    return monitors.dry_air_warnings_view(sink, spark)


def latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent observation of every city, maintained over the response stream."""
    root = new_work_dir(spark, "stream-latest")
    sink = _aggregate_to_changelog(spark, monitors.latest_condition_updates(archive_stream(spark, folder)), root)
    return sink.view(spark, ["city_id"]).select(
        "city_id", "request_id", "observed_at", "temperature", "humidity", "wind_speed", "rain_1h"
    )


def _streamed_facts(wh) -> DataFrame:
    added = wh.read("fact_weather", include_base=False).filter(F.col("batch_id").startswith(STREAM_LOAD_PREFIX))
    return added.select(*[c.name for c in FACTS.fields])


def stream_load_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load the response stream into the warehouse; the fact rows the stream added."""
    wh = warehouse_with_history(spark, folder, "stream-load")
    query = start_stream_load(spark, wh, archive_stream(spark, folder), f"{wh.root}/_checkpoint")
    query.awaitTermination()
    return _streamed_facts(wh)


def resume_interrupted_stream(spark: SparkSession, folder: str, stop_after_step: str = "dim_city") -> DataFrame:
    """Stop the streaming load inside its first micro-batch, restart it from the checkpoint.

    The first run fails right after `stop_after_step` of its first
    micro-batch, so that batch is never committed; the restart replays it
    from the checkpoint and continues. The fact rows added are returned.
    """
    wh = warehouse_with_history(spark, folder, "stream-resume")
    checkpoint = f"{wh.root}/_checkpoint"
    stopped = {"done": False}

    def stop_once(epoch_id: int, step: str) -> None:
        if not stopped["done"] and step == stop_after_step:
            stopped["done"] = True
            raise _Interrupt(f"stopped in micro-batch {epoch_id} after {step}")

    first = start_stream_load(spark, wh, archive_stream(spark, folder), checkpoint, on_step=stop_once)
    try:
        first.awaitTermination()
    except StreamingQueryException as stop:
        if "stopped in micro-batch" not in str(stop):
            raise
    restarted = start_stream_load(spark, wh, archive_stream(spark, folder), checkpoint)
    restarted.awaitTermination()
    return _streamed_facts(wh)
