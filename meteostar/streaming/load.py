"""The continuous warehouse load: each micro-batch of responses is one insert-only load.

`foreachBatch` is at-least-once: after a crash the last micro-batch runs
again from the checkpoint. Every step of the batch load appends only rows
its target lacks (staging and quarantine by request, dimensions and fact by
key, the log by entry), so a replayed micro-batch adds nothing twice and a
fact key is never written twice. No watermark is set on observation time:
late observations of any age are accepted, as in the batch load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meteostar.plans.load import load_batch
from meteostar.sources.warehouse import Warehouse

# Prefix of the load id recorded for rows a streaming micro-batch adds.
STREAM_LOAD_PREFIX = "stream-"


def stream_load_id(epoch_id: int) -> str:
    return f"{STREAM_LOAD_PREFIX}{int(epoch_id):012d}"


class MicroBatchLoader:
    """foreachBatch target: loads one micro-batch into the warehouse."""

    def __init__(self, spark: SparkSession, wh: Warehouse,
                 on_step: Callable[[int, str], None] | None = None):
        self.spark = spark
        self.wh = wh
        self.on_step = on_step
        self.summaries: list[dict[str, int]] = []

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        hook = None
        if self.on_step is not None:
            def hook(step: str, _epoch: int = epoch_id) -> None:
                self.on_step(_epoch, step)
        summary = load_batch(self.spark, self.wh, batch, stream_load_id(epoch_id), on_step=hook)
        self.summaries.append(summary)


def start_stream_load(spark: SparkSession, wh: Warehouse, responses: DataFrame, checkpoint: str,
                      on_step: Callable[[int, str], None] | None = None, available_now: bool = True,
                      processing_time: str = "10 minutes"):
    """Start the continuous load; returns the running StreamingQuery.

    With `available_now` the query processes what has arrived and stops;
    otherwise it polls every `processing_time`.
    """
    writer = responses.writeStream.foreachBatch(MicroBatchLoader(spark, wh, on_step)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
