"""Sources and sinks shared by the streaming jobs.

The archive is read as a file stream with the explicit response schema.
Aggregations run in update mode; every micro-batch appends its changed rows,
tagged with the batch (epoch) id, to a changelog table. The current result
is the row with the highest epoch per key. Appending never rewrites earlier
output, and a replayed epoch appends rows equal to the first attempt's, so
the view is the same however often a batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.schemas import WEATHER_RESPONSES

def archive_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The response archive of a folder of tables as a stream, with the explicit response schema.

    The last letter of the name is a pattern, which makes the source accept
    the archive as a single file and as a folder of part files alike.
    """
    reader = spark.readStream.schema(WEATHER_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/weather_responses.parque[t]")


class ChangelogSink:
    """A foreachBatch sink appending each micro-batch's changed rows with its epoch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint")).write.mode("append").parquet(self.path)

    def view(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """The current result: the newest row per key."""
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in keys and c != "epoch"]
        newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
        return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
