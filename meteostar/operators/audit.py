"""Audit log rows for API requests and scheduler steps, and their idempotent append.

Every log row carries (batch_id, entry_key): the request id for API rows and
`task_id:try_number` for step rows. Appending first removes entries already
in the log under that key, so a rerun appends nothing.

New log ids are above the current maximum and are assigned without a global
sort: rows are hashed into buckets, bucket sizes give each bucket an offset
(a window over one row per bucket), and a row number within the bucket
completes the id. The ids depend only on the rows, so a retried task
recomputes the same ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteostar.functions.text import mask_key
from meteostar.operators.archive import dedupe_requests
from meteostar.operators.quality import normalized_level
from meteostar.schemas import AUDIT_LOG

# Message of a successful API request.
SUCCESS_MESSAGE = "API request succeeded"

# Where API log rows come from: the operator that polls the API.
API_LOG_NAME = "weather_api"
API_LOG_ORIGIN = "meteostar"
API_LOG_FUNCTION = "poll_weather_api"

# Number of hash buckets used to number new log rows.
ID_BUCKETS = 16_384

# Longest list of batches that a filter spells out.
MOST_LISTED = 1000

LOG_ROW_COLUMNS = ["batch_id", "entry_key", "url_masked", "code", "response_json", "level", "message"]


def success_log_rows(responses: DataFrame) -> DataFrame:
    """An INFO row per successful request: masked URL, status and the raw body."""
    ok = dedupe_requests(responses).filter(F.col("status") == 200)
    return ok.select(
        "batch_id",
        F.col("request_id").cast("string").alias("entry_key"),
        mask_key("url").alias("url_masked"),
        F.col("status").alias("code"),
        F.nullif(F.col("body"), F.lit("")).alias("response_json"),
        F.lit("INFO").alias("level"),
        F.lit(SUCCESS_MESSAGE).alias("message"),
    )


def error_log_rows(responses: DataFrame) -> DataFrame:
    """An ERROR row per failed request (status NULL or not 200), naming the location."""
    failed = dedupe_requests(
        responses.select("request_id", "batch_id", "location", "url", "status", "error")
    ).filter(F.col("status").isNull() | (F.col("status") != 200))
    detail = F.coalesce(F.col("status").cast("string"), F.col("error"), F.lit("no response"))
    return failed.select(
        "batch_id",
        F.col("request_id").cast("string").alias("entry_key"),
        mask_key("url").alias("url_masked"),
        F.col("status").alias("code"),
        F.lit(None).cast("string").alias("response_json"),
        F.lit("ERROR").alias("level"),
        F.format_string("API request for %s failed: %s", F.col("location"), detail).alias("message"),
    )


def step_log_rows(task_runs: DataFrame) -> DataFrame:
    """Scheduler attempts as log rows: code 1 and SUCCESS for state 'success', else 0 and FAILURE."""
    attempts = task_runs.dropDuplicates(["run_id", "task_id", "try_number"])
    code = F.when(F.coalesce(F.col("state") == "success", F.lit(False)), 1).otherwise(0)
    word = F.when(code == 1, F.lit("SUCCESS")).otherwise(F.lit("FAILURE"))
    return attempts.select(
        "run_id", "task_id", "try_number",
        F.col("task_id").alias("name"),
        F.col("dag_id").alias("origin"),
        code.alias("code"),
        word.alias("status_word"),
        F.format_string("Task %s finished with status %s", F.col("task_id"), word).alias("message"),
        F.lit("INFO").alias("level"),
        F.lit(0).cast("smallint").alias("line_number"),
    )


def step_entries(steps: DataFrame) -> DataFrame:
    """Step rows in the common log-row shape, keyed by run and `task_id:try_number`."""
    return steps.select(
        F.col("run_id").alias("batch_id"),
        F.concat_ws(":", "task_id", F.col("try_number").cast("string")).alias("entry_key"),
        F.lit(None).cast("string").alias("url_masked"),
        "code",
        F.lit(None).cast("string").alias("response_json"),
        "level",
        "message",
        "name",
        "origin",
        F.lit(None).cast("string").alias("function"),
        "line_number",
    )


def request_entries(rows: DataFrame) -> DataFrame:
    """Success or error rows in the common log-row shape."""
    return rows.select(
        *LOG_ROW_COLUMNS,
        F.lit(API_LOG_NAME).alias("name"),
        F.lit(API_LOG_ORIGIN).alias("origin"),
        F.lit(API_LOG_FUNCTION).alias("function"),
        F.lit(None).cast("smallint").alias("line_number"),
    )


def local_clock(now: _dt.datetime | None = None, offset_hours: int = -3) -> _dt.datetime:
    """Zone-less local time at the warehouse's fixed offset, from a UTC clock."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(_dt.timezone.utc).replace(tzinfo=None) + _dt.timedelta(hours=offset_hours)
    return now


def assign_log_ids(rows: DataFrame, start_after: int, buckets: int = ID_BUCKETS) -> DataFrame:
    """Give each row a distinct log_id above `start_after`, the largest existing id.

    Rows are numbered within hash buckets of (batch_id, entry_key); each
    bucket starts after the rows of the buckets before it. Only the keys are
    bucketed and sorted; the rows, which hold whole responses, get their ids by
    a join on the key.
    """
    bucketed = rows.select("batch_id", "entry_key").withColumn(
        "_bucket", F.pmod(F.xxhash64("batch_id", "entry_key"), F.lit(buckets)).cast("int")
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a window over at most `buckets` rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("batch_id", "entry_key")
    log_id = F.lit(int(start_after)) + F.col("_offset") + F.row_number().over(within)
    ids = bucketed.join(F.broadcast(offsets), "_bucket").select(
        F.col("batch_id").alias("_batch"), F.col("entry_key").alias("_key"), log_id.alias("log_id")
    )
    same = F.col("batch_id").eqNullSafe(F.col("_batch")) & F.col("entry_key").eqNullSafe(F.col("_key"))
    return rows.join(ids, same).drop("_batch", "_key")


def in_scope(column: str, values: list[str]) -> Column:
    """A filter that keeps every row of the given values, to read less before an anti join.

    A long list would take longer to plan than it saves, so it gives way to its
    range; the join tells apart what else lies in between.
    """
    values = sorted(set(values))
    return F.col(column).isin(values) if len(values) <= MOST_LISTED else F.col(column).between(values[0], values[-1])


def audit_rows_to_append(entries: DataFrame, log: DataFrame, clock: _dt.datetime,
                         buckets: int = ID_BUCKETS, entries_unique: bool = False,
                         key_scope: list[str] | None = None) -> DataFrame:
    """Log rows not yet in `log`, with new ids, normalised level and the job's clock.

    `entries` has the common log-row shape; pass `entries_unique` when they
    are already one row per (batch_id, entry_key) to skip a deduplicating
    shuffle. `key_scope`, when given, lists every batch_id the entries can
    carry, so only that part of the log is read for the anti join. The log
    may hold rows without that key (from systems that did not record it),
    which never match.
    """
    unique = entries if entries_unique else entries.dropDuplicates(["batch_id", "entry_key"])
    keys = log.select("batch_id", "entry_key").filter(F.col("entry_key").isNotNull())
    if key_scope is not None:
        keys = keys.filter(in_scope("batch_id", key_scope))
    fresh = unique.join(
        keys,
        ["batch_id", "entry_key"],
        "left_anti",
    )
    level = F.coalesce(normalized_level(F.col("level")), F.lit("INFO"))
    shaped = fresh.select(
        F.lit(None).cast("string").alias("statement"),
        "name", "origin", "function", "line_number",
        F.col("url_masked").alias("url"),
        "code", "response_json", "message",
        F.when(level == "", F.lit("INFO")).otherwise(level).alias("level"),
        F.lit(clock.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("inserted_at"),
        "batch_id", "entry_key",
    )
    max_id = log.agg(F.max("log_id")).first()[0] or 0
    with_ids = assign_log_ids(shaped, max_id, buckets)
    return with_ids.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_LOG.fields])
