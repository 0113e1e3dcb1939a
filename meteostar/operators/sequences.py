"""Ordered scans per key that stay parallel when one key holds most rows.

Questions such as "the last success before each request of a location" or
"the nearest observed temperature before and after each gap of a city" are
windows ordered in time. A plain window partitioned by the key sends every
row of a hot key to one task. Here each key's timeline is cut into chunks
(for example hours): the scan runs inside (key, chunk) windows, and a second
window over one summary row per chunk carries the last value from earlier
chunks (or the next value from later ones). The summary has one row per
key and chunk, so its size follows the calendar, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_last(df: DataFrame, keys: list[str], chunk: str, order: str, value: str, out: str,
               inclusive: bool = False) -> DataFrame:
    """Add `out`: the `value` of the latest earlier row of the same key with a non-NULL value.

    Rows are ordered by `order` (unique within a key, or ties ordered as the
    caller needs). `chunk` must be monotone in `order`. With `inclusive` the
    current row counts as earlier.
    """
    upto = 0 if inclusive else -1
    w_in = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, upto)
    scanned = df.withColumn("_in_chunk", F.last(F.col(value), ignorenulls=True).over(w_in))

    last_in_chunk = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, chunk)
        .agg(F.max_by(F.col(value), F.col(order)).alias("_chunk_last"))
    )
    chunks = df.select(*keys, chunk).distinct().join(last_in_chunk, [*keys, chunk], "left")
    w_prev = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*keys, chunk, F.last("_chunk_last", ignorenulls=True).over(w_prev).alias("_carried"))

    return (
        scanned.join(carried, [*keys, chunk], "left")
        .withColumn(out, F.coalesce(F.col("_in_chunk"), F.col("_carried")))
        .drop("_in_chunk", "_carried")
    )


def nearest_values(df: DataFrame, keys: list[str], chunk: str, position: str, value: str,
                   prev_out: str, next_out: str) -> DataFrame:
    """Add the `value` of the nearest strictly earlier and strictly later rows with a value.

    `position` is an integer (for example seconds); `chunk` must be monotone
    in it. Range frames on the integer position make both neighbours strict,
    so rows at the same position never see each other, and both directions
    share one partitioning and one sort. The carry across chunks is a window
    over one summary row per key and chunk.
    """
    w = Window.partitionBy(*keys, chunk).orderBy(position)
    scanned = df.select(
        "*",
        F.last(F.col(value), ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("_prev_in"),
        F.first(F.col(value), ignorenulls=True).over(w.rangeBetween(1, Window.unboundedFollowing)).alias("_next_in"),
    )
    ends = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, chunk)
        .agg(F.max_by(F.col(value), F.col(position)).alias("_last"), F.min_by(F.col(value), F.col(position)).alias("_first"))
    )
    chunks = df.select(*keys, chunk).distinct().join(ends, [*keys, chunk], "left")
    wc = Window.partitionBy(*keys).orderBy(chunk)
    carried = chunks.select(
        *keys, chunk,
        F.last("_last", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_c"),
        F.first("_first", ignorenulls=True).over(wc.rowsBetween(1, Window.unboundedFollowing)).alias("_next_c"),
    )
    return (
        scanned.join(carried, [*keys, chunk], "left")
        .withColumn(prev_out, F.coalesce(F.col("_prev_in"), F.col("_prev_c")))
        .withColumn(next_out, F.coalesce(F.col("_next_in"), F.col("_next_c")))
        .drop("_prev_in", "_next_in", "_prev_c", "_next_c")
    )


def value_runs(df: DataFrame, keys: list[str], chunk: str, order: str, value: str, lowest: str) -> DataFrame:
    """Maximal runs of neighbouring rows of a key with the same `value`, NULL equal to NULL.

    One row per run: `value`, `started` (its first `order`), `next_started` (the
    key's next run, NULL for the last), `n_rows` and `lowest`, the smallest of that
    column. `order` is unique within a key and `chunk` monotone in it. Runs are
    found inside chunks first; then one row per run and chunk is left to merge.
    """
    found = _numbered_runs(df, [*keys, chunk], order, value).groupBy(*keys, chunk, "_run", value).agg(
        F.min(order).alias("started"), F.count(F.lit(1)).alias("n_rows"), F.min(lowest).alias("lowest")
    ).drop("_run")
    merged = _numbered_runs(found, keys, "started", value).groupBy(*keys, "_run", value).agg(
        F.min("started").alias("started"), F.sum("n_rows").alias("n_rows"), F.min("lowest").alias("lowest")
    )
    following = F.lead("started").over(Window.partitionBy(*keys).orderBy("started"))
    return merged.select(*keys, value, "started", following.alias("next_started"), "n_rows", "lowest")


def _numbered_runs(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    changed = df.withColumn("_changed", (~F.col(value).eqNullSafe(F.lag(value).over(w))).cast("int"))
    return changed.withColumn("_run", F.sum("_changed").over(w)).drop("_changed")


def ordered_struct(*cols: str | Column) -> Column:
    """A struct of columns used as a total order (first column first)."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
