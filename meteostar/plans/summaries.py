"""Keeping the daily summary of the fact up to date through loads.

The summary is stored by month. A month is written anew when the fact has more rows
of it than its summary counts; since facts are only ever added, equal counts mean
equal facts. So a repeated load rewrites nothing, and a load that stopped before its
summary was written is made up for by the next refresh. Readers take the newest
whole version of each month; older ones stay where they are.

Loads take many poll runs at once. A version then also holds each changed day as it
stood after every one of these runs, so the summary can be read as of any of them.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.functions.calendar import year_month
from meteostar.functions.timefmt import local_date
from meteostar.operators.summaries import SUMMARY_COLUMNS, summarize_runs
from meteostar.sources.warehouse import Warehouse


def _versions(wh: Warehouse) -> DataFrame:
    """(obs_month, refreshed, month_facts) of the newest whole version of each month."""
    sizes = wh.read("daily_summary").where("newest").groupBy("obs_month", "refreshed", "month_facts").agg(F.sum("n_obs").alias("n"))
    newest = F.max(F.struct("refreshed", "month_facts")).alias("v")
    return sizes.where("n = month_facts").groupBy("obs_month").agg(newest).select("obs_month", "v.*")


def daily_summary(wh: Warehouse) -> DataFrame:
    """The stored summary: one row per city and day."""
    return _current(wh, F.col("newest")).select(*SUMMARY_COLUMNS)


def summary_updates(wh: Warehouse) -> DataFrame:
    """What the runs of each month's last refresh made of the summary: `run`, and the rows it changed as they stood after it."""
    return _current(wh, F.col("run").isNotNull()).select("run", *SUMMARY_COLUMNS)


def _current(wh: Warehouse, rows: Column) -> DataFrame:
    versions = F.broadcast(_versions(wh).select("obs_month", "refreshed"))  # a row for each month
    return wh.read("daily_summary").where(rows).join(versions, ["obs_month", "refreshed"], "left_semi")


def refresh_summary(wh: Warehouse, staged: DataFrame | None = None) -> list[str]:
    """Write the summary of each month that has facts it doesn't count; returns those months.

    With `staged`, only the months of those staged rows are looked at, so the
    cost follows the load and not the history, and the summary is brought up to
    date after each of their runs in turn. Months are a list that the calendar bounds.
    """
    fact = wh.read("fact_weather").withColumn("run", F.lit(None).cast("string"))
    if staged is not None:
        months = staged.select(year_month(local_date("observed_at")).alias("m")).distinct()
        runs = staged.select(F.col("batch_id").alias("run")).distinct()
        fact = fact.drop("run").where(F.col("obs_month").isin([row.m for row in months.collect()]))
        fact = fact.join(runs, F.col("batch_id") == F.col("run"), "left")
    counts = fact.groupBy("obs_month").agg(F.count(F.lit(1)).alias("facts"))
    stale = counts.join(_versions(wh), "obs_month", "left").where(~F.col("facts").eqNullSafe(F.col("month_facts")))
    found = {row.obs_month: row.facts for row in stale.select("obs_month", "facts").collect()}
    if found:
        rows = summarize_runs(fact.where(F.col("obs_month").isin(list(found))))
        month = year_month("obs_date")
        facts = F.coalesce(*(F.when(month == m, F.lit(n).cast("bigint")) for m, n in found.items()))
        wh.append("daily_summary", rows.withColumns({
            "obs_month": month, "month_facts": facts, "refreshed": F.lit(time.time_ns()),
        }))
    return sorted(found)
