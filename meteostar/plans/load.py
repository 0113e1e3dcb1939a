"""Insert-only loads of the warehouse: one batch, a replay of poll runs, single tables.

A load stages the batch's responses, quarantines the rest, checks the
batch, adds unseen cities and calendar instants, then unseen fact keys, then
the audit log, and finally clears the batch from staging. Every append is
preceded by an anti join against what the table already holds, so a rerun,
or a rerun after a failure at any step, leaves the same tables and adds
nothing twice. Counts are taken as each delta is written, so they describe what
this run appended.

The fact target is read only for the dates present in the batch: the fact
is partitioned by month, and the batch's distinct dates (a list bounded by
the calendar) prune months and row groups, so the cost of a load follows
its dates rather than the length of history.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.functions.calendar import calendar_columns
from meteostar.functions.numeric import null_last_key
from meteostar.functions.timefmt import local_date
from meteostar.operators import archive, audit, quality, star
from meteostar.schemas import FACT_KEY, MEASURES
from meteostar.sources.warehouse import Warehouse


# Name under which the run-by-run replay records its progress.
REPLAY_JOB = "replay"

# Staged rows after which a step of the replay ends; a restart repeats one step at most.
ROWS_PER_STEP = 5_000_000


class LoadCheckFailed(RuntimeError):
    """A batch violated an integrity check; nothing of the fact was written."""


@dataclass
class LoadReport:
    """What one run appended, table by table."""

    counts: dict[str, int] = field(default_factory=dict)
    _lock: threading.Lock = field(default_factory=threading.Lock)

    def add(self, name: str, n: int) -> None:
        with self._lock:
            self.counts[name] = self.counts.get(name, 0) + int(n)


def _together(*actions: Callable[[], None]) -> None:
    """Run independent appends as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def check_batch(staged: DataFrame) -> None:
    """Raise LoadCheckFailed if a row to be staged lacks its city, its instant or its request id."""
    _fail_on(quality.null_counts(staged, "staged rows", ["request_id", "city_id", "observed_at"]).filter("null_count > 0"))


def check_facts(facts: DataFrame, cities: DataFrame, calendar: DataFrame) -> None:
    """Raise LoadCheckFailed unless new facts have whole, distinct keys that both dimensions hold."""
    checks = quality.verify_star(cities, calendar, facts)
    _fail_on(checks.where(F.col("check_name").startswith("fact_") & ~F.col("passed")))


def _fail_on(problems: DataFrame) -> None:
    found = problems.take(3)
    if found:
        raise LoadCheckFailed(f"for example {found}")


def _append_counted(wh: Warehouse, table: str, rows: DataFrame, report: LoadReport, label: str,
                    check: Callable[[DataFrame], None] | None = None) -> None:
    """Check rows if asked to and append them; the report gets their number.

    Rows that are checked are kept until they are written, so that both see the
    same. A block lost in between is worked out again from the unchanged target.
    """
    if check is None:
        report.add(label, wh.append(table, rows))
        return
    delta = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check(delta)
        report.add(label, wh.append(table, delta))
    finally:
        delta.unpersist()


def _batch_dates(staged_keyed: DataFrame) -> list:
    """The distinct local dates of a batch: bounded by the calendar, used to prune the fact."""
    return [r[0] for r in staged_keyed.select("obs_date").distinct().collect()]


def fact_for_dates(wh: Warehouse, dates: list) -> DataFrame:
    """The fact restricted to some dates.

    The month filter prunes partitions; the date filter is pushed to the
    Parquet reader, which skips row groups by their obs_date statistics.
    """
    fact = wh.read("fact_weather")
    if not dates:
        return fact.limit(0)
    return fact.filter(F.col("obs_month").isin(_months(dates)) & F.col("obs_date").isin(dates))


def _months(dates: list) -> list[str]:
    return sorted({f"{d.year:04d}-{d.month:02d}" for d in dates})


def calendar_instants(wh: Warehouse, dates: list | None = None) -> DataFrame:
    """Instants already in the calendar, restricted to `dates` when given (month partitions pruned)."""
    cal = wh.read("dim_calendar")
    if dates is not None:
        if not dates:
            return cal.select("obs_date", "obs_time").limit(0)
        cal = cal.filter(F.col("year_month").isin(_months(dates)) & F.col("obs_date").isin(dates))
    return cal.select("obs_date", "obs_time")


def load_batch(
    spark: SparkSession,
    wh: Warehouse,
    responses: DataFrame,
    load_id: str,
    task_runs: DataFrame | None = None,
    clock: _dt.datetime | None = None,
    on_step: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Run one full load of `responses` into the warehouse and report what it appended.

    Steps, in order: check, stage and quarantine, city dimension, calendar
    dimension, fact, audit log, clear staging. `on_step(name)` is called after
    each step completes (for progress reporting and recovery tests).

    Every anti join reads only what the batch can collide with: staging and
    the quarantine for the batch's poll runs, the calendar and the fact for
    its dates, the log for its runs. The lists of runs and dates are bounded
    by the calendar and gathered in small aggregate jobs.
    """
    step = on_step or (lambda _name: None)
    clock = audit.local_clock(clock)
    report = LoadReport()

    classified = archive.classify_requests(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One small job: per poll run, the counts and the local dates it touches (a run reaches back weeks at most, so the sets stay small).
        per_run = classified.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if("fits").alias("staged"),
            F.collect_set(F.when(F.col("fits"), local_date("observed_at"))).alias("dates"),
        ).collect()
        runs = sorted(r.batch_id for r in per_run if r.batch_id is not None)
        dates = sorted({d for r in per_run for d in r.dates if d is not None})
        totals = {k: sum(r[k] for r in per_run) for k in ("requests", "staged")}
        totals["rejected"] = totals["requests"] - totals["staged"]
        staged = archive.staged_rows(classified)
        check_batch(staged)
        step("check")

        # Stage and quarantine, skipping requests a previous attempt already wrote.
        seen_stg = wh.read("stg_weather").filter(audit.in_scope("batch_id", runs)).select("request_id")
        new_stg = staged.join(seen_stg, "request_id", "left_anti")
        seen_rej = wh.read("stg_rejects").filter(audit.in_scope("batch_id", runs)).select("request_id")
        rejects = archive.rejected_rows(classified).join(seen_rej, "request_id", "left_anti")
        _together(
            lambda: _append_counted(wh, "stg_weather", new_stg, report, "staged_rows"),
            lambda: _append_counted(wh, "stg_rejects", rejects, report, "rejected_rows"),
        )
        step("stage")

        # The two dimensions are independent of each other: append them concurrently.
        cities = star.new_cities(staged, wh.read("dim_city")).select(
            "city_id", "city_name", F.lit(load_id).alias("batch_id"))
        cal = star.new_calendar_rows(staged, calendar_instants(wh, dates)).withColumn("batch_id", F.lit(load_id))
        _together(
            lambda: _append_counted(wh, "dim_city", cities, report, "new_cities"),
            lambda: _append_counted(wh, "dim_calendar", cal, report, "new_calendar_rows"),
        )
        step("dim_city")
        step("dim_calendar")

        target = fact_for_dates(wh, dates)
        facts = star.facts_to_add(staged, target, wh.read("dim_city")).withColumn("batch_id", F.lit(load_id))
        _append_counted(wh, "fact_weather", facts, report, "new_facts",
                        lambda new: check_facts(new, wh.read("dim_city"), calendar_instants(wh, dates)))
        step("fact_weather")

        entries = audit.request_entries(audit.success_log_rows(responses)).unionByName(
            audit.request_entries(audit.error_log_rows(responses))
        )
        scope = list(runs)
        if task_runs is not None:
            steps = audit.step_log_rows(task_runs)
            entries = entries.unionByName(audit.step_entries(steps))
            scope += [r[0] for r in steps.select("run_id").distinct().collect()]
        # Request rows are one per request id and step rows one per attempt.
        log_rows = audit.audit_rows_to_append(entries, wh.read("audit_log"), clock, entries_unique=True,
                                              key_scope=scope)
        report.add("log_rows", wh.append("audit_log", log_rows))
        step("audit_log")

        wh.clear_staging_batches(spark.createDataFrame([(r,) for r in runs], "batch_id string"), staged=True)
        step("clear_staging")
    finally:
        classified.unpersist()

    c = report.counts
    return {
        "requests": totals["requests"],
        "staged": totals["staged"],
        "rejected": totals["rejected"],
        "new_cities": c.get("new_cities", 0),
        "new_calendar_rows": c.get("new_calendar_rows", 0),
        "new_facts": c.get("new_facts", 0),
        "log_rows": c.get("log_rows", 0),
    }


def summary_frame(spark: SparkSession, summary: dict[str, int]) -> DataFrame:
    cols = ["requests", "staged", "rejected", "new_cities", "new_calendar_rows", "new_facts", "log_rows"]
    return spark.createDataFrame([tuple(int(summary[c]) for c in cols)], ", ".join(f"{c} bigint" for c in cols))


def load_staged_batch(wh: Warehouse, batch_id: str) -> None:
    """Load one staged poll run into the star schema, then clear it from staging.

    The batch is cleared only after its dimension and fact appends have
    succeeded; a failure leaves it staged for the next attempt.
    """
    staged = wh.read("stg_weather").filter(F.col("batch_id") == F.lit(batch_id))
    load_cities(wh, staged, batch_id)
    load_calendar(wh, staged, batch_id)
    load_facts(wh, staged, batch_id)
    wh.clear_staging_batch(batch_id)


def stage_only(wh: Warehouse, responses: DataFrame) -> None:
    """Write staging (by batch_id) and the quarantine for an archive, idempotently."""
    classified = archive.classify_requests(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = archive.staged_rows(classified)
        new_stg = staged.join(wh.read("stg_weather").select("request_id"), "request_id", "left_anti")
        rejects = archive.rejected_rows(classified)
        new_rej = rejects.join(wh.read("stg_rejects").select("request_id"), "request_id", "left_anti")
        _together(lambda: wh.append("stg_weather", new_stg), lambda: wh.append("stg_rejects", new_rej))
    finally:
        classified.unpersist()


def load_cities(wh: Warehouse, staged: DataFrame, load_id: str) -> None:
    """Append cities first seen in `staged`; loaded names never change."""
    new = star.new_cities(staged, wh.read("dim_city")).select("city_id", "city_name", F.lit(load_id).alias("batch_id"))
    wh.append("dim_city", new)


def load_calendar(wh: Warehouse, staged: DataFrame, load_id: str) -> None:
    """Append calendar rows for staged instants the calendar lacks."""
    dates = _batch_dates(archive.with_fact_key(staged))
    new = star.new_calendar_rows(staged, calendar_instants(wh, dates)).withColumn("batch_id", F.lit(load_id))
    wh.append("dim_calendar", new)


def load_facts(wh: Warehouse, staged: DataFrame, load_id: str) -> None:
    """Append one row per unseen fact key of `staged`; loaded keys are never updated."""
    keyed = archive.with_fact_key(staged)
    target = fact_for_dates(wh, _batch_dates(keyed))
    facts = star.facts_to_add(staged, target, wh.read("dim_city")).withColumn("batch_id", F.lit(load_id))
    wh.append("fact_weather", facts)


def steps_of_runs(sizes: list[tuple[str, int]], rows_per_step: int | None, runs_per_step: int | None = None) -> list[tuple[str, str]]:
    """The first and last run of each step over (run, rows) pairs in order.

    A step ends with the run that brings it to `rows_per_step` rows or to
    `runs_per_step` runs, whichever comes first.
    """
    steps, first, runs, rows = [], None, 0, 0
    for run, n in sizes:
        first, runs, rows = run if first is None else first, runs + 1, rows + n
        if runs == runs_per_step or (rows_per_step is not None and rows >= rows_per_step):
            steps.append((first, run))
            first, runs, rows = None, 0, 0
    return steps if first is None else [*steps, (first, sizes[-1][0])]


def replay_runs(wh: Warehouse, staged: DataFrame, runs_per_step: int | None = None,
                after_step: Callable[[DataFrame], object] | None = None, rows_per_step: int | None = ROWS_PER_STEP) -> None:
    """Load poll runs in batch_id order as repeated incremental loads would.

    A key (or city) belongs to the first run that stages it, unless already
    loaded; within that run the smallest measure tuple (NULLs last) or the
    smallest name wins. One aggregation per key finds both at once, because
    the ordering struct starts with the run id. Runs not yet recorded as loaded
    are processed, in steps of about `rows_per_step` rows, so that their number
    follows the data and not the number of polls, and of `runs_per_step` runs at
    most if that is given; each step appends cities, then calendar rows, then facts, and records its
    runs. A restart goes on with the runs that are left, a run that arrives late
    is loaded by the next replay, and anti joins make replaying a loaded run
    add nothing. `after_step(rows)` is called with the staged rows of each step
    before its runs are recorded, so a restart repeats it if it failed.
    """
    loaded = wh.read("load_progress").filter(F.col("job") == REPLAY_JOB).select("batch_id")
    pending = staged.join(loaded, "batch_id", "left_anti")
    # Parse the archive once for all steps; lost blocks are recomputed from the source.
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = sorted((r["batch_id"], r["count"]) for r in pending.groupBy("batch_id").count().collect())
        for lo, hi in steps_of_runs(sizes, rows_per_step, runs_per_step):
            part = pending.filter((F.col("batch_id") >= F.lit(lo)) & (F.col("batch_id") <= F.lit(hi)))
            _replay_step(wh, part)
            if after_step is not None:
                after_step(part)
            mark_loaded(wh, REPLAY_JOB, part.select("batch_id").distinct())
    finally:
        pending.unpersist()


def mark_loaded(wh: Warehouse, job: str, runs: DataFrame) -> None:
    """Record that `job` has completely loaded each run of (batch_id)."""
    wh.append("load_progress", runs.select(F.lit(job).alias("job"), "batch_id", F.current_timestamp().alias("completed_at")))


def _replay_step(wh: Warehouse, part: DataFrame) -> None:
    firsts = (
        part.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.min(F.struct("batch_id", "city_name")).alias("m"))
        .select("city_id", F.col("m.city_name").alias("city_name"), F.col("m.batch_id").alias("batch_id"))
        .join(wh.read("dim_city").select("city_id"), "city_id", "left_anti")
    )
    keyed = archive.with_fact_key(part)
    dates = _batch_dates(keyed)
    instants = (
        keyed.groupBy("obs_date", "obs_time").agg(F.min("batch_id").alias("batch_id"))
        .join(calendar_instants(wh, dates), ["obs_date", "obs_time"], "left_anti")
    )
    _together(
        lambda: wh.append("dim_city", firsts),
        lambda: wh.append("dim_calendar", instants.select(*calendar_columns(), "batch_id")),
    )

    target = fact_for_dates(wh, dates)
    unseen = keyed.join(target.select(*FACT_KEY), FACT_KEY, "left_anti")
    picked = (
        unseen.groupBy(*FACT_KEY)
        .agg(F.min(F.struct(F.col("batch_id"), null_last_key(MEASURES).alias("k"))).alias("m"))
        .select(*FACT_KEY, *[F.col(f"m.k.{c}").alias(c) for c in MEASURES], F.col("m.batch_id").alias("batch_id"))
    )
    wh.append("fact_weather", picked)


def write_audit_log(wh: Warehouse, entries: DataFrame, clock: _dt.datetime | None = None) -> str:
    """Append log entries not yet in the log, with new ids; returns the run's clock text."""
    when = audit.local_clock(clock)
    wh.append("audit_log", audit.audit_rows_to_append(entries, wh.read("audit_log"), when))
    return when.strftime("%Y-%m-%d %H:%M:%S.%f")
