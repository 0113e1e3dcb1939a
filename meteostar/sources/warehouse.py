"""Storage of the warehouse: staging, quarantine, dimensions, fact and audit log.

Tables are Parquet folders under one root, one folder per schema:

    <root>/stg/stg_weather      staged rows, partitioned by batch_id
    <root>/stg/stg_rejects      quarantined requests with a reason
    <root>/stg/cleared_batches  batches removed from staging (tombstones)
    <root>/dw/dim_city          city dimension
    <root>/dw/dim_calendar      calendar dimension, partitioned by year_month
    <root>/dw/fact_weather      weather fact, partitioned by month of obs_date
    <root>/dw/daily_summary     what each city's days add up to, by month and version
    <root>/log/audit_log        audit log
    <root>/log/load_progress    runs completely loaded, per job

Every table is written insert-only. Each table folder holds generations
(``gen=0``, ``gen=1``, ...); a reset starts a new, empty generation instead of
deleting files, and readers use the newest one. Removing a staging batch
appends a tombstone that readers honour, so no job ever deletes data it did
not create in the same run.

History that was loaded elsewhere can be attached as a base frame per table
(for example a fact loaded by an earlier system); reads return the base plus
everything appended here, and anti joins see both, so adopting history never
copies it.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteostar.functions.calendar import year_month
from meteostar.schemas import AUDIT_LOG, CALENDAR, CITIES, DAILY_SUMMARY, FACTS, REJECTS, STAGING
from meteostar.sources.tables import empty_frame, list_children, path_exists


def _with(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(n, t, True) for n, t in extra])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: where it lives, its columns and how files are laid out."""

    schema_name: str
    table_name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()


def _month_of(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_month", year_month(F.col("obs_date")))


# Columns derived from others on write (and on attached history) for partitioning.
DERIVED = {"fact_weather": _month_of}


# The warehouse tables in creation order; dimensions before the fact.
TABLES: dict[str, TableSpec] = {
    "stg_weather": TableSpec("stg", "stg_weather", _with(STAGING, ("stage_no", T.LongType())), ("batch_id",)),
    "stg_rejects": TableSpec("stg", "stg_rejects", REJECTS),
    "cleared_batches": TableSpec(
        "stg", "cleared_batches", T.StructType([
            T.StructField("batch_id", T.StringType(), True),
            T.StructField("cleared_at", T.TimestampType(), True),
            T.StructField("through", T.LongType(), True),
        ])
    ),
    "dim_city": TableSpec("dw", "dim_city", _with(CITIES, ("batch_id", T.StringType()))),
    "dim_calendar": TableSpec("dw", "dim_calendar", _with(CALENDAR, ("batch_id", T.StringType())), ("year_month",)),
    "fact_weather": TableSpec(
        "dw", "fact_weather", _with(FACTS, ("batch_id", T.StringType()), ("obs_month", T.StringType())), ("obs_month",)
    ),
    "daily_summary": TableSpec(
        "dw", "daily_summary",
        _with(DAILY_SUMMARY, ("run", T.StringType()), ("newest", T.BooleanType()), ("month_facts", T.LongType()),
              ("obs_month", T.StringType()), ("refreshed", T.LongType())),
        ("obs_month", "refreshed"),
    ),
    "audit_log": TableSpec("log", "audit_log", AUDIT_LOG),
    "load_progress": TableSpec(
        "log", "load_progress", T.StructType([
            T.StructField("job", T.StringType(), True),
            T.StructField("batch_id", T.StringType(), True),
            T.StructField("completed_at", T.TimestampType(), True),
        ])
    ),
}

# The five tables of the star schema and its log, as a user sees them.
CORE_TABLES = ["stg_weather", "dim_city", "dim_calendar", "fact_weather", "audit_log"]

# Reset drops the fact before the dimensions it references.
RESET_ORDER = ["daily_summary", "fact_weather", "dim_city", "dim_calendar", "stg_weather", "stg_rejects", "cleared_batches",
               "audit_log", "load_progress"]


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    base: dict[str, DataFrame] = field(default_factory=dict)

    # ------------------------------------------------------------------ layout
    def table_dir(self, name: str) -> str:
        spec = TABLES[name]
        return f"{self.root.rstrip('/')}/{spec.schema_name}/{spec.table_name}"

    def generation(self, name: str) -> int | None:
        gens = [c for c in list_children(self.spark, self.table_dir(name)) if c.startswith("gen=")]
        return max((int(g.split("=", 1)[1]) for g in gens), default=None)

    def current_path(self, name: str) -> str:
        gen = self.generation(name)
        return f"{self.table_dir(name)}/gen={0 if gen is None else gen}"

    def exists(self, name: str) -> bool:
        return self.generation(name) is not None

    # ---------------------------------------------------------------- creation
    def _create_generation(self, name: str, gen: int) -> None:
        spec = TABLES[name]
        path = f"{self.table_dir(name)}/gen={gen}"
        writer = empty_frame(self.spark, spec.schema).write.mode("append")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(path)

    def create(self, reset: bool = False) -> DataFrame:
        """Create missing tables; with `reset`, start every table afresh.

        Returns one row per table of the star schema and its log:
        (schema_name, table_name, exists).
        """
        if reset:
            for name in RESET_ORDER:
                gen = self.generation(name)
                self._create_generation(name, 0 if gen is None else gen + 1)
                self.base.pop(name, None)
        missing = [name for name in TABLES if not self.exists(name)]
        # Independent empty tables: create them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, len(missing))) as pool:
            list(pool.map(lambda name: self._create_generation(name, 0), missing))
        rows = [
            (TABLES[n].schema_name, TABLES[n].table_name, self.exists(n) or n in self.base)
            for n in CORE_TABLES
        ]
        return self.spark.createDataFrame(
            rows, "schema_name string, table_name string, exists boolean"
        )

    # ------------------------------------------------------------------- reads
    def read(self, name: str, include_base: bool = True) -> DataFrame:
        """The table as stored: attached base rows plus appended rows."""
        spec = TABLES[name]
        path = self.current_path(name)
        if path_exists(self.spark, path):
            own = self.spark.read.schema(spec.schema).parquet(path)
        else:
            own = empty_frame(self.spark, spec.schema)
        if name == "stg_weather":
            removed = self.read("cleared_batches").groupBy("batch_id").agg(F.max("through").alias("through"))
            own = own.join(removed, "batch_id", "left").where("through is null or stage_no > through")
            return own.select(*STAGING.fieldNames())
        base = self.base.get(name) if include_base else None
        if base is None:
            return own
        if name in DERIVED:
            base = DERIVED[name](base)
        return base.unionByName(own, allowMissingColumns=True).select(*spec.schema.fieldNames())

    def raw_scans(self) -> dict[tuple[str, str], DataFrame]:
        """Every table's own files as plain scans (tombstoned batches included: they still use storage)."""
        out = {}
        for name, spec in TABLES.items():
            path = self.current_path(name)
            if path_exists(self.spark, path):
                out[(spec.schema_name, spec.table_name)] = self.spark.read.schema(spec.schema).parquet(path)
        return out

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every table as a temporary view so `spark.sql` can query it."""
        names = []
        for name in TABLES:
            view = f"{prefix}{name}"
            self.read(name).createOrReplaceTempView(view)
            names.append(view)
        return names

    # ------------------------------------------------------------------ writes
    def append(self, name: str, df: DataFrame) -> int:
        """Append rows by column name and return their number. Callers make the rows idempotent (anti joins).

        Rows are counted as the writing tasks pass them on, so nothing is read or kept for it.
        """
        spec = TABLES[name]
        if name in DERIVED:
            df = DERIVED[name](df)
        if name == "stg_weather":
            df = df.withColumn("stage_no", F.lit(self._removals() + 1))
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        if spec.partition_by:
            # Few files per partition, and adaptive execution splits a hot
            # partition across tasks instead of one task taking it.
            out = out.hint("rebalance", *spec.partition_by)
        written = Observation()
        out = out.observe(written, F.count(F.lit(1)).alias("rows"))
        out.write.mode("append").partitionBy(*spec.partition_by).parquet(self.current_path(name))
        return written.get.get("rows", 0)  # a plan found to be empty is never run

    def _removals(self) -> int:
        """Number of the last removal from staging; rows staged next carry the number after it."""
        return self.read("cleared_batches").agg(F.max("through")).first()[0] or 0

    def clear_staging_batches(self, batch_ids: DataFrame, cleared_at: _dt.datetime | None = None, staged: bool = False) -> None:
        """Remove batches from staging by appending tombstones; batches that aren't staged are ignored.

        Pass `staged` when the batches are known to be staged, to save looking for them.

        `batch_ids` is a frame with a `batch_id` column; one append covers all of
        them. A tombstone covers what was staged before it, so a batch that is
        staged again later is visible again.
        """
        when = (cleared_at or _dt.datetime.now(_dt.timezone.utc)).isoformat()
        tombs = batch_ids.select("batch_id").filter(F.col("batch_id").isNotNull()).distinct()
        if not staged:
            tombs = tombs.join(self.read("stg_weather").select("batch_id"), "batch_id", "left_semi")
        through = {"cleared_at": F.lit(when).cast("timestamp"), "through": F.lit(self._removals() + 1)}
        self.append("cleared_batches", tombs.withColumns(through))

    def clear_staging_batch(self, batch_id: str, cleared_at: _dt.datetime | None = None) -> None:
        """Remove one batch from staging, keeping the table and every other batch."""
        one = self.spark.createDataFrame([(batch_id,)], "batch_id string")
        self.clear_staging_batches(one, cleared_at)
