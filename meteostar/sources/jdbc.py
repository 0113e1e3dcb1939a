"""Exporting warehouse tables to a relational store over JDBC, and reading them back.

Writes go through Spark's JDBC writer in batches from every partition; reads
are split into parallel slices on a numeric column, with bounds taken from
one MIN/MAX query pushed down to the database. Column types are restored to
the table's declared schema after the read, because stores map DECIMAL,
SMALLINT and DATE in their own ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per INSERT batch, and default number of parallel connections.
WRITE_BATCH_ROWS = 10_000
READ_SLICES = 8


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: dict[str, str] | None = None, connections: int | None = None) -> None:
    """Write `df` to `table`; `connections` caps the number of concurrent writers."""
    out = df if connections is None else df.coalesce(connections)
    opts = {"batchsize": str(WRITE_BATCH_ROWS), **(properties or {})}
    out.write.mode(mode).jdbc(url, table, properties=opts)


def read_table(spark: SparkSession, url: str, table: str, schema: T.StructType, slice_column: str,
               properties: dict[str, str] | None = None, slices: int = READ_SLICES) -> DataFrame:
    """Read `table` in `slices` parallel range queries on `slice_column`, typed as `schema`."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({slice_column}) AS lo, MAX({slice_column}) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None or hi is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(
            url, table, column=slice_column, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=slices, properties=props,
        )
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def export_and_read_back(spark: SparkSession, df: DataFrame, url: str, table: str, slice_column: str,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Overwrite `table` with `df` and return the rows read back in parallel slices."""
    write_table(df, url, table, "overwrite", properties)
    return read_table(spark, url, table, df.schema, slice_column, properties)
