"""Reading the input tables and finding a shared folder for intermediate results.

Input tables are one Parquet file (or folder) per table inside a folder; the
folder is always an argument. Readers pass the known schema so that nothing
is inferred and a column of the wrong type fails loudly.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meteostar.schemas import INPUT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from `folder` with its declared schema."""
    schema = INPUT_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """A typed frame with no rows."""
    return spark.createDataFrame([], schema)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder).
    Only when neither is set and Spark runs in local mode, as in a test
    session, a fresh local folder is created and registered. On a cluster a
    machine-local folder would not be shared, so the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="meteostar-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/meteostar/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


#: Whether Spark removes the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Queries inside the block give the disk of their shuffles back when they end."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once under the shared folder and read it back.

    Cuts the lineage of an expensive frame (such as parsed responses) that a
    job uses in several branches, so each branch reads Parquet instead of
    recomputing it; a lost executor rereads files rather than reparsing. The
    shuffles behind the frame are no longer needed then, so their files go.
    """
    path = new_work_dir(spark, purpose)
    with shuffle_files_removed(spark):
        df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
