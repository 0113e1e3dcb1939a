"""Helpers that several text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A side of at most this many narrow rows (ids, hashes, short strings) is broadcast.
BROADCAST_ROWS = 1_000_000


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key as text leaves `fold` modulo `folds`; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_key(text: Column) -> Column:
    """64 bits that stand for a text. With the doc_id they tell a document from others of the same id."""
    return F.xxhash64(text)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once a row, however often the body uses it.

    An expression named inside the lambda of a higher-order function would
    otherwise be evaluated again for every element.
    """
    return F.transform(F.array(value), body)[0]


def broadcast_if_small(side: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The side with a broadcast hint if it has at most `most` rows, else as it is.

    Counts the side, so pass one that is cheap to read, such as a written table.
    """
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side


def text_udf(fields: str, build: Callable[[], Callable[[list], list]], rows: int = 512) -> Callable[[Column], Column]:
    """A function of a column to a struct of `fields`, worked out in Arrow batches.

    `build` runs once in each task and returns the function of up to `rows`
    values: it gets them as a list and returns one Arrow array a field. Few
    values at a time keep the Python objects in a task few.
    """
    kind = T.StructType.fromDDL(fields)

    @F.arrow_udf(kind)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_function = build()
        for batch in batches:
            for at in range(0, len(batch), rows):
                yield pa.StructArray.from_arrays(batch_function(batch.slice(at, rows).to_pylist()), names=kind.names)

    return apply


def add_fields(rows: DataFrame, column: Column, *drop: str) -> DataFrame:
    """The rows with the fields of a struct column; fields replace columns of the same name."""
    wide = rows.withColumn("_fields", column).drop(*drop)
    fields = wide.schema["_fields"].dataType.names
    kept = [c for c in wide.columns if c.lower() not in {"_fields", *(f.lower() for f in fields)}]
    return wide.select(*(F.col(f"`{c}`") for c in kept), "_fields.*")


def labels_of(labels: DataFrame, column: str) -> DataFrame:
    """doc_id and label (0 or 1): one row for each labelled id; ids whose rows disagree are left out."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(column).alias("label"), F.max(column).alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .select("doc_id", F.col("label").cast("int"))
    )
