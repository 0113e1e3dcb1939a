"""Vector codes: each vector as one byte a part, by the nearest entry of the part's codebook.

Vectors hold integers, so every distance and sum is exact. The distinct parts of
a batch, in lexicographic order, are the leaves of a trie with one level for each
dimension. A walk of the trie, depth first, gives each node the squared distances
of its prefix to all entries; the nodes below it share them and add their own
dimension. A leaf takes the nearest entry, and counts as often as its part occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integers are held within this, so that the error of 64 dimensions fits a long.
LARGEST = 1 << 26
#: Neighbouring nodes of one level that are visited together.
BLOCK = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    infinite = F.lit(float("inf"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    return F.coalesce(~odd, F.lit(False)) & (F.size(vector) > 0)


def integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, at most LARGEST from 0."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the lower of equals) and its squared distance, for each of the sorted, distinct parts."""
    rows, width = parts.shape
    codes, errors = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    changes = np.ones((rows, width), bool)
    changes[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    starts = [np.flatnonzero(changes[:, level]) for level in range(width)]  # first part below each node

    def visit(level: int, first: int, end: int, above: np.ndarray, parents: np.ndarray) -> None:
        """Walks the nodes from `first` to `end` of a level; `above` holds the distances of their parents."""
        for at in range(first, end, BLOCK):
            stop = min(at + BLOCK, end)
            own = starts[level][at:stop]
            step = parts[own, level][:, None] - entries[:, level]
            distances = above[parents[at - first : stop - first]] + step * step
            if level == width - 1:
                codes[own], errors[own] = distances.argmin(axis=1), distances.min(axis=1)
                continue
            below = starts[level + 1]
            left = int(np.searchsorted(below, own[0]))
            right = int(np.searchsorted(below, starts[level][stop])) if stop < len(starts[level]) else len(below)
            visit(level + 1, left, right, distances, np.searchsorted(own, below[left:right], "right") - 1)

    if rows:
        visit(0, 0, len(starts[0]), np.zeros((1, len(entries)), np.int64), np.zeros(len(starts[0]), np.int64))
    return codes, errors


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in order, the place of each row among them, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    places = np.empty(len(parts), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places, np.bincount(places)


def matrix(vectors: pa.Array, parts: int) -> np.ndarray:
    """Integers by (part, vector, dimension) of an Arrow array of equally long lists without nulls."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks by (part, entry, dimension) for rows of (vec_id, vector), with vectors of equally many integers.

    They start as the parts of the `entries` vectors of the smallest vec_id;
    rows of equal vec_id come in the order of their vectors. Each round assigns every part and moves each entry to
    the floored mean of its parts. What tasks return are sums by entry, so it
    has the size of the codebooks. Without rows there are no entries.
    """
    first = vectors.where("vec_id is not null").orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], own: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*own.shape[:2], width + 1), np.int64)
            for batch in batches:
                if len(batch) == 0:
                    continue
                for part, values in enumerate(matrix(batch.column(0), parts)):
                    leaves, _, counts = distinct_parts(values)
                    codes, _ = nearest_entries(leaves, own[part])
                    np.add.at(total[part], codes, np.column_stack([leaves, np.ones(len(leaves), np.int64)]) * counts[:, None])
            used = np.flatnonzero(total[:, :, -1].ravel())
            sums = total.reshape(-1, width + 1)[used]
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums.T)], ["entry", *names])

        names = [f"s{i}" for i in range(width + 1)]
        sums = vectors.select("vector").mapInArrow(add_up, ", ".join(f"{n} long" for n in ["entry", *names]))
        moved = books.reshape(-1, width).copy()
        for row in sums.groupBy("entry").agg(*(F.sum(n).alias(n) for n in names)).collect():  # one for each entry
            moved[row["entry"]] = np.array(row[1:-1]) // row[-1]
        books = moved.reshape(books.shape)
    return books


def vector_code(vector: Column, books: np.ndarray) -> Column:
    """Struct of `code` (two hex digits for each part) and `error` (squared distance) of a column of integer vectors; null for null."""
    parts = len(books)

    @F.arrow_udf("code string, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            there = batch.is_valid().to_numpy(zero_copy_only=False)
            codes, errors = np.zeros((there.sum(), parts), np.uint8), np.zeros(there.sum(), np.int64)
            for part, values in enumerate(matrix(batch.drop_null(), parts) if there.any() else ()):
                leaves, places, _ = distinct_parts(values)
                found, off = nearest_entries(leaves, books[part])
                codes[:, part] = found[places]
                errors += off[places]
            text, error = np.full(len(batch), None, object), np.zeros(len(batch), np.int64)
            text[there], error[there] = [bytes(c).hex() for c in codes], errors
            yield pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(error, mask=~there)], ["code", "error"])

    return encode(vector)


def codebook_text(books: np.ndarray) -> str:
    """All components in decimal, by part, entry and place, joined by commas."""
    return ",".join(map(str, books.ravel().tolist()))


def compress_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for the usable rows of (vec_id, embedding, label), and the codebooks.

    Rows whose vector is null, empty or holds anything but finite numbers are
    left out. A vector must have as many components as the one of the smallest
    vec_id to get a code; others have a null code and error. A null vec_id gets
    a code too, but is no first entry. Repeated rows give repeated results.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    kept = rows.where(usable(F.col("embedding"))).select("vec_id", "label", integers(F.col("embedding")).alias("vector"))
    first = kept.where("vec_id is not null").orderBy("vec_id", "vector").select(F.size("vector")).first()
    width = first[0] if first else 0
    if width % parts:
        raise ValueError(f"{width} dimensions can't be cut into {parts} equal parts")
    kept = kept.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")))
    books = fit_codebooks(kept.where("vector is not null"), parts, entries, rounds)
    return kept.select("vec_id", "label", vector_code(F.col("vector"), books).alias("c")).select("vec_id", "label", "c.*"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """The rows with `label_error`: the errors of all rows of their label together; null labels are one group."""
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
