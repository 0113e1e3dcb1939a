"""Filter interaction audit: what each filter removes, in every order in which the filters can run.

All that the order changes follows from how many documents fail which filters
together. These counts are a tensor with one axis (pass, fail) for each filter, and
a contraction that takes pass, fail or both along every axis answers a step.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import labels_of, text_udf
from meteostar.sources.tables import materialize

#: Short, repetitive, shouting, with marks, copied. The last one needs the other documents.
FILTERS = "ABCDE"
CAPITALS, MARKS = bytes(range(65, 91)), re.compile(rb"[#$%&*|]")
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: str | None) -> int:
    """Bits of the filters A to D that a text fails; null is an empty text.

    A: under 50 words. B: distinct words are under 65 % of all. C: A-Z are over
    5 % of the characters. D: it has one of # $ % & * |.
    """
    data = (text or "").encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text or ""), bool(MARKS.search(data)))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def document_failures(documents: DataFrame) -> DataFrame:
    """doc_id, part and fails (bits by filter) for each row of (doc_id, text, source).

    A document fails E if a smaller doc_id has the same text anywhere. Rows of one
    doc_id are no copies of each other, and a null doc_id is neither smaller nor larger than any.
    """

    def batch_function():
        return lambda texts: [
            pa.array(map(text_failures, texts), pa.int32()),
            pa.array([hashlib.sha256((t or "").encode()).digest() for t in texts], pa.binary()),
        ]

    judged = text_udf("own int, digest binary", batch_function)(F.col("text"))
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), judged.alias("j")).select("doc_id", "part", "j.*")
    rows = materialize(documents.sparkSession, rows, "filter-failures")
    # The first of each text is looked up by its id as well, so a text with many copies is no hot key.
    firsts = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    fails = F.col("own") + F.when(copied, 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", fails.alias("fails"))


def all_orders() -> tuple[list[str], np.ndarray]:
    """Every order of the filters, and the index of the filter at each of its steps."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    return orders, np.array([[FILTERS.index(name) for name in order] for order in orders])


def contractions() -> dict[str, np.ndarray]:
    """What to take along each axis, (order and step, filter, pass or fail), to count the documents of each figure."""
    _, steps = all_orders()
    place = np.argsort(steps, axis=1)[:, None, :]  # of each filter in the order
    now = np.arange(len(FILTERS))[None, :, None]

    def take(before: tuple, own: tuple, after: tuple) -> np.ndarray:
        chosen = np.where((place < now)[..., None], before, np.where((place == now)[..., None], own, after))
        return chosen.reshape(-1, len(FILTERS), 2)

    return {"kept": take(PASS, PASS, ALL), "removed": take(PASS, FAIL, ALL), "failing": take(ALL, FAIL, ALL), "unique": take(PASS, FAIL, PASS)}


def contract(counts: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """(figure, order and step) sums of (figure, 2, 2, 2, 2, 2) counts."""
    return np.einsum("mabcde,ka,kb,kc,kd,ke->mk", counts, *taken.transpose(1, 0, 2), optimize="greedy")


def audit_part(counts: np.ndarray, taken: dict[str, np.ndarray]) -> np.ndarray:
    """FIGURES by order and step, from the counts of all, good and toxic documents by the filters they fail."""
    kept, removed = contract(counts[:1], taken["kept"])[0], contract(counts, taken["removed"])
    failing, unique = (contract(counts[:1], taken[name])[0] for name in ("failing", "unique"))
    which = all_orders()[1].ravel()
    shapley = np.array([removed[0][which == i].sum() for i in range(len(FILTERS))])[which]
    return np.stack([kept, removed[0], failing - removed[0], unique, removed[1], removed[2], shapley], axis=1)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """part, filter_order, step and FIGURES: one row for each source, order of the filters and step.

    kept counts what is left after the step, removed what it takes, redundant what
    fails its filter but went before, unique_fails what fails no other filter.
    good_lost and toxic_lost count removed documents by their labels; a document
    without a label, or with labels that disagree, is neither. shapley adds up
    what the filter removes over all orders. Repeated rows count each; an empty table has no parts.
    """
    failures = document_failures(documents)
    good = labels_of(labels, "quality").where("label = 1").select("doc_id", F.lit(1).alias("good"))
    toxic = labels_of(labels, "toxic").where("label = 1").select("doc_id", F.lit(1).alias("toxic"))
    counted = failures.join(good, "doc_id", "left").join(toxic, "doc_id", "left").groupBy("part", "fails")
    counted = counted.agg(F.count("*").alias("n"), F.count("good").alias("good"), F.count("toxic").alias("toxic"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("counts"))  # at most 32 each
    return parts.select("part", F.explode(part_audit(F.col("counts"))).alias("a")).select("part", "a.*")


def part_audit(counts: Column) -> Column:
    kind = pa.list_(pa.struct({"filter_order": pa.string(), "step": pa.int32(), **dict.fromkeys(FIGURES, pa.int64())}))

    def batch_function():
        taken, (orders, _) = contractions(), all_orders()
        names = [{"filter_order": order, "step": step + 1} for order in orders for step in range(len(FILTERS))]

        def audit(parts: list[list[dict]]) -> list[pa.Array]:
            found = []
            for part in parts:
                tensor = np.zeros((3, 1 << len(FILTERS)), np.int64)
                for row in part:
                    tensor[:, row["fails"]] += (row["n"], row["good"], row["toxic"])
                # Bits count from the last axis, filters from the first.
                tensor = tensor.reshape(3, *(2,) * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1))
                figures = audit_part(tensor, taken).tolist()
                found.append([name | dict(zip(FIGURES, values, strict=True)) for name, values in zip(names, figures, strict=True)])
            return [pa.array(found, kind)]

        return audit

    fields = ", ".join(f"{name}: long" for name in FIGURES)
    return text_udf(f"steps array<struct<filter_order: string, step: int, {fields}>>", batch_function, rows=16)(counts)["steps"]
