"""Benchmark decontamination by shared runs of words.

Every window of SPAN words of a benchmark item has a fingerprint: the smallest
hash of the runs of GRAM words inside it. A text that holds the window holds
that run, so looking up the hashes of a document's runs among the fingerprints
finds every document with a shared span of SPAN words or more. The windows of
the documents found are then compared word by word, which extends each hit to
the whole shared span.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import bind, broadcast_if_small, text_key
from meteostar.sources.tables import materialize

SPAN, GRAM = 10, 5
#: ASCII characters that are neither letters nor digits; they separate words.
BREAKS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def benchmark_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, A-Z in lower case; none for null."""
    blanks = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + BREAKS, string.ascii_lowercase + " " * len(BREAKS))
    return F.array_remove(F.split(blanks, " "), "")


def sliding(values: Column, size: int, body) -> Column:
    """`body` of each run of `size` neighbouring elements; empty if there are fewer."""
    return bind(
        values,
        lambda v: F.when(
            F.size(v) >= size,
            F.transform(F.sequence(F.lit(1), F.size(v) - (size - 1)), lambda i: body(F.slice(v, i, size), i)),
        ),
    )


def hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def runs(hashes: Column) -> Column:
    """For each word's hash a struct of it and the GRAM - 1 after it, null past the end of the text."""
    return F.arrays_zip(*(F.slice(hashes, i + 1, F.size(hashes)).alias(f"w{i}") for i in range(GRAM)))


def run_hash(run: Column, size: int) -> Column:
    """A hash of the first `size` words of one of the `runs`; null if the text ends before."""
    return F.when(run[f"w{size - 1}"].isNotNull(), F.xxhash64(*(run[f"w{i}"] for i in range(size))))


def fingerprints(hashes: Column, span: int) -> Column:
    """The distinct fingerprints of all windows of `span` words, given the words' hashes; null if there is none."""
    gram = min(GRAM, span)
    grams = F.filter(F.transform(runs(hashes), lambda run: run_hash(run, gram)), lambda h: h.isNotNull())
    return F.array_distinct(sliding(grams, span - gram + 1, lambda some, _: F.array_min(some)))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids, contaminated and text_key for each row of documents.

    A benchmark item of fewer than SPAN words, but at least one, counts as one
    window of its own length. `n_hit` counts the document's words inside any
    window of any item, `item_ids` lists the items in question as sorted
    strings. Texts without words have no hits. An item without id marks words
    but isn't listed. Each row of documents gives one row, repeated ids too.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), benchmark_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(SPAN)))
    spans = sorted(row[0] for row in items.select("span").distinct().collect())  # from 1 to SPAN
    rows = documents.select("doc_id", "text", text_key(F.col("text")).alias("_text"))
    if not spans:
        return _with_hits(rows, None)

    marks = materialize(
        spark,
        items.select("span", hashed(F.col("words")).alias("hashes"))
        .select(F.explode(_by_span(F.col("hashes"), F.col("span"), spans, fingerprints)).alias("mark"))
        .distinct(),
        "benchmark-fingerprints",
    )
    # The hashes are a column of their own, and one size of runs needs no array: both halve the time of this step.
    found = rows.select("doc_id", hashed(benchmark_words(F.col("text"))).alias("hashes"))
    found = found.select("doc_id", F.explode(runs(F.col("hashes"))).alias("run"))
    grams = [run_hash(F.col("run"), gram) for gram in sorted({min(GRAM, span) for span in spans})]
    found = found.select("doc_id", (F.explode(F.array(*grams)) if len(grams) > 1 else grams[0]).alias("mark"))
    found = found.join(broadcast_if_small(marks), "mark").select(F.col("doc_id").alias("suspect")).distinct()
    suspects = broadcast_if_small(materialize(spark, found, "contaminated-documents"))

    def windows(words: Column, span: int) -> Column:
        return sliding(words, span, lambda run, i: F.struct(i.alias("start"), F.lit(span).alias("span"), F.array_join(run, " ").alias("window")))

    texts = items.select("item_id", F.explode(_by_span(F.col("words"), F.col("span"), spans, windows)).alias("w"))
    texts = texts.groupBy("w.window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    texts = broadcast_if_small(materialize(spark, texts, "benchmark-windows"))
    again = rows.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
    none = F.array().cast("array<struct<start:int,span:int,window:string>>")
    words = benchmark_words(F.col("text"))
    own = again.dropDuplicates(["doc_id", "_text"]).select(
        "doc_id", "_text", F.explode(F.flatten(F.array(*(F.coalesce(windows(words, s), none) for s in spans)))).alias("w")
    )
    hits = (
        own.select("doc_id", "_text", "w.*")
        .join(texts, "window")
        .groupBy("doc_id", "_text")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "span"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .select("doc_id", "_text", covered(F.col("spans")).alias("n_hit"), "item_ids")
    )
    return _with_hits(rows, materialize(spark, hits, "benchmark-hits"))


def _by_span(words: Column, span: Column, spans: list[int], body) -> Column:
    """`body` of the words with the item's own span, which is one of `spans`."""
    return F.coalesce(*(F.when(span == s, body(words, s)) for s in spans))


def covered(spans: Column) -> Column:
    """Words covered by at least one of the (start, span) pairs, which are in order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(done: Column, next_span: Column) -> Column:
        end = next_span["start"] + next_span["span"]
        new = F.greatest(end - F.greatest(done["end"], next_span["start"]), F.lit(0))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["words"] + new).alias("words"))

    return F.aggregate(spans, start, add, lambda done: done["words"])


def _with_hits(rows: DataFrame, hits: DataFrame | None) -> DataFrame:
    counted = rows.select("doc_id", "_text", F.size(benchmark_words(F.col("text"))).cast("long").alias("n_words"))
    if hits is None:
        joined = counted.withColumns({"n_hit": F.lit(None).cast("long"), "item_ids": F.lit(None).cast("array<string>")})
    else:
        own = broadcast_if_small(hits.withColumnsRenamed({"doc_id": "_id", "_text": "_own"}))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_own"))
        joined = counted.join(own, same, "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return joined.select("doc_id", "n_words", n_hit.cast("long").alias("n_hit"), items.alias("item_ids"), (n_hit > 0).alias("contaminated"), F.col("_text").alias("text_key"))
