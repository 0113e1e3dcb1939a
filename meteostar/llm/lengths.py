"""Token counts: an exact histogram of encoded lengths that answers for every context limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteostar.llm.bpe import LONG, Codec, cut
from meteostar.llm.common import text_udf


def token_count(text: Column, codec: Codec) -> Column:
    """Tokens of the whole text; 0 for null. Long texts are encoded part by part."""

    def batch_function():
        def count(value: str | None) -> int:
            if len(value or "") <= LONG:
                return len(codec.encode(value or ""))
            parts = [(on, codec.encode_piece(data) if piece else codec.encode(data.decode())) for piece, on, data in cut(value, codec.special_tokens)]
            return len(codec.join_all(parts))

        return lambda texts: [pa.array(map(count, texts), pa.int64())]

    return text_udf("n long", batch_function)(text)["n"]


def length_histogram(counted: DataFrame, block: int = 1024) -> DataFrame:
    """What each context limit keeps, from rows of (n_tokens, count): one row for each length that occurs.

    documents           with exactly this length
    documents_within    of at most this length, which the limit leaves whole
    tokens_within       tokens left when every document is cut to this length
    tokens_total        tokens of all documents
    share_within        documents_within as a share of all; the quantile of this length

    Rows with a null length are left out; no rows give an empty result. Sums
    over the longer documents run in two steps, over blocks of lengths and
    inside each block, so no task holds the whole histogram.
    """
    counts = counted.where("n_tokens is not null").groupBy("n_tokens").agg(F.sum("count").alias("documents"))
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / block))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t_after"),
        F.sum("d").over(every).alias("d_all"),
        F.sum("t").over(every).alias("tokens_total"),
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("n_tokens")
    above = F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("d_after")
    tokens_above = F.coalesce(F.sum(F.col("documents") * n).over(inside), F.lit(0)) + F.col("t_after")
    return (
        counts.join(blocks, "block")
        .select(n, "documents", "d_all", "tokens_total", above.alias("above"), tokens_above.alias("tokens_above"))
        .select(
            "n_tokens",
            "documents",
            (F.col("d_all") - F.col("above")).alias("documents_within"),
            (F.col("tokens_total") - F.col("tokens_above") + F.col("above") * n).alias("tokens_within"),
            "tokens_total",
            ((F.col("d_all") - F.col("above")) / F.col("d_all")).alias("share_within"),
        )
    )


def within_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What each of the given context limits (one at least) keeps, whether or not a document has that length.

    `histogram` is the result of length_histogram. Each limit gets a row with
    context_limit, documents_within, tokens_within, tokens_total and
    share_within. The next shorter length has all that is needed: every longer
    document keeps so many tokens more as the limit is above that length.
    """
    n = F.col("n_tokens")
    shorter = [F.max(F.when(n <= limit, F.struct(n, "documents_within", "tokens_within"))) for limit in limits]
    rows = [F.struct(F.lit(limit).cast("long").alias("context_limit"), below.alias("below")) for limit, below in zip(limits, shorter, strict=True)]
    found = histogram.agg(F.max("documents_within").alias("documents"), F.max("tokens_total").alias("tokens_total"), F.array(*rows).alias("rows"))
    found = found.where("documents is not null").select("documents", "tokens_total", F.inline("rows"))
    within, tokens, length = (F.coalesce(F.col("below")[name], F.lit(0)) for name in ("documents_within", "tokens_within", "n_tokens"))
    return found.select(
        "context_limit",
        within.alias("documents_within"),
        (tokens + (F.col("documents") - within) * (F.col("context_limit") - length)).alias("tokens_within"),
        "tokens_total",
        (within / F.col("documents")).alias("share_within"),
    )
