"""Language-model scores of whole documents: word counts and a gated recurrent network.

Both learn from every training document. The network knows the most frequent
tokens; all others are one symbol to it, and share that symbol's probability in
proportion to their counts, so its scores are log probabilities of real texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteostar.llm import recurrent
from meteostar.llm.common import text_udf
from meteostar.sources.tables import materialize

#: Symbols of the network: the rest, then the most frequent tokens.
SYMBOLS = 1024
#: So many of the most frequent tokens have their counts sent to every task.
FREQUENT = 1 << 16
#: Tokens whose place a task remembers, so that most are hashed once.
REMEMBERED = 1 << 20
#: The network learns in one task for so many tokens, and in LEARNING_TASKS at least.
TASK_TOKENS, LEARNING_TASKS = 1 << 26, 16
#: A text's end is a token too; no word is empty.
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words between white space, A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def token_id(token: bytes) -> int:
    """64 bits that stand for a token; among n tokens two share them with a chance of n² / 2⁶⁵."""
    return xxhash.xxh3_64_intdigest(token) - (1 << 63)


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, n) over all rows of (text). Each task adds up its batches before the shuffle."""

    def count(batches):
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(map(token_id, seen), pa.int64()), pa.array(seen.values(), pa.int64())], ["token", "n"])

    return texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the most frequent tokens, with the number of tokens and of distinct ones in all."""

    frequent: dict[int, int]
    total: int
    distinct: int

    def symbol_counts(self) -> np.ndarray:
        known = list(self.frequent.values())[: SYMBOLS - 1]
        return np.array([self.total - sum(known) + 1, *known] + [0] * (SYMBOLS - 1 - len(known)))

    def rest_weight(self) -> int:
        """Counts plus one of all tokens that are no symbol of their own, and one for unseen ones."""
        return self.total + self.distinct + 1 - sum(n + 1 for n in list(self.frequent.values())[: SYMBOLS - 1])


class Places(dict):
    """The place of each token among the most frequent ones, from 0 on; -1 for any other."""

    def __init__(self, frequent: Iterable[int]):
        self.of_id = {token: place for place, token in enumerate(frequent)}

    def __missing__(self, token: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        place = self[token] = self.of_id.get(token_id(token), -1)
        return place

    def find(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def symbols(places: np.ndarray) -> np.ndarray:
    """The network's symbols: 0 for the rest, then one for each of the first places."""
    return np.where(places < SYMBOLS - 1, places + 1, 0)


def fit_network(texts: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Parameters fitted on all rows of (text), by tasks that each see a part of them.

    Every task starts from the same parameters, which give the token counts
    back. The result is the mean of the tasks' parameters, weighted by tokens
    seen. Texts are dealt out by row, so copies of one are spread as well, and
    as symbol numbers, which are shorter. Without rows the start is kept.
    """
    start = recurrent.initial_parameters(vocabulary.symbol_counts())
    known = list(vocabulary.frequent)[: SYMBOLS - 1]
    workers = max(LEARNING_TASKS, vocabulary.total // TASK_TOKENS)

    def batch_function():
        places = Places(known)

        def numbers(text: str | None) -> bytes:
            return symbols(places.find(tokens(text))).astype(np.uint16).tobytes()

        return lambda values: [pa.array(map(numbers, values), pa.binary())]

    def learn(batches):
        trainer = recurrent.Trainer(start)
        trainer.learn(np.frombuffer(text.as_buffer(), np.uint16).astype(np.int64) for batch in batches for text in batch.column(0))
        if trainer.seen:
            flat = np.concatenate([value.ravel() for value in trainer.p.values()]).astype(float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat * trainer.seen), pa.array(np.full(len(flat), trainer.seen))],
                ["place", "value", "seen"],
            )

    numbered = texts.select(text_udf("symbols binary", batch_function)(F.col("text"))["symbols"].alias("symbols"), F.monotonically_increasing_id().alias("row"))
    parts = numbered.repartition(workers, "row").select("symbols").mapInArrow(learn, "place long, value double, seen long")
    # As many rows as the network has parameters, however many tasks there are.
    means = parts.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("mean")).toPandas().sort_values("place")
    if means.empty:
        return start
    flat = means["mean"].to_numpy()
    ends = np.cumsum([value.size for value in start.values()])[:-1]
    return {name: part.reshape(start[name].shape).astype(np.float32) for name, part in zip(start, np.split(flat, ends), strict=True)}


def score_documents(documents: DataFrame, learn: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for each row of (doc_id, text, ...).

    `learn` is a boolean column: whether a row's text is learned from. Token
    counts and the network take in all of those texts. `base_score` is the log10
    probability by counts with one added to each, `score` the one by the
    network. A null text is an empty one: it has its end as only token.
    """
    spark = documents.sparkSession
    training = documents.where(F.col(learn)).select("text")
    counts = materialize(spark, count_tokens(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).collect()
    vocabulary = Vocabulary({row["token"]: row["n"] for row in top}, total, distinct)
    network = fit_network(training, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, network))

    def batch_function():
        own, p = shared.value
        places = Places(own.frequent)
        # The last place is -1, which stands for tokens that are not frequent.
        logs = np.log10(np.array([*own.frequent.values(), 0]) + 1.0)

        def score(texts: list) -> list[pa.Array]:
            words = [tokens(t) for t in texts]
            found = [places.find(w) for w in words]
            numbers = [symbols(at) for at in found]
            return [
                pa.array(map(len, words), pa.int64()),
                pa.array([logs[at].sum() for at in found], pa.float64()),
                pa.array([logs[at[n == 0]].sum() for at, n in zip(found, numbers, strict=True)], pa.float64()),
                pa.array([int((n == 0).sum()) for n in numbers], pa.int64()),
                pa.array(recurrent.log_likelihood(p, numbers) / np.log(10)),
                pa.array([[token_id(w[i]) for i in np.flatnonzero(at < 0)] for w, at in zip(words, found, strict=True)], pa.list_(pa.int64())),
            ]

        return score

    fields = "n_tokens long, base double, rest double, n_rest long, network double, rare array<long>"
    scored = documents.select("doc_id", text_udf(fields, batch_function, rows=4096)(F.col("text")).alias("s")).select("doc_id", "s.*")
    scored = materialize(spark, scored.withColumn("row", F.monotonically_increasing_id()), "network-scores")
    found = scored.select("row", F.explode("rare").alias("token")).join(counts, "token")
    found = found.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count("*").alias("known"))
    logs, known = F.coalesce("logs", F.lit(0.0)), F.coalesce("known", F.lit(0))
    weight, rest_weight = float(np.log10(total + distinct + 1)), float(np.log10(vocabulary.rest_weight()))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + known).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * weight).alias("base_score"),
        (F.col("network") + F.col("rest") + logs - F.col("n_rest") * rest_weight).alias("score"),
    )
