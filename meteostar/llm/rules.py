"""Quality rules: counts that reject broken texts, then an n-gram likelihood ratio.

Texts that pass the counts are compared with two multinomials over hashed
character n-grams: one of trusted text and one of the whole corpus. The mean
log ratio of a text's n-grams, a whole number of millionths so that no order of
adding can change it, decides by a fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import text_udf

GRAM = 4
BUCKETS = 1 << 14
SYMBOLS = b"#*$%&|<>"


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The hash bucket of each run of GRAM bytes."""
    mixed = np.zeros(max(len(data) - GRAM + 1, 0), np.uint32)
    for i in range(GRAM):
        mixed = mixed * np.uint32(0x01000193) + data[i : i + len(mixed)]
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the list."""
    if len(words) < 4:
        return 0
    names: dict[bytes, int] = {}
    ids = np.array([names.setdefault(word, len(names)) for word in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(names) + ids[1:], return_inverse=True)
    _, which, counts = np.unique(pairs[:-1] * len(names) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    inside = np.zeros(len(ids), bool)
    for i in range(3):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; zeros for null."""
    data = (text or "").encode()
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text or "") - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def gram_ratios(corpus: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of trusted to corpus frequency for each bucket, in millionths.

    Counts the n-grams of every row of (text, trusted boolean). Each task sums
    its rows first, so at most BUCKETS rows a task are shuffled.
    """

    def count(batches):
        both = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, trusted in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                found = np.bincount(gram_buckets(np.frombuffer((text or "").encode(), np.uint8)), minlength=BUCKETS)
                both[0] += found
                if trusted:
                    both[1] += found
        seen = np.flatnonzero(both[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(both[0][seen]), pa.array(both[1][seen])], ["bucket", "n", "good"])

    parts = corpus.select("text", "trusted").mapInArrow(count, "bucket long, n long, good long")
    counts = np.zeros((2, BUCKETS))
    for bucket, n, good in parts.groupBy("bucket").agg(F.sum("n"), F.sum("good")).collect():
        counts[:, bucket] = n, good
    if not counts[1].sum():
        return np.zeros(BUCKETS, np.int64)
    raw, good = (np.log((c + smoothing) / (c.sum() + smoothing * BUCKETS)) for c in counts)
    return np.round((good - raw) * 1e6).astype(np.int64)


def judge(text: Column, ratios: np.ndarray, threshold: float = -0.3) -> Column:
    """A struct of the counts, `base_failed`, `ratio` and `kept` for each text.

    A text fails the counts with under 50 words, or with over half of its words
    in repeated 3-word windows. Others are kept if the mean log ratio of their
    n-grams is at least `threshold`.
    """
    limit = round(threshold * 1e6)

    def batch_function():
        def one(text: str | None) -> tuple:
            counts = text_counts(text)
            buckets = gram_buckets(np.frombuffer((text or "").encode(), np.uint8))
            total = int(ratios[buckets].sum())
            failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
            return *counts, failed, total / max(len(buckets), 1) / 1e6, not failed and total >= limit * len(buckets)

        return lambda texts: list(map(pa.array, zip(*map(one, texts), strict=True)))

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, kept boolean"
    return text_udf(fields, batch_function)(text)
