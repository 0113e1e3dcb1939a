"""The filter audit against filters that run one after the other."""

import random
from collections import Counter
from itertools import permutations

from meteostar.llm.filter_audit import FILTERS, audit_filters, text_failures

DOCUMENTS, LABELS = "doc_id long, text string, source string", "doc_id long, quality int, toxic int"


def brute_force(documents, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))

    def fails(doc_id, text):
        own = {f for i, f in enumerate("ABCD") if text_failures(text) >> i & 1}
        copied = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in documents)
        return own | {"E"} if copied else own

    failing = [(doc_id, source or "", fails(doc_id, text)) for doc_id, text, source in documents]
    found, shapley = {}, Counter()
    for part in {source for _, source, _ in failing}:
        rows = [(i, f) for i, source, f in failing if source == part]
        for order in permutations(FILTERS):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                shapley[part, name] += len(gone)
                all_failing = sum(name in f for _, f in rows)
                found[part, "".join(order), step] = (
                    len(left), len(gone), all_failing - len(gone), sum(f == {name} for _, f in rows),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def audited(spark, documents, labels):
    rows = audit_filters(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}, len(rows)


def test_equals_filters_in_turn(spark):
    rng = random.Random(2)
    long = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "short", long, long + " $", long.upper(), "word " * 60, "WORD & " * 40, long + " end"]
    documents = [(i, rng.choice(texts), rng.choice(["web", "books", "", None])) for i in range(200)]
    documents += [documents[3], (3, long, "web"), (None, long, "web"), (None, long, "web")]  # repeated and missing ids
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)]
    found, rows = audited(spark, documents, labels)
    assert found == brute_force(documents, labels) and rows == 3 * 120 * 5


def test_empty_table(spark):
    assert audited(spark, [], []) == ({}, 0)


def test_limits_of_the_filters():
    word = [f"w{i}" for i in range(100)]
    assert text_failures(" ".join(word[:50])) == 0
    assert text_failures(" ".join(word[:49])) == 1
    assert text_failures(" ".join(word[:65] + ["w0"] * 35)) == 0
    assert text_failures(" ".join(word[:64] + ["w0"] * 36)) == 2
    assert text_failures(" ".join(word[:50]) + " #") == 8
    assert text_failures("é" * 19 + "A") == 1 and text_failures("é" * 18 + "A") == 5
