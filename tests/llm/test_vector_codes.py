"""Vector codes against brute force over all entries."""

import numpy as np
import pytest

from meteostar.llm.vector_codes import compress_vectors, distinct_parts, nearest_entries, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, parts, entries, rounds):
    vectors = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int).reshape(parts, -1) for i, v, _ in rows}
    books = [[vectors[i][p] for i in sorted(vectors)[:entries]] for p in range(parts)]

    def nearest(part, book):
        off = [int(((part - entry) ** 2).sum()) for entry in book]
        return off.index(min(off)), min(off)

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [(nearest(v[p], book)[0], v[p]) for v in vectors.values()]
            for k in range(len(book)):
                members = [v for code, v in own if code == k]
                if members:
                    book[k] = sum(members) // len(members)
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in vectors.items()}
    return {i: ("".join(f"{c:02x}" for c, _ in f), sum(e for _, e in f)) for i, f in found.items()}, np.array(books)


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), rng.normal(0, 0.05, 8).tolist(), int(i) % 3) for i in rng.permutation(300)]
    rows += [(1000 + i, rows[0][1], None) for i in range(50)]  # copies, and ties between equal entries
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=16)
    expected, expected_books = brute_force(rows, 4, 16, 2)
    assert (books == expected_books).all()
    found = with_label_errors(codes).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    for label in (0, 1, 2, None):
        assert {r.label_error for r in found if r.label == label} == {sum(r.error for r in found if r.label == label)}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001], 1), (2, None, 1), (3, [nan, 0.0], 1), (4, [0.0, -inf], 1), (5, [None, 0.0], 1), (6, [], 1)]
    rows += [(7, [0.5], 1), (None, [1e30, 0.0], None), (1, [0.5, -0.001], 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=1, rounds=0)
    found = sorted((r.vec_id or 0, r.code, r.error) for r in codes.where("code is not null").collect())
    assert books.ravel().tolist() == [128, -1]
    assert found == [(0, "0000", ((1 << 26) - 128) ** 2 + 1), (1, "0000", 0), (1, "0000", 0)]
    assert [r.vec_id for r in codes.where("code is null").collect()] == [7]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=3)


def test_empty_table(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert books.size == 0 and with_label_errors(codes).collect() == []


@pytest.mark.parametrize("spread", [2, 100])
def test_trie_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    parts, entries = rng.integers(-spread, spread, (5000, 4)), rng.integers(-spread, spread, (64, 4))
    leaves, places, counts = distinct_parts(parts)
    assert (leaves[places] == parts).all() and counts.sum() == len(parts)
    codes, errors = nearest_entries(leaves, entries)
    off = ((leaves[:, None] - entries) ** 2).sum(axis=2)
    assert (codes == off.argmin(axis=1)).all() and (errors == off.min(axis=1)).all()
