from meteostar.llm.lengths import length_histogram, within_limits


def test_every_limit_gets_an_answer(spark):
    lengths, limits = [3, 3, 10, 5000, 0, 2000], [0, 2, 3, 7, 4096, 9000]
    counted = spark.createDataFrame([(n, 1) for n in lengths], "n_tokens long, count long")
    rows = within_limits(length_histogram(counted), limits).orderBy("context_limit").collect()
    for row, limit in zip(rows, limits, strict=True):
        whole = sum(n <= limit for n in lengths)
        assert tuple(row) == (limit, whole, sum(min(n, limit) for n in lengths), sum(lengths), whole / len(lengths))
    longer = within_limits(length_histogram(counted.where("n_tokens > 5")), [4]).first()
    assert tuple(longer) == (4, 0, 12, 7010, 0.0)
    assert within_limits(length_histogram(counted.limit(0)), limits).collect() == []
