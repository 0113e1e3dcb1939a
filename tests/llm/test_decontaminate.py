import random
import re

from pyspark.sql import functions as F

from meteostar.llm import decontaminate
from meteostar.llm.decontaminate import benchmark_words, find_contamination
from meteostar.sources.tables import materialize


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, content in items:
        other = words(content)
        size = min(len(other), 10)
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own)):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found - {"None"})


def test_hits_equal_a_plain_search(spark, odd_documents):
    rng = random.Random(5)
    text = [" ".join(rng.choices("a b C d é 日本 7".split(), k=rng.randrange(60))) for _ in range(40)]
    items = [(i, " ".join(rng.choices("a b c D é 日本 7".split(), k=n))) for i, n in enumerate([0, 3, 7, 9, 10, 11, 30, 30])]
    items += [(6, "same id twice"), (None, "a b c d a b"), (20, None), (21, text[3] + "."), (22, text[3])]
    documents = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(documents, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in rows} == {i: expected(t, items) for i, t in enumerate(text)}
    odd = find_contamination(odd_documents, benchmark).collect()
    assert len(odd) == odd_documents.count()
    assert not any(r["contaminated"] for r in find_contamination(odd_documents, benchmark.limit(0)).collect())
    assert find_contamination(documents.limit(0), benchmark).collect() == []


def test_every_step_is_a_dataframe_operation(spark, monkeypatch):
    """No Python runs in the tasks: none of the plans written on the way, nor the last one, evaluates it."""
    plans = []

    def written(spark, df, purpose):
        plans.append(df)
        return materialize(spark, df, purpose)

    monkeypatch.setattr(decontaminate, "materialize", written)
    text = "one two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame([(1, f"so: {text}."), (2, "one two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, text), (8, "one two")], "item_id long, text string")
    plans.append(find_contamination(documents, benchmark))
    assert len(plans) > 1
    assert not any("Python" in df._jdf.queryExecution().executedPlan().toString() for df in plans)


def test_words_of_odd_texts(spark):
    odd = [None, "", " ", "\x00a\x00B\x7f", "É\u00a0é x\u0080y", "a\tb\r\nC_d-9", "İI 日本。Z", "".join(map(chr, range(1, 400)))]
    rows = spark.createDataFrame([(t,) for t in odd], "text string").select("text", benchmark_words(F.col("text")).alias("words")).collect()
    assert [r["words"] for r in rows] == [words(r["text"]) for r in rows]
