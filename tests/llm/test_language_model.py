import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meteostar.llm import jobs, recurrent
from meteostar.llm.language_model import Places, score_documents, token_id


def test_scores_by_counts(spark, odd_documents):
    rows = [(i, t, i % 3 != 0) for i, t in enumerate(["The cat", "the dog the", None, "", "A  b\tA", "cat cat zebra"])]
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    counts = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    weight = counts.total() + len(counts) + 1
    for row in scored:
        own = tokens(rows[row["doc_id"]][1])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), counts.total())
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 1) / weight) for t in own), rel_tol=1e-9)
        assert row["score"] <= 0
    odd = odd_documents.withColumn("learn", F.lit(False))
    assert {row["n_known"] for row in score_documents(odd, "learn").collect()} == {0}
    assert score_documents(odd.limit(0), "learn").collect() == []


def parameters():
    return {k: v.astype(float) for k, v in recurrent.initial_parameters(np.arange(64, 0, -1)).items()}


def test_gradient_equals_differences():
    rng, p = np.random.default_rng(2), parameters()
    inputs, targets = rng.integers(0, 64, (6, 3)), rng.integers(0, 64, (6, 3))
    start = np.zeros((3, recurrent.STATE))

    def loss():
        states, _ = recurrent.run(p, inputs, start)
        return -recurrent.outputs(p, states.reshape(18, -1).astype(float), targets.ravel())[0].sum()

    gradient = {k: np.zeros_like(v) for k, v in p.items()}
    states, kept = recurrent.run(p, inputs, start)
    _, back = recurrent.outputs(p, states.reshape(18, -1), targets.ravel(), gradient)
    recurrent.go_back(p, inputs, kept, back.reshape(6, 3, -1), gradient)
    for name, value in p.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), value.shape)
        value[at] += 0.01
        high = loss()
        value[at] -= 0.02
        low = loss()
        value[at] += 0.01
        assert math.isclose((high - low) / 0.02, gradient[name][at], rel_tol=0.02)


def test_probabilities_add_up_and_windows_carry_the_state():
    p = parameters()
    texts = [np.array([5, i]) for i in range(64)]
    first = recurrent.log_likelihood(p, [np.array([5])])[0]
    assert math.isclose(np.exp(recurrent.log_likelihood(p, texts)).sum(), math.exp(first), rel_tol=1e-4)
    text = np.random.default_rng(3).integers(0, 64, 3 * recurrent.WINDOW + 5)
    states, _ = recurrent.run(p, np.concatenate([[64], text[:-1]])[:, None], np.zeros((1, recurrent.STATE)))
    whole = recurrent.outputs(p, states[:, 0], text)[0].sum()
    assert np.allclose(recurrent.log_likelihood(p, [text[:1], text]), [recurrent.log_likelihood(p, [text[:1]])[0], whole], rtol=1e-4)


def test_training_lowers_the_loss():
    text = np.tile([1, 2, 3, 40], 30)
    trainer = recurrent.Trainer(recurrent.initial_parameters(np.arange(64, 0, -1)))
    before = recurrent.log_likelihood(trainer.p, [text])[0]
    for _ in range(20):
        trainer.learn([text] * 4)
    assert recurrent.log_likelihood(trainer.p, [text])[0] > before / 2


def test_every_text_is_learned_from(spark):
    """Copies of one text, and two more texts: the network knows the order of words in each."""
    texts = ["tick tock " * 2000] * 16 + ["ping pong " * 2000] * 16 + ["left right " * 2000] * 16  # made up for the test
    scored = score_documents(spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean"), "learn")
    assert all(row["score"] > row["base_score"] / 4 for row in scored.collect())


def test_lanes_hold_each_symbol_once_and_after_the_one_before():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 64, n) for n in (1, 100, recurrent.WINDOW, 7, 300, recurrent.WINDOW + 1, 2)]
    read, before = [], []
    for places, inputs, targets in recurrent.lanes(iter(texts), 64, 3):
        now = [[] if place < 0 else before[place] for place in places]
        read += [own for own in now if not own]
        for own, seen, wanted in zip(now, inputs.T, targets.T, strict=True):
            real = wanted >= 0
            assert seen[real].tolist() == [*(own[-1:] or [64]), *wanted[real][:-1]]
            own += wanted[real].tolist()
        before = now
    assert read == [text.tolist() for text in texts]


def test_held_out_texts_are_likelier_than_by_counts(spark, sf001):
    scored = jobs.language_model_scores(spark, sf001).where("held_out")
    score, base, n = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score > base + 0.05 * n


def test_places_stay_right_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr("meteostar.llm.language_model.REMEMBERED", 3)
    places = Places([token_id(b"b"), token_id(b"a")])
    assert places.find([b"a", b"b", b"c", b"d", b"a", b"e", b"", b"b"]).tolist() == [1, 0, -1, -1, 1, -1, -1, 0]
    assert len(places) <= 3
