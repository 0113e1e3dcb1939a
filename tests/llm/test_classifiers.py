import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteostar.llm import jobs, rules, toxicity, urls


@pytest.mark.parametrize(("job", "label"), [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_documents_are_told_apart(spark, sf001, job, label):
    rows = job(spark, sf001).where("held_out").join(jobs.read(spark, sf001, "labels"), "doc_id").select("predicted", label).collect()
    assert len(rows) > 50
    assert np.mean([row["predicted"] == row[label] for row in rows]) >= 0.95


@pytest.mark.parametrize("score", [jobs.score_quality, jobs.score_toxicity])
def test_odd_rows_get_a_score(spark, odd_documents, score):
    labels = spark.createDataFrame([(3, 1, 1), (3, 1, 1), (4, 0, 0), (5, None, None), (None, 1, 1), (6, 0, 1), (6, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        rows = score(odd_documents, known).collect()
        assert len(rows) == odd_documents.count()
        assert all(0 <= row["score"] <= 1 for row in rows)
    assert score(odd_documents.limit(0), labels).collect() == []


def test_short_clean_texts_are_good(spark, sf001):
    texts = ["This.", "Yes.", "In May.", "The End", "A good day.", "Is it? It is.", "We met Ann."]
    documents = jobs.read(spark, sf001, "documents").select("doc_id", "text")
    short = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    rows = jobs.score_quality(documents.unionAll(short), jobs.read(spark, sf001, "labels")).where("doc_id < 0").collect()
    assert [row["predicted"] for row in rows] == [1] * len(texts)


def test_clauses_weigh_more_than_words(spark):
    texts = {  # made up for the test
        "you are an idiot and a moron": True,
        "he is not an idiot. they are no moron": False,
        "the critic said idiot": False,
        "the trash was taken out": False,
        "i will hurt you, you pathetic loser": True,
        "I will kill you.": True,
        "You are an idiot.": True,
        "You aren't an idiot. You aren’t a moron.": False,
        "You and l'idiot": True,
        "You idiot's friend": True,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.toxicity_score(F.col("text")).alias("s")).collect()
    assert {row["text"]: row["s"] >= 0.5 for row in rows} == texts


def test_abuse_weighs_the_same_before_and_after_its_target():
    machine = toxicity.grammar()
    for abuse in toxicity.ABUSE:
        for person in toxicity.PERSON + toxicity.YOU:
            tags = abuse * 3 + "O" + person * 2
            assert math.isclose(machine.weigh(tags), machine.weigh(tags[::-1]))
            assert machine.weigh(tags) > machine.weigh(abuse * 3)
    assert math.isclose(machine.weigh("TPY"), machine.weigh("YT"))


def test_chance_matches_do_not_make_a_long_text_toxic(spark):
    clean = "We walked along the river and had lunch there. " * 300  # all texts are made up for the test
    passage = "You are an idiot. What a pathetic loser you are. You stupid moron. "
    texts = {
        clean + "The trash was full. " + clean + "A stupid mistake. " + clean + "His pathetic little boat. " + clean: False,
        (clean + "stupid " + clean + "trash " + clean + "pathetic " + clean).replace(".", ""): False,
        clean + passage + clean: True,
        (clean + passage + clean).replace(".", ""): True,
        ("We had lunch there. " * 10 + "You idiot. ") * 60: True,
        "The losing side stayed. Losing is no shame there.": False,
        passage: True,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(toxicity.toxicity_score(F.col("text"), stems={"losi"}).alias("s")).collect()
    assert [row["s"] >= 0.5 for row in rows] == list(texts.values())


def test_copies_do_not_take_the_place_of_other_texts_to_learn_from(spark):
    # Texts and the insult are made up for the test.
    names = [a + b for a in "abcdefgh" for b in "klmnopqr"]
    texts = [(f"{name} grumbler", 1) for name in names[:20]] + [(f"{name} garden", 0) for name in names[20:60]]
    rows = spark.createDataFrame(texts, "text string, label int")
    first = rows.orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(100)).select("text", "label")
    assert toxicity.learn_insults(rows.unionAll(copies), documents=60) == ({"grumbler"}, {"grum"})


def test_composition_equals_running_one_machine_after_the_other():
    first, second = toxicity.negation(), toxicity.reported_speech()
    both, rng = first.compose(second), np.random.default_rng(1)
    for _ in range(200):
        a = b = c = 0
        for tag in rng.choice(list("OITPYNR"), 12):
            middle, _, a = first.step(a, tag)
            written, _, b = second.step(b, middle)
            out, _, c = both.step(c, tag)
            assert out == written


def test_rule_counts(spark, odd_documents):
    text = "a b c a b c\nx # |\nx # |\n \n\nx # |"
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    again = {i + j for i in range(len(found) - 2) for j in range(3) if windows[tuple(found[i : i + 3])] > 1}
    assert rules.text_counts(text) == (len(found), sum(map(len, found)), 6, 2, len(again))
    assert rules.text_counts(None) == (0, 0, 0, 0, 0)
    trusted = odd_documents.select("text", F.lit(True).alias("trusted"))
    judged = odd_documents.select(rules.judge(F.col("text"), rules.gram_ratios(trusted)).alias("j")).select("j.*").collect()
    assert len(judged) == odd_documents.count()
    assert not any(row["kept"] for row in judged if row["base_failed"])
    assert not rules.gram_ratios(trusted.limit(0)).any()


def test_longest_url_rule_wins(spark):
    cases = {
        "https://A.Example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/1?x=/en/": ("example.net", "/de/1", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://a.example.com/de/x#y": ("a.example.com", "/de/x", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, label string")
    rows = urls.filter_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(rows, cases.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ((verdict,) if verdict else ("allow", "block"))
    assert urls.filter_urls(pages.limit(0), jobs.URL_RULES).collect() == []


def test_verdicts_without_a_rule_depend_on_the_url_not_on_its_domain(spark):
    """Rules that only block .com and only allow .org say nothing about other URLs there."""
    found = []  # made up for the test
    for end in ("com", "org"):
        found += [(f"https://blog.river{i}.example.{end}/en/{i}", "allow") for i in range(60)]
        found += [(f"https://top-casino-{i}.example.{end}/en/{i}", "block") for i in range(20)]
        found += [(f"https://top-winner-{i}.example.{end}/en/{i}", "block") for i in range(3)]
    found += [(f"https://lake{i}.example.com/de/{i}", "block") for i in range(60)]
    found += [(f"https://lake{i}.example.org/fr/{i}", "allow") for i in range(60)]
    copies = [("https://blog.river1.example.com/en/1", "allow")] * 300
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(found + copies)], "page_id long, url string")
    rows = urls.filter_urls(pages, jobs.URL_RULES, fit_rows=200).orderBy("page_id").collect()
    assert [row["verdict"] for row in rows] == [verdict for _, verdict in found + copies]


def test_trees_learn_from_every_different_url(spark, monkeypatch):
    learned, fit = [], urls.fit_trees
    monkeypatch.setattr(urls, "fit_trees", lambda labelled: learned.append(labelled.count()) or fit(labelled))
    found = [f"https://{word}{i}.example.com/{page}" for word in ("lake", "casino-") for i in range(10) for page in range(i + 1)]  # made up for the test
    pages = spark.createDataFrame(list(enumerate(found * 2)), "page_id long, url string")
    assert urls.filter_urls(pages, jobs.URL_RULES).count() == 2 * len(found)
    assert learned == [len(found)]


def test_trees_find_hosts_whose_word_is_not_listed(spark, monkeypatch):
    """Without `casino` in the list its hosts are blocked still, and lakes under the same suffix are not."""
    monkeypatch.setattr(urls, "UNWANTED", [word for word in urls.UNWANTED if word != "casino"])
    found = []  # made up for the test
    for end in ("com", "org"):
        found += [(f"https://{lake}{i}.site.{end}/en/{i}", "allow") for i in range(100) for lake in ("lake", "north", "riverside")]
        found += [(f"https://top-{word}-{i}.site.{end}/en/{i}", "block") for i in range(10) for word in ("bets", "poker", "lottery", "jackpot", "gambling")]
        found += [(f"https://top-casino-7.site.{end}/en/{i}", "block") for i in range(50)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(found)], "page_id long, url string")
    rows = urls.filter_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [row["verdict"] for row in rows] == [verdict for _, verdict in found]
